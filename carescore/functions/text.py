"""Text cleaning of ids and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space characters stripped from both ends of ids and labels:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def clean_text(c: Column) -> Column:
    """Remove every double quote, then strip white space at both ends; case is kept."""
    return F.btrim(F.replace(c, F.lit('"'), F.lit("")), F.lit(WHITE_SPACE))


def clean_label(c: Column) -> Column:
    """A cleaned label; a NULL label becomes the text 'None', an ordinary label."""
    return F.coalesce(clean_text(c), F.lit("None"))


def plain_number(text: Column, dtype: str = "double") -> Column:
    """The value of a plain decimal number in ``text``; anything else gives 0."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(dtype)).otherwise(F.lit(0).cast(dtype))


def number_or_zero(c: Column) -> Column:
    """A double with NULL and NaN read as 0; negative values stay."""
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))


def is_missing_label(c: Column) -> Column:
    """NULL or exactly the text 'nan': such faults are left out of drill-downs."""
    return c.isNull() | (c == F.lit("nan"))
