"""Time arithmetic on TIMESTAMP_NTZ values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carescore.functions.text import WHITE_SPACE

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Outage times stored as text: date, a space or 'T', time, optional fraction.
_TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from text or a datetime; a column is returned as it is.

    Jobs that score several run times in one pass pass the run-time column.
    """
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def age_days(ts: Column, as_of: Column) -> Column:
    """Whole 24-hour periods from ``ts`` to ``as_of``, rounded down (negative in the future)."""
    us = micros_between(ts, as_of)
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def parse_text_time(text: Column) -> Column:
    """A text time in the form YYYY-MM-DD HH:MM:SS (space or 'T', optional fraction).

    White space around it doesn't matter.  Anything else, or a date or time that does not exist, gives NULL.
    """
    t = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(t.rlike(_TEXT_TIME), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def window_start(as_of: Column, days: int) -> Column:
    """``as_of`` minus ``days`` times 24 hours."""
    return as_of - F.make_dt_interval(F.lit(days))


def fmt_time(ts: Column) -> Column:
    """A timestamp as text 'YYYY-MM-DD HH:MM:SS'."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
