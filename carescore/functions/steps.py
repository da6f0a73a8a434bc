"""Step functions, category bands and exact ratios as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carescore import profile


def step(x: Column, steps, default, dtype: str | None = None, inclusive_upper: bool = False) -> Column:
    """The value of the first step whose threshold holds, else ``default``.

    ``steps`` is a list of (threshold, value).  By default a step holds when
    ``x`` is strictly above its threshold; with ``inclusive_upper`` it holds
    when ``x`` is at most the threshold.
    """
    def lit(v):
        c = F.lit(v)
        return c.cast(dtype) if dtype else c

    expr = None
    for threshold, value in steps:
        cond = (x <= F.lit(threshold)) if inclusive_upper else (x > F.lit(threshold))
        expr = F.when(cond, lit(value)) if expr is None else expr.when(cond, lit(value))
    return expr.otherwise(lit(default))


def category_of(score: Column) -> Column:
    """Category band of a score: left-closed bands, highest first."""
    expr = None
    for edge, label in profile.CATEGORY_BANDS:
        cond = score >= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(profile.LOWEST_CATEGORY))


def category_rank(category: Column) -> Column:
    """0 for Excellent up to 4 for Very Poor, for sorting categories best first."""
    expr = None
    for i, label in enumerate(profile.CATEGORIES):
        cond = category == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(profile.CATEGORIES)))


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """part / whole x 100, rounded half-even, computed exactly; 0 when whole is 0."""
    num = part.cast("decimal(20,0)") * F.lit(100)
    den = whole.cast("decimal(20,0)")
    return F.coalesce(F.bround(F.try_divide(num, F.nullif(den, F.lit(0))), digits), F.lit(0)).cast("double")


def round_double(c: Column, digits: int) -> Column:
    """Half-even rounding to ``digits`` decimals, as a DOUBLE."""
    return F.bround(c, digits).cast("double")
