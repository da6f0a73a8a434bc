"""Count tables with a remainder row and shares, built without joins.

Drill-down results list counts per label, optionally cut to the k largest,
then add an ``Unknown`` row for whatever an expected total (for example the
cohort size) leaves unexplained, and finally a share per row.  The expected
total arrives as a one-row frame; it is brought next to the counts with a
union and a window over the (already aggregated, label-sized) rows, so no
cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carescore.functions.steps import percent

UNKNOWN = "Unknown"


def top_k(counts: DataFrame, label: str, cnt: str, k: int | None) -> DataFrame:
    """The k largest counts, ties by label ascending (all rows when k is None)."""
    if k is None:
        return counts
    w = Window.orderBy(F.col(cnt).desc(), F.col(label).asc())
    return counts.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= k).drop("_k")


def with_remainder(counts: DataFrame, expected: DataFrame | None, label: str, cnt: str,
                   k: int | None = None, remainder_label: str = UNKNOWN, cut: int | None = None) -> DataFrame:
    """Named counts (top k if given) plus ``remainder_label`` = expected total - their sum, if positive.

    ``expected`` is a one-row frame with a single count column, or None for no
    remainder.  A named row whose label equals ``remainder_label`` is folded
    into the remainder.  Adds ``_order``: named rows by count, remainder last.
    With ``cut`` only the first ``cut`` rows in that order are kept, so the
    remainder row is the first to go.
    """
    named = top_k(counts.where(F.col(label).isNull() | (F.col(label) != F.lit(remainder_label))), label, cnt, k)
    named = named.select(F.col(label), F.col(cnt).cast("long").alias(cnt), F.lit(0).alias("_kind"))
    if expected is None:
        return named.withColumn("_order", F.lit(0)).drop("_kind")
    exp = expected.select(F.lit(None).cast("string").alias(label),
                          F.col(expected.columns[0]).cast("long").alias(cnt), F.lit(1).alias("_kind"))
    both = named.unionByName(exp)
    w = Window.partitionBy()
    listed = F.sum(F.when(F.col("_kind") == 0, F.col(cnt)).otherwise(F.lit(0))).over(w)
    out = both.withColumn("_listed", listed).select(
        F.when(F.col("_kind") == 1, F.lit(remainder_label)).otherwise(F.col(label)).alias(label),
        F.when(F.col("_kind") == 1, F.col(cnt) - F.col("_listed")).otherwise(F.col(cnt)).alias(cnt),
        F.col("_kind").alias("_order"),
    )
    out = out.where((F.col("_order") == 0) | (F.col(cnt) > 0))
    if cut is not None:
        w = Window.orderBy(F.col("_order"), F.col(cnt).desc(), F.col(label).asc())
        out = out.withColumn("_c", F.row_number().over(w)).where(F.col("_c") <= cut).drop("_c")
    return out


def with_share(rows: DataFrame, cnt: str, out: str = "pct") -> DataFrame:
    """Add each row's share of the listed total, in percent with one decimal (half-even)."""
    return rows.withColumn(out, percent(F.col(cnt), F.sum(cnt).over(Window.partitionBy())))


def one_count(df: DataFrame, name: str = "n") -> DataFrame:
    """A one-row frame with the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def attach_scalar(small: DataFrame, scalar: DataFrame, name: str) -> DataFrame:
    """Add a one-row frame's value as column ``name`` to every row of a small frame.

    Used for totals next to pages or top lists; ``small`` must be bounded
    (a page, a top list), since the rows meet in one window.
    """
    tagged = small.withColumn("_is_scalar", F.lit(False))
    val = scalar.select(F.col(scalar.columns[0]).alias("_scalar_val"))
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema.fields]
    srow = val.select(*cols, F.lit(True).alias("_is_scalar"), "_scalar_val")
    both = tagged.withColumn("_scalar_val", F.lit(None).cast(val.schema.fields[0].dataType)).unionByName(srow)
    out = both.withColumn(name, F.max("_scalar_val").over(Window.partitionBy()))
    return out.where(~F.col("_is_scalar")).drop("_is_scalar", "_scalar_val")


def first_by(df: DataFrame, key: str, order: list[Column], cols: list[str]) -> DataFrame:
    """The first row per key by ``order`` (ascending, NULL first), as a mergeable aggregate."""
    s = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols]))
    return df.groupBy(key).agg(s.alias("_m")).select(key, *[F.col(f"_m.{c}").alias(c) for c in cols])
