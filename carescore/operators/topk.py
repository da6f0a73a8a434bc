"""Exact top-n rows per group that stays balanced when one group is huge.

A plain ``row_number`` window sorts each group inside one task, so an account
holding a third of all rows would land in a single task unless rows are pruned
before the shuffle.

When ``n`` is a literal within Catalyst's window group limit threshold, the
optimizer prunes them itself: a partial ``WindowGroupLimit`` keeps at most n
rows per group in each map task before the exchange, so a huge group reaches
its final task as n rows per input split.  One window then does the whole job
with one exchange.

Where that map-side limit does not apply (a per-row limit column, or the rule
turned off), the rows are first ranked within (group, salt) buckets, the best n
of each bucket survive, and the final rank runs over at most ``n * buckets``
rows per group.  The top n of the union of every bucket's top n is the overall
top n, so the result is exact either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32

# Catalyst's setting for the largest literal limit it prunes map-side (-1 turns it off),
# and the name of the rule that does the pruning.
GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"
GROUP_LIMIT_RULE = "InferWindowGroupLimit"


def map_side_limit_applies(df: DataFrame, n: int | Column) -> bool:
    """Whether Catalyst will cap each group at ``n`` rows per map task before the shuffle."""
    if isinstance(n, Column):
        return False
    conf = df.sparkSession.conf
    threshold = int(conf.get(GROUP_LIMIT_THRESHOLD, "1000"))
    excluded = conf.get("spark.sql.optimizer.excludedRules", "") or ""
    return 0 <= n <= threshold and GROUP_LIMIT_RULE not in excluded


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int | Column,
                    rank_col: str = "rank", buckets: int = DEFAULT_BUCKETS,
                    salt_cols: list[str] | None = None) -> DataFrame:
    """Rows ranked 1..n within each group of ``keys`` by ``order``; adds ``rank_col`` (INT).

    ``n`` may be a column (per-row limit, e.g. per source).  Any salt gives the
    exact top n; the salt only decides how evenly a large group spreads.  By
    default it is a hash of each row's position in its input split, so even
    millions of identical copies of one row spread over all buckets; rows that
    tie on every ordering column are interchangeable, so the result does not
    depend on which copy lands where.  ``salt_cols`` hashes chosen columns
    instead, and always takes the salted path.
    """
    limit = n if isinstance(n, Column) else F.lit(n)
    final = Window.partitionBy(*keys).orderBy(*order)
    if not salt_cols and map_side_limit_applies(df, n):
        return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= limit)
    if salt_cols:
        salt = F.xxhash64(*[F.col(c) for c in salt_cols])
    else:
        salt = F.xxhash64(F.monotonically_increasing_id())
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(buckets)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order)
    pruned = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= limit).drop("_r", "_salt")
    return pruned.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= limit)
