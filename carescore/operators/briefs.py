"""Text briefs on a segment and on the whole customer base, built from the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.functions.dates import resolve_range
from carescore.functions.steps import category_rank

from carescore import DEFAULT_AS_OF


def _distribution_text(summary: DataFrame):
    line = F.format_string("  - %s: %d customers (%.1f%%)", F.col("score_category"), F.col("cnt"), F.col("pct"))
    entry = F.struct(category_rank(F.col("score_category")).alias("k"), line.alias("line"))
    return F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["line"]), "\n")


def segment_brief(summary: DataFrame, cat: str = "Very Poor", d1=None, d2=None, city: str | None = None,
                  service: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row on category ``cat``: its size and share, the distribution and the date range.

    ``city`` and ``service`` are captions only; they never change a number.
    """
    lo, hi = resolve_range(d1, d2, as_of)
    is_cat = F.col("score_category") == F.lit(cat)
    agg = summary.agg(
        F.max(F.when(is_cat, F.col("cnt"))).alias("cnt"),
        F.max(F.when(is_cat, F.col("pct"))).alias("pct"),
        F.max("total").alias("total"),
        _distribution_text(summary).alias("_dist"),
    )
    captions = ""
    if city:
        captions += f"\nCity: {city}"
    if service:
        captions += f"\nService: {service}"
    brief = F.concat(
        F.lit(f"Segment: {cat}\nPeriod: {lo.isoformat()} to {hi.isoformat()}{captions}\n"),
        F.format_string("Customers in segment: %d of %d (%.1f%%)", F.col("cnt"), F.col("total"), F.col("pct")),
        F.lit("\nDistribution of all categories:\n"), F.col("_dist"),
    )
    return agg.select(F.lit(cat).alias("score_category"), "cnt", "pct", "total", brief.alias("brief"))


def fleet_brief(summary: DataFrame) -> DataFrame:
    """One row on the whole base: total customers, average score and the distribution."""
    agg = summary.agg(F.max("total").alias("total"), F.max("avg_score").alias("avg_score"),
                      _distribution_text(summary).alias("_dist"))
    brief = F.concat(
        F.format_string("Customers scored: %d\nAverage score: %.1f\n", F.col("total"), F.col("avg_score")),
        F.lit("Distribution:\n"), F.col("_dist"),
    )
    return agg.select("total", "avg_score", brief.alias("brief"))
