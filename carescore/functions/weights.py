"""The label-weight profile: validation and lookup.

Weights arrive as a small table ``(dimension, label, weight)``.  A NULL label
is the dimension's default weight.  Matching is exact and case-sensitive; the
text 'None' is an ordinary label.  The profile is size-checked, validated and
turned into map literals, so every lookup runs inside generated code with no
join at all, and takes the same time however many labels there are.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore import profile as P

WEIGHT_TYPE = "decimal(6,2)"
# A profile is a parameter table; anything larger is not a profile.
MAX_PROFILE_ROWS = 100_000
LABELS_PER_MAP = 8


class ProfileError(ValueError):
    """The weight profile is not fit to score with."""


def validate_weight_profile(weights: DataFrame) -> DataFrame:
    """One row per expected dimension with its label, default and repeat counts.

    ``valid`` holds when a dimension has exactly one default (NULL label) and
    no label listed twice.  Dimensions without rows still get a row.
    """
    spark = weights.sparkSession
    dims = spark.createDataFrame([(d, i) for i, d in enumerate(P.WEIGHT_DIMENSIONS)], "dimension STRING, ord INT")
    per_label = (
        weights.where(F.col("label").isNotNull())
        .groupBy("dimension", "label").count()
        .groupBy("dimension")
        .agg(F.sum("count").alias("labels"), F.count_if(F.col("count") > 1).alias("repeated_labels"))
    )
    defaults = weights.where(F.col("label").isNull()).groupBy("dimension").agg(F.count(F.lit(1)).alias("defaults"))
    out = (
        dims.join(per_label, "dimension", "left").join(defaults, "dimension", "left")
        .select(
            "dimension", "ord",
            F.coalesce("labels", F.lit(0)).cast("long").alias("labels"),
            F.coalesce("defaults", F.lit(0)).cast("long").alias("defaults"),
            F.coalesce("repeated_labels", F.lit(0)).cast("long").alias("repeated_labels"),
        )
        .withColumn("valid", (F.col("defaults") == 1) & (F.col("repeated_labels") == 0))
    )
    return out.orderBy("ord").drop("ord")


@dataclass(frozen=True)
class WeightProfile:
    """Per dimension: label -> weight, and the default weight."""

    labels: dict
    defaults: dict

    def weight(self, dimension: str, label: str) -> Column:
        """The weight of the label in column ``label`` for ``dimension``, else the dimension's default.

        Built as one SQL expression (a map literal and a coalesce), so a profile
        of hundreds of labels costs one call to the JVM rather than one per label.
        """
        return F.expr(self.weight_sql(dimension, label))

    def weight_sql(self, dimension: str, label: str) -> str:
        default = f"CAST({self.defaults[dimension]} AS {WEIGHT_TYPE})"
        entries = self.labels.get(dimension, {})
        if not entries:
            return default
        # A map is searched from its start, so labels are dealt out by checksum to maps of a few entries each.
        parts = [[] for _ in range(-(-len(entries) // LABELS_PER_MAP))]
        for k, v in sorted(entries.items()):
            parts[zlib.crc32(k.encode()) % len(parts)].append(f"{_sql_string(k)}, CAST({v} AS {WEIGHT_TYPE})")
        maps = ", ".join(f"CAST(map({', '.join(p)}) AS map<string, {WEIGHT_TYPE}>)" for p in parts)
        part = f"element_at(array({maps}), CAST(crc32(`{label}`) % {len(parts)} AS INT) + 1)" if len(parts) > 1 else maps
        return f"coalesce(try_element_at({part}, `{label}`), {default})"


@dataclass(frozen=True)
class ProfileChoice:
    """Several profiles in one pass: each row is weighed by the profile that its column ``by`` names."""

    profiles: dict[str, WeightProfile]
    by: str = "profile"

    def weight(self, dimension: str, label: str) -> Column:
        cases = " ".join(f"when {_sql_string(name)} then {p.weight_sql(dimension, label)}" for name, p in self.profiles.items())
        return F.expr(f"case `{self.by}` {cases} end")


def with_changes(weights: DataFrame, changes) -> DataFrame:
    """The weight table with some weights set: (dimension, label, weight), a NULL label for a default."""
    rows = [(d, l, Decimal(str(w))) for d, l, w in changes]
    new = weights.sparkSession.createDataFrame(rows, f"dimension STRING, label STRING, weight {WEIGHT_TYPE}")
    same = (F.col("old.dimension") == F.col("new.dimension")) & F.col("old.label").eqNullSafe(F.col("new.label"))
    return weights.alias("old").join(new.alias("new"), same, "left_anti").select("dimension", "label", F.col("weight").cast(WEIGHT_TYPE)).union(new)


def _sql_string(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def load_profile(weights: DataFrame) -> WeightProfile:
    """Check and freeze a weight table; raises :class:`ProfileError` if any dimension is invalid.

    The table is size-checked while it is collected (it is a parameter table),
    then checked with the same rules as :func:`validate_weight_profile`.
    """
    rows = weights.select("dimension", "label", F.col("weight").cast(WEIGHT_TYPE)).limit(MAX_PROFILE_ROWS + 1).collect()
    if len(rows) > MAX_PROFILE_ROWS:
        raise ProfileError(f"weight profile has more than {MAX_PROFILE_ROWS} rows")
    labels: dict = {d: {} for d in P.WEIGHT_DIMENSIONS}
    defaults: dict = {}
    bad = set()
    for r in rows:
        dim = r["dimension"]
        if dim not in labels:
            continue
        if r["label"] is None:
            if dim in defaults:
                bad.add(dim)
            defaults[dim] = Decimal(r["weight"])
        else:
            if r["label"] in labels[dim]:
                bad.add(dim)
            labels[dim][r["label"]] = Decimal(r["weight"])
    bad |= {d for d in P.WEIGHT_DIMENSIONS if d not in defaults}
    if bad:
        raise ProfileError(f"weight profile invalid for dimensions {sorted(bad)}")
    return WeightProfile(labels=labels, defaults=defaults)


def profile_from_rows(spark: SparkSession, rows) -> WeightProfile:
    """A profile from (dimension, label, weight) tuples, for callers without a table."""
    df = spark.createDataFrame([(d, l, Decimal(str(w))) for d, l, w in rows], f"dimension STRING, label STRING, weight {WEIGHT_TYPE}")
    return load_profile(df)
