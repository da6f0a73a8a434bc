"""Cleaning the four interaction sources into scoring rows.

Each source is first *tagged*: every raw row gets its cleaned values and the
first reason, if any, for which scoring drops it.  The clean rows, the quality
report and the quarantine of rejected rows are all cuts of that one tagged
frame, so ``read = kept + dropped`` holds by construction.

Reasons, in the order they are tested:

* calls, outages: ``missing_userid``, ``bad_time``
* activities: ``status_rejected``, ``missing_userid``, ``bad_time``
* tickets: ``bad_time`` (no creation time), ``too_old`` (created before
  as_of minus one calendar year), ``duplicate_ticket`` (a version of the id
  that is not kept), ``missing_userid``
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carescore import profile as P
from carescore.functions.text import PLAIN_NUMBER, clean_label, clean_text, number_or_zero
from carescore.functions.timeparts import MICROS_PER_HOUR, fmt_time, micros_between, parse_text_time, ts_literal
from carescore.operators import sql_text

REASONS = ["read", "kept", "status_rejected", "too_old", "duplicate_ticket", "missing_userid", "bad_time"]
# Which reasons apply to which source, in test order.
SOURCE_REASONS = {
    "calls": ["missing_userid", "bad_time"],
    "tickets": ["bad_time", "too_old", "duplicate_ticket", "missing_userid"],
    "outages": ["missing_userid", "bad_time"],
    "activities": ["status_rejected", "missing_userid", "bad_time"],
}
MINUTES_TYPE = "decimal(18,6)"
# One row's time is exact up to this many hours; what goes beyond is kept as a DOUBLE.
LONGEST_HOURS = 10_000
COPIES_AT_ONCE = 10_000


def _first_reason(*pairs) -> Column:
    expr = None
    for cond, reason in pairs:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def call_hours() -> Column:
    """Hours from a raw call's minutes; what isn't a plain number counts as 0."""
    minutes = clean_text(F.col("call_duration"))
    return F.when(minutes.rlike(PLAIN_NUMBER), minutes.try_cast("double") / F.lit(60.0)).otherwise(F.lit(0.0))


def tag_calls(calls: DataFrame, keys=()) -> DataFrame:
    """Raw calls with cleaned values and their drop reason (NULL when kept)."""
    dur = clean_text(F.col("call_duration"))
    plain = dur.rlike(PLAIN_NUMBER)
    minutes = dur.try_cast("double")
    longest = LONGEST_HOURS * 60
    return calls.select(
        *keys,
        F.lit(None).cast("long").alias("ticket_id"),
        F.col("userid").alias("raw_userid"),
        fmt_time(F.col("entry_time")).alias("raw_time"),
        clean_text(F.col("userid")).alias("userid"),
        F.col("entry_time"),
        call_hours().alias("hours"),
        # Exact call time in millionths of a minute, for exact scores and sums.
        F.when(plain & (minutes > longest), F.lit(longest * 1_000_000))
        .when(plain & (minutes < -longest), F.lit(-longest * 1_000_000))
        .when(plain, (dur.try_cast(MINUTES_TYPE) * F.lit(1_000_000)).cast("long"))
        .otherwise(F.lit(0)).alias("umin"),
        clean_label(F.col("call_detail_log_group")).alias("call_group"),
        clean_label(F.col("master_fault_type")).alias("master_fault_type"),
        clean_label(F.col("sub_fault_type")).alias("sub_fault_type"),
        _first_reason(
            (F.col("userid").isNull(), "missing_userid"),
            (F.col("entry_time").isNull(), "bad_time"),
        ).alias("reason"),
        F.lit(1).cast("long").alias("_n"),
    )


def _best_version(keys) -> Window:
    """Versions of one ticket id: the latest close time first, open ones last; ties go by the other columns."""
    others = ("userid", "tickettype", "faulttype", "subfaulttype", "tt_creation_time")
    return Window.partitionBy(*keys, "id").orderBy(F.col("close_time").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in others])


def _clean_ticket_columns(asof: Column) -> list[Column]:
    us = micros_between(F.col("tt_creation_time"), F.coalesce(F.col("close_time"), asof))
    return [
        F.col("id"),
        clean_text(F.col("userid")).alias("userid"),
        clean_label(F.col("tickettype")).alias("ticket_type"),
        clean_label(F.col("faulttype")).alias("fault_type"),
        clean_label(F.col("subfaulttype")).alias("sub_fault_type"),
        F.col("tt_creation_time").alias("creation_time"),
        (us / F.lit(float(MICROS_PER_HOUR))).alias("duration_hours"),
        us.alias("duration_us"),
    ]


def latest_tickets(tickets: DataFrame, as_of, keys=()) -> DataFrame:
    """The raw row of each ticket id that counts at ``as_of``, of those created in the last year."""
    recent = tickets.where(F.col("tt_creation_time") >= ts_literal(as_of) - F.expr("INTERVAL 1 YEAR"))
    return recent.withColumn("_version", F.row_number().over(_best_version(keys))).where("_version = 1").drop("_version")


def clean_tickets(tickets: DataFrame, as_of, keys=()) -> DataFrame:
    """The kept tickets alone, as :func:`tag_tickets` chooses them.

    The last year is a filter of the scan, and each task keeps one version of an id before
    the one shuffle, so neither old tickets nor copies travel.
    """
    kept = latest_tickets(tickets, as_of, list(keys)).where("userid is not null")
    return kept.select(*keys, *_clean_ticket_columns(ts_literal(as_of)))


TICKET_COLUMNS = ["id", "userid", "tickettype", "faulttype", "subfaulttype", "tt_creation_time", "close_time"]


def tag_tickets(tickets: DataFrame, as_of, keys=()) -> DataFrame:
    """Raw tickets with cleaned values and their drop reason (NULL when kept).

    Of the versions of one id created within the last calendar year, the one
    with the latest close time is kept (an open version ranks below any closed
    one); remaining ties go to the smallest values of the other columns.

    Exact copies are first counted together (a partial aggregate, so even a
    ticket copied millions of times costs one row per task), versions are
    ranked over the distinct rows, and the count comes back as the weight
    ``_n``: one copy of the chosen version is kept, its other copies are
    duplicates.
    """
    keys = list(keys)
    asof = ts_literal(as_of)
    cutoff = asof - F.expr("INTERVAL 1 YEAR")
    created = F.col("tt_creation_time")
    in_time = created.isNotNull() & (created >= cutoff)
    w = Window.partitionBy(*keys, "id").orderBy(
        F.col("_in_time").desc(), F.col("close_time").desc_nulls_last(),
        F.col("userid").asc_nulls_first(), F.col("tickettype").asc_nulls_first(),
        F.col("faulttype").asc_nulls_first(), F.col("subfaulttype").asc_nulls_first(),
        F.col("tt_creation_time").asc_nulls_first(),
    )
    reason = _first_reason(
        (created.isNull(), "bad_time"),
        (created < cutoff, "too_old"),
        (F.col("_version") > 1, "duplicate_ticket"),
        (F.col("userid").isNull(), "missing_userid"),
    )
    chosen = F.col("_in_time") & (F.col("_version") == 1)
    split = F.when(
        chosen & (F.col("_copies") > 1),
        F.array(F.struct(reason.alias("reason"), F.lit(1).cast("long").alias("n")),
                F.struct(F.lit("duplicate_ticket").alias("reason"), (F.col("_copies") - 1).alias("n"))),
    ).otherwise(F.array(F.struct(reason.alias("reason"), F.col("_copies").alias("n"))))
    distinct = tickets.groupBy(*keys, *TICKET_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct.withColumn("_in_time", in_time)
        .withColumn("_version", F.row_number().over(w))
        .withColumn("_part", F.explode(split))
        .select(
            *keys,
            F.col("id").alias("ticket_id"),
            F.col("userid").alias("raw_userid"),
            fmt_time(created).alias("raw_time"),
            *_clean_ticket_columns(asof),
            F.col("_part.reason").alias("reason"),
            F.col("_part.n").alias("_n"),
        )
    )


def tag_outages(outages: DataFrame, keys=()) -> DataFrame:
    """Raw outages with parsed times, cleaned values and their drop reason."""
    ts = parse_text_time(F.col("occurrence_time"))
    return outages.select(
        *keys,
        F.lit(None).cast("long").alias("ticket_id"),
        F.col("userid").alias("raw_userid"),
        F.col("occurrence_time").alias("raw_time"),
        clean_text(F.col("userid")).alias("userid"),
        ts.alias("occurrence_time"),
        number_or_zero(F.col("duration")).alias("hours"),
        clean_label(F.col("event_type")).alias("event_type"),
        _first_reason(
            (F.col("userid").isNull(), "missing_userid"),
            (ts.isNull(), "bad_time"),
        ).alias("reason"),
        F.lit(1).cast("long").alias("_n"),
    )


def tag_activities(activities: DataFrame, keys=()) -> DataFrame:
    """Raw activities with cleaned values and their drop reason."""
    return activities.select(
        *keys,
        F.lit(None).cast("long").alias("ticket_id"),
        F.col("userid").alias("raw_userid"),
        fmt_time(F.col("occurrence_time")).alias("raw_time"),
        clean_text(F.col("userid")).alias("userid"),
        F.col("occurrence_time"),
        number_or_zero(F.col("customer_downtime_hours")).alias("hours"),
        clean_label(F.col("services")).alias("service"),
        clean_text(F.col("status")).alias("status"),
        _first_reason(
            (~F.coalesce(F.col("status").isin(P.ACCEPTED_ACTIVITY_STATUSES), F.lit(False)), "status_rejected"),
            (F.col("userid").isNull(), "missing_userid"),
            (F.col("occurrence_time").isNull(), "bad_time"),
        ).alias("reason"),
        F.lit(1).cast("long").alias("_n"),
    )


CLEAN_COLUMNS = {
    "calls": ["userid", "entry_time", "hours", "call_group", "master_fault_type", "sub_fault_type"],
    "tickets": ["id", "userid", "ticket_type", "fault_type", "sub_fault_type", "creation_time", "duration_hours"],
    "outages": ["userid", "occurrence_time", "hours", "event_type"],
    "activities": ["userid", "occurrence_time", "hours", "service", "status"],
}
# Extra exact columns that scoring keeps next to the published ones.
EXACT_COLUMNS = {"calls": ["umin"], "tickets": ["duration_us"], "outages": [], "activities": []}


def tag_source(name: str, raw: DataFrame, as_of, keys=()) -> DataFrame:
    """Raw rows of one source with cleaned values and drop reasons.

    ``keys`` are extra columns carried through (for example a run time when
    several runs are scored in one pass); ticket versions are chosen per key.
    """
    keys = list(keys)
    if name == "calls":
        return tag_calls(raw, keys)
    if name == "tickets":
        return tag_tickets(raw, as_of, keys)
    if name == "outages":
        return tag_outages(raw, keys)
    if name == "activities":
        return tag_activities(raw, keys)
    raise ValueError(f"unknown source {name}")


def clean_source(name: str, raw: DataFrame, as_of, exact: bool = False, keys=()) -> DataFrame:
    """The clean scoring rows of one source; ``exact`` keeps the exact duration column."""
    cols = list(keys) + CLEAN_COLUMNS[name] + (EXACT_COLUMNS[name] if exact else [])
    if name == "tickets":
        return clean_tickets(raw, as_of, keys).select(*cols)
    return tag_source(name, raw, as_of, keys).where(F.col("reason").isNull()).select(*cols)


def ingest_calls(calls: DataFrame) -> DataFrame:
    """Clean calls: cleaned id and labels, hours from minutes, rows without id or time dropped."""
    return clean_source("calls", calls, None)


def ingest_scoring_tickets(tickets: DataFrame, as_of) -> DataFrame:
    """Last calendar year of tickets, one version per id, cleaned, with open duration in hours."""
    return clean_source("tickets", tickets, as_of)


def ingest_outages(outages: DataFrame) -> DataFrame:
    """Clean outages: parsed text times, hours with NULL and NaN as 0."""
    return clean_source("outages", outages, None)


def ingest_activities(activities: DataFrame) -> DataFrame:
    """Activities with an accepted stored status, cleaned, with downtime hours."""
    return clean_source("activities", activities, None)


def clean_sources(raw: dict, as_of, exact: bool = True, keys=()) -> dict:
    """Clean every source present in ``raw`` (a dict keyed by source name)."""
    return {name: clean_source(name, df, as_of, exact, keys) for name, df in raw.items() if df is not None}


def source_quality_report(raw: dict, as_of) -> DataFrame:
    """Per source and reason, the number of raw rows; 'read' and 'kept' included.

    Each source is scanned once: one aggregate counts all rows, kept rows and
    every drop reason together, then the counts are unpivoted.
    """
    parts = []
    for name in ["calls", "tickets", "outages", "activities"]:
        df = raw.get(name)
        if df is None:
            continue
        reasons = SOURCE_REASONS[name]
        tagged = tag_source(name, df, as_of)
        n = F.col("_n")
        def total(c):
            return F.coalesce(F.sum(c), F.lit(0).cast("long"))

        aggs = [total(n).alias("read"), total(F.when(F.col("reason").isNull(), n).otherwise(0)).alias("kept")]
        aggs += [total(F.when(F.col("reason") == r, n).otherwise(0)).alias(r) for r in reasons]
        counts = tagged.agg(*aggs)
        names = ["read", "kept"] + reasons
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        parts.append(
            counts.select(F.lit(name).alias("source"), F.expr(f"stack({len(names)}, {stack}) as (reason, rows)"))
        )
    return reduce(DataFrame.unionByName, parts)


def rejected_rows(raw: dict, as_of) -> DataFrame:
    """Every raw row that scoring drops, with its source, reason and stored id and time."""
    parts = []
    for name in ["calls", "tickets", "outages", "activities"]:
        df = raw.get(name)
        if df is None:
            continue
        dropped = tag_source(name, df, as_of).where(F.col("reason").isNotNull())
        if name == "tickets":
            # Give every counted copy its own row again; the copies of a ticket are dealt out in portions.
            portions = dropped.withColumn("_from", F.explode(F.expr(f"sequence(0L, _n - 1, {COPIES_AT_ONCE}L)")))
            size = F.least(F.col("_n") - F.col("_from"), F.lit(COPIES_AT_ONCE))
            dropped = portions.repartition("ticket_id", "_from").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
        parts.append(dropped.select(F.lit(name).alias("source"), "reason", "ticket_id", "raw_userid", "raw_time"))
    return reduce(DataFrame.unionByName, parts)

# Reference statements in DuckDB SQL over the raw tables, default parameters.
INGEST_CALLS_SQL = sql_text("clean_calls")
INGEST_SCORING_TICKETS_SQL = sql_text("clean_scoring_tickets")
INGEST_OUTAGES_SQL = sql_text("clean_outages")
INGEST_ACTIVITIES_SQL = sql_text("clean_activities")
SOURCE_QUALITY_REPORT_SQL = sql_text("source_quality_report")
REJECTED_ROWS_SQL = sql_text("rejected_rows")
