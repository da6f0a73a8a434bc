"""Where support falls behind: repeated reports of a fault, open tickets, calls after outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carescore.functions.text import clean_label, clean_text, is_missing_label, number_or_zero
from carescore.functions.timeparts import MICROS_PER_HOUR, parse_text_time, ts_literal
from carescore.operators import sql_text
from carescore.operators.ingest import INGEST_CALLS_SQL, latest_tickets

MICROS_PER_DAY = 24 * MICROS_PER_HOUR
USUAL_DAYS = 28


def _micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def _time(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def unresolved_faults(calls: DataFrame, tickets: DataFrame, as_of, gap_hours: int = 168) -> DataFrame:
    """Faults that a customer reported at least twice, each report at most ``gap_hours`` after the one before.

    Reports are first summed by spans as long as the gap.  Those within a span always belong
    together, so only spans are put in order, and a customer with millions of reports has few.
    """
    gap = gap_hours * MICROS_PER_HOUR

    def reports(df: DataFrame, kind: str, time: str, fault: str) -> DataFrame:
        rows = df.where(F.col("userid").isNotNull() & F.col(time).isNotNull() & ~is_missing_label(F.col(fault)))
        return rows.select(clean_text(F.col("userid")).alias("userid"), F.col(fault).alias("fault"), _micros(F.col(time)).alias("at"), F.lit(kind).alias("kind"))

    found = reports(calls, "call", "entry_time", "master_fault_type").union(reports(tickets, "ticket", "creation_time", "fault_types")).distinct()
    key = ["userid", "fault"]
    spans = found.groupBy(*key, F.floor(F.col("at") / gap).alias("span")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count_if(F.col("kind") == "call").alias("calls"), F.count_if(F.col("kind") == "ticket").alias("tickets"))
    order = Window.partitionBy(*key).orderBy("span")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    episodes = spans.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(order))
    episodes = episodes.groupBy(*key, "episode").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("calls").alias("calls"), F.sum("tickets").alias("tickets"))
    return episodes.where("calls + tickets >= 2").select(
        *key, _time(F.col("first")).alias("first_report"), _time(F.col("last")).alias("last_report"), "calls", "tickets", (F.col("last") >= _micros(ts_literal(as_of)) - gap).alias("ongoing"))


def ticket_backlog(tickets: DataFrame, as_of) -> DataFrame:
    """Per fault and day up to ``as_of``, the tickets opened, closed and still open, and how old these are.

    Tickets are summed by day before anything is put in order, so the running totals go over
    one row per fault and day.  Ages come from summed opening times and stay exact.
    """
    opened = F.col("tt_creation_time")
    closed = F.when(F.col("close_time").isNotNull(), F.greatest("close_time", opened))
    kept = latest_tickets(tickets, as_of).where("userid is not null").select(clean_label(F.col("faulttype")).alias("fault_type"), opened.alias("opened"), closed.alias("closed"))
    steps = [F.struct(F.to_date(c).alias("day"), F.lit(step).alias("step")) for c, step in (("opened", 1), ("closed", -1))]
    moves = kept.select("fault_type", "opened", F.explode(F.array(*steps)).alias("move"))
    since = _micros(F.col("opened")).cast("decimal(38,0)")
    days = moves.where("move.day is not null").groupBy("fault_type", "move.day").agg(
        F.count_if(F.col("move.step") == 1).alias("opened"), F.count_if(F.col("move.step") == -1).alias("closed"), F.sum(since * F.col("move.step")).alias("since"))
    last = F.date_sub(F.to_date(ts_literal(as_of)), 1)
    first = days.groupBy("fault_type").agg(F.min("day").alias("first")).where(F.col("first") <= last)
    none = F.lit(0).cast("long")
    calendar = first.select("fault_type", F.explode(F.sequence("first", last)).alias("day"), none.alias("opened"), none.alias("closed"), none.cast("decimal(38,0)").alias("since"))
    every = days.where(F.col("day") <= last).unionByName(calendar).groupBy("fault_type", "day").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "since")])
    so_far = Window.partitionBy("fault_type").orderBy("day")
    still_open = F.sum(F.col("opened") - F.col("closed")).over(so_far)
    midnight = _micros(F.date_add("day", 1).cast("timestamp_ntz")).cast("decimal(20,0)")
    totals = every.select("fault_type", "day", "opened", "closed", still_open.alias("still_open"), F.sum("since").over(so_far).alias("since"), midnight.alias("midnight"))
    age = (F.col("midnight") * F.col("still_open").cast("decimal(18,0)") - F.col("since")).cast("double") / F.col("still_open") / float(MICROS_PER_HOUR)
    return totals.select("fault_type", "day", "opened", "closed", "still_open", F.when(F.col("still_open") > 0, age).alias("mean_age_hours"))


def calls_before(calls: DataFrame, moments: DataFrame) -> DataFrame:
    """The rows of ``moments`` (userid, at and others) with ``calls``: how many the customer made before that microsecond.

    Counts run within one day of a customer and are added to the totals of the days before.  Only
    calls of days that have a moment are put in order, day by day, so a customer with a large
    share of all calls is spread over many tasks.
    """
    day = F.floor(F.col("at") / MICROS_PER_DAY).alias("day")
    calls, moments = calls.select("userid", "at", day), moments.select("*", day)
    days_before = Window.partitionBy("userid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = calls.select("userid", "day", F.lit(1).cast("long").alias("n")).unionByName(moments.select("userid", "day", F.lit(0).cast("long").alias("n")))
    days = days.groupBy("userid", "day").agg(F.sum("n").alias("n")).select("userid", "day", F.coalesce(F.sum("n").over(days_before), F.lit(0)).alias("past"))
    near = calls.join(moments.select("userid", "day").distinct(), ["userid", "day"], "left_semi").groupBy("userid", "day", "at").agg(F.count("*").alias("n"))
    rows = near.withColumn("asked", F.lit(False)).unionByName(moments.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy("userid", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    in_day = rows.withColumn("today", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("asked")
    return in_day.join(days, ["userid", "day"]).withColumn("calls", F.col("past") + F.col("today")).drop("day", "n", "asked", "today", "past")


def outage_call_impact(outages: DataFrame, calls: DataFrame) -> DataFrame:
    """Per outage, the customers it hit and their calls of the next 24 hours against their usual number.

    Rows of the same second, type, place and description are one outage.  Usual is the daily
    mean of the same customers over the 28 days before.
    """
    time = parse_text_time(F.col("occurrence_time"))
    outage = ["started", "event_type", "location", "description"]
    hit = outages.where(F.col("userid").isNotNull() & time.isNotNull()).select(
        F.date_trunc("second", time).cast("timestamp_ntz").alias("started"), clean_label(F.col("event_type")).alias("event_type"), "location", "description",
        clean_text(F.col("userid")).alias("userid"), number_or_zero(F.col("duration")).alias("hours"))
    hit = hit.groupBy(*outage, "userid").agg(F.max("hours").alias("hours")).withColumn("at", _micros(F.col("started")))
    shifts = {"since": -USUAL_DAYS * MICROS_PER_DAY, "start": 0, "end": MICROS_PER_DAY}
    affected = hit.select("userid", "at").distinct()
    edge = F.explode(F.array(*[F.struct(F.lit(n).alias("edge"), (F.col("at") + F.lit(s).cast("long")).alias("at")) for n, s in shifts.items()])).alias("e")
    moments = affected.select("userid", F.col("at").alias("outage_at"), edge).select("userid", "outage_at", "e.*")
    clean = calls.where("userid is not null and entry_time is not null").select(clean_text(F.col("userid")).alias("userid"), _micros(F.col("entry_time")).alias("at"))
    edges = calls_before(clean, moments).groupBy("userid", F.col("outage_at").alias("at")).agg(
        *[F.max(F.when(F.col("edge") == n, F.col("calls"))).alias(n) for n in shifts])
    counted = hit.join(edges, ["userid", "at"])
    after, usual = F.col("end") - F.col("start"), F.sum(F.col("start") - F.col("since")) / USUAL_DAYS
    return counted.groupBy(*outage).agg(
        F.max("hours").alias("hours"), F.count("*").alias("customers"), F.count_if(after > 0).alias("callers"), F.sum(after).alias("calls"), usual.alias("usual_calls"),
    ).withColumn("extra_calls", F.col("calls") - F.col("usual_calls"))


# Reference statements in DuckDB SQL over the raw tables, default parameters.
UNRESOLVED_FAULTS_SQL = sql_text("unresolved_faults")
TICKET_BACKLOG_SQL = sql_text("ticket_backlog")
OUTAGE_CALL_IMPACT_SQL = sql_text("outage_call_impact").replace("{calls}", INGEST_CALLS_SQL)
