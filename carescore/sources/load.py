"""Loading and checking the four interaction sources, and ranged raw reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.functions.timeparts import ts_literal
from carescore.sources.tables import EVENT_TIME, INTERACTION_SOURCES, SourceError, read_table
from carescore.sources import source_sql

SOURCE_NAMES = ["calls", "tickets", "outages", "activities"]


class EmptyRunError(RuntimeError):
    """Every interaction source is empty: there is nothing to score."""


def load_raw_sources(spark: SparkSession, base_dir: str, omit: Iterable[str] = ()) -> dict:
    """The four raw sources by name, read with declared schemas.

    A source named in ``omit`` is left out on purpose and maps to ``None``.
    A source that cannot be read or lacks a declared column raises
    :class:`SourceError` naming it; it never silently counts as empty.
    """
    omit = set(omit)
    out = {}
    for name in SOURCE_NAMES:
        if name in omit:
            out[name] = None
            continue
        try:
            out[name] = read_table(spark, base_dir, INTERACTION_SOURCES[name])
        except SourceError as exc:
            raise SourceError(f"{name}: {exc}") from exc
    return out


def source_row_counts(raw: dict) -> DataFrame:
    """Rows per source as stored, 0 for an omitted source; fails if all are empty.

    Each source is counted on its own so that a source whose files cannot be
    read fails with its name; only the four counts reach the driver.
    """
    present = [(n, df) for n, df in raw.items() if df is not None]
    if not present:
        raise EmptyRunError("no interaction source was given")
    spark = present[0][1].sparkSession
    got = {}
    for name, df in present:
        try:
            got[name] = df.count()
        except Exception as exc:
            raise SourceError(f"{name}: source cannot be read: {exc}") from exc
    rows = [(n, int(got.get(n, 0))) for n in SOURCE_NAMES]
    if sum(r for _, r in rows) == 0:
        raise EmptyRunError("every interaction source is empty")
    return spark.createDataFrame(rows, "source STRING, raw_rows BIGINT")


def load_sources(spark: SparkSession, base_dir: str, omit: Iterable[str] = ()) -> DataFrame:
    """Read and check the four sources; one row per source with its raw row count."""
    return source_row_counts(load_raw_sources(spark, base_dir, omit))


def source_query(spark: SparkSession, base_dir: str, table: str, t1, t2, userids: DataFrame | None = None,
                 ) -> DataFrame:
    """Stored rows of one raw table with event time in [t1, t2], optionally for some customers.

    The time range becomes a Parquet filter at the scan.  ``userids`` is a
    one-column frame of exact stored ids, applied as a semi join so a long
    list never passes through the driver.
    """
    if table not in EVENT_TIME or table == "outage_events":
        raise ValueError(f"source_query reads one of call_records, ticket_records, ticket_faults, "
                         f"field_activities, not {table}")
    time_col = EVENT_TIME[table]
    df = read_table(spark, base_dir, table)
    df = df.where(F.col(time_col).between(ts_literal(t1), ts_literal(t2)))
    if userids is not None:
        df = df.join(userids.select(F.col(userids.columns[0]).alias("userid")), "userid", "left_semi")
    return df.withColumnRenamed(time_col, "event_time")

# Reference statements in DuckDB SQL over the raw tables, default parameters.
LOAD_SOURCES_SQL = source_sql("load_sources")
SOURCE_QUERY_SQL = source_sql("source_query")
