"""Declared schemas of the raw tables and a checked reader.

Column names are matched after stripping, lower-casing and turning spaces into
underscores, so ``Entry Time`` reads as ``entry_time``.  A table that is
missing a declared column is an error that names the table.  Only declared
columns are selected, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from carescore.sources.history_store import STORED_DDL

SCHEMAS = {
    "call_records": (
        "userid STRING, entry_time TIMESTAMP_NTZ, call_duration STRING, call_detail_log_group STRING, "
        "master_fault_type STRING, sub_fault_type STRING, comments STRING, location STRING"
    ),
    "ticket_records": (
        "id BIGINT, userid STRING, tickettype STRING, faulttype STRING, subfaulttype STRING, "
        "tt_creation_time TIMESTAMP_NTZ, close_time TIMESTAMP_NTZ"
    ),
    "ticket_faults": (
        "userid STRING, ticket_type STRING, fault_types STRING, sub_fault_types STRING, duration DOUBLE, "
        "creation_time TIMESTAMP_NTZ, location STRING"
    ),
    "outage_events": (
        "userid STRING, duration DOUBLE, event_type STRING, occurrence_time STRING, description STRING, "
        "location STRING"
    ),
    "field_activities": (
        "userid STRING, customer_downtime_hours DOUBLE, occurrence_time TIMESTAMP_NTZ, services STRING, "
        "status STRING, activity_name STRING, location STRING"
    ),
    "subscribers": "customer_id STRING, city STRING, sector STRING, subsector STRING",
    "subscriber_plans": "userid STRING, planname STRING",
    "subscriber_equipment": "customer_id STRING, hardware_name STRING, hardware_category STRING",
    "subscriber_lifecycle": "customer_id STRING, activation_type STRING, activation_datetime TIMESTAMP_NTZ",
    "score_history": (
        "userid STRING, total_tickets BIGINT, total_outages BIGINT, total_activities BIGINT, "
        "total_calls BIGINT, predicted_score DOUBLE, score_category STRING, run_date TIMESTAMP_NTZ"
    ),
    "score_archive": STORED_DDL,
    "score_weights": "dimension STRING, label STRING, weight DECIMAL(6,2)",
    "gateway_rules": "rule_order INT, city_keyword STRING, gateway STRING",
}

# The four interaction sources scoring reads, by source name.
INTERACTION_SOURCES = {
    "calls": "call_records",
    "tickets": "ticket_records",
    "outages": "outage_events",
    "activities": "field_activities",
}

# Event-time column of each raw table that has one.
EVENT_TIME = {
    "call_records": "entry_time",
    "ticket_records": "tt_creation_time",
    "ticket_faults": "creation_time",
    "outage_events": "occurrence_time",
    "field_activities": "occurrence_time",
}


class SourceError(ValueError):
    """A source that cannot be read or does not have its declared columns."""


# The stored types that each declared type can be read from; NullType is a column without any value.
_READ_AS = {
    StringType: AtomicType | NullType,
    TimestampNTZType: TimestampNTZType | TimestampType | DateType | NullType,
    **dict.fromkeys([LongType, IntegerType, DoubleType, DecimalType], NumericType | NullType),
}


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def normalize_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rename columns to their normal form and select the declared columns and types.

    Stored types may differ where every value has a counterpart: any plain type for text,
    other numbers for numbers, dates and other timestamps for times.  Anything else, such as
    times kept as text, raises :class:`SourceError`, as a missing column does.
    """
    schema = schema_of(table)
    by_norm = {}
    for c in df.columns:
        by_norm.setdefault(normalize_name(c), c)
    missing = [f.name for f in schema.fields if f.name not in by_norm]
    if missing:
        raise SourceError(f"source {table} lacks required columns {missing}")
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        src = by_norm[f.name]
        c = F.col(f"`{src}`")
        if stored[src] != f.dataType:
            if not isinstance(stored[src], _READ_AS[type(f.dataType)]):
                raise SourceError(f"source {table} has {f.name} as {stored[src].simpleString()}, not {f.dataType.simpleString()}")
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one table from ``base_dir`` with its declared schema."""
    try:
        df = spark.read.parquet(table_path(base_dir, table))
        return conform(df, table)
    except SourceError:
        raise
    except Exception as exc:
        raise SourceError(f"source {table} cannot be read: {exc}") from exc
