"""Whole tables as CSV files that other tools read without loss."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Quotes are doubled, as most readers expect, and backslashes are ordinary characters.
# An empty field without quotes is NULL; with quotes it is the empty string.
CSV_FORM = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Texts with line breaks keep a file from being split when it is read, so files stay small.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write every row of ``df`` to a new folder of CSV files."""
    df.write.options(**CSV_FORM, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_csv` wrote; a record that does not fit the schema is an error.

    The reader first gives fields without any text a stand-in and then makes it NULL.  A new
    random one is used each time, so no stored text can equal it.
    """
    options = CSV_FORM | {"nullValue": uuid.uuid4().hex, "emptyValue": ""}
    return spark.read.options(**options, multiLine=True, mode="FAILFAST").schema(schema).csv(path)


def column_figures(df: DataFrame, table: str) -> DataFrame:
    """Per column: the table's rows, NULLs, empty texts and characters (the last two 0 unless it holds text)."""
    zero = F.lit(0).cast("long")

    def figures(f):
        text = isinstance(f.dataType, StringType)
        c = F.col(f"`{f.name}`")
        return F.struct(F.lit(f.name).alias("column_name"), F.count("*").alias("row_count"), F.count_if(c.isNull()).alias("null_count"),
                        (F.count_if(c == "") if text else zero).alias("empty_count"), (F.coalesce(F.sum(F.char_length(c)), zero) if text else zero).alias("characters"))

    return df.agg(F.array(*[figures(f) for f in df.schema.fields]).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))


def export_tables(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write each table below ``path`` and report what its files hold when read back."""
    parts = []
    for name, df in tables.items():
        write_csv(df, f"{path}/{name}")
        parts.append(column_figures(read_csv(df.sparkSession, f"{path}/{name}", df.schema), name))
    return reduce(DataFrame.unionByName, parts)
