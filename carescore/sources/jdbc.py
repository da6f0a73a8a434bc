"""Reading and writing the operator's relational databases through Spark's JDBC source.

Large tables are read in parallel slices of a numeric column, queries are
pushed to the database as a subquery, and writes are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_BATCH = 5000


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int | None = None,
               properties: dict | None = None) -> DataFrame:
    """A database table; with a partition column it is read in ``partitions`` parallel slices."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of a query run by the database; later filters are still pushed into it."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = WRITE_BATCH,
                properties: dict | None = None) -> None:
    """Write ``df`` into a database table with batched inserts."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
