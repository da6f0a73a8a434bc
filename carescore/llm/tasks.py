"""Runs Python functions over Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import carescore
from carescore.session import shared_dir

BATCH_BYTES = 4 << 20

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application, so that tasks can import it."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(carescore.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="carescore-code-"), "carescore.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(root.rglob("*.py")):
            out.write(file, file.relative_to(root.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``BATCH_BYTES`` at most, or of one row; nothing is copied."""
    for batch in batches:
        if batch.nbytes <= BATCH_BYTES or batch.num_rows == 1:
            yield batch
        else:
            half = batch.num_rows // 2
            yield from small_batches(iter((batch.slice(0, half), batch.slice(half))))


def return_memory() -> None:
    """Gives memory that is free again back to the system; a worker keeps it otherwise, even when idle."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions that use this package's modules.

    They get small batches, so that arrays of several times a batch's size do no harm.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(small_batches(batches))
        return_memory()

    return df.mapInArrow(run, schema)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once, written to the shared folder and read from there."""
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
