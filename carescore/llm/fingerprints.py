"""Document fingerprints: the k smallest hashes of a text's distinct five-word shingles.

Two fingerprints estimate how alike their texts are (resemblance), how much of one is in
the other (containment) and how many distinct shingles a text has.  The fingerprint of a
text in parts is the merged fingerprint of its parts, but for shingles across the seams.

A fingerprint is a string: its 48-bit hashes in ascending order, six bytes each, in base64.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carescore.llm.tasks import map_batches, ship_package
from carescore.llm.textbatch import hash_words, shingles, split_words, text_bytes

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_LAST = (1 << 63) - 1


def sketches(texts: pa.Array, size: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The fingerprint values of each text; none for a text without words."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    hashes, bounds = shingles(hash_words(data, words), words.first, SHINGLE_WORDS)
    hashes >>= np.uint64(16)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    return [hashes[a:min(b, a + size)] for a, b in zip(first.tolist(), first[1:].tolist())]


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).reshape(-1, 6)
    return np.hstack((np.zeros((len(raw), 2), np.uint8), raw)).copy().view(">u8").ravel().astype(np.uint64)


def merge(sketch: np.ndarray, other: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The fingerprint of both texts together."""
    return np.unique(np.concatenate((sketch, other)))[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """The share of both texts' shingles that they have in common. Two texts without words are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate((a, b)))
    twice = both[1:] == both[:-1]
    distinct = np.concatenate(([True], ~twice))
    rank = np.cumsum(distinct)
    n = min(int(rank[-1]), size)
    return int(np.count_nonzero(twice & (rank[1:] <= n))) / n


def distinct_shingles(sketch: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """How many distinct shingles the text has; exact below the sketch size."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * 2.0**48 / float(sketch[size - 1] + np.uint64(1))


def containment(part: np.ndarray, whole: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """The share of the first text's shingles that the second one has too."""
    if not len(part):
        return 1.0
    return min(1.0, resemblance(part, whole, size) * distinct_shingles(merge(part, whole, size), size) / distinct_shingles(part, size))


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row. Null texts are empty; their fingerprint is an empty string."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([to_text(s) for s in sketches(batch.column(1))], pa.string())], ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)), sketch, "doc_id long, fingerprint string")


@F.pandas_udf(StringType())
def _merged(fingerprints: pd.Series) -> str:
    return to_text(np.unique(np.concatenate([np.zeros(0, np.uint64), *map(from_text, fingerprints.dropna())]))[:SKETCH_SIZE])


def merge_fingerprints(fingerprints: DataFrame, key: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint per key, for everything under it. Large groups are merged task by task first."""
    ship_package(fingerprints.sparkSession)
    parts = fingerprints.select(F.col(key), F.col(column).alias("part"), F.spark_partition_id().alias("task"))
    return parts.groupBy(key, "task").agg(_merged("part").alias("part")).groupBy(key).agg(_merged("part").alias(column))


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents dealt by ranges of ids, in order, each range followed by the next one's first row.

    Rows are (id, text, borrowed); the first borrowed row of a partition is the one that
    follows its last own row, and the first row of all follows the last.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("place", F.coalesce("id", F.lit(_LAST)).cast("double"))
    n = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = QuantileDiscretizer(numBuckets=n, inputCol="place", outputCol="range", relativeError=0.2 / n).fit(rows.select("place"))
    dealt = ranges.transform(rows).withColumn("range", F.col("range").cast("int"))
    in_order = Window.orderBy("range")  # one row per range
    starts = dealt.groupBy("range").agg(F.min("place").alias("place"))
    before = F.coalesce(F.lag("range").over(in_order), F.max("range").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    starts = starts.select("place", before.alias("lender"))
    own = dealt.select("range", "id", "text", F.lit(False).alias("borrowed"))
    lent = dealt.join(F.broadcast(starts), "place").select(F.col("lender").alias("range"), "id", "text", F.lit(True).alias("borrowed"))
    return own.union(lent).repartitionById(n, "range").sortWithinPartitions("borrowed", F.col("id").asc_nulls_last(), "text").select("id", "text", "borrowed")


def edited_text(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of another."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


_EDITED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints every text, the same text with its last quarter taken from the next document, and compares.

    The next document is the one with the next larger id; after the last comes the first.
    Rows that share an id are ordered by text, rows without an id come last.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] | None = None  # the last own row waits for the row after it
        for batch in batches:
            ids, texts, borrowed = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()], batch.column(2).to_pylist()
            own = borrowed.index(True) if True in borrowed else len(ids)
            ids, texts = ids[:own + 1], texts[:own + 1]
            if held:
                ids, texts = [held[0], *ids], [held[1], *texts]
            if len(ids) > 1:
                yield rows_of(ids, texts)
            if own < len(borrowed):
                return
            held = ids[-1], texts[-1]

    def rows_of(ids: list, texts: list[str]) -> pa.RecordBatch:
        """Results for all rows but the last, which only follows."""
        edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
        plain, changed = sketches(pa.array(texts, pa.string())), sketches(pa.array(edited, pa.string()))
        columns = [
            ids[:-1], [len(t) for t in texts[:-1]], [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            [to_text(s) for s in plain[:-1]], [to_text(s) for s in changed],
            [resemblance(a, b) for a, b in zip(plain, changed)], [resemblance(a, b) for a, b in zip(plain, plain[1:])],
        ]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [x.split()[0] for x in _EDITED.split(", ")])

    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], _EDITED)
    return map_batches(with_next_text(docs, id_col, text_col), compare, _EDITED)


def fingerprinted_documents(spark, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return compare_with_edits(spark.read.parquet(f"{base_dir}/documents.parquet"))
