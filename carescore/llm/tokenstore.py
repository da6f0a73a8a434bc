"""Token ids on disk: blocks of ids cut into byte or bit planes, each compressed by itself.

A shard file is, in this order (all numbers little-endian):

* the magic ``TKPLANE1``;
* the planes of each block, compressed with zstandard.  A block holds ``block_ids`` ids,
  the last one fewer.  Byte plane k has byte k of every id; bit plane k has bit k of every
  id, eight ids to a byte.  High planes of small ids are all zero and nearly vanish;
* the documents: their ids (int64) and lengths (int64), compressed;
* the chunk index: for each plane its position and size (int64 pairs);
* the footer: numbers of ids, documents, blocks and planes, position and size of the
  documents, position of the chunk index, ids per block, partition and number of the shard
  (int64 each), then the magic again.

Shards go out through Spark's own file writer, so any file system that Spark writes to will
do and only finished tasks leave files.  That writer ends each file with a newline, which
readers skip.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carescore.llm.byte_bpe import default_tokenizer, load_encoder
from carescore.llm.tasks import map_batches
from carescore.session import shared_dir

MAGIC = b"TKPLANE1"
BLOCK_IDS = 1 << 16
SHARD_IDS = 1 << 23
END_ID = 2
_FOOTER = struct.Struct("<10q8s")


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The byte planes (4) or bit planes (32) of some ids, lowest first."""
    raw = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [raw[:, k].tobytes() for k in range(4)]
    return [np.packbits(row, bitorder="little").tobytes() for row in np.unpackbits(raw, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids that ``to_planes`` took apart."""
    if len(planes) == 4:
        raw = np.stack([np.frombuffer(p, dtype=np.uint8) for p in planes], axis=1)
    else:
        rows = np.stack([np.unpackbits(np.frombuffer(p, dtype=np.uint8), count=n, bitorder="little") for p in planes], axis=1)
        raw = np.packbits(rows, axis=1, bitorder="little")
    return np.ascontiguousarray(raw).view("<u4").ravel()


class ShardWriter:
    """Builds one shard in memory; only compressed blocks and one open block are held."""

    def __init__(self, partition: int, number: int, block_ids: int = BLOCK_IDS, bits: bool = False):
        self.place, self.block_ids, self.bits = (partition, number), block_ids, bits
        self.parts, self.at, self.index = [MAGIC], len(MAGIC), []
        self.open, self.n_open, self.n_ids = [], 0, 0
        self.doc_ids, self.lengths = [], []
        self.packer = zstandard.ZstdCompressor(level=3)

    def _append(self, data: bytes) -> tuple[int, int]:
        self.parts.append(data)
        self.at += len(data)
        return self.at - len(data), len(data)

    def _close_blocks(self, rest: bool) -> None:
        ids = np.concatenate(self.open) if self.open else np.zeros(0, dtype=np.uint32)
        stop = len(ids) if rest else len(ids) - len(ids) % self.block_ids
        for i in range(0, stop, self.block_ids):
            self.index += [self._append(self.packer.compress(p)) for p in to_planes(ids[i:min(i + self.block_ids, stop)], self.bits)]
        self.open, self.n_open = [ids[stop:]], len(ids) - stop

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.open.append(ids)
        self.n_open += len(ids)
        self.n_ids += len(ids)
        if self.n_open >= 16 * self.block_ids:
            self._close_blocks(rest=False)

    def finish(self) -> bytes:
        self._close_blocks(rest=True)
        documents = self._append(self.packer.compress(np.array([self.doc_ids, self.lengths], dtype="<i8").tobytes()))
        index_at, _ = self._append(np.array(self.index, dtype="<i8").tobytes())
        planes = 32 if self.bits else 4
        self._append(_FOOTER.pack(self.n_ids, len(self.doc_ids), len(self.index) // planes, planes, *documents, index_at, self.block_ids, *self.place, MAGIC))
        return b"".join(self.parts)


class ShardReader:
    """Reads a shard; ``ids(start, stop)`` decompresses only the blocks in that range."""

    def __init__(self, data: bytes | memoryview):
        self.data = memoryview(data)
        end = len(data) - 1 if self.data[-len(MAGIC):] != MAGIC else len(data)  # the writer's newline
        self.n_ids, self.n_docs, self.n_blocks, self.n_planes, docs_at, docs_size, index_at, self.block_ids, self.partition, self.number, magic = _FOOTER.unpack(self.data[end - _FOOTER.size:end])
        if magic != MAGIC or self.data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token shard, or one cut short")
        self.unpacker = zstandard.ZstdDecompressor()
        self.index = np.frombuffer(self.data, dtype="<i8", count=2 * self.n_blocks * self.n_planes, offset=index_at).reshape(-1, self.n_planes, 2)
        self.doc_ids, self.lengths = np.frombuffer(self.unpacker.decompress(self.data[docs_at:docs_at + docs_size]), dtype="<i8").reshape(2, -1)

    def ids(self, start: int, stop: int) -> np.ndarray:
        first, last = start // self.block_ids, -(-stop // self.block_ids)
        blocks = [np.zeros(0, dtype=np.uint32)]
        for b in range(first, last):
            planes = [self.unpacker.decompress(self.data[at:at + size]) for at, size in self.index[b].tolist()]
            blocks.append(from_planes(planes, min(self.block_ids, self.n_ids - b * self.block_ids)))
        return np.concatenate(blocks)[start - first * self.block_ids:stop - first * self.block_ids]


def write_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end_id: int = END_ID,
                 block_ids: int = BLOCK_IDS, shard_ids: int = SHARD_IDS, bits: bool = False, special_as_text: bool = True) -> None:
    """Encodes every text, appends ``end_id``, and writes the ids in ascending order of document id.

    Rows without an id come first; rows that share an id follow each other, ordered by
    text.  Null texts are empty.  A shard closes once it holds ``shard_ids`` ids.  For
    ``special_as_text`` see ``load_encoder``.
    """
    file = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, number = load_encoder(file, special_as_text), TaskContext.get().partitionId(), 0
        shard = ShardWriter(partition, number, block_ids, bits)
        for batch in batches:
            ids, bounds = encoder.encode(batch.column(1))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                shard.add(_NO_ID if doc_id is None else doc_id, np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)))
                if shard.n_ids >= shard_ids:
                    yield pa.RecordBatch.from_arrays([pa.array([shard.finish()], pa.binary())], ["shard"])
                    number += 1
                    shard = ShardWriter(partition, number, block_ids, bits)
        if shard.n_ids:
            yield pa.RecordBatch.from_arrays([pa.array([shard.finish()], pa.binary())], ["shard"])

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    shards = map_batches(ordered, encode, "shard binary").select(F.col("shard").cast("string").alias("value"))
    shards.write.option("maxRecordsPerFile", 1).text(path)


_NO_ID = -(1 << 63)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``: its id, its token ids and its place.

    ``ids`` are little-endian unsigned 32-bit numbers, ``shard`` (partition and number)
    orders the files, and ``start`` counts the ids before the document in its file.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = ShardReader(content.as_buffer())
                ends = np.cumsum(shard.lengths)
                for a in range(0, shard.n_docs, 1000):
                    b = min(a + 1000, shard.n_docs)
                    low = int(ends[a] - shard.lengths[a])
                    ids = shard.ids(low, int(ends[b - 1])).tobytes()
                    starts = ends[a:b] - shard.lengths[a:b]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([None if x == _NO_ID else x for x in shard.doc_ids[a:b].tolist()], pa.int64()),
                        pa.array(np.full(b - a, shard.partition)), pa.array(np.full(b - a, shard.number)), pa.array(starts), pa.array(shard.lengths[a:b]),
                        pa.array([ids[4 * (s - low):4 * (e - low)] for s, e in zip(starts.tolist(), ends[a:b].tolist())], pa.binary()),
                    ], ["doc_id", "partition", "number", "start", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    rows = map_batches(files, decode, "doc_id long, partition long, number long, start long, n_tokens long, ids binary")
    return rows.select("doc_id", F.struct("partition", "number").alias("shard"), "start", "n_tokens", "ids")


def stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as token shards and read back: position, length and checksum of each.

    ``start`` counts the ids of all documents before this one: those in its file plus those
    of all earlier files.  Only one row per file goes through the running total.
    """
    path = f"{shared_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), path, special_as_text=False)
    found = read_tokens(spark, path).select("doc_id", "shard", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")).checkpoint()
    before = F.sum("shard_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(shards, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
