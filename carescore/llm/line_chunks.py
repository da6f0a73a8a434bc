"""Removes passages of two or more lines that the corpus has at an earlier place.

Two neighbouring lines are a pair.  A line goes if a pair it belongs to also stands at an
earlier place (lower document id, then position), so a passage goes from its first line to
its last, however short it is; an equal line stays at an earlier place.

Pairs are looked up in two steps.  A text is cut into chunks where a rolling hash over the
hashes of its lines says so, so that an inserted line moves the cuts next to it only.  Of
equal chunks all but the first go as a whole, which settles copies; only the pairs of
different chunks are looked up one by one.

Digests of 128 bits (BLAKE2b) find the candidates.  Before anything is removed, the bytes
behind each repeated digest are compared at all its places; if they differ anywhere, what
has this digest stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.personal_data import row_key
from carescore.llm.tasks import map_batches
from carescore.llm.textbatch import Words, hash_words, mix, split_words, text_bytes
from carescore.session import shared_dir

MEAN_PAIRS = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LINE_BYTES = np.ones(256, dtype=bool)
_LINE_BYTES[0x0A] = False
_PAIR = np.dtype([("a", np.int64), ("b", np.int64)])


def _lines(texts: pa.Array) -> tuple[bytes, Words]:
    data, offsets = text_bytes(texts)
    return data.tobytes(), split_words(data, offsets, _LINE_BYTES)


def _digests(raw: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join([blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(start.tolist(), end.tolist())]), _PAIR)


def chunks_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Chunks of pairs: their text, the number of their first line in it, their digest and those of their pairs."""
    raw, lines = _lines(texts)
    text = lines.text_of()
    hashes = hash_words(np.frombuffer(raw, np.uint8), lines)
    at = np.flatnonzero(text[1:] == text[:-1])  # the first line of each pair
    pairs = _digests(raw, lines.start[at], lines.end[at + 1])
    closes = mix(hashes[at] * _BASE + hashes[at + 1]) % np.uint64(MEAN_PAIRS) == 0  # rolls on by a line each time
    closes[:-1] |= text[at[1:]] != text[at[:-1]]
    closes[-1:] = True
    last = np.flatnonzero(closes)
    first = np.concatenate(([0], last[:-1] + 1)) if len(last) else last
    owner = text[at[first]]
    listed = [pairs[a:b + 1].tobytes() for a, b in zip(first.tolist(), last.tolist())]
    return owner, at[first] - lines.first[owner], _digests(raw, lines.start[at[first]], lines.end[at[last] + 1]), listed


def _chunk_rows(docs: DataFrame, id_col: str, text_col: str, with_pairs: bool) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, line, digests, pairs = chunks_of(batch.column(2))
            columns = [pa.array(digests["a"].copy()), pa.array(digests["b"].copy()), batch.column(1).take(pa.array(text)), batch.column(0).take(pa.array(text)), pa.array(line, pa.int32())]
            columns.append(pa.array(pairs, pa.binary()) if with_pairs else pa.array([len(p) // _PAIR.itemsize for p in pairs], pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "id", "key", "line", "pairs"])

    rows = docs.select(row_key(id_col, text_col).alias("key"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.col(text_col))
    return map_batches(rows, cut, "a long, b long, id long, key long, line int, pairs " + ("binary" if with_pairs else "int"))


def _pair_rows(chunks: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(3).to_pylist()
            n = np.array([len(p) // _PAIR.itemsize for p in listed], dtype=np.int64)
            pairs = np.frombuffer(b"".join(listed), _PAIR)
            chunk = np.repeat(np.arange(len(n)), n)
            line = np.arange(len(chunk)) - (np.cumsum(n) - n)[chunk] + batch.column(2).to_numpy()[chunk]
            yield pa.RecordBatch.from_arrays([pa.array(pairs["a"].copy()), pa.array(pairs["b"].copy()), *(batch.column(i).take(pa.array(chunk)) for i in (0, 1)), pa.array(line, pa.int32())], ["a", "b", "id", "key", "line"])

    return map_batches(chunks.select("id", "key", "line", "pairs"), unpack, "a long, b long, id long, key long, line int")


def repeated_places(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every place of each repeated digest: ``a``, ``b``, ``key``, ``line``, ``pairs``, and whether it is the first."""
    place = F.struct("id", "key", "line")
    kinds = _chunk_rows(docs, id_col, text_col, with_pairs=True).groupBy("a", "b").agg(F.min(F.struct("id", "key", "line", "pairs")).alias("kept"), F.max(place).alias("last")).checkpoint()
    kept = F.struct("kept.id", "kept.key", "kept.line")
    copied = kinds.select("a", "b", kept.alias("kept"), "last").where("kept != last").select("a", "b", "kept")
    columns = ["a", "b", "key", "line", "pairs", (place == F.col("kept")).alias("first")]
    copies = _chunk_rows(docs, id_col, text_col, with_pairs=False).join(copied, ["a", "b"]).select(columns)
    pairs = _pair_rows(kinds.select("kept.*"))
    known = pairs.groupBy("a", "b").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last").select("a", "b", "kept")
    return copies.union(pairs.withColumn("pairs", F.lit(1)).join(known, ["a", "b"]).select(columns))


def _bytes_at(rows: DataFrame, places: DataFrame, text_col: str) -> DataFrame:
    """``a``, ``b`` and the ``bytes`` of the text at each of these places."""
    wanted = places.groupBy("key").agg(F.collect_set(F.struct("a", "b", "line", "pairs")).alias("wanted"))

    def lift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(0).field(text_col), batch.column(1).to_pylist()):
                raw, lines = _lines(pa.array([text.as_py()], pa.string()))
                out += [(x["a"], x["b"], raw[lines.start[x["line"]]:lines.end[x["line"] + x["pairs"]]]) for x in found]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 3, (pa.int64(), pa.int64(), pa.binary()))], ["a", "b", "bytes"])

    # The same rows, whole, are joined once more for the removal, so they are shuffled once.
    return map_batches(rows.join(wanted, "key").select("row", "wanted"), lift, "a long, b long, bytes binary")


def with_different_bytes(pieces: DataFrame) -> DataFrame:
    """The digests ``a``, ``b`` that stand for different bytes at different places."""
    return pieces.groupBy("a", "b").agg(F.min("bytes").alias("low"), F.max("bytes").alias("high")).where("low != high").select("a", "b")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """The same rows and columns, without the lines of repeated passages.

    Null texts stay null; a text all of whose lines are repeated becomes empty; rows equal
    in id and text are one document, which keeps what it was first with.  ``count_col``
    names a column to add with the number of stretches of lines removed.
    """
    shared_dir(docs.sparkSession)
    struct = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(struct, row_key(id_col, text_col).alias("key"))
    places = repeated_places(docs, id_col, text_col).checkpoint()
    same = places.where("not first").join(with_different_bytes(_bytes_at(rows, places, text_col)), ["a", "b"], "left_anti")
    rows = rows.join(same.groupBy("key").agg(F.collect_set(F.struct("line", "pairs")).alias("gone")), "key", "left")
    kind = docs.select(struct).schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(1).to_pylist(), [0] * batch.num_rows
            for i, found in enumerate(batch.column(2).to_pylist()):
                if found:
                    raw, lines = _lines(pa.array([texts[i]]))
                    gone = np.zeros(len(lines.start) + 2, dtype=np.int8)  # one more at either end
                    for x in found:
                        gone[x["line"] + 1:x["line"] + x["pairs"] + 2] = 1
                    edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
                    parts, at, counts[i] = [], 0, len(edges)
                    for a, b in zip(lines.start[edges[:, 0]].tolist(), lines.end[edges[:, 1] - 1].tolist()):
                        parts.append(raw[at:a])
                        at = b + (raw[b:b + 1] == b"\n")
                    texts[i] = b"".join([*parts, raw[at:]]).decode()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["row", "text", "n"])

    done = map_batches(rows.select("row", F.col(f"row.`{text_col}`").alias("text"), "gone"), cut, f"row {kind}, text string, n long")
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return done.select(*columns, *([F.col("n").alias(count_col)] if count_col else []))


def documents_without_repeated_lines(spark, base_dir: str) -> DataFrame:
    """All documents without passages that the corpus has already, and how many each lost."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, count_col="n_removed_chunks")
