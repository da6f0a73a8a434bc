"""Removes passages of fifty words or more that an earlier document has: partitioned suffix trees.

The suffixes of all texts, cut off after fifty words, would form one tree; its nodes at full
depth with several documents below them are the repeats.  The tree is built in parts.

* Each window of fifty words belongs to its smallest eight-word run (by hash), so equal
  windows meet in the same part, whatever surrounds them.  Neighbouring windows with the
  same run travel as one segment.
* Of equal segments one in the smallest document is looked at; those in later documents are
  repeats as a whole.  This holds for copies without building anything.  What is found in the
  one holds for all equal segments of documents with that id.
* The parts that still have different segments build their subtree by doubling: ranks of
  prefixes of 1, 2, 4 ... 32 words give those of fifty.  Windows of equal rank share a node.
* A part with too many words for one task is dealt out by longer prefixes: all fifty words of
  each window.  Its leaves then need no tree, only the smallest id of each, which is a sum
  over all tasks however many documents share a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.personal_data import row_key
from carescore.llm.tasks import map_batches
from carescore.llm.textbatch import Words, hash_words, mix, shingles, split_words, text_bytes
from carescore.session import shared_dir

WINDOW = 50
RUN = 8
#: Words of different segments that one task takes as a part; larger parts are dealt out by whole windows.
PART_WORDS = 2_000_000
_PRIME = np.uint64(0xD1B54A32D192ED03)
_PRIME_INVERSE = np.uint64(pow(0xD1B54A32D192ED03, -1, 1 << 64))
_NO_ID = (1 << 63) - 1


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def segments_of(hashes: np.ndarray, words: Words, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same smallest run: text, first and last window in it, that run, and a hash of all words covered."""
    counts = words.counts()
    n = np.maximum(counts - window + 1, 0)
    total = int(n.sum())
    if not total:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    low, _ = shingles(hashes, np.array([0, len(hashes)]), RUN)
    span, reach = window - RUN + 1, 1
    while 2 * reach <= span:  # minima of 2, 4, 8 ... runs, then of all in a window
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:len(low) - (span - reach)], low[span - reach:])
    text = np.repeat(np.arange(len(counts)), n)
    at = np.arange(total) - np.repeat(np.cumsum(n) - n, n) + words.first[text]
    least = low[at]
    opens = np.ones(total, dtype=bool)
    opens[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], total) - 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_PRIME, len(hashes)), dtype=np.uint64)))
    start, stop = at[first], at[last] + window
    whole = mix((sums[stop] - sums[start]) * _powers(_PRIME_INVERSE, len(hashes))[start] + (stop - start).astype(np.uint64))
    begin = words.first[text[first]]
    return text[first], start - begin, at[last] - begin, least[first], whole


def repeats_in_part(segments: list[np.ndarray], owners: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """For each segment, which of its windows also start in a segment with a smaller owner."""
    sizes = np.array([len(s) for s in segments])
    rank = np.unique(np.concatenate(segments), return_inverse=True)[1]
    depth = 1
    while depth < window:
        step = min(depth, window - depth)
        rank = np.unique(rank[:len(rank) - step] * np.int64(len(rank) + 1) + rank[step:], return_inverse=True)[1]
        depth += step
    n = sizes - window + 1
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(np.cumsum(sizes) - sizes, n)
    owner, node = np.repeat(owners, n), rank[at]
    least = np.full(int(node.max()) + 1, _NO_ID)
    np.minimum.at(least, node, owner)
    return np.split(least[node] < owner, np.cumsum(n)[:-1])


def _hashed(texts: pa.Array) -> tuple[np.ndarray, Words]:
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    return hash_words(data, words), words


def _repeated_in_large_parts(rows: DataFrame, runs: list[int]) -> DataFrame:
    """``run``, ``whole``, ``from`` and ``to``: windows of segments in these parts that an earlier document has."""
    large = np.sort(np.array(runs, dtype=np.int64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, words = _hashed(batch.column(2))
            text, first, last, run, whole = segments_of(hashes, words)
            chosen = np.flatnonzero(np.isin(run.view(np.int64), large))
            n = (last - first + 1)[chosen]
            segment = np.repeat(chosen, n)
            at = np.arange(len(segment)) - np.repeat(np.cumsum(n) - n, n)
            windows, _ = shingles(hashes, np.array([0, len(hashes)]), WINDOW)
            window = windows[words.first[text[segment]] + first[segment] + at]
            yield pa.RecordBatch.from_arrays([pa.array(run[segment].view(np.int64)), pa.array(whole[segment].view(np.int64)), pa.array(at, pa.int32()), pa.array(window.view(np.int64)), batch.column(1).take(pa.array(text[segment]))], ["run", "whole", "at", "window", "id"])

    windows = map_batches(rows, cut, "run long, whole long, at int, window long, id long").groupBy("run", "whole", "at", "window").agg(F.min("id").alias("id"))
    known = windows.groupBy("window").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("window", "least")
    return windows.join(known, "window").where("id > least").select("run", "whole", F.col("at").alias("from"), F.col("at").alias("to"))


def repeated_ranges(rows: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``key`` and ``ranges``: the first and last repeated window of each stretch, for documents that have some."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, first, last, run, whole = segments_of(*_hashed(batch.column(2)))
            text = pa.array(text)
            yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(whole.view(np.int64)), batch.column(0).take(text), batch.column(1).take(text), pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["run", "whole", "key", "id", "first", "last"])

    segments = map_batches(rows, cut, "run long, whole long, key long, id long, first int, last int")
    place = F.struct("id", "key", "first", "last")
    kinds = segments.groupBy("run", "whole").agg(F.min(place).alias("owner"), F.max("id").alias("latest"))
    size = F.sum(F.col("owner.last") - F.col("owner.first") + F.lit(WINDOW))
    parts = kinds.groupBy("run").agg(F.count("*").alias("kinds"), size.alias("size"), F.min("owner.id").alias("low"), F.max("latest").alias("high")).where("low < high").select("run", "kinds", "size")
    shared = kinds.join(parts, "run").checkpoint()
    large = [r.run for r in shared.where((F.col("kinds") > 1) & (F.col("size") > part_words)).select("run").distinct().collect()]

    wanted = shared.where((F.col("kinds") > 1) & (F.col("size") <= part_words)).select("owner.key", "owner.first", "run").groupBy("key").agg(F.collect_list(F.struct("run", "first")).alias("wanted"))

    def lift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, words = _hashed(batch.column(2))
            text, first, last, run, whole = segments_of(hashes, words)
            chosen = {(i, w["run"], w["first"]) for i, list_ in enumerate(batch.column(3).to_pylist()) for w in list_}
            rows = [k for k, x in enumerate(zip(text.tolist(), run.view(np.int64).tolist(), first.tolist())) if x in chosen]
            at = words.first[text[rows]]
            content = [hashes[a + f:a + l + WINDOW].tobytes() for a, f, l in zip(at, first[rows], last[rows])]
            yield pa.RecordBatch.from_arrays([pa.array(run[rows].view(np.int64)), pa.array(whole[rows].view(np.int64)), batch.column(1).take(pa.array(text[rows], pa.int64())), pa.array(content, pa.binary())], ["run", "whole", "id", "words"])

    lifted = map_batches(rows.join(wanted, "key").dropDuplicates(["key"]), lift, "run long, whole long, id long, words binary")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come part by part; the last part of a batch may go on in the next."""
        held: list[tuple] = []

        def subtree(part: list[tuple]) -> pa.RecordBatch:
            found = repeats_in_part([np.frombuffer(p[3], np.uint64) for p in part], np.array([p[2] for p in part]))
            out = []
            for p, flags in zip(part, found):
                edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0])))).reshape(-1, 2)
                out += [(p[0], p[1], a, b - 1) for a, b in edges.tolist()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["run", "whole", "from", "to"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[0] != held[0][0]:
                    yield subtree(held)
                    held = []
                held.append(row)
        if held:
            yield subtree(held)

    partial = map_batches(lifted.repartition("run").sortWithinPartitions("run"), build, "run long, whole long, from int, to int")
    if large:
        partial = partial.union(_repeated_in_large_parts(rows, large))
    inside = partial.groupBy("run", "whole").agg(F.collect_list(F.struct("from", "to")).alias("inside"))
    # Equal segments of later documents go as a whole, those of the same id where the one looked at has repeats.
    marks = shared.select("run", "whole", F.col("owner.id").alias("least"), "latest").join(inside, ["run", "whole"], "left").where("least < latest or inside is not null")
    whole = F.array(F.struct("first", "last"))
    moved = F.transform("inside", lambda r: F.struct((F.col("first") + r["from"]).alias("first"), (F.col("first") + r["to"]).alias("last")))
    found = segments.join(marks.select("run", "whole", "least", "inside"), ["run", "whole"]).select("key", F.explode(F.when(F.col("id") > F.col("least"), whole).otherwise(moved)).alias("range"))
    return found.groupBy("key").agg(F.collect_list("range").alias("ranges"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_words: int = PART_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) of every row.

    A word goes if a window of fifty words over it also starts in a document with a smaller
    id.  Null texts have no words; rows without an id come after all others and rows that
    share an id are not earlier than each other.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    # The same rows go through both joins, so they are shuffled once.
    marked = rows.join(repeated_ranges(rows, part_words), "key", "left").withColumn("doc_id", F.nullif("id", F.lit(_NO_ID)))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, kept = [], [], []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()  # on ASCII white space only, as bytes
                n.append(len(words))
                if ranges:
                    gone = np.zeros(len(words), dtype=bool)
                    for r in ranges:
                        gone[r["first"]:r["last"] + WINDOW] = True
                    words = [words[i] for i in np.flatnonzero(~gone).tolist()]
                removed.append(n[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return map_batches(marked.select("doc_id", "text", "ranges"), drop, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark, base_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what is left."""
    done = drop_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
