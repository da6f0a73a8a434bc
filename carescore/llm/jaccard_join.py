"""Links between all documents whose word n-grams are alike: a grouped prefix join.

Two sets with a Jaccard similarity of at least t share k tokens (or all they must share)
within their first n - ceil(t n) + k tokens, under any order of tokens.  So only these
prefixes meet, and only pairs with k common tokens there go on.

* Documents with equal sets become one class, classes with equal prefixes and sizes one
  group; groups meet, and only the groups that pass are expanded into classes again.
* Frequent tokens come last in the order, which keeps them out of most prefixes.
* Where a frequent token is in a prefix still, as among thousands of near copies, its groups
  first meet its hub only: the group with the fewest rare tokens, which is the least edited
  of near copies.  What that links needs no further comparison; only pairs that are still
  apart meet in a second round.  So no link between components is lost.

Candidates are verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.components import connected_components
from carescore.llm.tasks import map_batches
from carescore.llm.textbatch import hash_words, mix, shingles, split_words, text_bytes
from carescore.session import shared_dir

WORDS = 4
PERCENT = 85
FREQUENT = 64  # groups
BLOCK = 500
SHARED = 4  # common tokens that prefixes must have
MAX_FREQUENT = 200_000  # how many tokens are put last; it bounds the broadcast, not the result
SLOTS = 1 << 20  # of a filter of ids


def distinct_shingles(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's set of shingle hashes, in ascending order. A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    found = split_words(data, offsets)
    hashes, bounds = shingles(hash_words(data, found, fold_case=True), found.first, words)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def _prefix_size(n: int, percent: int) -> int:
    return min(n, n - -(-percent * n // 100) + SHARED)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def frequent_tokens(rows: DataFrame, words: int, percent: int) -> np.ndarray:
    """Tokens of many sets, in ascending order.

    Counts the tokens that are in two or more sets of a batch.  A token may be missed if its
    sets lie far apart; the result only sets an order, so nothing else depends on it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {(len(s), int(s[0]), int(s[-1])): s for s in distinct_shingles(batch.column(1), words) if len(s)}  # copies count once
            keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys[n > 1].view(np.int64)), pa.array(n[n > 1])], ["token", "n"])

    counts = map_batches(rows, count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") > FREQUENT).orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).select("token").toPandas()
    return np.sort(top["token"].to_numpy(dtype=np.int64).view(np.uint64))


def sketch_sets(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``id``, ``n`` (set size), ``same`` (hash of the set), ``front`` (hash of prefix and size), ``tokens`` and ``frequent`` ones."""
    last = rows.sparkSession.sparkContext.broadcast(frequent_tokens(rows, words, percent))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = last.value
        for batch in batches:
            sets = distinct_shingles(batch.column(1), words)
            same, front, cold, hot = [], [], [], []
            for s in sets:
                size = _prefix_size(len(s), percent) if len(s) else 0
                common = np.isin(s, late, assume_unique=True) if len(late) else np.zeros(len(s), bool)
                rare, often = s[~common][:size], s[common]
                often = often[:size - len(rare)]
                same.append(int(mix(mix(s) + np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)))
                head = np.concatenate((rare, often))
                front.append(int((mix(head * np.uint64(3)).sum(dtype=np.uint64) + np.uint64(len(s))).view(np.int64)))
                cold.append(rare.view(np.int64))
                hot.append(often.view(np.int64))
            arrays = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.int64()), pa.array(front, pa.int64()), pa.array(cold, pa.list_(pa.int64())), pa.array(hot, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "same", "front", "tokens", "frequent"])

    return map_batches(rows, sketch, "id long, n long, same long, front long, tokens array<long>, frequent array<long>")


def _room(percent: int, free: str = "n - size(tokens)"):
    """The size up to which another set can be alike, if at most ``free`` tokens are common to both."""
    return F.expr(f"({free}) * {100 + percent} div {percent} - n")


def _rare_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups with enough rare tokens in common; each token has few groups.

    A prefix with a frequent token has all rare tokens of its set.  Where both are such, the
    rare tokens in common and all frequent ones bound the overlap.
    """
    groups = groups.withColumn("late", F.expr("if(size(frequent) > 0, n - size(tokens), null)"))
    met = groups.select(F.struct("front", "n", "late").alias("group"), F.explode("tokens").alias("token")).groupBy("token").agg(F.collect_list("group").alias("groups")).where(F.size("groups") > 1)
    left = met.select("groups", F.explode("groups").alias("x"))
    alike = lambda y: (y["front"] > F.col("x.front")) & (100 * F.least(y["n"], F.col("x.n")) >= percent * F.greatest(y["n"], F.col("x.n")))
    pairs = left.select("x", F.explode(F.filter("groups", alike)).alias("y")).groupBy("x", "y").count()
    bounded = f"(least(x.late, y.late) + count) * {100 + percent} >= {percent} * (x.n + y.n)"
    enough = f"count >= least({SHARED}, ceil({percent} * greatest(x.n, y.n) / 100))"
    return pairs.where(f"if(x.late is not null and y.late is not null, {bounded}, {enough})").select(F.col("x.front").alias("g"), F.col("y.front").alias("h"))


def _still_open(held: DataFrame) -> DataFrame:
    """The rows whose token has several components and a set small enough for them."""
    tokens = held.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least")).where("low != high")
    return held.join(tokens, "token").where("least <= room").select(held.columns)


def _with_candidates(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows that may be in ``nodes``: all that are, and few others unless most slots are taken.

    Ids share ``SLOTS`` slots, so what is sent to every task has a fixed size.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS)).alias("slot")
    taken = nodes.select(slot).distinct()
    return rows.withColumn("slot", slot).join(F.broadcast(taken), "slot", "left_semi").drop("slot")


def _verified(pairs: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of classes ``a``, ``b`` whose whole sets are alike.

    Sets travel by blocks, not by pairs: classes that meet the same smallest class are
    neighbours, neighbours form blocks of about ``BLOCK`` sets, and a task compares the
    pairs between two blocks.
    """
    ends = pairs.union(pairs.select("b", "a")).toDF("id", "other").groupBy("id").agg(F.least("id", F.min("other")).alias("near"))
    parts = F.ceil(F.col("count") / BLOCK)
    nodes = ends.join(ends.groupBy("near").count(), "near").select("id", F.xxhash64("near", F.pmod(F.xxhash64("id"), parts)).alias("block")).checkpoint()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in distinct_shingles(batch.column(1), words)], pa.binary()), batch.column(2)], ["id", "set", "block"])

    known = map_batches(_with_candidates(rows, nodes).join(nodes, "id").select("id", "text", "block"), sets, "id long, set binary, block long")
    placed = pairs.join(nodes.toDF("a", "p"), "a").join(nodes.toDF("b", "q"), "b").withColumn("cell", F.xxhash64(F.least("p", "q"), F.greatest("p", "q")))
    sent = known.join(placed.select(F.col("cell").alias("to"), F.explode(F.array("p", "q")).alias("block")).distinct(), "block").select("to", "id", "set")

    def compare(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        by_id = {i: np.frombuffer(s, np.uint64) for i, s in zip(sets["id"].to_pylist(), sets["set"].to_pylist())}
        keep = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            x, y = by_id[a], by_id[b]
            both = np.sort(np.concatenate((x, y)))
            both = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return placed.select("cell", "a", "b").groupBy("cell").cogroup(sent.groupBy("to")).applyInArrow(compare, "a long, b long")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that links lead to.  Texts with fewer words than a
    shingle have one, their whole sequence.  Null texts and texts without words link with
    nothing and are their own component, as are rows without an id (component null).
    """
    shared_dir(docs.sparkSession)
    rows = _rows(docs, id_col, text_col)
    sketched = sketch_sets(rows, words, percent).checkpoint()
    filled = sketched.where((F.col("n") > 0) & F.col("id").isNotNull())
    classes = filled.groupBy("same", "n").agg(F.min("id").alias("a"), F.min_by(F.struct("front", "tokens", "frequent"), "id").alias("x")).select("a", "same", "n", "x.*").checkpoint()
    groups = classes.groupBy("front", "n").agg(F.first("tokens").alias("tokens"), F.first("frequent").alias("frequent"))
    often = groups.select("front", "n", F.size("tokens").alias("rare"), _room(percent).alias("room"), F.explode("frequent").alias("token"))
    hubs = often.groupBy("token").agg(F.min(F.struct("rare", "front", "n", "room")).alias("hub")).select("token", "hub.front", "hub.n", "hub.room").toDF("token", "g", "m", "space")
    stars = often.join(hubs, "token").where("front != g and m <= room and n <= space").select("g", F.col("front").alias("h"))
    members = classes.select("front", "a")
    met = _rare_pairs(groups, percent).union(stars).distinct()
    pairs = met.join(members.toDF("g", "a"), "g").join(members.toDF("h", "b"), "h").select("a", "b")
    inside = members.join(members.groupBy("front").agg(F.min("a").alias("b")), "front").where("a != b").select("a", "b")
    links = _verified(pairs.union(inside).distinct().checkpoint(), rows, words, percent).checkpoint()
    labels = connected_components(links)

    # Second round: what shares frequent tokens alone, or a group, and is still apart.
    placed = classes.join(labels.toDF("a", "component"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    late = placed.select("a", "n", "component", _room(percent).alias("room"), F.explode("frequent").alias("token"))
    held = late.union(placed.select("a", "n", "component", _room(percent, "n"), "front"))
    held = _still_open(_still_open(held))  # the first pass often leaves one component to a token
    other = held.toDF("b", "m", "other", "space", "token")
    apart = held.join(other, "token").where("component < other and m <= room and n <= space").select("a", "b").distinct().checkpoint()
    if not apart.isEmpty():
        links = links.union(_verified(apart, rows, words, percent)).checkpoint()
        labels = connected_components(links)

    found = classes.join(labels.toDF("a", "component"), "a", "left").select("same", "n", F.coalesce("component", "a").alias("component"))
    joined = sketched.select("id", "same", "n").join(found, ["same", "n"], "left")
    return joined.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows and columns of one document per group of near copies, that with the smallest id.

    Rows that share an id are one document and stay or go together; rows without an id all stay.
    """
    spare = link_similar(docs, id_col, text_col, words, percent).where("component_id != id").select("id").distinct()
    return docs.join(spare.withColumnRenamed("id", "__spare_id"), F.col(id_col) == F.col("__spare_id"), "left_anti")


def linked_documents(spark, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_similar(spark.read.parquet(f"{base_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
