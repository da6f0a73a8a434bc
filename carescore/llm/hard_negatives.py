"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

The search is exact.  Anchors are clustered, and each cluster keeps one list of candidates
for all its members, sorted once by an upper bound of the score any member can give: a
candidate at angle a from the cluster's centre is at least a - w from a member, if w is the
widest member's angle, so it scores at most |member| |candidate| cos(a - w).  Every member
walks this list and stops where the bound shows that nothing later can still count.

The table is walked twice: for the positives, then, with their scores known, for the
negatives.  Candidates are dealt into blocks and anchors into portions, so that a task holds
a bounded number of each; the best of all blocks are ranked once more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carescore.llm.tasks import ship_package, write_once

BLOCK_ROWS = 100_000
PORTION_ANCHORS = 50_000
MIN_BLOCKS = 16
STEP = 512  # candidates scored at once
MEMBERS = 64  # a cluster's mean size
_MOST = (1 << 63) - 1


def _matrix(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors of one length as whole numbers, floor(scale * x), held as doubles."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * flat.astype(np.float64)).reshape(len(vectors), -1)


def scores_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors, cut to the range of a long."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -_MOST, _MOST).astype(np.int64)


def _unit(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 (or 0) in the same directions, and the lengths."""
    size = np.linalg.norm(a, axis=1)
    return a / np.where(size > 0, size, 1)[:, None], size


def cluster_anchors(unit: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The cluster of each anchor and the clusters' centres: k-means by angle, the same on every call."""
    centres = unit[np.linspace(0, len(unit) - 1, -(-len(unit) // MEMBERS)).astype(int)]
    for _ in range(rounds):
        own = np.concatenate([(unit[i:i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(unit), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        centres = np.where(np.any(sums, axis=1, keepdims=True), _unit(sums)[0], centres)
    return own, centres


def best_in_ranges(hits: tuple, low: np.ndarray, high: np.ndarray, k: int) -> tuple[tuple, np.ndarray]:
    """The hits (anchor, row id, score) among the first ``k`` of some range of scores, and the score each anchor still needs.

    ``low`` and ``high`` hold the ranges of each anchor; higher scores come first, then smaller ids.
    """
    anchor, row, score = hits
    order = np.lexsort((row, -score, anchor))
    anchor, row, score = anchor[order], row[order], score[order]
    keep = np.zeros(len(anchor), dtype=bool)
    new = np.ones(len(anchor), dtype=bool)  # repeated rows count once
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (score[1:] != score[:-1])
    need = np.full(len(low), _MOST)
    for r in range(low.shape[1]):
        inside = new & (score >= low[anchor, r]) & (score <= high[anchor, r])
        count = np.cumsum(inside)
        rank = count - np.concatenate(([0], count))[np.searchsorted(anchor, anchor)]
        keep |= inside & (rank <= k)
        enough = np.where(low[:, r] <= high[:, r], low[:, r], _MOST)
        last = inside & (rank == k)
        enough[anchor[last]] = score[last]
        need = np.minimum(need, enough)
    return (anchor[keep], row[keep], score[keep]), need


def walk_list(members: np.ndarray, centre: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, rows: tuple, may_pair) -> tuple:
    """What one cluster finds: hits (member, row id, score), from a list that all members share."""
    ids, vectors, unit, size = rows
    directions, length = _unit(members)
    angle = lambda x: np.arccos(np.clip(x @ centre, -1, 1))
    bound = size * (np.cos(np.maximum(angle(unit) - angle(directions).max(), 0)) + 1e-7)  # with room for rounding errors
    order = np.argsort(-bound, kind="stable")
    hits = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hits, need = best_in_ranges(hits, low, high, k)
    for at in range(0, len(order), STEP):
        active = np.flatnonzero((bound[order[at]] * length >= need) & (need < _MOST))
        if not len(active):
            break
        part = order[at:at + STEP]
        scores = scores_of(members[active], vectors[part])
        i, j = np.nonzero((scores >= need[active][:, None]) & may_pair(active, part))
        if len(i):
            found = active[i], ids[part[j]], scores[i, j]
            hits, need = best_in_ranges(tuple(map(np.concatenate, zip(hits, found))), low, high, k)
    return hits


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, scale: int, blocks: int, portions: int) -> DataFrame:
    """``anchor_id``, ``id`` and ``score`` of what each block of rows has to offer for the anchors' ranges ``low`` to ``high``."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            wanted, vectors = _matrix(anchors["vector"], scale), _matrix(rows["vector"], scale)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            low, high = (np.array(anchors[c].to_pylist(), dtype=np.int64) for c in ("low", "high"))
            held = ids, vectors, *_unit(vectors)
            cluster, centres = cluster_anchors(_unit(wanted)[0])
            for c in np.unique(cluster):
                m = np.flatnonzero(cluster == c)

                def may_pair(active: np.ndarray, part: np.ndarray) -> np.ndarray:
                    same = labels[part] == own_labels[m[active]][:, None]
                    return same & (ids[part] != own_ids[m[active]][:, None]) if same_label else ~same

                member, row, score = walk_list(wanted[m], centres[c], low[m], high[m], k, held, may_pair)
                found.append((own_ids[m[member]], row, score))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["anchor_id", "id", "score"])

    ship_package(rows.sparkSession)
    cell = ["width", "block", "portion"]
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width, part = F.size("vector").alias("width"), lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    sent = anchors.select("id", "label", "vector", "low", "high", width, part(portions).alias("portion"), spread(blocks).alias("block"))
    held = rows.select("id", "label", "vector", width, part(blocks).alias("block"), spread(portions).alias("portion"))
    return sent.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(search, "anchor_id long, id long, score long").distinct()


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """The first ``negatives`` rows of other labels for each anchor and each of its ``positives`` best rows of the same label.

    Components count as floor(``scale`` * x) and scores are inner products, so results are exact.
    A negative's score lies between ``percent`` of the positive's.  Higher scores come first,
    ties go by smaller id.  Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows without id, label or vector, or with a null or infinite component, take no part.
    Vectors of different lengths never meet.  Repeated rows count once; of anchors that share an
    id one stays.  An anchor without positives or negatives has no rows, nor has an empty table.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    chosen = rows.where("chosen").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    chosen = write_once(chosen, "anchors")
    blocks, portions = max(MIN_BLOCKS, -(-rows.count() // BLOCK_ROWS)), max(1, -(-chosen.count() // PORTION_ANCHORS))
    search = lambda anchors, same, k: _search(anchors, rows, same, k, scale, blocks, portions)

    anything = chosen.withColumn("low", F.array(F.lit(-_MOST))).withColumn("high", F.array(F.lit(_MOST)))
    best = _first(search(anything, True, positives), positives, "anchor_id").select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank")
    share = lambda p: F.col("positive_score").cast("decimal(38,0)") * p
    best = write_once(best.withColumn("low", F.ceil(share(percent[0]) / 100).cast("long")).withColumn("high", F.floor(share(percent[1]) / 100).cast("long")), "positives")

    # Every anchor has the same number of ranges; spare ones are empty.
    ranges = best.groupBy(F.col("anchor_id").alias("id")).agg(*[F.array(*[F.coalesce(F.max(F.when(F.col("rank") == r + 1, F.col(c))), F.lit(spare)) for r in range(positives)]).alias(c) for c, spare in (("low", 1), ("high", 0))])
    found = search(chosen.join(ranges, "id"), False, negatives)
    pairs = best.drop("rank").join(found, "anchor_id").where("score between low and high")
    ranked = _first(pairs, negatives, "anchor_id", "positive_id", "positive_score")
    return ranked.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
