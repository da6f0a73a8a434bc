"""Hard negatives against a plain search, and the lists' early ends."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carescore.llm import hard_negatives
from carescore.llm.hard_negatives import mine_hard_negatives, walk_list

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score double"


def plain_search(rows, anchors, k=5):
    whole = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            whole[i, label, tuple(math.floor(256 * x) for x in v)] = None
    found = set()
    for a, label, v in whole:
        if a not in anchors:
            continue
        scored = sorted({(-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in whole if len(w) == len(v)})
        for p, i in [(-s, i) for s, i, other in scored if other == label and i != a][:k]:
            near = [(i, -s) for s, i, other in scored if other != label and 80 * p <= -100 * s <= 100 * p][:k]
            found |= {(a, i, rank + 1, n, p, s) for rank, (n, s) in enumerate(near)}
    return found


@pytest.mark.parametrize("blocks", [1, 7])
def test_equals_the_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "MIN_BLOCKS", blocks)
    monkeypatch.setattr(hard_negatives, "PORTION_ANCHORS", 20)
    random = np.random.default_rng(blocks)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.3 * random.normal(size=8)).round(1).tolist(), int(random.integers(4))) for i in range(400)]  # many ties
    rows += [rows[5], rows[0], (500, None, 1), (501, [0.1] * 8, None), (502, [float("nan")] * 8, 1), (503, [None] * 8, 1), (504, [float("inf")] * 8, 1),
             (None, [1.0] * 8, 1), (510, [1.0, 2.0], 1), (520, [1.0, 2.0], 1), (530, [1.0, 1.9], 2), (540, [0.0] * 8, 2), (550, [], 1), (560, [], 1), (570, [], 2)]
    table = spark.createDataFrame([(*r, "x", 0.0) for r in rows], SCHEMA).repartition(3)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(rows, {i for i in range(0, 600, 10)})
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_very_large_components_stay_exact(spark):
    rows = [(0, [3e9, 1.0], 1), (1, [3e-2, 1e9], 1), (2, [3e-2, 1e9 - 1], 2), (3, [2.9e-2, 1e9 + 1], 2)]
    found = mine_hard_negatives(spark.createDataFrame([(*r, "x", 0.0) for r in rows], SCHEMA), F.col("vec_id") == 0).collect()
    assert {tuple(r) for r in found} == plain_search(rows, {0})


def test_walks_end_early(monkeypatch):
    random = np.random.default_rng(0)
    centres = 100 * random.normal(size=(20, 16))
    vectors = np.floor(np.repeat(centres, 1000, axis=0) + random.normal(size=(20_000, 16)))
    unit, size = hard_negatives._unit(vectors)
    scored = []
    plain = hard_negatives.scores_of
    monkeypatch.setattr(hard_negatives, "scores_of", lambda a, b: scored.append(len(b)) or plain(a, b))
    members = vectors[:30]
    low, high = np.full((30, 1), -1 << 62), np.full((30, 1), 1 << 62)
    hits = walk_list(members, hard_negatives._unit(members.mean(axis=0, keepdims=True))[0][0], low, high, 5, (np.arange(20_000), vectors, unit, size), lambda i, j: np.ones((len(i), len(j)), bool))
    assert sum(scored) < 5000
    for m in range(30):
        best = np.lexsort((np.arange(20_000), -(vectors @ members[m])))[:5]
        assert hits[1][hits[0] == m].tolist() == best.tolist()
