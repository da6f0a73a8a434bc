"""Fingerprints against sets of shingles, and edits against a plain loop over ordered rows."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from carescore.llm.fingerprints import (compare_with_edits, containment, distinct_shingles, fingerprint_texts, from_text, merge, merge_fingerprints,
                                        resemblance, sketches, to_text)


def words(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefgh") + str(pick.randrange(300)) for _ in range(n))


def shingle_set(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_estimates_are_near_the_true_shares():
    base, other = words(3000, 1), words(1500, 2)
    a, b = base, base[:len(base) // 2] + " " + other
    x, y = sketches(pa.array([a, b]))
    sa, sb = shingle_set(a), shingle_set(b)
    assert abs(resemblance(x, y) - len(sa & sb) / len(sa | sb)) < 0.15
    assert abs(containment(x, y) - len(sa & sb) / len(sa)) < 0.2
    assert abs(distinct_shingles(x) / len(sa) - 1) < 0.3


def test_short_texts_are_exact():
    texts = ["a b c d e f g", "a b c d e f x", "a b", "a  b", "", None, " \n "]
    found = sketches(pa.array(texts))
    assert [len(s) for s in found] == [3, 3, 1, 1, 0, 0, 0]
    assert resemblance(found[0], found[1]) == 0.5
    assert resemblance(found[2], found[3]) == 1.0
    assert resemblance(found[4], found[5]) == 1.0 and resemblance(found[0], found[4]) == 0.0
    assert containment(found[4], found[0]) == 1.0 and containment(found[0], found[4]) == 0.0
    for s in found:
        assert (from_text(to_text(s)) == s).all()


def test_merged_fingerprint_is_that_of_the_union(spark):
    texts = [(i % 2, words(400, i)) for i in range(8)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    merged = {r.doc_id: from_text(r.fingerprint) for r in merge_fingerprints(fingerprint_texts(docs), "doc_id").collect()}
    for key in (0, 1):
        expected = np.zeros(0, np.uint64)
        for k, t in texts:
            if k == key:
                expected = merge(expected, sketches(pa.array([t]))[0])
        assert (merged[key] == expected).all()


def test_edits_take_the_next_document(spark):
    rows = [(i * 7 % 101, words(i % 23, i)) for i in range(101)] + [(None, "no id here"), (5000, None), (5001, ""), (5001, "twice"), (6000, words(4000, 9))]
    docs = spark.createDataFrame([(i, t, True) for i, t in rows], "doc_id long, text string, borrowed boolean").repartition(5)
    found = {(r.doc_id, r.n_chars, r.edited_sha256, round(r.near_next, 9)) for r in compare_with_edits(docs).collect()}
    ordered = [(i, t or "") for i, t in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))]
    expected = set()
    for k, (i, text) in enumerate(ordered):
        after = ordered[(k + 1) % len(ordered)][1]
        n = len(text) // 4
        edited = text[:len(text) - n] + after[:n]
        expected.add((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), round(resemblance(*sketches(pa.array([text, after]))), 9)))
    assert found == expected
    assert compare_with_edits(docs.limit(0)).count() == 0
    alone = spark.createDataFrame([(3, "one two three four")], "doc_id long, text string")
    assert [r.edited_sha256 for r in compare_with_edits(alone).collect()] == [hashlib.sha256(b"one two three one ").hexdigest()]
