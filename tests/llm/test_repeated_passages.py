"""Repeated passages against looking up every window of fifty words."""

import random

from carescore.llm.repeated_passages import drop_repeated_passages


def by_brute_force(rows):
    first, out = {}, {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - 49):
            first[tuple(words[k:k + 50])] = min(i, first.get(tuple(words[k:k + 50]), i))
    for i, text in rows:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(50)}
        out[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def test_removal_matches_brute_force(spark):
    pick = random.Random(8)
    words = lambda n: [pick.choice("abcdefgh") + str(pick.randrange(30)) for _ in range(n)]
    passages = [words(n) for n in (49, 50, 51, 60, 75, 200)]
    texts = []
    for _ in range(120):
        text = words(pick.randrange(60))
        for _ in range(pick.randrange(3)):
            text += pick.choice(passages) + words(pick.randrange(30))
        texts.append(" ".join(text))
    near = words(300)
    texts += [" ".join(near[:k] + ["X"] + near[k + 1:]) for k in range(0, 300, 20)]
    texts += [" ".join(near)] * 5 + ["", None, "one", "same " * 70, "same " * 130, "two same\t\n" * 40, "two same " * 60]
    pick.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs).collect()}
    assert found == by_brute_force(rows)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_rows_without_an_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (4, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 9, r.n_removed) for r in drop_repeated_passages(docs).collect()) == [(4, 0), (5, 60), (5, 60), (9, 60)]


def test_a_segment_that_a_document_has_several_times(spark):
    pick = random.Random(3)
    words = lambda n: [pick.choice("abcdefgh") + str(pick.randrange(30)) for _ in range(n)]
    rows = []
    for i in range(0, 60, 2):
        passage = words(60)
        rows += [(i, " ".join(words(20) + passage + words(20))), (i + 1, " ".join(passage * 4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs).collect()}
    assert found == by_brute_force(rows)


def test_parts_too_large_for_one_task(spark):
    pick = random.Random(5)
    words = lambda n: [pick.choice("abcdefgh") + str(pick.randrange(30)) for _ in range(n)]
    passage = words(70)
    rows = [(i, " ".join(words(30) + passage[pick.randrange(15):] + words(30))) for i in range(40)]
    rows += [(40, rows[3][1]), (41, " ".join(passage * 3)), (42, "same " * 90), (43, "same " * 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for part_words in (0, 1000):
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs, part_words=part_words).collect()}
        assert found == by_brute_force(rows)
