"""The grouped prefix join against comparing every pair."""

import random

from carescore.llm import jaccard_join
from carescore.llm.jaccard_join import keep_one_of_each, link_similar


def shingle_set(text, size=4):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def made_up_rows():
    """Chains of near copies, many copies of one text, a passage common to many texts, and odd rows."""
    pick = random.Random(6)
    words = lambda n: [pick.choice("abcdefghijklmnop") + str(pick.randrange(40)) for _ in range(n)]
    texts = []
    for _ in range(8):
        text = words(pick.choice((12, 60, 150)))
        for _ in range(8):
            text = text.copy()
            text[pick.randrange(len(text))] = "changed"
            texts.append(" ".join(text))
    base, passage = words(80), words(40)
    texts += [" ".join(base[:k] + ["X"] + base[k + 1:]) for k in range(80)] + [" ".join(passage + words(20)) for _ in range(90)]
    texts += ["A b", "a  B", "", None, " \n", "one", texts[0], texts[0]]
    pick.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(3)
    expected = by_brute_force(rows)
    assert {r.id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()} == expected
    monkeypatch.setattr(jaccard_join, "FREQUENT", 4)
    assert {r.id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()} == expected


def test_one_document_of_each_group_stays(spark):
    same = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, same, "x"), (1, same + " more", "x"), (7, "else", "x"), (8, None, "x"), (None, same, "x"), (9, "", "x")], "doc_id long, text string, n string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 7, 8, 9, None]
    assert keep_one_of_each(docs.limit(0)).count() == 0
