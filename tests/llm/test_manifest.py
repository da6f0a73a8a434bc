"""The manifest against a plain recomputation, and what a changed row does to it."""

from hashlib import sha256

import pytest

from carescore.llm.manifest import bitmap_index, check_rows, write_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc[0], doc[3], doc[2], doc[4], doc[1])))


def fold(nodes):
    """The root, and for each node the hashes beside its way up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(groups):
            run = range(i - i % 8, min(i - i % 8 + 8, len(nodes)))
            for m in members:
                proofs[m] += [nodes[j] for j in run if j != i]
        groups = [sum(groups[i:i + 8], []) for i in range(0, len(groups), 8)]
        nodes = [h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(docs):
    langs = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((d for d in docs if d[2] == lang), key=lambda d: d[0])
        trees[lang] = own, [leaf(d) for d in own], *fold([leaf(d) for d in own])
    root, above = fold([trees[lang][2] for lang in langs])
    return {d[0]: (node, trees[lang][2], root, h("".join(proof + above[i]))) for i, lang in enumerate(langs) for d, node, proof in zip(trees[lang][0], trees[lang][1], trees[lang][3])}


def made_up_docs(n, step):
    langs = ["en", "en", "de", None, "", "ü", "z"]
    docs = [((i - n // 3) * step, None if i % 11 == 0 else f"Text {i} é" * (i % 4), langs[i % 7] if i % 50 else "one", None if i % 5 == 0 else f"s{i % 3}", None if i % 13 == 0 else i, "x") for i in range(n)]
    return docs + [(-(1 << 62), "far", "en", "s", 1, "x"), ((1 << 63) - 1, "far", "en", "s", 1, "x"), (77_777_777_777, None, "alone", None, None, None)]


@pytest.mark.parametrize("n, step", [(40, 1), (700, 1), (300, 1_000_003)])
def test_manifest_equals_the_plain_one(spark, tmp_path, n, step):
    docs = made_up_docs(n, step)
    expected = plain_manifest(docs)
    table = spark.createDataFrame(docs, SCHEMA).repartition(4)
    root = write_manifest(table, str(tmp_path / "m"))
    rows = check_rows(table, str(tmp_path / "m")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows} == expected
    assert len(rows) == len(docs) and all(r.verified and r.folded_root == root for r in rows)


def test_trees_of_several_blocks(spark, tmp_path):
    docs = [(i, str(i), "en" if i % 9 else "de", None, i, None) for i in range(10_000)]
    expected = plain_manifest(docs)
    table = spark.createDataFrame(docs, SCHEMA)
    write_manifest(table, str(tmp_path / "m"))
    rows = check_rows(table, str(tmp_path / "m")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows} == expected and all(r.verified for r in rows)


def test_changed_and_unknown_rows_are_not_verified(spark, tmp_path):
    docs = made_up_docs(100, 3)
    write_manifest(spark.createDataFrame(docs, SCHEMA), str(tmp_path / "m"))
    now = [(*docs[0][:4], 5, "x"), (docs[1][0], docs[1][1] + ".", *docs[1][2:]), docs[2], docs[2], (5_000_000_000, "new", "en", None, 1, None), (docs[3][0], "moved", "new group", None, 1, None), (1, "between", "en", None, 1, None)]
    rows = {r.doc_id: r for r in check_rows(spark.createDataFrame(now, SCHEMA), str(tmp_path / "m")).collect()}
    assert len(rows) == 6 and [i for i, r in rows.items() if r.verified] == [docs[2][0]]
    assert rows[docs[1][0]].leaf == leaf(docs[1]) and rows[5_000_000_000].leaf is None


def test_shared_and_missing_ids_and_empty_tables(spark, tmp_path):
    docs = [(1, "a", "en", None, 1, None), (1, "a", "en", None, 1, None), (1, "b", "en", None, 1, None), (None, "c", "en", None, 1, None), (None, "d", None, None, 1, None)]
    table = spark.createDataFrame(docs, SCHEMA)
    write_manifest(table, str(tmp_path / "m"))
    rows = check_rows(table, str(tmp_path / "m")).collect()
    assert sorted((r.key, r.doc_id or 0, r.verified) for r in rows) == [("", 0, True), ("=en", 0, True), ("=en", 1, True)]
    assert [r.doc_id for r in check_rows(table.where("text != 'b'"), str(tmp_path / "m")).where("not verified").collect()] == [1]
    assert write_manifest(table.limit(0), str(tmp_path / "none")) is None
    assert not any(r.verified for r in check_rows(table, str(tmp_path / "none")).collect())
    assert check_rows(table.limit(0), str(tmp_path / "m")).count() == 0


def test_ranks_count_smaller_ids(spark):
    ids = [-(1 << 63) + 1, -65, -64, -1, 0, 1, 63, 64, 1 << 20, 1 << 40, (1 << 63) - 1]
    index = bitmap_index(spark.createDataFrame([(i, "g") for i in ids], "doc_id long, lang string")).collect()
    assert {r.word: r.before for r in index} == {w: sum(i >> 6 < w for i in ids) for w in {i >> 6 for i in ids}}
