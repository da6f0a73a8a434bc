"""Token counts by pre-token against the tokenizer library, text by text."""

import pytest

from carescore.llm.byte_bpe import default_tokenizer
from carescore.llm.token_counts import PreTokens, count_tokens, counted_documents

ODD_TEXTS = ["", None, " ", "a", " a ", "a  b", "x\n\n y", "x \n y\xa0 z", "don't 's 　 b we'll WE'LL", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|",
             "日本 語 é́ 🙂🙂 ՘₟𞤀", "1 22  333 \t", "the cat sat on the mat. " * 400, "x" * 50_000, "tail   ", "\r\n\r\n", "Ärger … “so”", "a<|endoftext|>日本  ՘"]


def library_counts(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_counts_equal_the_library(spark, monkeypatch):
    texts = ODD_TEXTS * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (0, "", "x")], "doc_id long, text string, n_tokens string")
    found = count_tokens(docs.repartition(3)).collect()
    expected = [(i, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, library_counts(texts)))] + [(None, 5, 2), (0, 0, 0)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert count_tokens(docs.limit(0)).count() == 0


def test_documents_over_the_limit(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = dict(zip([r.doc_id for r in rows], library_counts([r.text for r in rows])))
    found = counted_documents(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in found} == expected and len(found) == len(rows)
    assert all(r.over_limit == (expected[r.doc_id] > 1024) for r in found)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        PreTokens(default_tokenizer().replace("byte_bpe_50k", "word_bpe_49k"))
