"""The backtracking encoder against the sentencepiece library."""

import random

import pytest

from carescore.llm.piece_bpe import default_model, encode_texts, load_encoder

ODD_TEXTS = ["", None, " ", "  ", "a", " a", "a ", "a  b", "▁x y", "x\n\n y\t", "日本 語 é́ 🙂🙂 ", "\x00a\x01", "x" * 3000, "<s> </s> <unk> <0x41>", "ﬁ ½"]


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_encoder_gives_the_library_ids(library):
    encoder, _ = load_encoder(default_model())
    pick = random.Random(7)
    texts = [t or "" for t in ODD_TEXTS] + [" " * n + "a" + " " * n for n in range(40)]
    texts += ["".join(pick.choice("ab  theingé\n.,日🙂") for _ in range(50)) for _ in range(1000)]
    for text in texts:
        assert encoder.encode(text) == library.encode(text), text


def test_table_of_texts(spark, library):
    texts = ODD_TEXTS + ["the same words again and again"] * 3
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = encode_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.decoded == library.decode(r.ids)
    assert encode_texts(docs.limit(0)).count() == 0
