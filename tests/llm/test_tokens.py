"""Token ids through the word memory, the shard files, and packing."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from carescore.llm.byte_bpe import _plain_pieces, default_tokenizer, load_encoder
from carescore.llm.packing import pack_texts
from carescore.llm.tokenstore import ShardReader, ShardWriter, from_planes, read_tokens, to_planes, write_tokens

ODD_TEXTS = ["", None, " ", "a", " a", "a ", "a  b", "x\n\n y", "x \n y\xa0 z", "don't 's 　 b", "a<|endoftext|> b", "日本 語 é́ 🙂🙂", "1 22  333 \t",
             "the cat sat on the mat. " * 400, "x" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(default_tokenizer())
    t.encode_special_tokens = True
    return t


def ids_by_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_memory_gives_the_library_ids(tokenizer):
    encoder = load_encoder(default_tokenizer())
    for _ in range(2):  # with new words, then with known ones
        ids, bounds = encoder.encode(pa.array(ODD_TEXTS))
        for i, text in enumerate(ODD_TEXTS):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == ids_by_library(tokenizer, text), text
    assert len(encoder.encode(pa.array([], pa.string()))[0]) == 0


def test_plain_words_are_cut_as_the_tokenizer_cuts_them(tokenizer):
    pieces = _plain_pieces(tokenizer)
    text = ' Plain,words ... (été)\nÉtés: a/b $ "x"\n- y!?'
    assert pieces(text) == [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    encoder = load_encoder(default_tokenizer())
    ids, _ = encoder.encode(pa.array(["so " + text]))
    assert ids.tolist() == ids_by_library(tokenizer, "so " + text)


def test_plain_words_are_left_to_a_tokenizer_that_cuts_otherwise():
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    changed = Tokenizer.from_file(default_tokenizer())
    changed.normalizer = normalizers.Lowercase()
    assert _plain_pieces(changed) is None
    for other in (pre_tokenizers.Whitespace(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)):
        cut = Tokenizer.from_file(default_tokenizer())
        cut.pre_tokenizer = other
        assert _plain_pieces(cut) is None
    named = Tokenizer.from_file(default_tokenizer())
    named.add_special_tokens(["END"])
    assert _plain_pieces(named) is None


def test_special_tokens_are_given_on_request(spark):
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_file(default_tokenizer()), load_encoder(default_tokenizer(), special_as_text=False)
    texts = [*ODD_TEXTS, "<|endoftext|>", "a <|endoftext|>b  <|endoftext|> c", "x<|endoftext|><|endoftext|>  y", " <|endoftext|> z"]
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == ids_by_library(plain, text), text
    docs = spark.createDataFrame([(1, "a<|endoftext|>")], "doc_id long, text string")
    assert np.frombuffer(pack_texts(docs, special_as_text=False).first().ids, "<u4").tolist() == [64, 50256, 0]
    assert len(pack_texts(docs).first().ids) > 4 * 3


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [0, 1, 7, 8, 1001])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert (from_planes(to_planes(ids, bits), n) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_shard_reads_any_range(bits):
    ids = np.random.default_rng(1).integers(0, 50_000, 1000, dtype=np.uint32)
    shard = ShardWriter(3, 4, block_ids=64, bits=bits)
    for i in range(0, 1000, 10):
        shard.add(i, ids[i:i + 10])
    read = ShardReader(shard.finish() + b"\n")
    assert (read.partition, read.number, read.n_docs) == (3, 4, 100)
    for a, b in ((0, 1000), (63, 65), (64, 128), (5, 5), (999, 1000)):
        assert (read.ids(a, b) == ids[a:b]).all()
    with pytest.raises(ValueError):
        ShardReader(shard.finish()[:-20])


def test_written_tokens_come_back_in_order(spark, tokenizer, tmp_path):
    rows = [(len(ODD_TEXTS) - i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    write_tokens(docs, str(tmp_path / "t"), shard_ids=200, block_ids=64)
    found = read_tokens(spark, str(tmp_path / "t")).orderBy("shard", "start").collect()
    assert [r.doc_id for r in found] == [None, *range(1, len(ODD_TEXTS) + 1)]
    texts = {i: t for i, t, _ in rows}
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids_by_library(tokenizer, texts[r.doc_id]) + [2]
    write_tokens(docs.limit(0), str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def check_pieces(pieces, expected, max_tokens, max_segments):
    """Each id lies in one piece; sequences are gapless and within the limits."""
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == expected.keys()
    for doc_id, own in by_doc.items():
        own.sort(key=lambda p: p.start)
        ids = b"".join(p.ids for p in own)
        assert np.frombuffer(ids, "<u4").tolist() == expected[doc_id]
        assert all(p.doc_tokens == len(expected[doc_id]) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= max_tokens and len(own) <= max_segments
    return by_sequence


@pytest.mark.parametrize("cut", [True, False])
def test_packing_places_every_id_once(spark, tokenizer, cut):
    rows = [(i, text, None) for i, text in enumerate(ODD_TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").coalesce(1)
    pieces = pack_texts(docs, max_tokens=64, max_segments=8, cut=cut).collect()
    sequences = check_pieces(pieces, {i: ids_by_library(tokenizer, t) + [0] for i, t, _ in rows}, 64, 8)
    if cut:
        assert sum(sum(p.length for p in s) < 64 and len(s) < 8 for s in sequences.values()) <= 1
    else:
        assert all(p.start % 64 == 0 for p in pieces)
    assert pack_texts(docs.limit(0)).count() == 0


def test_packing_limits_loss_bearing_tokens(spark, tokenizer):
    # Invented instructions and answers.
    rows = [(i, "answer " * (i % 9 + 1), "question " * (i % 5)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(1)
    pieces = pack_texts(docs, prompt_col="prompt", max_tokens=50, max_segments=6, max_loss_tokens=20, cut=False).collect()
    expected = {i: ids_by_library(tokenizer, p) + ids_by_library(tokenizer, t) + [0] for i, t, p in rows}
    for own in check_pieces(pieces, expected, 50, 6).values():
        assert sum(p.loss_tokens for p in own) <= 20


def test_checksum_is_that_of_the_piece(spark, tokenizer, tmp_path):
    from carescore.llm.packing import packed_documents

    spark.createDataFrame([(1, "a few words")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = packed_documents(spark, str(tmp_path)).first()
    assert row.ids_crc32 == zlib.crc32(np.array(ids_by_library(tokenizer, "a few words") + [0], "<u4").tobytes())


def test_examples_within_the_limits_stay_whole(spark):
    # Invented instructions and answers.
    docs = spark.createDataFrame([(i, "answer" + " yes" * 98, "why" + " so" * 499) for i in range(200)], "doc_id long, text string, prompt string").coalesce(1)
    pack = lambda **more: pack_texts(docs, prompt_col="prompt", max_loss_tokens=256, **more).collect()
    assert all(p.start == 0 and (p.length, p.loss_tokens) == (600, 100) for p in pack(cut=False))
    pieces = pack()
    assert sum(p.length for p in pieces) == 200 * 600 and len({p.sequence_id for p in pieces}) <= 125


def test_written_documents_have_the_right_places_and_checksums(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    from carescore.llm import tokenstore

    texts = ODD_TEXTS * 2
    spark.createDataFrame([(3 * i - 20, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    plain, expected, start = Tokenizer.from_file(default_tokenizer()), {}, 0
    for i, text in enumerate(texts):
        ids = np.array(ids_by_library(plain, text) + [2], "<u4")
        expected[3 * i - 20] = start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokenstore.stored_documents(spark, str(tmp_path)).collect()} == expected
