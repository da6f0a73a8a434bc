"""Personal data and repeated lines against plain patterns and hand-made cases."""

import random
import re
import tracemalloc
from hashlib import sha256

import pyarrow as pa
import pytest

from carescore.llm import personal_data
from carescore.llm.line_chunks import drop_repeated_lines, with_different_bytes
from carescore.llm.personal_data import find_personal_data, find_spans, mask_personal_data
from carescore.llm.textbatch import text_bytes

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_spans_follow_the_plain_patterns():
    pick = random.Random(2)
    for _ in range(3000):
        text = "".join(pick.choice("ab1.2@-+ .9") for _ in range(40))
        spans = find_spans(text)
        assert [(a, b) for a, k, b in spans if k == "email"] == [m.span() for m in EMAIL.finditer(text)], text
        assert [(a, b) for a, k, b in spans if k == "ip"] == [m.span() for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))], text


def test_terms_of_a_long_batch_take_little_memory():
    data, offsets = text_bytes(pa.array(["Some (plain) words, again and again. " * 100] * 1000))
    personal_data._terms(data[:0], offsets[:1])
    tracemalloc.start()
    personal_data._terms(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * len(data)


def test_numbers_need_their_digits_and_checksum():
    # Invented numbers.
    text = "é card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (966) 555-0400 or +12 34"
    assert [(k, text[a:b]) for a, k, b in find_spans(text)] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (966) 555-0400")]


def test_terms_that_give_a_value_away_are_masked(spark):
    # Invented addresses and names.
    rows = [(i, f"today Zorblax wrote from zed@example.com about the weather {i}", "x") for i in range(9)]
    rows += [(100 + i, f"today we wrote about the weather {i}", "x") for i in range(150)] + [(20, "today we wrote about the weather", "x"), (90, None, "x"), (91, "", None), (None, "mail a@b.c", "x"), (92, "same a@b.c", "x"), (92, "same a@b.c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    text = rows[0][1]
    assert [text[s.start:s.end] for s in found[0].spans if s.kind == "term"] == ["Zorblax", "from"]
    assert found[20].spans == [] and found[90].spans == []
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] == "today [TERM] wrote [TERM] [EMAIL] about the weather 0"
    assert (texts[90], texts[91], texts[None], texts[92]) == (None, "", "mail [EMAIL]", "same [EMAIL]")
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_repeated_chunks_go_but_for_the_first(spark):
    pick = random.Random(4)
    line = lambda: " ".join(pick.choice("abcdefghij") * 3 for _ in range(8))
    passage = [line() for _ in range(30)]
    rows = [(i, "\n".join([line() for _ in range(6)] + passage + [line() for _ in range(6)]), 1) for i in range(6)]
    rows += [(50, None, 1), (51, "", 1), (52, "one line", 1), (53, "one line", 1), (60, rows[0][1], 1), (61, "\n\n", 1), (None, "a\nb", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int").repartition(4)
    done = drop_repeated_lines(docs)
    assert done.columns == docs.columns
    texts = {r.doc_id: r.text for r in done.collect()}
    before = {i: t for i, t, _ in rows}
    assert len(texts) == len(rows) and texts[0] == before[0]
    for i in (50, 51, 52, 53, 61, None):
        assert texts[i] == before[i]
    for i in range(1, 6):
        left = texts[i].split("\n")
        own = [x for x in before[i].split("\n") if x not in passage]
        assert [x for x in left if x not in passage] == own and len(left) - len(own) < 20
    assert len(texts[60].split("\n")) < 15
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_passages_go_from_their_first_line_to_their_last(spark):
    pick = random.Random(6)
    line = lambda: " ".join(pick.choice("abcdefghij") * 3 for _ in range(12))
    passages = [[line() for _ in range(n)] for n in (2, 2, 3, 4, 5, 7)]
    rows = []
    for i in range(60):
        lines = [line()]
        for _ in range(pick.randrange(4)):
            lines += pick.choice(passages) + [line() for _ in range(pick.randrange(3))]
        rows.append((i, "\n".join(lines)))
    rows += [(60, rows[7][1]), (61, "\n".join(["same"] * 5)), (62, "é\nsame\nsame\nü")]
    seen, expected = set(), {}
    for i, text in rows:
        lines = text.split("\n")
        gone = set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            gone |= {k, k + 1} if pair in seen else set()
            seen.add(pair)
        expected[i] = [x for k, x in enumerate(lines) if k not in gone]
    done = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: [x for x in r.text.split("\n") if x] for r in done.collect()} == expected


def test_values_found_once_still_show_which_terms_disclose_them(spark):
    # Invented addresses and names.
    rows = [(i, f"Zorblax, who is at home, {'and so on ' * 5}reads u{i}@example{i}.com") for i in range(8)]
    rows += [(9, "é we met (zorblax) at home")] + [(100 + i, f"who is at home and so on reads {i}") for i in range(90)]
    rows += [(40 + i, "Quibble copied q@example.org") for i in range(5)]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[0] == f"[TERM], who is at home, {'and so on ' * 5}reads [EMAIL]"
    assert masked[9] == "é we met ([TERM]) at home"
    assert masked[100] == rows[9][1] and masked[40] == "Quibble copied [EMAIL]"


def test_long_terms_disclose_as_whole_words(spark):
    # Invented addresses.
    page = "https://example.com/" + "long/" * 60 + "page"
    rows = [(i, f"{page} u{i}@example.org") for i in range(8)] + [(9, f"see {page}")] + [(100 + i, f"see {i}") for i in range(90)]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[0] == "[TERM] [EMAIL]" and masked[9] == "see [TERM]"


@pytest.mark.parametrize("n", [60, 90, 100])
def test_ordinary_words_stay_where_most_documents_hold_addresses(spark, n):
    # Invented addresses.
    pick = random.Random(n)
    words = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(pick.choices(words, k=20)) + (f" u{i}@example.org" if i < n else "")) for i in range(100)]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked == {i: t.replace(f"u{i}@example.org", "[EMAIL]") for i, t in rows}


def test_terms_are_found_in_several_passes(spark, monkeypatch):
    # Invented addresses and names.
    rows = [(i, f"Aaron Brubru Cecil Dodod u{i}@example.org {i}") for i in range(9)] + [(100 + i, f"nobody {i}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    at_once = sorted(map(str, find_personal_data(docs).collect()))
    monkeypatch.setattr(personal_data, "TERMS_AT_ONCE", 2)
    assert sorted(map(str, find_personal_data(docs).collect())) == at_once and sum("kind='term'" in x for x in at_once) == 9


CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_base(text):
    """All spans by the patterns alone, by start and then kind."""
    luhn = lambda d: sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [(EMAIL, lambda m: True), (IP, lambda m: all(int(x[-9:]) <= 255 and not x[:-9].strip("0") for x in m[0].split("."))),
             (CARD, lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))), (PHONE, lambda m: 10 <= len(digits(m)) <= 15)]
    return [(a, personal_data.KINDS[k], b) for a, k, b in sorted((m.start(), k, m.end()) for k, (p, fits) in enumerate(tests) for m in p.finditer(text) if fits(m))]


def test_counts_digest_and_spans_of_the_report(spark, tmp_path):
    # Invented numbers and addresses.
    pick = random.Random(3)
    texts = ["".join(pick.choice("a1234 .-@+()é\n") for _ in range(200)) for _ in range(400)]
    texts += ["4111111111111111@example.com", "0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1", "+1 (966) 555-0400, 4111 1111 1111 1111", "", None, "1.2.3.4.5.6.7.8", "000001.2.3.255"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in personal_data.personal_data_in_documents(spark, str(tmp_path)).collect():
        spans = plain_base(texts[r.doc_id] or "")
        listed = ",".join(f"{k}:{a}:{b}" for a, k, b in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in spans) for kind in personal_data.KINDS]
        assert r.base_sha256 == sha256(listed.encode()).hexdigest() and ",".join(x for x in r.spans.split(",") if "term" not in x) == listed


def test_digests_of_different_bytes_are_found(spark):
    pieces = [(1, 1, b"x\ny"), (1, 1, b"x\ny"), (1, 2, b"x\ny"), (1, 2, b"x\nz"), (2, 1, b"")]
    rows = spark.createDataFrame([(a, b, bytearray(t)) for a, b, t in pieces], "a long, b long, bytes binary")
    assert [tuple(r) for r in with_different_bytes(rows).collect()] == [(1, 2)]
