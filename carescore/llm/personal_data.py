"""Finds personal data and the terms that would still give it away, and masks both.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Masking those is not
always enough: a term that occurs mostly in documents with such data tells a reader about
it.  Document counts over the whole corpus estimate how much:

* A term discloses a kind of data if, in its documents, at least half of the doubt is gone that
  the corpus leaves about such data: with data of that kind in a tenth of all documents, the
  term needs it in more than half of its own; with data in most documents, in nearly all.
* Chance must not explain it: the term's documents together have to carry at least
  ``MIN_BITS`` of information about the data.

All values of a kind count together, so those found only once count too, and copies of a
text count once.  Disclosing terms are masked wherever they occur.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carescore.llm.tasks import map_batches, write_once
from carescore.llm.textbatch import Words, hash_words, slices, split_words, text_bytes

KINDS = ("email", "ip", "card", "phone")
MAX_DISCLOSURE = 0.5
MIN_BITS = 16.0
TERMS_AT_ONCE = 1_000_000  # sent to every task; more are looked for in further passes

#: Bytes that a term begins and ends with: ASCII letters and digits, and all of other characters.
_TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ to the left as far as the name goes, then the domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _NAME_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data in a text, by start and then kind."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() < 40 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(a, KINDS[k], b) for a, k, b in sorted(spans)]


def in_order(spans: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """By start, then by kind as listed, terms last."""
    return sorted(spans, key=lambda s: (s[0], (*KINDS, "term").index(s[1]), s[2]))


_SPANS = "array<struct<start:bigint,kind:string,end:bigint>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))


def row_key(id_col: str, text_col: str) -> Column:
    """One number for an id and its text; repeated rows share it."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Whole words without the punctuation around them, and their hashes, which ignore ASCII case."""
    words = split_words(data, offsets)
    start, end = np.zeros_like(words.start), np.zeros_like(words.end)
    for a, b in slices(words):
        from_, to = words.start[a], words.end[b - 1]
        inside = _TERM_BYTES[data[from_:to]]
        before = np.zeros(len(inside) + 1, dtype=np.int64)
        np.cumsum(inside, out=before[1:])
        low, high = before[words.start[a:b] - from_], before[words.end[a:b] - from_]
        some, at = high > low, np.flatnonzero(inside) + from_
        start[a:b][some], end[a:b][some] = at[low[some]], at[high[some] - 1] + 1
    some = end > start
    terms = Words(start[some], end[some], np.concatenate(([0], np.cumsum(some)))[words.first])
    return terms, hash_words(data, terms, fold_case=True)


def disclosing_terms(docs: DataFrame, text_col: str) -> DataFrame:
    """``term``: the hashes of the terms that give personal data away."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.zeros((batch.num_rows, len(KINDS)), dtype=np.int64)
            for i, text in enumerate(batch.column(0).to_pylist()):
                for kind in {k for _, k, _ in find_spans(text)}:
                    held[i, KINDS.index(kind)] = 1
            terms, hashes = _terms(*text_bytes(batch.column(0)))
            text = terms.text_of()
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            hashes, text = hashes[new], text[new]
            keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
            sums = np.add.reduceat(held[text], first, axis=0) if len(first) else held[:0]
            keys, n, sums = [*keys.view(np.int64), None], np.append(n, batch.num_rows), np.vstack((sums, held.sum(axis=0)))  # null: all documents
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n), *(pa.array(c.copy()) for c in sums.T)], ["term", "n", *KINDS])

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null").distinct()
    counts = map_batches(texts, count, "term long, n long, " + ", ".join(f"{k} long" for k in KINDS))
    known = counts.groupBy("term").agg(F.sum("n").alias("n"), *[F.sum(k).alias(k) for k in KINDS])
    known = write_once(known.where(F.col("term").isNull() | (F.greatest(*KINDS) > 0)), "terms")  # others disclose nothing
    total = known.where("term is null").first()
    return known.where("term is not null").where(reduce(Column.__or__, [_discloses(k, total[k] / total["n"]) for k in KINDS if total and total[k]], F.lit(False))).select("term")


def _discloses(kind: str, usual: float) -> Column:
    """Whether a term's documents have data of a kind much more often than all documents, where ``usual`` is their share."""
    share = F.col(kind) / F.col("n")
    bits = lambda p, q: F.when(p > 0, p * F.log2(p / q)).otherwise(0)
    carried = F.col("n") * (bits(share, usual) + (bits(1 - share, 1 - usual) if usual < 1 else 0))
    return (share - usual >= MAX_DISCLOSURE * (1 - usual)) & (share > usual) & (carried >= MIN_BITS)


def spans_of(texts: pa.Array, disclosing: np.ndarray) -> tuple[list, list]:
    """For each text the (start, kind, end) of personal data by pattern, and of disclosing terms outside those."""
    listed = [t or "" for t in texts.to_pylist()]
    base = [find_spans(t) for t in listed]
    spans: list[list] = [[] for _ in base]
    data, offsets = text_bytes(texts)
    terms, hashes = _terms(data, offsets)
    hits = np.flatnonzero(np.isin(hashes, disclosing))
    chars = np.zeros(len(data) + 1, dtype=np.int32 if len(data) < 1 << 31 else np.int64)  # code points before each byte
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    text = terms.text_of()[hits]
    begin = chars[offsets[text]]
    covered: dict[int, bytearray] = {}
    for i, a, b in zip(text.tolist(), (chars[terms.start[hits]] - begin).tolist(), (chars[terms.end[hits]] - begin).tolist()):
        if i not in covered:
            covered[i] = bytearray(len(listed[i]))
            for low, _, high in base[i]:
                covered[i][low:high] = b"\1" * (high - low)
        if not any(covered[i][a:b]) and any(c.isalpha() for c in listed[i][a:b]):
            spans[i].append((a, "term", b))
    return base, spans


def _search(rows: DataFrame, disclosing: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """``finish(row, text, base, spans)`` of all rows (row, text), a batch at a time.

    Every task gets at most ``TERMS_AT_ONCE`` terms.  If there are more, the rows are gone
    through again for the next ones, and carry along what was found.
    """
    kind = f"row {rows.schema['row'].dataType.simpleString()}, text string, terms {_SPANS}"
    parts = max(1, -(-disclosing.count() // TERMS_AT_ONCE))

    def search_for(part: int, rows: DataFrame) -> DataFrame:
        wanted = disclosing.where(F.pmod("term", F.lit(parts)) == part).toArrow()["term"].to_numpy()
        wanted = rows.sparkSession.sparkContext.broadcast(np.sort(wanted.view(np.uint64)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                base, terms = spans_of(batch.column(1), wanted.value)
                terms = [new + [tuple(s.values()) for s in old or []] for new, old in zip(terms, batch.column(2).to_pylist())]
                if part < parts - 1:
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _span_array(terms)], ["row", "text", "terms"])
                else:
                    yield finish(batch.column(0), batch.column(1), base, [in_order(a + b) for a, b in zip(base, terms)])

        return map_batches(rows, search, kind if part < parts - 1 else schema)

    rows = rows.select("row", "text", F.lit(None).cast(_SPANS).alias("terms"))
    for part in range(parts - 1):
        rows = write_once(search_for(part, rows), "terms-found")
    return search_for(parts - 1, rows)


def _span_array(spans: list[list[tuple]]) -> pa.Array:
    return pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans], _SPAN_TYPE)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` (spans by pattern) and ``spans`` (with disclosing terms) of every row.

    Spans count code points, end exclusive.  Null texts are empty and have none; repeated
    rows each have a result; an empty table gives none.
    """

    def finish(row: pa.Array, text: pa.Array, base: list, spans: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([row.field(0), _span_array(base), _span_array(spans)], ["doc_id", "base", "spans"])

    rows = docs.select(F.struct(F.col(id_col).cast("long").alias("doc_id")).alias("row"), F.col(text_col).alias("text"))
    return _search(rows, disclosing_terms(docs, text_col), finish, f"doc_id long, base {_SPANS}, spans {_SPANS}")


def mask(text: str, spans: list[tuple[int, str, int]]) -> str:
    """Each span replaced by its kind in brackets; of overlapping spans the first one's kind stands for all."""
    out, at = [], 0
    for start, kind, end in sorted(spans, key=lambda s: (s[0], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with all personal data and disclosing terms masked; null texts stay null."""

    def finish(row: pa.Array, text: pa.Array, base: list, spans: list) -> pa.RecordBatch:
        texts = [mask(t, s) if s else t for t, s in zip(text.to_pylist(), spans)]
        return pa.RecordBatch.from_arrays([row, pa.array(texts, pa.string())], ["row", "text"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    masked = _search(rows, disclosing_terms(docs, text_col), finish, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return masked.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def personal_data_in_documents(spark, base_dir: str) -> DataFrame:
    """Counts and positions of personal data in all documents."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
