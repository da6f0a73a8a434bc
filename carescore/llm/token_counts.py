"""Token counts of all texts without tokenising them: pieces are counted once per pre-token.

A byte-level tokenizer splits a text into pre-tokens, roughly words with the space before
them, and never joins pieces across them.  So a text's count is the sum, over its distinct
pre-tokens, of how often it has one times how many pieces that one gives.

* A task turns a batch of texts into per-document frequencies, written once as a table.
* The distinct pre-tokens of all batches meet part by part, and each is encoded once.  A
  batch sends a pre-token once however often it has it, so no frequent one is a hot key.
* The piece counts go back to their batch, where they are joined to the frequencies.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.byte_bpe import default_tokenizer
from carescore.llm.tasks import map_batches, ship_package, write_once
from carescore.llm.textbatch import text_bytes
from carescore.llm.tokenstore import from_planes, to_planes

MAX_TOKENS = 1024
PARTS = 256  # of all pre-tokens; a task holds the counts of one part
_PER_CALL = 10_000
#: The split of byte-level vocabularies: contractions, letters, digits, other signs, white space.
_PRE_TOKENS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose classes are the same in every Unicode version; the tokenizer itself splits other texts.
_SETTLED = regex.compile(r"[\x00-\u052f\u2000-\u206f]*")


class PreTokens:
    """Splits texts as a tokenizer file does, and counts the pieces of a pre-token."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        plain = isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) and not self.tokenizer.pre_tokenizer.add_prefix_space
        if not plain or self.tokenizer.normalizer or any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        listed = sorted((t.content for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, listed))) if listed else None

    def split(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many added tokens (as end-of-text marks) stand between them."""
        parts = self.added.split(text) if self.added else [text]
        found = _PRE_TOKENS.findall(parts[0]) if len(parts) == 1 and self._settled(text) else [x for part in parts for x in self._split_part(part)]
        return found, len(parts) - 1

    @staticmethod
    def _settled(text: str) -> bool:
        return text.isascii() or _SETTLED.fullmatch(text) is not None

    def _split_part(self, text: str) -> list[str]:
        if self._settled(text):
            return _PRE_TOKENS.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def pieces(self, pre_tokens: list[str]) -> np.ndarray:
        """The number of pieces of each pre-token."""
        counts = [len(e) for i in range(0, len(pre_tokens), _PER_CALL) for e in self.tokenizer.encode_batch(pre_tokens[i:i + _PER_CALL], add_special_tokens=False)]
        return np.array(counts, dtype=np.int64)


@lru_cache(maxsize=2)
def _load(path: str) -> PreTokens:
    return PreTokens(path)


_ROWS = "batch long, part int, doc_id long, n_bytes long, added long, packed binary"


def _pack(numbers: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(to_planes(numbers, bits=False)))  # small numbers' high bytes nearly vanish


def _unpack(packed: bytes) -> np.ndarray:
    raw = zstandard.decompress(packed)
    n = len(raw) // 4
    return from_planes([raw[k * n:k * n + n] for k in range(4)], n).astype(np.int64)


def pre_token_frequencies(docs: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """The pre-tokens of each batch of texts, and how often each document has which of them.

    Rows with a ``part`` hold the batch's pre-tokens of that part of all pre-tokens.  Rows
    without one are documents: the steps between the places of their pre-tokens, in the order
    of parts, and how often each occurs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, task = _load(path), TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            known: dict[str, int] = {}
            added, found = [], []
            for text in batch.column(1).to_pylist():
                words, n = source.split(text or "")
                added.append(n)
                found.append(np.array([known.setdefault(x, len(known)) for x in words], dtype=np.int64))
            ordered = sorted((crc32(x.encode()) % PARTS, x) for x in known)
            place = np.empty(len(ordered), dtype=np.int64)
            place[[known[x] for _, x in ordered]] = np.arange(len(ordered))
            packed = []
            for at in found:
                at, often = np.unique(place[at], return_counts=True)
                packed.append(_pack(np.concatenate((np.diff(at, prepend=0), often))))
            parts = {part: [x for _, x in rows] for part, rows in groupby(ordered, itemgetter(0))}
            packed += [zstandard.compress(json.dumps(words, ensure_ascii=False).encode()) for words in parts.values()]
            none = [None] * len(parts)
            columns = [[task + number] * len(packed), [None] * len(found) + list(parts), batch.column(0).to_pylist() + none, np.diff(text_bytes(batch.column(1))[1]).tolist() + none, added + none, packed]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [x.split()[0] for x in _ROWS.split(", ")])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), count, _ROWS)


def _piece_counts(pre_tokens: DataFrame, path: str) -> DataFrame:
    """The same rows with the piece counts of their pre-tokens; those of a part are neighbours, so each is encoded once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, pieces, current = _load(path), {}, None
        for batch in batches:
            parts, counts = batch.column(1).to_pylist(), []
            for part, rows in groupby(range(len(parts)), parts.__getitem__):
                if part != current:
                    pieces, current = {}, part
                lists = [json.loads(zstandard.decompress(batch.column(2)[i].as_py())) for i in rows]
                new = [x for x in dict.fromkeys(chain.from_iterable(lists)) if x not in pieces]
                pieces.update(zip(new, source.pieces(new)))
                counts += [_pack(np.array([pieces[x] for x in words])) for words in lists]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.binary())], ["batch", "part", "packed"])

    return map_batches(pre_tokens.repartition("part").sortWithinPartitions("part"), count, "batch long, part int, packed binary")


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Counts equal the tokenizer library's without begin, end or padding; a special token's
    string inside a text counts as that token.  Null and empty texts have no tokens;
    repeated rows, and rows without an id, each give a row; an empty table gives none.
    """
    path = tokenizer or default_tokenizer()
    rows = write_once(pre_token_frequencies(docs, id_col, text_col, path), "pre-tokens")

    def add_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        pieces = np.concatenate([np.zeros(0, np.int64), *map(_unpack, counts.sort_by("part")["packed"].to_pylist())])
        sums = []
        for packed in rows["packed"].to_pylist():
            steps, often = _unpack(packed).reshape(2, -1)
            sums.append(int(pieces[np.cumsum(steps)] @ often))
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": rows["n_bytes"], "n_tokens": pc.add(pa.array(sums, pa.int64()), rows["added"].combine_chunks())})

    ship_package(docs.sparkSession)
    documents, pre_tokens = rows.where("part is null").drop("part"), rows.where("part is not null").select("batch", "part", "packed")
    return documents.groupBy("batch").cogroup(_piece_counts(pre_tokens, path).groupBy("batch")).applyInArrow(add_up, "doc_id long, n_bytes long, n_tokens long")


def counted_documents(spark, base_dir: str) -> DataFrame:
    """The token count of every document, and whether it is longer than a training sequence."""
    counts = count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
