"""Merge-type (BPE) SentencePiece encoding without a merge queue, and decoding.

The pieces of a text are those for which no two neighbours would have merged otherwise: a
sequence of pieces is the encoding exactly if each adjacent pair, joined and merged anew,
gives the same two pieces again.  So the encoder walks from left to right, takes the
longest piece that is compatible with the one before, and steps back where it gets stuck.
A prefix has one encoding only, so a position that failed once fails always; a bit field
remembers them.  An Aho-Corasick automaton finds all pieces in a word in one pass.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.tasks import map_batches
from carescore.llm.wordids import WordIds, in_a_row

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
_PAIRS = 1_000_000
_RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceEncoder:
    """Encodes with the vocabulary and scores of a merge-type model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {i: model.id_to_piece(i) for i in ids}
        self.scores = {piece: model.get_score(i) for i, piece in self.pieces.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.finder = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.finder.add_word(piece, (len(piece), i))
        self.finder.make_automaton()
        self.pairs: dict[int, bool] = {}
        # A piece with a space inside, after another character, would join words.
        self.words_apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores)

    def merged(self, text: str) -> list[str]:
        """The pieces by merging: again and again the neighbours whose union scores best, the leftmost of equals."""
        parts, scores = list(text), self.scores
        while True:
            options = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not options:
                return parts
            _, i = min(options)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are side by side. Ids below 0 are unknown characters."""
        if left < 0 or right < 0:
            return True
        key = left << 32 | right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= _PAIRS:
                self.pairs.clear()
            a, b = self.pieces[left], self.pieces[right]
            known = self.pairs[key] = self.merged(a + b) == [a, b]
        return known

    def encode_word(self, text: str) -> list[int]:
        """The ids of a normalised text without white space inside, or any other text."""
        options: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, found in self.finder.iter(text):
            options[end - found[0] + 1].append(found)
        failed, at, rank = 0, 0, 1
        taken: list[int] = []
        steps: list[tuple[int, int]] = []  # position and rank of each choice; rank 1 is the longest piece
        while at < len(text):
            here = options[at]
            if not here:
                here.append((1, -1 - at))
            left = taken[-1] if taken else -1
            while rank <= len(here):
                size, piece = here[-rank]
                if not failed >> at + size & 1 and self.compatible(left, piece):
                    break
                rank += 1
            if rank <= len(here):
                taken.append(piece)
                steps.append((at, rank))
                at, rank = at + size, 1
            else:
                failed |= 1 << at
                taken.pop()
                at, rank = steps.pop()
                rank += 1
        if taken and min(taken) < 0:
            return [i for piece in taken for i in ([piece] if piece >= 0 else [self.byte_ids[b] for b in text[-1 - piece].encode()])]
        return taken

    def encode(self, text: str) -> list[int]:
        normal = self.model.normalize(text)
        runs = _RUNS.findall(normal) if self.words_apart else [normal]
        return [i for run in runs for i in self.encode_word(run)]

    def encode_words(self, words: list[str], leading: bool) -> Iterator[tuple]:
        if self.words_apart:
            apart = [i for i, w in enumerate(words) if SPACE not in w]
            yield in_a_row(apart, [self.encode_word(self.model.normalize(words[i])) for i in apart])


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tuple[PieceEncoder, WordIds]:
    """The encoder of a model file and its memory of words, kept for the life of a worker."""
    encoder = PieceEncoder(path)
    return encoder, WordIds(encoder.encode_words, encoder.encode, opening_differs=False)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (array) and ``decoded`` (the text that the ids stand for) of every row.

    Null texts are empty and give no ids.  Begin and end ids are not added.
    """
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, memory = load_encoder(path)
        for batch in batches:
            flat, bounds = memory.encode(batch.column(1))
            decoded = [encoder.model.decode(flat[a:b].tolist()) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)), run, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark, base_dir: str) -> DataFrame:
    """Number of ids and digests of the ids and the decoded text of all documents."""
    coded = encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"))
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
