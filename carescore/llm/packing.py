"""Packing of tokenised examples into training sequences under several limits at once.

Vector bin packing: a sequence has room for so many tokens, segments and loss-bearing
tokens, and an example needs some of each.  The sequence being filled takes the example
whose needs, as shares of the limits, have the largest dot product with the room left.
Where nothing fits any more, an example is cut, if that is allowed.

Each task packs the rows that it reads, so nothing is shuffled and a lost task is simply
run again; it leaves at most one sequence that could not be filled for lack of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.byte_bpe import default_tokenizer, load_encoder
from carescore.llm.tasks import map_batches

MAX_TOKENS = 1024
MAX_SEGMENTS = 64
POOL = 2048  # examples a task chooses among

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"


class _Packer:
    """Fills one sequence after another from a pool of at most ``POOL`` pieces."""

    def __init__(self, limits: tuple[int, int, int], cut: bool, first_sequence: int):
        self.limits, self.cut, self.sequence = np.array(limits, dtype=np.int64), cut, first_sequence
        self.needs = np.zeros((2 * POOL, 3), dtype=np.int64)  # tokens, segments, loss-bearing tokens
        self.waiting: list[tuple] = []
        self.placed: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray, n_prompt: int) -> None:
        """Takes an example, in pieces only if it exceeds a limit; what surely fills a sequence goes out at once."""
        size, _, loss = map(int, self.limits)
        start = 0
        while start < len(ids):
            stop = min(len(ids), start + size, max(start, n_prompt) + loss)
            piece = doc_id, ids, start, stop, n_prompt
            if stop - start == size:
                self._place(piece, 0)
                self.sequence += 1
            else:
                self._wait(piece)
            start = stop
            if len(self.waiting) >= POOL:
                while len(self.waiting) > POOL // 2:
                    self.fill()

    def _wait(self, piece: tuple) -> None:
        _, _, start, stop, n_prompt = piece
        self.needs[len(self.waiting)] = stop - start, 1, stop - max(start, min(n_prompt, stop))
        self.waiting.append(piece)

    def _take(self, i: int) -> tuple:
        piece, last = self.waiting[i], self.waiting.pop()
        if i < len(self.waiting):
            self.waiting[i], self.needs[i] = last, self.needs[len(self.waiting)]
        return piece

    def _place(self, piece: tuple, offset: int) -> None:
        doc_id, ids, start, stop, n_prompt = piece
        self.placed.append((doc_id, start, stop - start, ids[start:stop].tobytes(), len(ids), stop - max(start, min(n_prompt, stop)), self.sequence, offset))

    def fill(self) -> None:
        """Packs one sequence."""
        room, offset = self.limits.copy(), 0
        while self.waiting and room[0] and room[1]:
            needs = self.needs[:len(self.waiting)]
            fits = (needs <= room).all(axis=1)
            if fits.any():
                likeness = needs @ (room / self.limits**2)
                piece = self._take(int(np.argmax(np.where(fits, likeness, -1.0))))
            elif self.cut and room[2]:
                doc_id, ids, start, stop, n_prompt = self._take(int(np.argmax(needs[:, 0])))
                middle = min(stop, start + int(room[0]), max(start, n_prompt) + int(room[2]))
                piece = doc_id, ids, start, middle, n_prompt
                self._wait((doc_id, ids, middle, stop, n_prompt))
            else:
                break
            self._place(piece, offset)
            _, _, start, stop, n_prompt = piece
            offset += stop - start
            room -= (stop - start, 1, stop - max(start, min(n_prompt, stop)))
        self.sequence += 1

    def drain(self, all_pieces: bool = False) -> pa.RecordBatch:
        """The pieces placed so far."""
        while all_pieces and self.waiting:
            self.fill()
        columns = list(zip(*self.placed)) or [()] * 8
        self.placed = []
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
        names = [x.split()[0] for x in _PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None, tokenizer: str | None = None,
               end_id: int = 0, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss_tokens: int | None = None, cut: bool = True,
               special_as_text: bool = True) -> DataFrame:
    """One row per piece of an example: where it lies in its example and in which sequence.

    An example is the ids of its prompt, if there is a prompt column, those of its text
    and ``end_id``; all but the prompt's bear loss.  ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit numbers, ``start`` the example's ids before the piece,
    ``offset`` the sequence's tokens before it.  Examples that exceed a limit by themselves are
    always cut; others only with ``cut``.  For ``special_as_text`` see ``load_encoder``.  Null and empty texts give the end id alone; repeated
    rows and rows without an id are examples of their own; an empty table gives no rows.
    """
    path = tokenizer or default_tokenizer()
    limits = max_tokens, max_segments, max_loss_tokens or max_tokens
    columns = [F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")]
    columns += [F.col(prompt_col).alias("prompt")] if prompt_col else []

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path, special_as_text)
        packer = _Packer(limits, cut, TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids, bounds = encoder.encode(batch.column(1))
            before, cuts = encoder.encode(batch.column(2)) if prompt_col else (ids[:0], np.zeros(len(bounds), dtype=np.int64))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                prompt = before[cuts[i]:cuts[i + 1]]
                packer.add(doc_id, np.concatenate((prompt, ids[bounds[i]:bounds[i + 1]], [end_id])).astype("<u4"), len(prompt))
            yield packer.drain()
        yield packer.drain(all_pieces=True)

    return map_batches(docs.select(*columns), pack, _PIECES)


def packed_documents(spark, base_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's ids."""
    pieces = pack_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), special_as_text=False)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
