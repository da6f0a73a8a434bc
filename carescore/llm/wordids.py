"""Token ids of texts by way of their words: each distinct word is encoded once per worker.

Where a tokenizer never joins characters across a space that follows a non-space, the ids
of a text are those of its space-led words, one after the other.  Texts where that does
not hold (runs of white space) are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from carescore.llm.textbatch import hash_words, mix, split_words, text_bytes

_NOT_SPACE = np.ones(256, dtype=bool)
_NOT_SPACE[0x20] = False
_UNSAFE = -1


def in_a_row(group: list[int], lists: list[list[int]]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Words' positions and lists of ids as ``WordIds`` takes them."""
    return group, np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64, len(lists))


class WordIds:
    """Encodes texts with a memory of the words seen so far.

    ``encode_words(words, leading)`` yields the words by groups: their positions in the list, all
    their ids in a row, and how many each has.  It leaves out words whose neighbours matter;
    ``leading`` tells words that open a text from those after a space.  ``encode_text`` encodes
    a whole text.  At most ``capacity`` words are remembered; beyond that the memory starts anew.
    """

    def __init__(self, encode_words: Callable[[list[str], bool], Iterator[tuple]], encode_text: Callable[[str], list[int]],
                 opening_differs: bool, capacity: int = 1_000_000):
        self.encode_words, self.encode_text = encode_words, encode_text
        self.opening_differs, self.capacity = opening_differs, capacity
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.start, self.size = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str], opening: np.ndarray) -> None:
        start, size = np.zeros(len(words), dtype=np.int64), np.full(len(words), _UNSAFE, dtype=np.int64)
        parts, n_ids = [self.ids], len(self.ids)
        for leading in (False, True):
            at = np.flatnonzero(opening == leading)
            for group, ids, counts in self.encode_words([words[i] for i in at.tolist()], leading):
                start[at[group]], size[at[group]] = n_ids + np.cumsum(counts) - counts, counts
                parts.append(np.asarray(ids, dtype=np.uint32))
                n_ids += len(ids)
        self.ids = np.concatenate(parts)
        order = np.argsort(all_keys := np.concatenate((self.keys, keys)), kind="stable")
        self.keys = all_keys[order]
        self.start = np.concatenate((self.start, start))[order]
        self.size = np.concatenate((self.size, size))[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the bounds of each text's ids. Null is empty."""
        data, offsets = text_bytes(texts)
        words = split_words(data, offsets, _NOT_SPACE)
        keys = hash_words(data, words)
        opening = np.zeros(len(keys), dtype=bool)
        if self.opening_differs:
            opening[words.first[:-1][words.counts() > 0]] = True
            keys[opening] = mix(keys[opening] + np.uint64(1))
        distinct, where, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.capacity:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == distinct if len(self.keys) else np.zeros(len(distinct), bool)
        if not known.all():
            new, raw = where[~known], data.tobytes()
            self._learn(distinct[~known], [raw[a:b].decode() for a, b in zip(words.start[new].tolist(), words.end[new].tolist())], opening[new])
            at = np.searchsorted(self.keys, distinct)
        start, size = self.start[at][inverse], self.size[at][inverse]

        counts = words.counts()
        spaces = np.concatenate(([0], np.cumsum(data == 0x20)))[offsets]
        unsafe = np.diff(spaces) != np.maximum(counts - 1, 0)
        unsafe |= np.diff(np.concatenate(([0], np.cumsum(size == _UNSAFE)))[words.first]) > 0
        size = np.where(unsafe[words.text_of()], 0, size)
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        flat = self.ids[np.repeat(start - (ends - size), size) + np.arange(total)]
        bounds = np.concatenate(([0], ends))[words.first]
        if unsafe.any():
            parts, n = [], np.diff(bounds)
            for i, whole in enumerate(unsafe.tolist()):
                part = np.asarray(self.encode_text(texts[i].as_py()), dtype=np.uint32) if whole else flat[bounds[i]:bounds[i + 1]]
                n[i] = len(part)
                parts.append(part)
            flat, bounds = np.concatenate(parts), np.concatenate(([0], np.cumsum(n)))
        return flat, bounds
