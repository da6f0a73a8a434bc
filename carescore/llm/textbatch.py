"""Words of an Arrow batch of texts as numpy arrays, without a Python object per word.

Texts stay UTF-8 bytes.  A batch of texts is one byte array plus the byte offset of each
text; words are given by their start and end in that array and by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PRIME_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SLICE_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32

#: Bytes that belong to a word: all but space, tab, newline, vertical tab, form feed, return.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


@dataclass
class Words:
    """start, end: byte positions of each word; first: index of each text's first word, and the count."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text starts (one more entry: the end). Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Longest runs of word bytes; a run never reaches from one text into the next."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    opens[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    closes[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def slices(words: Words) -> Iterator[tuple[int, int]]:
    """Bounds of groups of words that lie within ``_SLICE_BYTES``, or of one longer word."""
    at = 0
    while at < len(words.start):
        to = max(at + 1, int(np.searchsorted(words.end, words.start[at] + _SLICE_BYTES, side="right")))
        yield at, to
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_PRIME, _PRIME_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def hash_words(data: np.ndarray, words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands.

    A polynomial over the bytes, from running sums; long batches go slice by slice.
    ``fold_case`` hashes A-Z as a-z.
    """
    out = np.empty(len(words.start), dtype=np.uint64)
    for at, to in slices(words):
        low = words.start[at]
        part = data[low:words.end[to - 1]]
        part = _FOLD[part] if fold_case else part
        up, down = _power_tables(max(len(part) + 1, _SLICE_BYTES + 1))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        begin = words.start[at:to] - low
        out[at:to] = (sums[words.end[at:to] - low] - sums[begin]) * down[begin]
    return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the bounds of each text's runs among them.

    A text with fewer words, but at least one, has one shingle: its whole sequence.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(n)))
    text = np.repeat(np.arange(len(n)), n)
    begin = np.arange(bounds[-1]) - bounds[text] + first[text]
    out = np.zeros(len(begin), dtype=np.uint64)
    short = counts[text] < size
    stop = first[text + 1] if len(text) else begin
    for k in range(size):
        at = begin + k
        live = at < stop if short.any() else slice(None)
        out[live] = (out[live] + hashes[at[live]] + np.uint64(k + 1)) * _PRIME
        out[live] ^= out[live] >> np.uint64(29)
    return mix(out), bounds
