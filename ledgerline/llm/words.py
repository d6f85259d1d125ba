"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of characters other than blank, tab, newline, vertical
tab, form feed and carriage return.  Texts are hashed as UTF-8 bytes, many
documents at a time, so the cost is a few array passes rather than a Python
step per word.  Two different words, or two different word sequences, share a
64-bit hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte at each of 64 places in a word; later places scale these by an odd factor.
_PLACE = 64
_VALUES = mix(np.arange(1, _PLACE * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Words:
    """Word hashes of documents ``lo`` to ``hi`` of a column; those of document ``lo + i`` lie at ``first[i]:first[i + 1]``."""

    lo: int
    hi: int
    hashes: np.ndarray
    first: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-word windows starting at each word, and whether a window stays inside its document."""
        h = np.zeros(len(self.hashes), np.uint64)
        for k in range(min(n, len(h))):
            h[: len(h) - k] += self.hashes[k:] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
        last = np.repeat(self.first[1:], np.diff(self.first)) - n
        return mix(h), np.arange(len(h)) <= last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def hash_bytes(data: np.ndarray, at: np.ndarray, lower: bool, blank: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words between ``blank`` bytes; ``at`` holds the bounds of the documents."""
    inside = ~blank[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    starts[edges] = inside[edges]
    begin = np.flatnonzero(starts)
    if not len(begin):
        return np.zeros(0, np.uint64), begin
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data)))) if begin[0] == 0 else np.concatenate(
        [np.zeros(begin[0], np.int64), np.arange(begin[0], len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))]
    )
    values = _VALUES[(place % _PLACE) * 256 + (_LOWER[data] if lower else data)]
    if place.max() >= _PLACE:
        values = values * (2 * (place // _PLACE) + 1).astype(np.uint64)
    values[~inside] = 0
    return mix(np.add.reduceat(values, begin)), begin


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Word hashes of a whole text column, about a megabyte of text at a time; a null text has no words.

    ``lower`` treats A to Z like a to z.  A text longer than a chunk is a chunk of its own, so memory is bounded by the
    longest text.
    """
    at, data = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + CHUNK_BYTES, "right")) - 1)
        bounds = at[lo : hi + 1] - at[lo]
        hashes, begin = hash_bytes(data[at[lo] : at[hi]], bounds, lower)
        yield Words(lo, hi, hashes, np.searchsorted(begin, bounds))
        lo = hi
