"""Columns of text as arrays of codes, for work on whole Arrow batches at once.

Functions that run inside tasks get their texts in Arrow batches. A
:class:`Block` joins the texts of a few rows into one array of UTF-8 bytes or
of code points, so that words, lines and their hashes come from a handful of
numpy calls instead of a loop over words. Blocks hold a bounded amount of text
(one row at least), which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are worked on at once, few enough for the processor's cache; a longer text gets a block of its own.
BLOCK_BYTES = 1 << 19

# The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept for the next call unless it is very long."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 4 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:n]


class Block:
    """Texts of consecutive rows as one array: row i is ``codes[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        self.codes = codes
        self.offsets = offsets
        self._sums = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, mask: np.ndarray) -> np.ndarray:
        """How many codes of each row ``mask`` marks."""
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked codes; no run crosses a row."""
        n = len(inside)
        if n == 0:
            empty = np.zeros(0, dtype=np.int64)
            return empty, empty
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.empty(n, dtype=bool)
        before[0] = False
        before[1:] = inside[:-1]
        after = np.empty(n, dtype=bool)
        after[-1] = False
        after[:-1] = inside[1:]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def row_ranges(self, starts: np.ndarray) -> np.ndarray:
        """For sorted positions ``starts``: row i owns ``starts[ranges[i]:ranges[i + 1]]``."""
        return np.searchsorted(starts, self.offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Block:
        """A block with the spans ``codes[starts:ends]`` as its rows."""
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        return Block(self.codes[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])], offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the spans ``codes[starts:ends]``; equal spans have equal hashes."""
        if self._sums is None:
            terms = (self.codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(self.codes))
            self._sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)])
        spans = (self._sums[ends] - self._sums[starts]) * _powers(_INVERSE, len(self.codes) + 1)[starts]
        return mix(spans ^ ((ends - starts).astype(np.uint64) << np.uint64(40)))


def blocks(texts: pa.Array, characters: bool = False, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """Cut a column of texts into blocks of about ``limit`` bytes: ``(first row, block)``.

    A null counts as an empty text. With ``characters`` the codes are code
    points, otherwise UTF-8 bytes.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        codes = data[ends[first] : ends[last]]
        offsets = ends[first : last + 1] - ends[first]
        if characters:
            begins = np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80, dtype=np.int64)])
            offsets = begins[offsets]
            codes = np.frombuffer(codes.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
        yield first, Block(codes, offsets)
        first = last


@lru_cache(maxsize=1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and its lower case."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in np.flatnonzero(letter).tolist():
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    return letter, lower


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """The codes with A-Z in lower case."""
    return np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(codes.dtype)
