"""Vectorised text primitives for Arrow batches.

A batch of texts is one UTF-8 byte buffer with row offsets.  Working on that
buffer with NumPy finds and hashes every word of thousands of documents
without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULT = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)

#: Bytes that end a word: space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and every other ASCII character that is neither letter nor digit.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32


@dataclass
class Slice:
    """Some consecutive rows of a batch: bytes, and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte ranges of the words of a slice; row r has words first[r]:first[r+1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[Slice]:
    """Cut a string column into slices of about ``max_bytes`` (one row at
    least), so that working memory follows the slice, not the batch.  NULL
    reads as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Slice(row, raw[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _TO_LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def split_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that ``breaks`` does not mark, never across rows."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~breaks[data]
    row_start = np.zeros(n + 1, bool)
    row_start[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | row_start[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | row_start[1:])) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class SpanHasher:
    """64-bit hashes of any byte ranges of a slice, from one pass over its bytes."""

    def __init__(self, data: np.ndarray):
        self._down = _powers(_INVERSE, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_MULT, len(data)), out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each row, in order, and each
    row's first shingle.  A row of fewer words is one shingle; a row without
    words has none."""
    count = np.diff(first)
    per_row = np.where(count == 0, 0, np.maximum(count - size + 1, 1))
    begin = np.concatenate([[0], np.cumsum(per_row)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], per_row)
    out = np.zeros(len(at), np.uint64)
    last = np.repeat(first[1:], per_row)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * _MULT + np.where(at + k < last, padded[at + k], np.uint64(k + 1))
    return mix(out), begin
