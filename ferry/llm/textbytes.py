"""Vectorised work on the UTF-8 bytes of a text column inside an Arrow batch.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D, with
A-Z lower-cased. A word is known by a 64-bit hash, so no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes, and where each row begins (one more for the end)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range and row of each word of a slice."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of rows of about ``limit`` bytes; a longer row comes alone. NULL reads as empty."""
    if len(column) == 0:
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of a slice; the end of a row also ends a word."""
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, kept for the next slice."""
    if base not in _POWERS or len(_POWERS[base]) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        if count > 4 * SLICE_BYTES:
            return np.multiply.accumulate(steps)
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:count]


class SpanHash:
    """Hashes of any byte ranges of one slice in constant time each; equal bytes give equal hashes everywhere."""

    def __init__(self, data: np.ndarray, lower: bool = True):
        values = (LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
        values *= _powers(_BASE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])
        self._inverse = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        hashes = self._sums[end] - self._sums[start]
        hashes *= self._inverse[start]
        return mix(hashes + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """One 64-bit hash per word, lower-cased."""
    return SpanHash(data)(words.start, words.end)


def code_points(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Byte positions of a slice as code point positions within their rows."""
    leads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
    return leads[at] - leads[offsets[rows]]
