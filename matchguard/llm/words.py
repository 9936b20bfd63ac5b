"""Vectorised words, lines and shingles over Arrow text columns.

The text operators read whole texts in Arrow batches.  This module splits the
UTF-8 bytes of many rows at once: a word is a maximal run of bytes other than
space and the controls 9 to 13, a line ends at a newline.  Both kinds of
separator are ASCII, so splitting bytes equals splitting characters.  Words and
lines are named by 64-bit hashes; A-Z hash as a-z unless asked otherwise.

Work goes through blocks of about ``BLOCK`` bytes, so memory follows the longest
single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SHINGLE = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits may be used alone."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h = h * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; spans are in order."""
    table = _LOWER if lower else _BYTE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK, side="right")))
        size = int(ends[j - 1] - base)
        power, inverse = _power_tables(max(BLOCK, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[base:base + size]] * power[:size], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


@dataclass
class Texts:
    """Neighbouring rows of a batch: their bytes and where each row begins."""

    first: int            # row of the batch that offsets[0] belongs to
    data: np.ndarray      # uint8
    offsets: np.ndarray   # int64, one more than rows

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of True that do not cross rows: starts, ends, row offsets."""
        if not len(inside):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(self.offsets), np.int64)
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word starts and ends, and the offsets of each row's words in them."""
        return self.spans(~IS_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line starts and ends without the newline, and each row's offsets.

        As ``split('\\n')``: n newlines make n + 1 lines, empty ones included.
        """
        breaks = np.flatnonzero(self.data == 10)
        ends = np.sort(np.concatenate([breaks * 2, self.offsets[1:] * 2 - 1]))
        # A row's own end sorts before a newline that begins the next row.
        is_row_end = ends % 2 != 0
        ends = (ends + 1) // 2
        starts = np.empty_like(ends)
        if len(ends):
            starts[0] = 0
            starts[1:] = np.where(is_row_end[:-1], ends[:-1], ends[:-1] + 1)
        rows = np.concatenate([[0], np.flatnonzero(is_row_end) + 1])
        return starts, ends, rows


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The rows of a string column in blocks; null is read as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK, side="right")) - 1)
        j = min(j, len(column))
        yield Texts(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word windows of one text.

    A text of fewer words has its whole sequence as one shingle; no words, none.
    """
    if not len(hashes):
        return hashes
    n = min(size, len(hashes))
    count = len(hashes) - n + 1
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out *= _BASE
        out ^= hashes[i:i + count]
        out ^= out >> np.uint64(31)
    out = np.sort(mix(out))
    keep = np.ones(count, bool)
    keep[1:] = out[1:] != out[:-1]
    return out[keep]
