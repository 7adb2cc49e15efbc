"""Words and hashes of many texts at once, straight from Arrow string buffers with numpy.

A word is a run of bytes outside space, tab, line feed, vertical tab, form feed and carriage
return. Hashes are 64-bit polynomial sums over all bytes (or words) of a span, then mixed, so a
span of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (one more entry for the end). Null is empty."""
    array = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_string())
    array = array.cast(pa.large_string()).fill_null("")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts with about `most_bytes` of text each, so that working memory stays bounded."""
    if batch.num_rows:
        _, offsets = text_bytes(batch.column(column))
        part = offsets[:-1] // most_bytes
        cut = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            for at in range(a, b, 2000):
                yield batch.slice(at, min(2000, b - at))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Spans:
    """Hashes of any spans of the same values; equal content gives equal hashes wherever it lies."""

    def __init__(self, values: np.ndarray, base: int = _BYTE_BASE):
        self.back = _Powers(pow(base, -1, 1 << 64), len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        terms = values.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _Powers(base, len(values)).first(len(values))
        np.cumsum(terms, out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of values[start:end] for each pair."""
        return mix((self.sums[end] - self.sums[start]) * self.back.at(start) + (end - start).astype(np.uint64))

    def every(self, n: int) -> np.ndarray:
        """The hash of each run of n values, by its first place."""
        found = self.sums[n:] - self.sums[: max(0, len(self.sums) - n)]
        return mix(found * self.back.first(len(found)) + np.uint64(n))


class _Powers:
    """The first n powers of a number, as products of two short tables."""

    def __init__(self, base: int, n: int):
        self.low, self.high = self._row(base, 1024), self._row(pow(base, 1024, 1 << 64), n // 1024 + 1)

    @staticmethod
    def _row(base: int, n: int) -> np.ndarray:
        p = np.full(n, base, np.uint64)
        p[0] = 1
        return np.multiply.accumulate(p)

    def first(self, n: int) -> np.ndarray:
        return (self.high[:, None] * self.low).reshape(-1)[:n]

    def at(self, place: np.ndarray) -> np.ndarray:
        return self.high[place >> 10] * self.low[place & 1023]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = _BYTE_BASE) -> np.ndarray:
    """A hash of values[start:end] for each pair; equal content gives equal hashes wherever it lies."""
    return Spans(values, base).between(start, end)


class Words:
    """The words of a column of texts: first byte, end, row, hash, and position within the row."""

    def __init__(self, texts: pa.ChunkedArray | pa.Array, lower: bool = False):
        data, self.offsets = text_bytes(texts)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.data = data
        inside = ~SPACE[data]
        firsts, lasts = self.offsets[:-1], self.offsets[1:]
        filled = firsts < lasts
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[firsts[filled]] = False
        after[lasts[filled] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.row = np.searchsorted(self.offsets, self.start, "right") - 1
        self.per_row = np.bincount(self.row, minlength=len(firsts))
        self.first = np.concatenate([[0], np.cumsum(self.per_row)])
        self.place = np.arange(len(self.start)) - self.first[self.row]
        self.hash = span_hashes(data, self.start, self.end)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every run of n words within one row, and the run's hash."""
        at = np.flatnonzero(self.place + n <= self.per_row[self.row])
        return at, span_hashes(self.hash, at, at + n, _WORD_BASE)

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of `size` places lie in a run of n places beginning at one of `starts`."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + n, size), -1)
    return np.cumsum(edge[:-1]) > 0
