"""Vectorised work on the bytes of many texts at once.

A batch of texts is one UTF-8 buffer. Words or tokens are spans of that buffer,
and a span's 64-bit hash comes from running sums, so no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes worked on at once; a longer text forms a piece of its own.
PIECE_BYTES = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of strings and the offsets of its rows; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (no word crosses a row), and the first word of each row."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=change[1:])
    start = change & inside
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    borders = np.unique(borders[inside[borders] & inside[borders - 1]])
    start[borders] = True
    starts = np.flatnonzero(start)
    ends = np.flatnonzero(change & ~inside)
    if len(borders):
        ends = np.sort(np.concatenate([ends, borders]))
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_FACTOR), -1, 2 ** 64))
    return (np.cumprod(np.full(size, _FACTOR, np.uint64)),
            np.cumprod(np.full(size, inverse, np.uint64)))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The factor's powers from 1 to at least ``size``, and those of its inverse."""
    return _power_table(max(2 * PIECE_BYTES, 1 << size.bit_length()))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


# Distinct random values for the bytes, so that sums of them rarely agree by chance.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive entries of ``first``; 0 for empty rows."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64),
                            np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
