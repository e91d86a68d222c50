"""Words of Arrow string columns as flat numpy arrays, without a Python string per word.

A *word* is a longest run of characters other than space and the controls
``\\t \\n \\v \\f \\r``; A-Z count as a-z.  Words are named by a 64-bit hash of
their bytes.  Nulls are empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_U64 = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _U64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([[_U64(1)], np.full(size - 1, b, dtype=np.uint64)]))
                for b in (_BASE, _BASE_INVERSE)
            )


POWERS = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values, and the offsets at which each value begins and the last ends."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs ``(first, past_last)`` of at most ``limit`` bytes, or one longer row."""
    first, n = 0, len(bounds) - 1
    while first < n:
        past = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, min(past, n)
        first = past


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each row's words among them."""
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    edge = bounds[:-1][filled]
    begins[edge] = inside[edge]
    edge = bounds[1:][filled] - 1
    ends[edge] = inside[edge]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    POWERS.grow(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODE[LOWER[data]] * POWERS.up[:n], out=sums[1:])
    hashes = mix((sums[last + 1] - sums[first]) * POWERS.down[first] + (last - first).astype(np.uint64))
    return hashes, np.searchsorted(first, bounds)


def window_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a row, and each row's offsets among them.

    A row with some words but fewer than ``n`` gives one hash, of all its words.
    """
    counts = np.diff(bounds)
    spans = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    out_bounds = np.concatenate([[0], np.cumsum(spans)])
    starts = np.repeat(bounds[:-1] - out_bounds[:-1], spans) + np.arange(out_bounds[-1])
    past = np.repeat(bounds[1:], spans)
    padded = np.concatenate([words, np.zeros(n, dtype=np.uint64)])
    total = np.zeros(len(starts), dtype=np.uint64)
    for k in range(n):
        at = starts + k
        total = total * _U64(_BASE) + np.where(at < past, padded[at], _U64(0))
    return mix(total), out_bounds
