"""Words of texts under any rule of separators, as flat numpy arrays.

Like ``wordstream``, but the caller says which bytes separate words and whether
A-Z count as a-z, words come with their places, and a long text is read in
pieces, so that a worker holds its words and not a copy of every byte's hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from murmur.llm.wordstream import BYTE_CODE, LOWER, POWERS, SLICE_BYTES, mix


class WordRule(NamedTuple):
    """``breaks[b]`` tells whether byte b separates words; ``codes[b]`` is what a word's hash takes for it."""

    breaks: np.ndarray
    codes: np.ndarray


class Words(NamedTuple):
    """Hashes of all words in order, their first and past-the-last byte, and the offsets of each row's words."""

    hashes: np.ndarray
    first: np.ndarray
    past: np.ndarray
    bounds: np.ndarray


def _rule(separators: list[int], codes: np.ndarray) -> WordRule:
    breaks = np.zeros(256, dtype=bool)
    breaks[separators] = True
    return WordRule(breaks, codes)


# Longest runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
TERMS = _rule([b for b in range(128) if not chr(b).isalnum()], BYTE_CODE[LOWER])
# Longest runs of characters other than space, \t, \n, \v, \f and \r, case kept.
SPACED = _rule([9, 10, 11, 12, 13, 32], BYTE_CODE)


def _pieces(data: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut one text where no word is cut, into pieces of about ``SLICE_BYTES``."""
    first = 0
    while first < len(data):
        past = min(first + SLICE_BYTES, len(data))
        while past < len(data):
            ahead = breaks[data[past : past + SLICE_BYTES]]
            step = int(ahead.argmax())
            past += step if ahead[step] else len(ahead)
            if ahead[step]:
                break
        yield first, past
        first = past


def _piece_words(data: np.ndarray, bounds: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~rule.breaks[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    edge = bounds[:-1][filled]
    begins[edge] = inside[edge]
    edge = bounds[1:][filled] - 1
    ends[edge] = inside[edge]
    first, past = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    POWERS.grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(rule.codes[data] * POWERS.up[: len(data)], out=sums[1:])
    return mix((sums[past] - sums[first]) * POWERS.down[first] + (past - first).astype(np.uint64)), first, past


def words(data: np.ndarray, bounds: np.ndarray, rule: WordRule) -> Words:
    """All words of the rows that ``bounds`` cuts ``data`` into; words never cross rows."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64))
    if len(bounds) > 2:
        hashes, first, past = _piece_words(data, bounds, rule)
    else:
        found = []
        for a, b in _pieces(data, rule.breaks):
            hashes, first, past = _piece_words(data[a:b], np.array([0, b - a]), rule)
            found.append((hashes, first + a, past + a))
        hashes, first, past = (np.concatenate(part) for part in zip(*found, strict=True))
    return Words(hashes, first, past, np.searchsorted(first, bounds))
