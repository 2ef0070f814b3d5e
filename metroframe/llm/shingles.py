"""Hashes of five-word sequences, computed over the bytes of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from metroframe.llm.tables import utf8_buffer

SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15 | 1

# A word is a run of digits, letters and characters beyond ASCII; capitals A-Z count as small letters.
_FOLD = np.zeros(256, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sum(x: np.ndarray) -> np.ndarray:
    """Sums of the items before each place and of all, modulo 2**64."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)])) for b in (BASE, inverse))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a hash base and of its inverse modulo 2**64, kept for lengths up to the next power of two."""
    return _powers(1 << max(22, int(n).bit_length()))


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all word sequences, and the bounds of each text's own.

    A text of one to four words has one sequence, all its words; a text without words has none.
    """
    data, offsets = utf8_buffer(column)
    letters = _FOLD[data]
    word = np.concatenate([[False], letters > 0, [False]])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | first[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | first[1:])) + 1
    up, down = powers(len(data))
    total = running_sum(letters * up[: len(data)])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    place, end = np.arange(len(hashes)), np.repeat(bounds[1:], count)
    joined = np.zeros(len(hashes), np.uint64)
    for i in range(SHINGLE_WORDS):
        joined = joined * np.uint64(BASE) + np.where(place + i < end, padded[i : i + len(hashes)], np.uint64(0))
    keep = (place + SHINGLE_WORDS <= end) | (place == np.repeat(bounds[:-1], count))
    return mix(joined[keep]), np.concatenate([[0], np.cumsum(np.where(count > 0, np.maximum(count - SHINGLE_WORDS + 1, 1), 0))])


def sorted_runs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's hashes in ascending order, whether each is the first of its kind, and its count of equals before it."""
    hashes = hashes.copy()
    for i, j in zip(bounds[:-1], bounds[1:]):
        hashes[i:j].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    runs = np.flatnonzero(new)
    return hashes, new, np.arange(len(hashes)) - np.repeat(runs, np.diff(np.append(runs, len(hashes))))
