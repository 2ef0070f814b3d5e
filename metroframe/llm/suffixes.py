"""Suffix arrays by induced sorting, over whole buckets at a time."""

from __future__ import annotations

import numpy as np

#: Suffixes are put in the order of their first 50 bytes at least.
DEPTH = 50


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i : i + len(data)]
    return out


def sort_leftmost(places: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``places`` in the order of the text there; those that tie go on with the next eight bytes."""
    order, tied = places[np.argsort(words[places], kind="stable")], None
    for step in range(8, DEPTH + 8, 8):
        shown = words[np.minimum(order + step - 8, len(words) - 1)]
        new = np.concatenate([[True], shown[1:] != shown[:-1]])
        tied = new if tied is None else tied | new
        group = np.cumsum(tied)
        open_groups = np.flatnonzero(np.bincount(group)[group] > 1)
        if not len(open_groups) or step >= DEPTH:
            break
        rest = order[open_groups]
        order[open_groups] = rest[np.lexsort((words[np.minimum(rest + step, len(words) - 1)], group[open_groups]))]
    return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All places of ``data`` in the order of the text from there on, as far as 50 bytes.

    ``data`` ends in a zero, and counts as if zeros went on from there.
    Suffixes that are smaller than the next one and follow a larger one are sorted first.  One pass over the
    buckets from the left then places all larger ones, and one from the right all smaller ones.
    """
    symbols = data.astype(np.int16)
    n = len(symbols)
    step = np.diff(symbols)
    changes = np.append(np.flatnonzero(step), n - 1)
    rises = np.append(step, 1)[changes[np.searchsorted(changes, np.arange(n))]] > 0
    leftmost = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    sorted_left = sort_leftmost(leftmost, words_at(data))
    left_of = np.split(sorted_left, np.searchsorted(symbols[sorted_left], np.arange(1, 256)))

    def induce(found: list[list[np.ndarray]], wave: np.ndarray, rising: bool, symbol: int) -> np.ndarray:
        """Deal the places before ``wave`` to their buckets; return those of this same bucket."""
        before = wave[wave > 0] - 1
        before = before[rises[before] == rising]
        marks = symbols[before]
        same = before[marks == symbol]
        before = before[marks != symbol]
        if len(before):
            before = before[np.argsort(symbols[before], kind="stable")]
            marks = symbols[before]
            cuts = np.flatnonzero(np.diff(marks)) + 1
            for part in np.split(before, cuts):
                found[symbols[part[0]]].append(part)
        return same

    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    rising: list[list[np.ndarray]] = [[] for _ in range(256)]
    none = np.zeros(0, np.int64)
    for symbol in range(256):
        wave = np.concatenate([none, *falling[symbol]])
        while len(wave):
            wave = induce(falling, wave, False, symbol)
            if len(wave):
                falling[symbol].append(wave)
        induce(falling, left_of[symbol], False, symbol)
    for symbol in range(255, -1, -1):
        wave = np.concatenate([none, *rising[symbol]])
        while len(wave):
            wave = induce(rising, wave, True, symbol)
            if len(wave):
                rising[symbol].append(wave)
        induce(rising, np.concatenate([none, *falling[symbol]])[::-1], True, symbol)
    wave = np.array([n - 1])  # the smallest of all, and zeros right before it
    while len(wave):
        rising[0].append(wave)
        wave = induce(rising, wave, True, 0)
    return np.concatenate([np.concatenate([none, *falling[s], *[x[::-1] for x in rising[s][::-1]]]) for s in range(256)])


def shared_prefix_groups(order: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each place of ``data``, the number of its group; places in a group share their first 50 bytes."""
    words = words_at(data)
    same = np.ones(len(order) - 1, bool)
    a, b = order[:-1], order[1:]
    for step in [*range(0, DEPTH - 8, 8), DEPTH - 8]:
        left = np.flatnonzero(same)
        x, y = np.minimum(a[left] + step, len(words) - 1), np.minimum(b[left] + step, len(words) - 1)
        same[left] = words[x] == words[y]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.concatenate([[0], np.cumsum(~same)])
    return groups
