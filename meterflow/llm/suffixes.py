"""Sorting the suffixes of a block of texts in two stages.

Suffixes that are smaller than their successor (the suffix one byte on) are
sorted directly.  The order of all others follows: scanning the sorted
buckets of first bytes from the lowest on, every suffix found places the one
a byte before it next in its own bucket.
"""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    out = text.astype(np.uint64)
    for size in (1, 2, 4):
        following = out[size:].copy()
        out <<= np.uint64(8 * size)
        out[:len(following)] |= following
    return out


def sort_directly(starts: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the next ``depth`` bytes, ties by position.

    Sorts by eight bytes at a time, and only what is still tied by more.
    """
    out = starts.copy()
    place = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for step in range(0, depth if len(starts) else 0, 8):
        at = out[place] + step
        key = np.where(at < len(eight), eight[np.minimum(at, len(eight) - 1)], 0)
        order = np.lexsort((key, group)) if step else np.argsort(key, kind="stable")
        key, group = key[order], group[order]
        out[place] = out[place][order]
        new = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])]
        tied = ~new
        tied[:-1] |= ~new[1:]
        place, group = place[tied], np.cumsum(new)[tied]
        if not len(place):
            break
    return out


def suffix_order(text: np.ndarray, ends: np.ndarray, depth: int, tails: np.ndarray | None = None,
                 eight: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, exact for ``depth`` bytes before a separator.

    ``ends`` are the positions of separators, which sort before every byte and
    close the suffixes in front of them; the last position is one.  ``tails``
    has a position for each separator: suffixes from there up to the separator
    aren't asked for, and only those are sorted that others are placed by.
    ``eight`` is ``eight_bytes(text)``, if known.
    """
    symbol = text.astype(np.int16) + 1
    symbol[ends] = 0
    n = len(symbol)
    # A suffix is smaller than its successor if the next different symbol is larger.
    change = np.flatnonzero(symbol[1:] != symbol[:-1])
    rising = symbol[change + 1] > symbol[change]
    smaller = np.repeat(np.append(rising, False), np.diff(np.r_[-1, change, n - 1]))
    smaller[ends] = True
    wanted = np.ones(n, bool)
    if tails is not None:
        # The last suffix asked for is placed by the next one that is sorted directly.
        sorted_ones = np.flatnonzero(smaller)
        least = sorted_ones[np.searchsorted(sorted_ones, np.maximum(tails - 1, 0))] + 1
        edge = np.zeros(n + 1, np.int8)
        edge[least[least < ends]] = -1
        edge[ends[least < ends]] = 1
        wanted = np.cumsum(edge[:n], dtype=np.int8) == 0

    direct = np.flatnonzero(smaller & wanted & (symbol > 0))
    direct = sort_directly(direct, eight_bytes(text) if eight is None else eight, depth)
    first = np.searchsorted(symbol[direct], np.arange(258)) if len(direct) else np.zeros(258, int)
    induced: list[list[np.ndarray]] = [[] for _ in range(257)]
    out = []
    for c in range(257):
        newest = np.concatenate(induced[c]) if induced[c] else np.zeros(0, np.int64)
        bucket = [newest]
        while len(newest):  # runs of one byte place themselves
            before = newest - 1
            newest = before[(before >= 0) & (symbol[before] == c) & wanted[before]]
            bucket.append(newest)
        bucket.append(np.sort(ends) if c == 0 else direct[first[c]:first[c + 1]])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(symbol[before] > c) & wanted[before]]
        before = before[np.argsort(symbol[before], kind="stable")]
        values, at = np.unique(symbol[before], return_index=True)
        for value, part in zip(values, np.split(before, at[1:])):
            induced[value].append(part)
    return np.concatenate(out)


def equal_neighbours(starts: np.ndarray, eight: np.ndarray, length: int) -> np.ndarray:
    """Whether each of ``starts`` has its next ``length`` bytes in common with the one before it."""
    same = np.r_[False, np.ones(max(0, len(starts) - 1), bool)]
    for step in [*range(0, length - 8, 8), length - 8]:
        at = np.flatnonzero(same)
        same[at] = eight[starts[at] + step] == eight[starts[at - 1] + step]
    return same
