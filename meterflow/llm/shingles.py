"""Word and shingle hashes of many texts at once.

Words are the stretches between white space, with A-Z in lower case.  A
text's shingles are its distinct runs of five words; a text of fewer words is
one shingle, and one without words has none.
"""

from __future__ import annotations

import numpy as np

from meterflow.llm.common import WHITE_SPACE, mix64

SHINGLE_WORDS = 5

_BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = np.isin(_BYTES, np.frombuffer(WHITE_SPACE, np.uint8))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[LOWER]
_BASE = np.uint64(0xD6E8FEB86659FD93)
_TURN = mix64(np.arange(301, 301 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each text's words begin (one more entry than texts)."""
    word = ~IS_SPACE[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    start[first] = word[first]
    at = np.flatnonzero(start)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.flatnonzero(word)
    number = np.cumsum(start)[place] - 1
    inside = place - at[number]
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(inside.max(), _BASE, np.uint64)])
    begins = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
    sums = np.add.reduceat(_VALUE[data[place]] * powers[inside], begins)
    return mix64(sums), np.searchsorted(at, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, ends = word_hashes(data, offsets)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    runs = np.full(n, np.uint64(SHINGLE_WORDS))
    for i, turn in enumerate(_TURN):
        runs += words[i:i + n] * turn
    runs = mix64(runs)
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(runs[a:b - SHINGLE_WORDS + 1])
            out.append(found[np.r_[True, found[1:] != found[:-1]]])
        elif b > a:
            out.append(mix64(np.array([b - a], np.uint64) + (words[a:b] * _TURN[:b - a]).sum(dtype=np.uint64)))
        else:
            out.append(words[:0])
    return out
