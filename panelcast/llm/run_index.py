"""Longest repeats inside a set of byte strings, from a run-length compressed suffix order.

In repetitive text most neighbours in suffix order are preceded by the same byte, so the
Burrows-Wheeler transform falls into few runs. How far a suffix matches its neighbour need only be
measured where a run begins or ends; at the next position of the text it is one less, until the
next run border. That gives the matching statistics of every position in one sweep.
"""

from __future__ import annotations

import numpy as np

_FIRST = 7


def suffix_order(text: np.ndarray, end: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Suffixes in order. Each part of the text ends in a place of its own, at `end`, which sorts before every byte and by part."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(_FIRST, np.uint64)])
    place = np.arange(n)
    for k in range(_FIRST):
        key = key << np.uint64(9) | np.where(place + k < end, padded[k : k + n], 0).astype(np.uint64)
    tie = np.where(place + _FIRST > end, part + 1, 0)
    order = np.argsort(key)
    # suffixes with equal keys that end within them are in order of their parts, which is that of their places
    short = np.flatnonzero(tie[order])
    order[short] = order[short][np.lexsort((order[short], key[order[short]]))]
    fresh = np.ones(n, bool)
    fresh[1:] = (key[order][1:] != key[order][:-1]) | (tie[order][1:] != tie[order][:-1])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    open_ = order[~(fresh & np.append(fresh[1:], True))]
    width = _FIRST
    while len(open_):
        key = rank[open_] << 32 | rank[np.minimum(open_ + width, n)]
        by = np.argsort(key)
        at, key = open_[by], key[by]
        group = key >> 32
        count = np.arange(len(at))
        slot = group + count - np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), count, 0))
        fresh = np.append(True, key[1:] != key[:-1])
        order[slot] = at
        rank[at] = np.maximum.accumulate(np.where(fresh, slot, 0))
        open_ = at[~(fresh & np.append(fresh[1:], True))]
        width *= 2
    return order


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes agree from a and from b on, at most `most`. words: the eight bytes from each position."""
    length = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        differ = words[a[open_] + length[open_]] ^ words[b[open_] + length[open_]]
        same = differ == 0
        lowest = (differ & (~differ + np.uint64(1)))[~same]
        length[open_[~same]] += np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        length[open_[same]] += 8
        open_ = open_[same]
        open_ = open_[length[open_] < most[open_]]
    return np.minimum(length, most)


def longest_elsewhere(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string from there, within its part, that also starts elsewhere.

    The parts of the text have the given sizes; no match crosses from one to the next.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    own = np.arange(len(text)) + np.repeat(np.arange(len(sizes)), sizes)
    n = len(text) + len(sizes)
    text, given = np.zeros(n, np.uint8), text
    text[own] = given
    stops = np.cumsum(sizes + 1)
    part = np.repeat(np.arange(len(sizes)), sizes + 1)
    end = stops[part] - 1
    order = suffix_order(text, end, part)
    padded = np.concatenate([text, np.zeros(16, np.uint8)]).astype(np.uint64)
    words = np.zeros(n + 8, np.uint64)
    for k in range(8):
        words |= padded[k : k + n + 8] << np.uint64(8 * k)
    starts = np.zeros(n + 1, bool)
    starts[stops - sizes - 1] = True
    before = text[order - 1].astype(np.int64)
    before[starts[order]] = -1 - part[order[starts[order]]]
    border = np.flatnonzero(before[1:] != before[:-1])
    best = np.zeros(n, np.int64)
    for at, neighbour, lonely in ((order[border + 1], order[border], order[0]), (order[border], order[border + 1], order[-1])):
        reach = np.zeros(n, np.int64)
        reach[at] = at + _common(words, at, neighbour, np.minimum(end[at] - at, end[neighbour] - neighbour))
        reach[lonely] = lonely
        sampled = np.zeros(n, bool)
        sampled[at] = sampled[lonely] = True
        last = np.maximum.accumulate(np.where(sampled, np.arange(n), 0))
        best = np.maximum(best, reach[last] - np.arange(n))
    return best[own]
