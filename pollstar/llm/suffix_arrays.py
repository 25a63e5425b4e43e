"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

A suffix is *smaller* or *larger* than its right neighbour. The leftmost smaller suffix of
each run is sorted first, by the names of the substrings between these places, in a
smaller text of the same kind; the order of all others follows from their right
neighbours' in two linear passes. The passes go through the buckets of equal first
characters and place all predecessors of a stretch at once.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one that starts a character later; true at the end mark."""
    step = np.sign(np.diff(text.astype(np.int64), append=-1))
    step[-1] = 1
    place = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(place[::-1])[::-1]] > 0


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in theirs."""
    n = len(text)
    heads = np.concatenate(([0], ends[:-1]))
    order = np.full(n, -1, np.int64)

    # Seeds at the ends of their buckets, in their order.
    first = text[seeds]
    sizes = np.bincount(first, minlength=len(ends))
    seed_begin = np.cumsum(sizes) - sizes
    by_bucket = seeds[np.argsort(first, kind="stable")]

    def place(before: np.ndarray, free: np.ndarray, way: int) -> None:
        """Puts ``before`` into the next free places of their buckets, upwards or downwards."""
        character = text[before]
        rank = np.argsort(character, kind="stable")
        character = character[rank]
        new = np.flatnonzero(np.append(True, character[1:] != character[:-1]))
        length = np.diff(np.append(new, len(before)))
        offset = np.arange(len(before)) - np.repeat(new, length)
        order[free[character] + way * offset] = before[rank]
        free[character[new]] += way * length

    larger_end = heads.copy()
    for bucket in range(len(ends)):
        at = heads[bucket]
        while at < larger_end[bucket]:
            now, at = order[at : larger_end[bucket]], larger_end[bucket]
            before = now[now > 0] - 1
            before = before[~smaller[before]]
            if len(before):
                place(before, larger_end, 1)
        before = by_bucket[seed_begin[bucket] : seed_begin[bucket] + sizes[bucket]]
        before = before[before > 0] - 1
        if len(before):
            place(before, larger_end, 1)

    smaller_end = ends - 1
    for bucket in range(len(ends) - 1, -1, -1):
        at = ends[bucket] - 1
        while at > smaller_end[bucket]:
            now, at = order[smaller_end[bucket] + 1 : at + 1][::-1], smaller_end[bucket]
            before = now[now > 0] - 1
            before = before[smaller[before]]
            if len(before):
                place(before, smaller_end, -1)
        now = order[heads[bucket] : larger_end[bucket]][::-1]
        before = now[now > 0] - 1
        before = before[smaller[before]]
        if len(before):
            place(before, smaller_end, -1)
    order[0] = n - 1
    return order


def _doubled(text: np.ndarray) -> np.ndarray:
    """The suffix array of a text of many different characters, by ranks of twice as many each time."""
    rank, reach = text.astype(np.int64), 1
    while True:
        pair = rank * (int(rank.max()) + 2)
        pair[:-reach] += rank[reach:] + 1
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        rank[order] = np.cumsum(np.append(False, pair[1:] != pair[:-1]))
        if rank[order[-1]] == len(text) - 1:
            return order
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes. Its last entry must be the only 0."""
    if len(text) < 3:
        return np.arange(len(text))[::-1]
    top = int(text.max()) + 1
    if top > max(512, len(text) >> 8):  # hardly anything to gain from buckets that small
        return _doubled(text)
    smaller = smaller_suffixes(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text, minlength=top))
    order = _induce(text, smaller, leftmost, ends)

    # Names for the substrings from one leftmost place to the next, in their order.
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = order[is_leftmost[order]]
    powers = np.cumprod(np.full(len(text), _MULTIPLIER))
    total = np.concatenate(([np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(7)) * powers)))
    until = np.empty(len(text), np.int64)
    until[leftmost] = np.append(leftmost[1:], len(text) - 1) + 1
    a, b = ordered[:-1], ordered[1:]
    sums = total[until[ordered]] - total[ordered]
    same = (until[a] - a == until[b] - b) & (sums[:-1] * powers[b] == sums[1:] * powers[a])
    names = np.empty(len(text), np.int64)
    names[ordered] = np.cumsum(np.append(False, ~same))
    if not same.any():
        return _induce(text, smaller, ordered, ends)
    return _induce(text, smaller, leftmost[suffix_array(names[leftmost])], ends)


def common_prefixes(text: np.ndarray, order: np.ndarray, mark: int) -> np.ndarray:
    """For each position, how far its suffix agrees with the one before it in ``order``, up to the next ``mark``.

    Where the characters before both agree, the length is one less than a position earlier.
    So only the other positions are compared.
    """
    n = len(text)
    other = np.empty(n, np.int64)
    other[order[1:]], other[order[0]] = order[:-1], -1
    before = np.concatenate(([mark], text[:-1]))
    compared = np.flatnonzero((other <= 0) | (before == mark) | (before != before[np.maximum(other, 0)]))
    length = np.zeros(n, np.int64)
    busy = compared[other[compared] >= 0]
    while len(busy):
        here, there = busy + length[busy], other[busy] + length[busy]
        inside = (here < n) & (there < n)
        here, there = np.minimum(here, n - 1), np.minimum(there, n - 1)
        busy = busy[inside & (text[here] == text[there]) & (text[here] != mark)]
        length[busy] += 1
    since = np.zeros(n, np.int64)
    since[compared] = compared
    since = np.maximum.accumulate(since)
    return np.maximum(length[since] - (np.arange(n) - since), 0)
