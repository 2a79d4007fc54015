"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

A suffix is of type S if it is smaller than the next one, else L. The leftmost S of a run is
an LMS suffix. Sorting the substrings between them, recursively if some are equal, puts the
LMS suffixes in order, and two scans over the array induce the order of all others.

A scan reads the array in stretches: no entry of a stretch may be filled by that stretch, so
each ends before the first place that its own entries fill.
"""

from __future__ import annotations

import numpy as np

from obsledger.llm.text import RollingHash


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``s`` in order. The last value must be 0, and the only 0."""
    n = len(s)
    if n < 3:
        return np.arange(n)[::-1].copy()
    step = np.diff(s.astype(np.int64))
    moves = np.flatnonzero(step)
    small = np.append(np.repeat(step[moves] > 0, np.diff(moves, prepend=-1)), True)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    ends = np.cumsum(np.bincount(s))

    names = _ranks(s, lms)
    order = names.argsort(kind="stable")
    if names[order[-1]] + 1 < len(lms):
        order = suffix_array(names)
    return _induce(s, small, lms[order], ends)


def _ranks(s: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Ranks of the substrings from each LMS suffix to the next, from 0 and without gaps; equal ones share a rank.

    As many values as fit are compared at once, and the next ones only where these are equal. Where
    one substring begins another, the longer is smaller, as it goes on with a smaller value.
    """
    bits = int(s.max() + 1).bit_length()
    beyond, together = (1 << bits) - 1, 63 // bits
    sizes = np.append(np.diff(lms) + 1, 1)
    ranks, tied, at = np.zeros(len(lms), np.int64), np.arange(len(lms)), 0
    while len(tied):
        key, begin, size = np.zeros(len(tied), np.int64), lms[tied], sizes[tied]
        for place in range(at, at + together):
            key = key << bits | np.where(place < size, s[np.minimum(begin + place, len(s) - 1)], beyond)
        order = np.lexsort((key, ranks[tied])) if at else key.argsort(kind="stable")
        tied, key = tied[order], key[order]
        rank = ranks[tied]
        other = np.append(True, rank[1:] != rank[:-1])
        new = other | np.append(True, key[1:] != key[:-1])
        group, first = np.cumsum(new) - 1, np.flatnonzero(new)
        ranks[tied] = rank + (first - np.maximum.accumulate(np.where(other[first], first, 0)))[group]
        at += together
        tied = tied[(np.diff(first, append=len(tied)) > 1)[group] & (sizes[tied] > at)]
    present = np.bincount(ranks) > 0
    return (np.cumsum(present) - 1)[ranks]


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stable order of ``values``, its distinct values, how often each occurs, and each
    element's number among its equals."""
    low = values.min()
    narrow = values - low
    if narrow.max() < 1 << 16:
        narrow = narrow.astype(np.uint16)  # numpy sorts these by radix
    order = narrow.argsort(kind="stable")
    narrow = narrow[order]
    edges = np.concatenate([[0], (narrow[1:] != narrow[:-1]).nonzero()[0] + 1, [len(values)]])
    first, count = edges[:-1], edges[1:] - edges[:-1]
    return order, values[order[first]], count, np.arange(len(values)) - first.repeat(count)


def _place(out: np.ndarray, suffixes: np.ndarray, first_values: np.ndarray, free: np.ndarray, step: int) -> None:
    """Put suffixes at the free places of their first values, upwards or downwards."""
    order, values, count, rank = _grouped(first_values)
    out[free[values].repeat(count) + step * rank] = suffixes[order]
    free[values] += step * count


def _induce(s: np.ndarray, small: np.ndarray, lms: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    n = len(s)
    out = np.full(n, -1, np.int32)
    _place(out, lms[::-1], s[lms[::-1]], ends - 1, -1)

    free = np.concatenate([[0], ends[:-1]])  # the next free place for an L suffix of each first value
    at, length = 0, 256
    while at < n:
        chunk = out[at:at + length]
        stop = at + len(chunk)
        where = (chunk > 0).nonzero()[0]
        before = chunk[where] - 1
        large = (~small[before]).nonzero()[0]
        if len(large):
            before = before[large]
            first = s[before]
            stop = min(stop, int(free[first].min()))
            inside = int(where[large].searchsorted(stop - at))
            if inside:
                _place(out, before[:inside], first[:inside], free, 1)
        length = min(max(256, 2 * (stop - at)), 1 << 17)
        at = stop

    out[1:][small[out[1:]] & (out[1:] >= 0)] = -1  # S suffixes are placed anew
    free = ends - 1
    at, length = n, 256
    while at > 0:
        stop = max(0, at - length)
        chunk = out[stop:at][::-1]
        where = (chunk > 0).nonzero()[0]
        before = chunk[where] - 1
        less = small[before].nonzero()[0]
        if len(less):
            before = before[less]
            first = s[before]
            stop = max(stop, int(free[first].max()) + 1)
            inside = int(where[less].searchsorted(at - stop))
            if inside:
                _place(out, before[:inside], first[:inside], free, -1)
        length = min(max(256, 2 * (at - stop)), 1 << 17)
        at = stop
    return out


def common_prefixes(s: np.ndarray, order: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, what it has in common with the one before it in ``order``.

    ``left`` is how far each place is from the end of its part of the text; common prefixes
    end there. Moving one place on, a common prefix gets one shorter unless the preceding
    values differ. So only those places are measured, by halving steps over hashes.
    """
    n = len(s)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = n - 1
    measured = np.append(True, (s[:-1] != s[before[1:] - 1]) | (before[1:] == 0) | (left[1:] > left[:-1]))
    measured[order[0]] = True
    a = np.flatnonzero(measured)
    b, limit = before[a], np.minimum(left[a], n - np.maximum(a, before[a]))
    hashed, common = RollingHash(s), np.zeros(len(a), np.int64)
    for step in 1 << np.arange(int(limit.max(initial=0)).bit_length())[::-1]:
        tried = np.flatnonzero(common + step <= limit)
        x, y = a[tried] + common[tried], b[tried] + common[tried]
        common[tried[hashed(x, x + step) == hashed(y, y + step)]] += step
    common[a == order[0]] = 0
    return np.maximum(0, np.repeat(common + a, np.diff(np.append(a, n))) - np.arange(n))
