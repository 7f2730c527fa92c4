"""Suffix arrays by induced sorting, with numpy working on whole buckets.

A suffix is S-type if it is smaller than the next suffix and L-type otherwise. Leftmost S-type
suffixes, about a third of all, are sorted first; their order induces that of the L-type suffixes in
one pass over the buckets of first characters from low to high, and theirs that of the S-type ones in
a pass back. Each suffix moves a fixed number of times, so the work grows linearly.
"""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the end of the text is smallest."""
    n = len(text)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix order that follows from ``seeds``, the leftmost S-type suffixes in order."""
    n = len(text)
    counts = np.bincount(text, minlength=256)
    starts = np.concatenate([[0], np.cumsum(counts)])
    order = np.empty(n, np.int64)

    def spread(block: np.ndarray, kind: bool, fill: np.ndarray, step: int) -> None:
        """Put the predecessors of ``block`` that are of the kind into their buckets, in order."""
        before = block[block > 0] - 1
        before = before[small[before] == kind]
        if len(before):
            chars = text[before]
            by_char = np.argsort(chars, kind="stable")
            new = np.bincount(chars, minlength=256)
            at = np.arange(len(before)) - np.repeat(np.cumsum(new) - new, new)
            order[fill[chars[by_char]] + step * at] = before[by_char]
            fill += step * new

    seed_chars = text[seeds]
    by_char = np.argsort(seed_chars, kind="stable")
    seed_ends = np.cumsum(np.bincount(seed_chars, minlength=256))
    fill = starts[:-1].copy()
    spread(np.array([n]), False, fill, 1)
    for c in np.flatnonzero(counts):
        done = starts[c]
        while done < fill[c]:
            done, block = fill[c], order[done:fill[c]]
            spread(block, False, fill, 1)
        spread(seeds[by_char[seed_ends[c - 1] if c else 0:seed_ends[c]]], False, fill, 1)
    large_ends, fill = fill, starts[1:] - 1
    for c in np.flatnonzero(counts)[::-1]:
        done = starts[c + 1] - 1
        while done > fill[c]:
            done, block = fill[c], order[fill[c] + 1:done + 1][::-1]
            spread(block, True, fill, -1)
        spread(order[starts[c]:large_ends[c]][::-1], True, fill, -1)
    return order


def _rank(names: np.ndarray) -> np.ndarray:
    """The suffix order of a string of names, by comparing twice as many names each time."""
    n, width, rank = len(names), 1, names.astype(np.int64) + 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[:-width or None] = rank[width:] if width < n else 0
        key = rank * (int(rank.max()) + 1) + follow
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
        rank[order] = np.cumsum(new)
        width *= 2
        if new.all() or width >= 2 * n:
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    small = _types(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        # substrings up to the next leftmost suffix, sorted by inducing from any order of seeds
        place = np.full(len(text) + 1, -1)
        place[leftmost] = np.arange(len(leftmost))
        order = _induce(text, small, leftmost)
        ordered = place[order][place[order] >= 0]
        ends = np.append(leftmost[1:] + 1, len(text))
        length = ends - leftmost
        factors = np.multiply.accumulate(np.full(len(text) + 1, 0x9E3779B97F4A7C15, np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * factors[:-1])])
        a, b = ordered[:-1], ordered[1:]
        # equal substrings: equal lengths and equal hashes, brought to the same power
        part = lambda i: sums[ends[i]] - sums[leftmost[i]]
        same = (length[a] == length[b]) & (part(a) * factors[leftmost[b]] == part(b) * factors[leftmost[a]])
        names = np.empty(len(leftmost), np.int64)
        names[ordered] = np.concatenate([[0], np.cumsum(~same)])
        leftmost = leftmost[_rank(names)]
    return _induce(text, small, leftmost)


def common_prefix_of(text: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """For each entry of ``order``, whether it shares ``width`` bytes with the entry before it.

    Worked out in text order (the permuted prefix table), where neighbours in memory are compared
    with neighbours. Entries must leave ``width`` bytes up to the end of the text.
    """
    if len(order) < 2:
        return np.zeros(len(order), bool)
    words = np.lib.stride_tricks.as_strided(text[:1].view(np.uint8), (len(text) - 7, 8), (text.strides[0],) * 2)
    words = np.ascontiguousarray(words).view("<u8")[:, 0]
    by_place = np.argsort(order[1:])
    here, before = order[1:][by_place], order[:-1][by_place]
    alive = np.arange(len(here))
    for k in [*range(0, width - 7, 8), width - 8]:
        alive = alive[words[here[alive] + k] == words[before[alive] + k]]
    shared = np.zeros(len(order), bool)
    shared[by_place[alive] + 1] = True
    return shared
