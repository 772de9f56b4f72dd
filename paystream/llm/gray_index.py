"""An index over 64-bit patterns in Gray order that finds all links within a small bit distance.

Patterns that stand next to each other in Gray order share most bits. Runs of neighbours become nodes that hold the
bits all their members share; runs of nodes become higher nodes. Comparing two nodes on their shared bits counts
differences that every pair below them has, so one comparison can dismiss whole groups, or join them as a whole.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

FANOUT = 4
#: Node pairs compared at once.
FRONTIER = 1 << 18


def gray_rank(patterns: np.ndarray) -> np.ndarray:
    """The place of each pattern in the sequence of Gray codes."""
    rank = patterns.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def finer_masks(mask: int, distance: int) -> list[int]:
    """Masks that share more bits than ``mask``, so that patterns within ``distance`` agree under at least one.

    The bits not yet shared are cut into ``distance + 2`` parts. Differences touch at most ``distance`` of them, so
    two parts at least are equal, and one mask is made for each choice of two.
    """
    free = [bit for bit in range(64) if not mask >> bit & 1]
    parts = [sum(1 << bit for bit in free[i :: distance + 2]) for i in range(distance + 2)]
    return [mask | a | b for a, b in combinations(parts, 2)]


class Level:
    """Nodes over consecutive members of the level below: shared bits, their mask and the members' labels."""

    def __init__(self, group, ones, zeros, low, high, first, size):
        self.group, self.ones, self.zeros, self.low, self.high, self.first, self.size = group, ones, zeros, low, high, first, size

    def above(self) -> Level:
        starts = np.flatnonzero(np.r_[True, self.group[1:] != self.group[:-1]])
        place = np.arange(len(self.group)) - np.repeat(starts, np.diff(np.r_[starts, len(self.group)]))
        first = np.flatnonzero(place % FANOUT == 0)
        return Level(
            self.group[first],
            np.bitwise_and.reduceat(self.ones, first),
            np.bitwise_and.reduceat(self.zeros, first),
            np.minimum.reduceat(self.low, first),
            np.maximum.reduceat(self.high, first),
            first,
            np.diff(np.r_[first, len(self.group)]),
        )


def near_pairs(group, patterns, labels, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that link all patterns within ``distance`` of each other in the same group.

    Patterns are distinct within a group. Rows with equal labels are taken as linked already. Where two whole nodes
    lie within the distance, one pair stands for all of theirs.
    """
    order = np.lexsort((gray_rank(patterns), group))
    bits = patterns[order]
    levels = [Level(group[order], bits, ~bits, labels[order], labels[order], np.arange(len(bits)), np.ones(len(bits), int))]
    while len(np.unique(levels[-1].group)) < len(levels[-1].group):
        levels.append(levels[-1].above())
    tops = np.arange(len(levels[-1].group))
    work, found = [(len(levels) - 1, tops, tops)], []
    while work:
        height, a, b = work.pop()
        if len(a) > FRONTIER:
            work += [(height, a[:FRONTIER], b[:FRONTIER]), (height, a[FRONTIER:], b[FRONTIER:])]
            continue
        at = levels[height]
        apart = np.bitwise_count((at.ones[a] & at.zeros[b]) | (at.zeros[a] & at.ones[b]))
        joined = (at.low[a] == at.high[a]) & (at.low[b] == at.high[b]) & (at.low[a] == at.low[b])
        keep = (apart <= distance) & ~joined
        a, b, apart = a[keep], b[keep], apart[keep]
        shared = (at.ones[a] | at.zeros[a]) & (at.ones[b] | at.zeros[b])
        whole = (a != b) & (apart + 64 - np.bitwise_count(shared) <= distance)
        left, right = a[whole], b[whole]
        for lower in range(height, 0, -1):
            left, right = levels[lower].first[left], levels[lower].first[right]
        found.append((left, right))
        if height:
            a, b = a[~whole], b[~whole]
            for i in range(FANOUT):
                for j in range(FANOUT):
                    fits = (i < at.size[a]) & (j < at.size[b]) & ((a != b) | (i <= j))
                    if fits.any():
                        work.append((height - 1, at.first[a[fits]] + i, at.first[b[fits]] + j))
    return order[np.concatenate([x for x, _ in found])], order[np.concatenate([y for _, y in found])]
