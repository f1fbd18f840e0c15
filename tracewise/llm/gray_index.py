"""Links between 64-bit fingerprints that differ in few bits, from a Gray-order hierarchy.

Fingerprints sorted by Gray rank lie next to similar ones. Neighbours are
grouped, groups are grouped again, and each group keeps the bits that all its
members share. Two groups whose shared bits already differ in more than the
allowed number of places hold no link, so all their pairs are skipped at once.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 15


class Level:
    """Groups of consecutive members: where each starts, and its shared one and zero bits."""

    def __init__(self, ones: np.ndarray, zeros: np.ndarray, bucket: np.ndarray, start: np.ndarray | None):
        self.ones, self.zeros, self.bucket, self.start = ones, zeros, bucket, start


def build(values: np.ndarray, bucket: np.ndarray) -> list[Level]:
    """Levels from single fingerprints up to one group per bucket."""
    levels = [Level(values, ~values, bucket, None)]
    while True:
        below = levels[-1]
        change = np.flatnonzero(np.concatenate(([True], below.bucket[1:] != below.bucket[:-1])))
        if len(change) == len(below.bucket):
            return levels
        at = np.arange(len(below.bucket)) - np.repeat(change, np.diff(np.append(change, len(below.bucket))))
        start = np.flatnonzero(at % FANOUT == 0)
        levels.append(Level(np.bitwise_and.reduceat(below.ones, start), np.bitwise_and.reduceat(below.zeros, start),
                            below.bucket[start], np.append(start, len(below.bucket))))


def _children(level: Level, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a member of ``a`` and one of ``b``; within one group, each pair once."""
    k = np.arange(FANOUT)
    left, right = level.start[a][:, None, None] + k[:, None], level.start[b][:, None, None] + k
    there = (left < level.start[a + 1][:, None, None]) & (right < level.start[b + 1][:, None, None]) & (left <= right)
    left, right = np.broadcast_arrays(left, right)
    return left[there], right[there]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking members ``a`` with ``b``; the label of a set is its first member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def linked_sets(values: np.ndarray, bucket: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the first member of the set it is linked to within its bucket.

    ``values`` (unsigned) must be sorted by bucket and Gray rank. All links are
    followed, but pairs of groups that are in one set already are not compared
    again, so a dense cluster does not cost the square of its size.
    """
    levels = build(values, bucket)
    label = np.arange(len(values))
    top = np.arange(len(levels[-1].bucket))
    waiting = [(len(levels) - 1, top, top)]
    while waiting:
        k, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting += [(k, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)][::-1]
            continue
        if k == 0:
            near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
            label = join_labels(label, a[near], b[near])
            continue
        least = most = label
        for level in levels[1:k + 1]:
            least, most = np.minimum.reduceat(least, level.start[:-1]), np.maximum.reduceat(most, level.start[:-1])
        open_ = ~((least[a] == most[b]) & (most[a] == least[b]))
        a, b = _children(levels[k], a[open_], b[open_])
        low = levels[k - 1]
        near = np.bitwise_count((low.ones[a] & low.zeros[b]) | (low.zeros[a] & low.ones[b])) <= max_bits
        waiting.append((k - 1, a[near], b[near]))
    return label
