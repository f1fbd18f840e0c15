"""Best segmentations of many short texts at once.

The forward Viterbi pass runs over all texts side by side: for each place in
them, arrays hold the best scores of all texts up to there. The pieces that end
at a place are found by walking backward through a tree of endings.
"""

from __future__ import annotations

import math
import random
import sys
from collections import defaultdict, deque
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

# Texts side by side: enough to make the calls cheap, few enough for their arrays to stay in the processor's cache.
TOGETHER = 8192
# A factor that spreads keys over all 64 bits, and those bits.
SPREAD = 0x9E3779B97F4A7C15
ALL_BITS = (1 << 64) - 1


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def every_character() -> str:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).tobytes().decode("utf-32-le", "surrogatepass")


class Lattices:
    """Pieces with ids and log-probabilities; ``spelled`` gives ids and score of a character that is no piece.

    The tree of endings is kept in arrays. A node's key is made of its parent and
    its character. Keys are hashed in small groups, each with a factor that
    gives all of them places of their own, so that one look finds a child.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], endings: dict, spelled: Callable[[str], tuple[tuple[int, ...], float]]):
        self.spelled, self.byte_score = spelled, spelled("\0")[1]
        numbers = {c: i for i, c in enumerate(sorted(set(chain.from_iterable(pieces))), 1)}
        self.characters = len(numbers) + 1
        self.numbers = np.zeros(sys.maxunicode + 1, np.int64)
        self.numbers[[ord(c) for c in numbers]] = list(numbers.values())
        # Node 0 is the root.
        keys, edges, lengths, waiting = [-1], [(0, -math.inf)], [1], deque([(0, 0, endings)])
        while waiting:
            node, length, nodes = waiting.popleft()
            for character, (edge, below) in nodes.items():
                if below:
                    waiting.append((len(keys), length + 1, below))
                keys.append(node * self.characters + numbers[character])
                edges.append(edge or (0, -math.inf))
                lengths.append(length + 1)
        self.keys, self.length = np.array(keys), np.array(lengths)
        self.piece, self.weight = np.array([e[0] for e in edges]), np.array([e[1] for e in edges])
        self._place(keys)
        self.last = self._children(np.zeros(self.characters, np.int64), np.arange(self.characters))

    def _place(self, keys: list[int]) -> None:
        bits, draw = len(keys).bit_length(), random.Random(0)
        self.group_shift, self.place_shift = 64 - max(bits - 1, 1), 64 - bits - 1
        self.factors, self.places = np.ones(1 << 64 - self.group_shift, np.uint64), np.zeros(1 << bits + 1, np.int64)
        groups = defaultdict(list)
        for node, key in enumerate(keys[1:], 1):
            groups[(key * SPREAD & ALL_BITS) >> self.group_shift].append((key, node))
        taken: set[int] = set()
        for group, members in sorted(groups.items(), key=lambda g: -len(g[1])):
            places: set[int] = set()
            while len(places) < len(members) or not taken.isdisjoint(places):
                factor = draw.getrandbits(64) | 1
                places = {(key * factor & ALL_BITS) >> self.place_shift for key, _ in members}
            taken |= places
            self.factors[group] = factor
            for key, node in members:
                self.places[(key * factor & ALL_BITS) >> self.place_shift] = node

    def _children(self, nodes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The child of each node for the character with that number; 0 if there is none."""
        keys = nodes * self.characters + numbers
        hashed = keys.view(np.uint64)
        factors = self.factors[(hashed * np.uint64(SPREAD) >> np.uint64(self.group_shift)).view(np.int64)]
        found = self.places[(hashed * factors >> np.uint64(self.place_shift)).view(np.int64)]
        return np.where(self.keys[found] == keys, found, 0)

    def best(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Ids and scores of the best segmentations, and how much less the second best score.

        The texts are stretches of the code points ``points``, none of them empty.
        """
        order = np.argsort(-lengths, kind="stable")
        scores, costs, sizes, units = np.empty(len(order)), np.empty(len(order)), [np.zeros(1, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, len(order), TOGETHER):
            some = order[at:at + TOGETHER]
            scores[some], costs[some], size, unit = self._side_by_side(points, starts[some], lengths[some])
            sizes.append(size)
            units.append(unit)
        ids, ends = self._ids(np.concatenate(units))
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        found = pa.ListArray.from_arrays(pa.array(ends[np.cumsum(np.concatenate(sizes))], pa.int32()), ids)
        return found.take(pa.array(back)), scores, costs

    def _side_by_side(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores, costs, numbers of units and units of texts that come longest first. A unit is an id, or -1 - a code point."""
        size, count = int(lengths[0]), len(lengths)
        text = points[np.minimum(starts + np.arange(size)[:, None], len(points) - 1)].astype(np.int64)
        numbers = self.numbers[text]
        # How many texts go on after each place.
        going = np.searchsorted(-lengths, -np.arange(size))
        first, second, into = np.zeros((size + 1, count)), np.full((size + 1, count), -math.inf), np.zeros((size, count), np.int64)
        for last, m in enumerate(going.tolist()):
            node = self.last[numbers[last, :m]]
            weight = self.weight[node]
            character = text[last, :m]
            unseen = np.isneginf(weight)
            weight = np.where(unseen, self.byte_score * (1 + (character > 0x7F) + (character > 0x7FF) + (character > 0xFFFF)), weight)
            top, next_, way = first[last + 1], second[last + 1], into[last]
            top[:m], next_[:m], way[:m] = first[last, :m] + weight, second[last, :m] + weight, np.where(unseen, 0, node)
            lanes = np.flatnonzero(node)
            node = node[lanes]
            for start in range(last - 1, -1, -1):
                child = self._children(node, numbers[start][lanes])
                there = np.flatnonzero(child)
                if not len(there):
                    break
                lanes, node = lanes[there], child[there]
                weight = self.weight[node]
                ends = np.flatnonzero(weight > -math.inf)
                at, weight = lanes[ends], weight[ends]
                score, other, best = first[start][at] + weight, second[start][at] + weight, top[at]
                better = score >= best
                next_[at] = np.where(better, np.maximum(best, other), np.maximum(next_[at], score))
                top[at] = np.maximum(best, score)
                way[at[better]] = node[ends[better]]
        used, left = np.zeros((size, count), bool), lengths.copy()
        for last in range(size - 1, -1, -1):
            here = np.flatnonzero(left[:going[last]] == last + 1)
            used[last, here] = True
            left[here] -= self.length[into[last, here]]
        units = np.where(into > 0, self.piece[into], -1 - text)
        each = np.arange(count)
        score = first[lengths, each]
        return score, score - second[lengths, each], used.sum(0), units.T[used.T]

    def _ids(self, units: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The ids of all units, and where those of each unit begin (one more for the end)."""
        unseen = units < 0
        characters, which = np.unique(-1 - units[unseen], return_inverse=True)
        spelled = pa.array([self.spelled(chr(c))[0] for c in characters], pa.list_(pa.int32()))
        counts = np.ones(len(units), np.int64)
        counts[unseen] = np.diff(spelled.offsets)[which]
        ids = np.repeat(units, counts)
        ids[np.repeat(unseen, counts)] = spelled.take(pa.array(which)).flatten()
        return pa.array(ids, pa.int32()), np.concatenate([[0], np.cumsum(counts)])
