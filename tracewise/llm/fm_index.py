"""An FM-index over word sequences: count and locate phrases by backward search.

Sequences are arrays of word numbers from 1 up; 0 parts one run of words from
the next, and no phrase crosses it.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit plane per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.planes = []
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.planes.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its ``end``."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.planes:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions sorted by the suffix that starts there, up to the run's end, by prefix doubling."""
    n = len(symbols)
    parts = np.flatnonzero(symbols == 0)
    # Each separator sorts as a symbol of its own, before all words.
    rank = symbols.astype(np.int64) + len(parts)
    rank[parts] = np.arange(len(parts))
    step = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-step or None] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Index of one shard: Burrows-Wheeler transform in a wavelet matrix, and sampled positions."""

    def __init__(self, symbols: np.ndarray, alphabet: int, sample: int = 8):
        symbols = np.concatenate((symbols, [0])).astype(np.int64)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.matrix = WaveletMatrix(self.last, alphabet)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet))))
        # The start of each run is always sampled, so no walk leaves its run.
        self.sampled = (order % sample == 0) | (self.last == 0)
        self.position = order[self.sampled]
        self.slot = np.cumsum(self.sampled) - 1

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.matrix.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of equally long phrases, one per line of ``phrases``."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            low[alive] = self._back(symbol[alive], low[alive])
            high[alive] = self._back(symbol[alive], high[alive])
            alive = alive[high[alive] > low[alive]]
            if not len(alive):
                break
        high = np.maximum(high, low)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions where the suffixes of ``rows`` start."""
        found = np.empty(len(rows), np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            at = rows[walking]
            done = self.sampled[at]
            found[walking[done]] = self.position[self.slot[at[done]]] + steps
            walking, at = walking[~done], at[~done]
            rows = rows.copy() if steps == 0 else rows
            rows[walking] = self._back(self.last[at], at)
            steps += 1
        return found
