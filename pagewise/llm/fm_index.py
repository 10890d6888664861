"""A compressed full-text index over sequences of whole numbers, searched for many patterns at once.

The Burrows-Wheeler transform of the indexed sequences is kept as a wavelet
matrix: one bit per symbol and level, with running counts per 64 bits.  Backward
search extends a pattern to the left, one symbol a step, and keeps the interval
of suffixes that start with it.  Every position carries a value, and the index
answers the smallest value within an interval.
"""

from __future__ import annotations

import numpy as np

# the bits below each bit of a word
_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions sorted by their next ``depth`` symbols at least."""
    n = len(symbols)
    rank, known = symbols.astype(np.int64), 1
    while True:
        later = np.zeros(n, np.int64)
        later[:n - known] = rank[known:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + later
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        ordered = key[order]
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        known *= 2
        if known >= depth or rank[order[-1]] == n - 1:
            return order


class FMIndex:
    """Index of ``symbols`` for patterns of at most ``depth`` symbols, with a value per position.

    Symbols count from 1; 0 separates sequences, ends the last one, and is no part of patterns.
    """

    def __init__(self, symbols: np.ndarray, values: np.ndarray, depth: int):
        n = self.size = len(symbols)
        order = suffix_order(symbols, depth)
        column = symbols[order - 1].astype(np.int64)
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        self.before = np.searchsorted(np.sort(symbols), np.arange(int(symbols.max(initial=0)) + 2))
        self.bits, self.counts, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (column >> level & 1).astype(np.uint8)
            packed = np.packbits(np.r_[bit, np.zeros(-n % 64 + 64, np.uint8)], bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int32)].astype(np.int32))
            self.zeros.append(n - int(bit.sum()))
            column = np.r_[column[bit == 0], column[bit == 1]]
        self.first = self._through(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))
        self.least = [values[order]]
        while 2 ** len(self.least) <= n:
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _through(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where positions of the transform lead when they follow a symbol through all levels."""
        right = (symbol[None, :] >> np.arange(self.levels - 1, -1, -1)[:, None] & 1).astype(bool)
        for goes_right, bits, counts, zeros in zip(right, self.bits, self.counts, self.zeros, strict=True):
            word = at >> 6
            ones = counts[word] + np.bitwise_count(bits[word] & _BELOW[at & 63])
            at = np.where(goes_right, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with a symbol put before them; all symbols must occur in the index."""
        both = self._through(np.r_[symbol, symbol], np.r_[low, high]) - np.tile(self.first[symbol] - self.before[symbol], 2)
        return both[:len(symbol)], both[len(symbol):]

    def smallest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest value of each interval, none of which may be empty."""
        step = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), self.least[0].dtype)
        for level in np.unique(step):
            at = step == level
            row = self.least[level]
            found[at] = np.minimum(row[low[at]], row[high[at] - 2 ** int(level)])
        return found
