"""A compressed full-text index over short integer texts, searched many at a time.

The Burrows-Wheeler transform is stored as a wavelet matrix: one packed bit
vector per bit of the alphabet, with running counts every 64 bits.  Searches
run backwards, one symbol a step, for all query texts together.  When a match
cannot grow to the left, it gives up symbols on its right until it can, so one
sweep yields the matching statistics of every position.
"""

from __future__ import annotations

import numpy as np

#: Texts are sorted by this many symbols at least, and by as many as the longest one has.
DEPTH = 64


class BitVector:
    """Bits with constant-time counts of the set bits before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of the texts ``symbols[bounds[i]:bounds[i + 1]]`` (symbols from 1), each counted ``times[i]``."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, times: np.ndarray):
        size = np.diff(bounds)
        self.texts = np.zeros(len(symbols) + len(size) + 1, np.int32)  # a 0 after each text, and one before all
        owner = np.repeat(np.arange(len(size)), size)
        self.texts[np.arange(len(symbols)) + owner + 1] = symbols
        self.stops = bounds[1:] + np.arange(len(size)) + 1
        ranks, width = [self.texts], 1
        while width < max(DEPTH, size.max(initial=0)):
            rank = ranks[-1].astype(np.uint64)
            ahead = np.zeros_like(rank)
            ahead[:-width] = rank[width:]
            pair = rank << np.uint64(32) | ahead
            order = np.argsort(pair)
            pair = pair[order]
            dense = np.zeros(len(order), np.int32)
            dense[order[1:]] = np.cumsum(pair[1:] != pair[:-1])
            ranks.append(dense)
            width *= 2
        self._measure(order, ranks[:-1])
        weight = np.zeros(len(self.texts), np.int64)
        weight[1:] = np.append(np.repeat(times, size + 1), 0)[:len(self.texts) - 1]
        self.weight = np.append(0, np.cumsum(weight[order]))
        self._build(self.texts[order - 1])

    def _measure(self, order: np.ndarray, ranks: list[np.ndarray]) -> None:
        """Common prefix lengths of neighbours, and their minima over 1, 2, 4 ... neighbours."""
        n = len(order)
        shared = np.zeros(n - 1, np.int64)
        for k in range(len(ranks) - 1, -1, -1):
            a, b = order[1:] + shared, order[:-1] + shared
            inside = np.maximum(a, b) < n
            a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
            shared += (inside & (ranks[k][a] == ranks[k][b])) << k
        self.shared = np.zeros(n + 1, np.min_scalar_type(-(1 << len(ranks))))  # shared[i]: between suffixes i - 1 and i
        self.shared[1:-1] = shared
        self.least = [self.shared]
        while 2 ** len(self.least) <= n:
            last, step = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _build(self, symbols: np.ndarray) -> None:
        self.levels: list[tuple[int, BitVector, int]] = []
        counts = np.bincount(symbols)
        self.first = np.append(0, np.cumsum(counts))
        low = np.zeros(len(counts), np.int64)
        names = np.arange(len(counts))
        for bit in range(int(len(counts) - 1).bit_length() - 1, -1, -1):
            bits = (symbols >> bit & 1).astype(bool)
            vector, zeros = BitVector(bits), int(len(bits) - bits.sum())
            self.levels.append((bit, vector, zeros))
            ones = vector.ones(low)
            low = np.where(names >> bit & 1, zeros + ones, low - ones)
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        self.low = low

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes before ``at`` that follow ``symbol`` end, once it is put in front."""
        start = at
        for bit, vector, zeros in self.levels:
            ones = vector.ones(start)
            start = np.where(symbol >> bit & 1, zeros + ones, start - ones)
        return self.first[symbol] + start - self.low[symbol]

    def _widen(self, low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of all suffixes sharing ``depth`` symbols with those in ``[low, high)``."""
        low, high = low.copy(), high.copy()
        for k in range(len(self.least) - 1, -1, -1):
            table, step = self.least[k], 2 ** k
            at = low - step + 1
            low -= ((at >= 0) & (table[np.maximum(at, 0)] >= depth)) * step
            high += ((high < len(table)) & (table[np.minimum(high, len(table) - 1)] >= depth)) * step
        return np.where(depth > 0, low, 0), np.where(depth > 0, high, len(self.texts))

    def matching_statistics(self, least_times: int = 2) -> np.ndarray:
        """For each position of each indexed text, the longest string from there found ``least_times`` times."""
        longest = np.zeros(len(self.texts), np.int64)
        at = self.stops.copy()
        low, high = np.zeros_like(at), np.full_like(at, len(self.texts))
        depth = np.zeros_like(at)
        active = np.flatnonzero(self.texts[at - 1] > 0)
        while len(active):
            a, d, lo, hi = at[active], depth[active], low[active], high[active]
            symbol = self.texts[a - 1]
            both = self._step(np.concatenate((symbol, symbol)), np.concatenate((lo, hi)))
            new_lo, new_hi = both[:len(a)], both[len(a):]
            grows = self.weight[new_hi] - self.weight[new_lo] >= least_times
            moved = grows | (d == 0)  # a symbol without a second place matches nothing
            shorter = np.maximum(self.shared[lo], self.shared[hi]).astype(np.int64)
            shorter = np.where(moved, 0, np.minimum(shorter, d - 1))
            stuck = np.flatnonzero(~moved)
            if len(stuck):
                lo[stuck], hi[stuck] = self._widen(lo[stuck], hi[stuck], shorter[stuck])
            lo, hi = np.where(grows, new_lo, lo), np.where(grows, new_hi, hi)
            d = np.where(grows, d + 1, shorter)
            a = a - moved
            longest[a[moved]] = d[moved]
            at[active], depth[active], low[active], high[active] = a, d, lo, hi
            active = active[self.texts[a - 1] > 0]
        return np.delete(longest, np.append(0, self.stops))
