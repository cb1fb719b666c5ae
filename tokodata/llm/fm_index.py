"""A compressed full-text index over sequences of numbers, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Counts how often a pattern occurs in a collection of sequences, reading the pattern from its end.

    The Burrows-Wheeler transform of the sequences is kept as a wavelet matrix:
    one bit vector for each bit of a symbol, packed into 64-bit words with a
    running count. Each search step narrows an interval of sorted suffixes.
    """

    def __init__(self, text: np.ndarray, weights: np.ndarray, longest: int) -> None:
        """text: symbols from 0 (which ends each sequence). weights: what an occurrence at each place counts. longest: of the patterns."""
        order = _sort_suffixes(text, longest)
        self.total = np.concatenate([[0], np.cumsum(weights[order])])
        symbols = int(text.max()) + 1
        starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])[:-1]
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        rest = text[order - 1]
        self.bits = max(1, (symbols - 1).bit_length())
        for shift in range(self.bits - 1, -1, -1):
            bit = (rest >> shift & 1).astype(bool)
            packed = np.packbits(np.pad(bit, (0, 64 - len(bit) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            zeros = int(len(bit) - bit.sum())
            self.levels.append((packed, before, zeros))
            rest = np.concatenate([rest[~bit], rest[bit]])
        self.shift = np.zeros(symbols, dtype=np.int64)
        self.shift = starts - self._follow(np.arange(symbols), np.zeros(symbols, dtype=np.int64))
        self.size = len(text)

    def _follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the symbol's first occurrence at or after each place is sorted to."""
        for k, (packed, before, zeros) in enumerate(self.levels):
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            place = np.where(symbol >> (self.bits - 1 - k) & 1, zeros + ones, place - ones)
        return place + self.shift[symbol]

    def longest_repeats(self, text: np.ndarray, end: np.ndarray, limit: np.ndarray, least: int) -> np.ndarray:
        """For each pattern end (a place in `text`, included), how far left it reaches, down to `limit`, while it counts `least` or more."""
        reached = end + 1
        low, high = np.zeros(len(end), dtype=np.int64), np.full(len(end), self.size, dtype=np.int64)
        active = np.arange(len(end))
        while len(active):
            symbol = text[reached[active] - 1]
            low, high = self._follow(symbol, low), self._follow(symbol, high)
            good = self.total[high] - self.total[low] >= least
            active, low, high = active[good], low[good], high[good]
            reached[active] -= 1
            more = reached[active] > limit[active]
            active, low, high = active[more], low[more], high[more]
        return reached


def _sort_suffixes(text: np.ndarray, longest: int) -> np.ndarray:
    """Order the suffixes by their first `longest` symbols at least, doubling the length compared each time."""
    rank, length, size = text.astype(np.int64), 1, len(text)
    while True:
        key = rank * (size + 1)
        key[:-length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        length *= 2
        if length >= longest:
            return order
        key = key[order]
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        if rank[order[-1]] == size - 1:
            return order
