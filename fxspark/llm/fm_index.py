"""A compressed full-text index over word sequences: an FM-index on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Counts and locates patterns in a text of whole numbers by backward search.

    Suffixes are ordered by their first ``context`` symbols only, which is exact
    for patterns up to that length. The transformed text is kept as one packed
    bit vector per bit of a symbol, with a running count for every 64 bits.
    """

    def __init__(self, text: np.ndarray, context: int = 16):
        self.order = self._sorted_suffixes(text, context)
        symbols = int(text.max(initial=0)) + 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        level = text[self.order - 1]
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (level >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            zeros = len(ones) - int(ones.sum())
            self.levels.append((bit, packed, counts, zeros))
            level = np.concatenate((level[~ones], level[ones]))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, context: int) -> np.ndarray:
        rank, width = text.astype(np.int64), 1
        while True:
            after = np.zeros_like(rank)
            if width < context:
                after[:-width] = rank[width:] + 1
            key = rank * (len(text) + int(text.max(initial=0)) + 2) + after
            order = np.argsort(key, kind="stable")
            if width >= context:
                return order
            ranked = key[order]
            rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
            width *= 2

    def _mapped(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, packed, counts, zeros in self.levels:
            inside = packed[place >> 6] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[place >> 6] + np.bitwise_count(inside)
            place = np.where(symbol >> bit & 1, zeros + ones, place - ones)
        return place

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with ``symbol`` followed by the patterns of the given ranges."""
        base = self.first[symbol] - self._mapped(symbol, np.zeros_like(low))
        return base + self._mapped(symbol, low), base + self._mapped(symbol, high)
