"""A compressed full-text index over sequences of words: a wavelet matrix of the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector that counts its ones before any place, from packed words and a running total."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.uint32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below).astype(np.int64)


class FmIndex:
    """Finds sequences in a text of symbols 1 to n; 0 separates its parts.

    Suffixes are sorted by their first `depth` symbols, which is all that a search for up to
    `depth` symbols needs."""

    def __init__(self, text: np.ndarray, depth: int):
        text = text.astype(np.int64)
        rank, known = text, 1
        order = np.argsort(rank, kind="stable")
        while known < depth:
            after = np.zeros_like(rank)
            after[:-known] = rank[known:] + 1
            key = rank * (int(rank.max(initial=0)) + 2) + after
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]])[:len(key)])
            known *= 2
        self.suffixes = order
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        last = text[order - 1]
        self.levels = []
        for level in reversed(range(max(1, int(text.max(initial=0)).bit_length()))):
            bits = (last >> level) & 1 == 1
            self.levels.append((level, _Bits(bits)))
            last = np.concatenate([last[~bits], last[bits]])
        self.origin = self._descend(np.arange(len(self.starts) - 1), np.zeros(len(self.starts) - 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> level) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with `symbol` followed by what the given ranges begin with."""
        move = self.starts[symbol] - self.origin[symbol]
        return move + self._descend(symbol, first), move + self._descend(symbol, last)
