"""A compressed full-text index over word sequences.

The Burrows-Wheeler transform of the text is kept in a wavelet matrix of
packed bits.  Backward search extends many patterns by one word at a time and
gives how often each occurs, with copies of a sequence counted by weight.
"""

from __future__ import annotations

import numpy as np


class PackedBits:
    """Bits in 64-bit words with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position of ``at``."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Index of ``sequences`` of symbols from 1 up; each counts ``weights`` times."""

    def __init__(self, sequences: list[np.ndarray], weights: np.ndarray):
        lengths = np.array([len(s) + 1 for s in sequences])
        ends = np.cumsum(lengths) - 1
        text = np.zeros(int(lengths.sum()), np.int64)
        owner = np.repeat(np.arange(len(sequences)), lengths)
        text[text_mask := np.isin(np.arange(len(text)), ends, invert=True)] = np.concatenate(sequences)
        rank = text + len(sequences)
        rank[~text_mask] = np.arange(len(sequences))  # separators differ, so no suffix comparison passes one
        order, step = np.argsort(rank, kind="stable"), 1
        while True:
            follow = np.r_[rank[step:], np.full(min(step, len(text)), -1)][:len(text)] + 1
            key = rank * (len(text) + int(text.max()) + len(sequences) + 2) + follow
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
            if rank[order[-1]] == len(text) - 1:
                break
            step *= 2
        self.size = len(text)
        self.weight = np.r_[0, np.cumsum(np.asarray(weights, np.int64)[owner[order]])]
        self.first = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))  # suffixes that begin with a smaller symbol
        level_of = text[order - 1]
        self.levels: list[PackedBits] = []
        self.depth = max(1, int(text.max()).bit_length())
        for bit in reversed(range(self.depth)):
            ones = (level_of >> bit & 1).astype(np.uint8)
            self.levels.append(PackedBits(ones))
            level_of = np.r_[level_of[ones == 0], level_of[ones == 1]]
        start = np.zeros(int(text.max()) + 1, np.int64)
        symbols, at = np.unique(level_of, return_index=True)
        start[symbols] = at
        self.start = start

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns ``symbol + P`` from those of ``P``."""
        at = np.concatenate([low, high])
        both = np.concatenate([symbol, symbol])
        for bit, level in zip(reversed(range(self.depth)), self.levels):
            ones = level.ones(at)
            at = np.where(both >> bit & 1, level.zeros + ones, at - ones)
        at += (self.first[both] - self.start[both])
        return at[:len(low)], at[len(low):]

    def repeated_lengths(self, text: np.ndarray, ends: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each end in ``text``, the longest sequence up to there, of at most
        ``most`` symbols, that occurs twice or more."""
        found = np.zeros(len(ends), np.int64)
        live = np.flatnonzero(most > 0)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.size, np.int64)
        while len(live):
            low, high = self.extend(text[ends[live] - found[live] - 1], low, high)
            twice = self.weight[high] - self.weight[low] >= 2
            live, low, high = live[twice], low[twice], high[twice]
            found[live] += 1
            on = found[live] < most[live]
            live, low, high = live[on], low[on], high[on]
        return found
