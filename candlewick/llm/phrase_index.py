"""A full-text index of word sequences: search backward through wavelet ranks, locate through sampled positions."""

from __future__ import annotations

import numpy as np

#: Every so many words of a sequence, its position is stored; a located match walks back to the nearest one.
SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; ``text`` has numbers >= 0.

    First as many words are compared as fit into 63 bits. Then that length is
    doubled, again and again, for those suffixes that are still equal to others.
    """
    n, bits = len(text), int(text.max(initial=0) + 1).bit_length()
    width = 63 // bits
    key = np.zeros(n, np.int64)
    for ahead in range(min(width, n)):
        key[:n - ahead] |= (text[ahead:].astype(np.int64) + 1) << (bits * (width - 1 - ahead))
    order = np.argsort(key)
    key, rank, slot = key[order], np.empty(n, np.int64), np.arange(n)
    while len(slot):
        new = np.ones(len(slot) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[order[slot]] = slot[new[:-1]][np.cumsum(new[:-1]) - 1]
        slot = slot[~(new[:-1] & new[1:])]
        at = order[slot]
        behind = np.where(at + width < n, rank[np.minimum(at + width, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + behind
        turn = np.argsort(key)
        order[slot], key = at[turn], key[turn]
        width *= 2
    return order


class Ranks:
    """Wavelet matrix: how often a symbol occurs before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.bits = range(max(1, int(size - 1).bit_length()) - 1, -1, -1)
        self.ones: list[np.ndarray] = []
        for bit in self.bits:
            one = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(one)]).astype(np.int32))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` leads in the last level, following the bits of ``symbol``."""
        for bit, ones in zip(self.bits, self.ones, strict=True):
            before = ones[at]
            at = np.where((symbol >> bit) & 1, len(ones) - 1 - ones[-1] + before, at - before)
        return at

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbols at positions ``at``."""
        found = np.zeros(len(at), np.int64)
        for ones in self.ones:
            before = ones[at]
            one = ones[at + 1] - before
            found = found * 2 + one
            at = np.where(one, len(ones) - 1 - ones[-1] + before, at - before)
        return found


class PhraseIndex:
    """Index of several word sequences laid end to end, of symbols from 1 to ``size`` - 1.

    ``starts`` holds where each sequence begins. No match spans two of them.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, size: int):
        runs = len(starts)
        # Before each sequence stands an end mark of its own (0 in the index), so that suffixes never compare beyond it.
        at = np.arange(len(symbols)) + np.searchsorted(starts, np.arange(len(symbols)), "right")
        text = np.zeros(len(symbols) + runs + 1, np.int64)
        text[at] = symbols
        mark = text == 0
        ranked = text + int(mark.sum())
        ranked[mark] = np.arange(mark.sum())
        order = suffix_order(ranked)
        before = text[order - 1]
        self.ranks = Ranks(before, size)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.base = self.ranks.down(np.arange(size), np.zeros(size, np.int64))
        self.rows = len(text)
        begins = np.repeat(starts, np.diff(np.append(starts, len(symbols))))
        position = np.full(len(text), -1)
        position[at] = np.where((np.arange(len(symbols)) - begins) % SAMPLE == 0, np.arange(len(symbols)), -1)
        self.sampled = position[order]

    def back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that begins one word earlier, with ``symbol``."""
        return self.smaller[symbol] + self.ranks.down(symbol, row) - self.base[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a matrix with a phrase in each row: phrase numbers and start positions of all occurrences."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.rows)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[which, column]
            low, high = self.back(symbol, low), self.back(symbol, high)
            there = low < high
            which, low, high = which[there], low[there], high[there]
        counts = high - low
        which = np.repeat(which, counts)
        row = np.arange(len(which)) + np.repeat(low - np.cumsum(counts) + counts, counts)
        position, steps, open_ = np.full(len(row), -1), 0, np.arange(len(row))
        while len(open_):
            found = self.sampled[row]
            position[open_[found >= 0]] = found[found >= 0] + steps
            open_, row = open_[found < 0], row[found < 0]
            row, steps = self.back(self.ranks.symbol(row), row), steps + 1
        return which, position
