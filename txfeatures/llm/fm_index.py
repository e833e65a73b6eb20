"""A compressed full-text index over word sequences, with batched backward search."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Symbols by bit levels, each a packed bit string with counts per 64 bits.

    The nodes of a level stand side by side in one string: zeros first, then ones.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels, current = [], symbols
        for bit in range(max(1, int(symbols.max()).bit_length()))[::-1]:
            ones = (current >> bit) & 1
            packed = np.packbits(ones.astype(np.uint8), bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((bit, words, before, int(len(ones) - ones.sum())))
            current = np.concatenate([current[ones == 0], current[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the given end, for many pairs at once."""
        starts, ends = np.zeros_like(ends), ends.copy()
        for bit, words, before, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            for at in (starts, ends):
                block = at >> 6
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[block] + np.bitwise_count(words[block] & mask)
                at[:] = np.where(one, zeros + ones, at - ones)
        return ends - starts


class FMIndex:
    """Index of word sequences for matches of exactly ``size`` words.

    Suffixes are sorted by their first ``size`` words or more, which is all that such matches need.
    ``owners`` gives each sequence a number; a match reports the least number that has it.
    """

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray, size: int):
        self.size = size
        lengths = np.array([len(s) for s in sequences])
        _, codes = np.unique(np.concatenate(sequences), return_inverse=True)
        # A separator (0) ends each sequence.
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.lengths = lengths
        text = np.zeros(int((lengths + 1).sum()), np.int64)
        text[np.arange(len(codes)) + np.repeat(np.arange(len(lengths)), lengths)] = codes + 1
        self.text = text

        ranks, depth = {1: text}, 1
        while depth < size:
            ranks[2 * depth] = self.joined(ranks[depth], ranks[depth], depth)
            depth *= 2
        order = np.argsort(ranks[depth], kind="stable")
        self.tree = WaveletTree(text[order - 1])
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.shorter = self.bounds(self.prefix_rank(ranks, size - 1)[order])
        first, _ = self.bounds(self.prefix_rank(ranks, size)[order])
        heads = np.flatnonzero(first == np.arange(len(text)))
        owner = np.repeat(owners, lengths + 1)[order]
        self.least = np.zeros(len(text), owner.dtype)
        self.least[heads] = np.minimum.reduceat(owner, heads)

    @staticmethod
    def joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        """Rank of every suffix by ``left``, then by ``right`` as it stands ``shift`` words on."""
        later = np.zeros_like(right)
        later[:len(right) - shift] = right[shift:] + 1
        return np.unique(left * (int(right.max()) + 2) + later, return_inverse=True)[1]

    def prefix_rank(self, ranks: dict[int, np.ndarray], size: int) -> np.ndarray:
        """Rank of every suffix by exactly its first ``size`` words, put together from powers of two."""
        done, out = 0, np.zeros(len(self.text), np.int64)
        for depth in sorted(ranks, reverse=True):
            if size & depth:
                out = self.joined(out, ranks[depth], done) if done else ranks[depth]
                done += depth
        return out

    @staticmethod
    def bounds(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place in suffix order, begin and end of the stretch with an equal rank."""
        heads = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]]))
        sizes = np.diff(np.append(heads, len(ranks)))
        return np.repeat(heads, sizes), np.repeat(heads + sizes, sizes)

    def step(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One backward step: the suffixes that begin with ``symbols`` and go on as before."""
        base = self.below[symbols]
        return base + self.tree.rank(symbols, low), base + self.tree.rank(symbols, high)

    def least_owners(self) -> list[np.ndarray]:
        """For every window of each indexed sequence, the least owner of an equal window.

        All sequences are streamed together from right to left. A full match is cut back to its first
        ``size`` - 1 words before the next step, so each window costs one step.
        """
        windows = self.lengths - self.size + 1
        out = [np.zeros(max(0, n), self.least.dtype) for n in windows]
        live = np.flatnonzero(windows > 0)
        at = self.starts[live] + self.lengths[live]
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.text), np.int64)
        for done in range(1, int(self.lengths.max(initial=0)) + 1):
            if done > self.size:
                keep = self.lengths[live] >= done
                live, at, low = live[keep], at[keep], low[keep]
                low, high = self.shorter[0][low], self.shorter[1][low]
            at = at - 1
            low, high = self.step(self.text[at], low, high)
            if done >= self.size:
                for k, owner in zip(live, self.least[low]):
                    out[k][self.lengths[k] - done] = owner
        return out
