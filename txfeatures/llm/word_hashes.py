"""64-bit hashes of words and word windows, computed over whole texts with numpy."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


@functools.lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@functools.lru_cache(maxsize=2)
def byte_table(lower: bool) -> np.ndarray:
    """A random value for each byte, the same for A-Z and a-z if ``lower``; 0 for white space."""
    table = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
    if lower:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """The hash of every word of ``text`` in order; words end at ASCII white space only."""
    values = byte_table(lower)[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    inside = np.concatenate([[False], values != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(16, len(values).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every window of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(1 << max(16, len(words).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)])
    return mixed((sums[size:] - sums[:-size]) * down[:n])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word windows of a lower-cased text; a shorter text is one window."""
    words = word_hashes(text, lower=True)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
