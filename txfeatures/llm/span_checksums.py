"""CRC-32 checksums of many spans of one byte buffer at once.

CRC-32 is linear over bits: up to a constant for the length, the checksum of a span is the exclusive or of one
contribution per byte, which depends on the byte and its distance from the span's end. The contributions come
from a table of byte by distance, and ``bitwise_xor.reduceat`` folds each span. Spans longer than the table are
folded block by block.
"""

from __future__ import annotations

import functools

import numpy as np

#: The generator polynomial of CRC-32, lowest bit first.
POLYNOMIAL = 0xEDB88320
#: Distances from the end that the table covers, and the block length of longer spans.
REACH = 64
#: Bytes of spans that are looked up at once; bounds the memory of the look-up.
PORTION = 1 << 20
ONES = np.uint32(0xFFFFFFFF)


@functools.cache
def contributions() -> np.ndarray:
    """``REACH`` x 256 table: what a byte adds to the checksum when so many bytes follow it."""
    rows = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rows = np.where(rows & 1, (rows >> 1) ^ np.uint32(POLYNOMIAL), rows >> 1).astype(np.uint32)
    table = [rows]
    for _ in range(REACH - 1):
        table.append(rows[table[-1] & 0xFF] ^ (table[-1] >> 8))
    return np.stack(table)


def moved(values: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """``values`` after as many further zero bytes as ``shift`` (4 x 256) stands for."""
    return (shift[0][values & 0xFF] ^ shift[1][(values >> 8) & 0xFF] ^ shift[2][(values >> 16) & 0xFF]
            ^ shift[3][values >> 24])


@functools.cache
def block_shift(doubled: int) -> np.ndarray:
    """The shift by ``REACH * 2**doubled`` zero bytes."""
    if doubled:
        half = block_shift(doubled - 1)
        return np.stack([moved(row, half) for row in half])
    one = contributions()[0]
    shift = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    for _ in range(REACH):
        shift = one[shift & 0xFF] ^ (shift >> 8)
    return shift


@functools.cache
def length_constants() -> np.ndarray:
    """Checksums of 0 to ``REACH`` zero bytes."""
    one, value, out = contributions()[0], ONES, [0]
    for _ in range(REACH):
        value = one[value & 0xFF] ^ (value >> np.uint32(8))
        out.append(value ^ ONES)
    return np.array(out, np.uint32)


def long_checksum(data: np.ndarray) -> int:
    """The checksum of one span of more than ``REACH`` bytes: whole blocks, folded in pairs."""
    filled = np.zeros(-(-len(data) // REACH) * REACH, np.uint8)  # zeros in front add nothing
    filled[len(filled) - len(data):] = data
    first = len(filled) - len(data)
    filled[first:first + 4] ^= 0xFF
    table = contributions()[::-1]
    values = np.bitwise_xor.reduce(table[np.arange(REACH), filled.reshape(-1, REACH)], axis=1)
    doubled = 0
    while len(values) > 1:
        if len(values) % 2:
            values = np.concatenate([np.zeros(1, np.uint32), values])
        values = moved(values[::2], block_shift(doubled)) ^ values[1::2]
        doubled += 1
    return int(values[0] ^ ONES)


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span ``data[start:end]`` of a byte array."""
    out = np.zeros(len(starts), np.uint32)
    sizes = ends - starts
    long = sizes > REACH
    for i in np.flatnonzero(long):
        out[i] = long_checksum(data[starts[i]:ends[i]])
    short = np.flatnonzero((sizes > 0) & ~long)
    table, constants = contributions().ravel(), length_constants()
    total = np.cumsum(sizes[short])
    cuts = np.searchsorted(total, np.arange(PORTION, (int(total[-1]) if len(total) else 0) + PORTION, PORTION))
    for part in np.split(short, np.unique(cuts)):
        if len(part):
            n = sizes[part]
            offsets = np.cumsum(n) - n
            left = np.repeat((offsets + n - 1).astype(np.int32), n) - np.arange(int(n.sum()), dtype=np.int32)
            at = np.repeat(ends[part] - 1, n) - left
            out[part] = np.bitwise_xor.reduceat(table[left * 256 + data[at]], offsets) ^ constants[n]
    return out
