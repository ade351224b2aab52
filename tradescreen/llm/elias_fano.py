"""Elias-Fano coding of sorted numbers in NumPy arrays, with batch access and search.

The low bits of each number are stored as they are. The high bits are stored as
a bit vector that has, for each number in turn, a one after as many zeros as the
high part has grown. Counts of ones per 64 bits let both be found directly.
"""

from __future__ import annotations

import numpy as np

ONE, BYTE = np.uint64(1), np.uint64(8)


def encode(values: np.ndarray, universe_bits: int) -> dict[str, np.ndarray]:
    """Arrays that hold sorted ``values`` below ``2 ** universe_bits`` (at most 2 ** 57 per value kept)."""
    count = len(values)
    width = min(56, max(0, universe_bits - max(1, count).bit_length()))
    values = values.astype(np.uint64)
    high = (values >> np.uint64(width)).astype(np.int64)
    bits = np.zeros((int(high[-1]) if count else 0) + count + 64, np.uint8)
    bits[high + np.arange(count)] = 1
    bits = np.concatenate([bits, np.zeros(-len(bits) % 64, np.uint8)])
    upper = np.packbits(bits, bitorder="little").view("<u8")
    ones = np.concatenate([[0], np.cumsum(np.bitwise_count(upper), dtype=np.int64)])
    low = np.zeros((count, width), np.uint8)
    for bit in range(width):
        low[:, bit] = (values >> np.uint64(bit)) & ONE
    packed = np.concatenate([np.packbits(low.ravel(), bitorder="little"), np.zeros(16, np.uint8)])
    return {"low": packed, "upper": upper, "ones": ones, "shape": np.array([count, width], np.int64)}


def _low(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    width = int(code["shape"][1])
    words = np.ndarray((len(code["low"]) - 7,), "<u8", code["low"], strides=(1,))
    bit = at * width
    return words[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << width) - 1)


def _select(code: dict[str, np.ndarray], number: np.ndarray, ones: bool) -> np.ndarray:
    """Positions of the given ones or zeros (counted from 0) in the upper bits."""
    before = code["ones"] if ones else 64 * np.arange(len(code["ones"])) - code["ones"]
    word = np.minimum(np.searchsorted(before, number, "right") - 1, len(code["upper"]) - 1)
    left = number - before[word]
    bits = code["upper"][word] if ones else ~code["upper"][word]
    position = 64 * word
    for half in (32, 16, 8, 4, 2, 1):
        there = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
        skip = left >= there
        left = left - np.where(skip, there, 0)
        bits = np.where(skip, bits >> np.uint64(half), bits)
        position = position + np.where(skip, half, 0)
    return position


def access(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The numbers at the given places."""
    high = _select(code, at, ones=True) - at
    return high.astype(np.uint64) << np.uint64(code["shape"][1]) | _low(code, at)


def find(code: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """The place of each value, -1 where it is not held."""
    count, width = (int(x) for x in code["shape"])
    found = np.full(len(values), -1, np.int64)
    if not count:
        return found
    high = (values >> np.uint64(width)).astype(np.int64)
    low = values & np.uint64((1 << width) - 1)
    rows = np.flatnonzero(high < 64 * len(code["upper"]) - count)
    # numbers with this high part stand between two zeros of the upper bits
    start = np.where(high[rows] > 0, _select(code, np.maximum(high[rows] - 1, 0), ones=False) - high[rows] + 1, 0)
    end = np.minimum(_select(code, high[rows], ones=False) - high[rows], count)
    while len(rows):
        inside = start < end
        rows, start, end = rows[inside], start[inside], end[inside]
        held = _low(code, start)
        found[rows[held == low[rows]]] = start[held == low[rows]]
        more = held < low[rows]
        rows, start, end = rows[more], start[more] + 1, end[more]
    return found
