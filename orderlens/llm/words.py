"""Word positions and word hashes of whole Arrow batches, computed with NumPy.

A word is a run of characters other than space, tab, newline, vertical tab, form feed
and carriage return. Hashes are 64 bits wide and do not depend on where a word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACES = np.array([32, 9, 10, 11, 12, 13])

_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[SPACES] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse for i < n, modulo 2 ** 64."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, step in (("up", BASE), ("down", INVERSE)):
            row = np.full(size, step, np.uint64)
            row[0] = 1
            _powers[name] = np.cumprod(row, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some consecutive documents.

    ``first[i]:first[i + 1]`` are the words of document ``i``; ``start`` and ``end`` are
    byte offsets into ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, skip: np.ndarray | int = 0, length: int | None = None) -> np.ndarray:
        """Hash of each word, or of at most ``length`` bytes of it."""
        start = self.start + skip
        end = self.end if length is None else np.minimum(self.end, start + length)
        _, down = powers(len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * down[start])


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, lower: bool = False, is_space: np.ndarray = IS_SPACE) -> Iterator[tuple[int, Words]]:
    """Yield (row of the first document, its and the next documents' words).

    Documents come in slices of about SLICE_BYTES, so the arrays stay small whatever the
    batch holds; a longer document is a slice of its own.
    """
    data, at = texts_of(column)
    low = 0
    while low < len(at) - 1:
        high = max(low + 1, int(np.searchsorted(at, at[low] + SLICE_BYTES, "right")) - 1)
        part, offsets = data[at[low] : at[high]], at[low : high + 1] - at[low]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~is_space[part]
        step = np.diff(inside)
        begins, ends = step[:-1] == 1, step[1:] == -1
        edge = offsets[1:-1]
        edge = edge[(edge > 0) & (edge < len(part))]
        joined = edge[(inside[edge] == 1) & (inside[edge + 1] == 1)]
        begins[joined] = True
        ends[joined - 1] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, _ = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((LOWER_CODES if lower else BYTE_CODES)[part] * up[:-1], out=sums[1:])
        yield low, Words(part, start, end, np.searchsorted(start, offsets), sums)
        low = high


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive values; order matters."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * BASE + words[i : i + n]
    return mix(total)
