"""Simple-8b: integers packed into 64-bit words with NumPy.

The top four bits of a word select how many values share its other 60 bits. Values are
coded in blocks of BLOCK; each block begins a new word, so blocks decode independently.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values per word and bits per value, by selector. The last one is the escape for values
#: that are too wide to share a word.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack values below 2 ** 60. Returns the words and each block's first word, plus the end."""
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(1, np.uint32)
    if int(values.max()) >= 1 << 60:
        raise ValueError("Simple-8b holds values below 2 ** 60")
    row = BLOCK + int(COUNTS[0])
    padded = np.zeros((blocks, row), np.uint64)
    tail = len(values) - (blocks - 1) * BLOCK
    padded[:-1, :BLOCK] = values[: (blocks - 1) * BLOCK].reshape(-1, BLOCK)
    padded[-1, :tail] = values[(blocks - 1) * BLOCK :]
    selector = _selectors(padded)
    at, end = np.zeros(blocks, np.int64), np.full(blocks, BLOCK)
    end[-1] = tail
    live, steps = np.arange(blocks), []
    while len(live):
        chosen = selector[live, at[live]]
        steps.append((live, at[live], chosen))
        at[live] += COUNTS[chosen]
        live = live[at[live] < end[live]]
    block = np.concatenate([s[0] for s in steps])
    order = np.argsort(block, kind="stable")
    place = (block * row + np.concatenate([s[1] for s in steps]))[order]
    chosen = np.concatenate([s[2] for s in steps])[order]
    words = chosen.astype(np.uint64) << np.uint64(60)
    flat = padded.reshape(-1)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        packed = words[rows]
        for k in range(COUNTS[s]):
            packed |= flat[place[rows] + k] << np.uint64(k * WIDTHS[s])
        words[rows] = packed
    return words, np.searchsorted(block[order], np.arange(blocks + 1)).astype(np.uint32)


def _selectors(padded: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs the most values from there on."""
    best = np.full(padded.shape, len(COUNTS) - 1, np.int8)
    for low in range(0, len(padded), 32):
        joint, width = padded[low : low + 32].ravel(), 1
        joint = joint.astype(np.uint32) if joint.max() >> np.uint64(32) == 0 else joint.copy()
        chosen = best[low : low + 32].reshape(-1)
        for s in range(len(COUNTS) - 2, -1, -1):
            while width < COUNTS[s]:
                step = min(width, int(COUNTS[s]) - width)
                joint[:-step] |= joint[step:]
                width += step
            fits = joint >> joint.dtype.type(WIDTHS[s]) == 0
            if not fits.any():
                break
            chosen[fits] = s
    return best


def decode(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` packed."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    place = np.cumsum(counts) - counts
    blocks = len(starts) - 1
    if not blocks:
        return np.zeros(0, np.uint64)
    shift = np.arange(blocks) * BLOCK - place[starts[:-1]]
    place = place + np.repeat(shift, np.diff(starts.astype(np.int64)))
    limit = np.repeat(np.minimum((np.arange(blocks) + 1) * BLOCK, n), np.diff(starts.astype(np.int64)))
    out = np.zeros(n, np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            to = place[rows] + k
            ok = to < limit[rows]
            out[to[ok]] = (words[rows][ok] >> np.uint64(k * WIDTHS[s])) & mask
    return out
