"""Positions of texts on a Hilbert curve through a few random projections of their words."""

from __future__ import annotations

import numpy as np

from feedlake.llm.shingles import word_hashes

DIMENSIONS, BITS = 4, 12
GAIN = 4.0  # spreads the means of a text's projections, which lie near 0, over the grid


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place along the Hilbert curve of each row of grid coordinates (0 to 2 ** bits - 1).

    The coordinates are first turned into the curve's own frame, from the coarsest bit to the
    finest, and then Gray-decoded; their bits, interleaved, are the key.
    """
    x = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k in range(len(x)):
            inverted = (x[k] & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[k]) & below)
            x[0] = np.where(inverted, x[0] ^ below, x[0] ^ swapped)
            if k:
                x[k] = x[k] ^ swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for k in range(len(x)):
            key = (key << 1) | (((x[k] ^ turn) >> level) & 1)
    return key


def text_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The curve key of each text: its hashed word counts, projected at random to four dimensions."""
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    full = counts > 0
    means = np.zeros((len(counts), DIMENSIONS))
    if full.any():
        for k in range(DIMENSIONS):
            values = ((words >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.float64) / 32767.5 - 1
            means[full, k] = np.add.reduceat(values, first[:-1][full]) / counts[full]
    cells = (np.tanh(GAIN * means) + 1) / 2 * ((1 << BITS) - 1)
    return hilbert_key(cells.astype(np.int64))
