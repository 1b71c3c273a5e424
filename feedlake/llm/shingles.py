"""Word shingles of many texts at once, as 64-bit hashes.

The work is done with numpy over the UTF-8 bytes of an Arrow string column, so no Python object is
made per word.  Words are runs of bytes other than space and tab to carriage return, A-Z in lower
case.  A text with fewer words than a shingle has one shingle, its whole word sequence; a text
without words, or a null, has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18  # a worker needs, and keeps, about 30 times as much memory
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that each output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64; the table of the usual chunk size is kept."""
    if base in _powers and len(_powers[base]) >= size:
        return _powers[base][:size]
    table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
    table[0] = 1
    np.multiply.accumulate(table, out=table)
    if size <= 4 * CHUNK_BYTES:
        _powers[base] = table
    return table[:size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's first byte (one more for the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and each row's first word (one more for the end)."""
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power_table(BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * power_table(INVERSE, len(data))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each shingle of each row, repeats included, and each row's first shingle."""
    hashes, first = word_hashes(data, offsets)
    counts = np.diff(first)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(int(out_first[-1]), np.uint64)
    if len(hashes) >= words:
        joined = np.zeros(len(hashes) - words + 1, np.uint64)
        for k in range(words):
            joined = mix(joined + hashes[k:len(hashes) - words + 1 + k] + np.uint64(k + 1))
        full = counts >= words
        at = np.repeat(first[:-1][full] - out_first[:-1][full], sizes[full])
        places = np.flatnonzero(np.repeat(full, sizes))
        out[places] = joined[places + at]
    for row in np.flatnonzero((counts > 0) & (counts < words)):
        value = np.zeros(1, np.uint64)
        for k, word in enumerate(hashes[first[row]:first[row + 1]]):
            value = mix(value + word + np.uint64(1000 * int(counts[row]) + k))
        out[out_first[row]] = value[0]
    return out, out_first
