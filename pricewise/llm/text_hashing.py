"""Hashes of words, word shingles and byte windows for whole Arrow batches of text.

A word is a run of bytes other than space and ASCII 9 to 13. All functions work on the
UTF-8 bytes of many rows at once: prefix sums of a polynomial give the hash of any byte
range in constant time, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once, which bounds the memory of a task; one longer row is taken alone.
SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 5
_WORD_SPACE = np.zeros(256, bool)
_WORD_SPACE[[32, *range(9, 14)]] = True
_CODES = np.random.RandomState(7).randint(0, 2**63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_PLACES = np.random.RandomState(11).randint(0, 2**63, 64, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``length`` places."""
    size = 1 << max(20, int(length).bit_length())
    return _powers(size)


def slices(table: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(table[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield table.slice(start, stop - start)
        start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of a text column and the offset of each row; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row (and the end) the number of words before it."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_WORD_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1]
    first[row_starts] = inside[row_starts]
    last = inside[:-1] & ~inside[1:]
    row_ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[row_ends] = inside[row_ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word with A-Z in lower case, and the number of words before each row."""
    starts, ends, counts = word_bounds(data, offsets)
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER_CODES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), counts


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of one text.

    A shorter text has its whole word sequence as its one shingle, and no words give none.
    """
    n = len(words)
    if not n:
        return words
    size = min(n, width)
    out = np.full(n - size + 1, size, np.uint64)
    for place in range(size):
        out += words[place:n - size + 1 + place] * _PLACES[place]
    return np.unique(mix(out))
