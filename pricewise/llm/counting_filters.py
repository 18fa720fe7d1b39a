"""Counting quotient filters: compact exact counters of 64-bit keys that merge in key order.

Keys are first permuted invertibly, which spreads them evenly. The high bits of a permuted key then
name its slot (the quotient) and the rest is kept in full (the remainder), so nothing is lost and a key
can be read back. Slots are stored as the number of keys in each, about one, and a counter takes one byte
unless it is large. The first bits of the quotient also tell which shard of the key space a filter
covers; filters of one shard from different tasks are merged like sorted lists.
"""

from __future__ import annotations

import struct

import numpy as np

from pricewise.llm.text_hashing import mix

_HEADER = struct.Struct("<IBBI")
_LARGE = 255


def permute(keys: np.ndarray) -> np.ndarray:
    """Spread keys over all 64-bit values; no two keys meet."""
    return mix(keys)


def restore(values: np.ndarray) -> np.ndarray:
    """The keys of permuted values."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        x ^= (x >> np.uint64(shift)) ^ (x >> np.uint64(2 * shift))
        x *= np.uint64(pow(factor, -1, 1 << 64))
    return x


def write_filter(values: np.ndarray, counts: np.ndarray, shard_bits: int) -> bytes:
    """Store sorted distinct permuted values of one shard with their counts; at least one value."""
    slots = len(values).bit_length()
    rest = 64 - shard_bits - slots
    own = values & np.uint64((1 << 64 - shard_bits) - 1)
    runs = np.bincount((own >> np.uint64(rest)).astype(np.int64), minlength=1 << slots)
    runs = runs.astype(np.min_scalar_type(int(runs.max())))
    remainders = (own & np.uint64((1 << rest) - 1)).view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)]
    large = np.flatnonzero(counts >= _LARGE)
    return b"".join([_HEADER.pack(len(values), slots, runs.itemsize, len(large)), runs.tobytes(), remainders.tobytes(),
                     np.minimum(counts, _LARGE).astype(np.uint8).tobytes(), large.astype(np.uint32).tobytes(), counts[large].astype(np.int64).tobytes()])


def read_filter(data: bytes, shard: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted permuted values of a filter and their counts."""
    size, slots, width, large = _HEADER.unpack_from(data)
    rest = 64 - shard_bits - slots
    step, at = -(-rest // 8), _HEADER.size
    runs = np.frombuffer(data, f"u{width}", 1 << slots, at)
    at += runs.nbytes
    values = np.zeros((size, 8), np.uint8)
    values[:, :step] = np.frombuffer(data, np.uint8, size * step, at).reshape(size, step)
    at += size * step
    counts = np.frombuffer(data, np.uint8, size, at).astype(np.int64)
    at += size
    counts[np.frombuffer(data, np.uint32, large, at)] = np.frombuffer(data, np.int64, large, at + 4 * large)
    quotients = np.repeat(np.arange(1 << slots, dtype=np.uint64), runs) | np.uint64(shard << slots)
    return values.view(np.uint64).ravel() | quotients << np.uint64(rest), counts


def merge_counts(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted values and add up the counts of equal ones."""
    values, counts = (np.concatenate(part) for part in zip(*filters))
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[first], np.add.reduceat(counts[order], first)
