"""Exact counters of whole numbers, stored as counting quotient filters.

An invertible permutation spreads the keys evenly over all numbers of so many
bits. The upper bits of a permuted key, its quotient, are stored in unary, as
steps from one key to the next: about two bits a key. The rest, its remainder,
is stored in full, so no two keys are ever confused. Only keys that occur more
than once have a counter. Filters are sorted, and merging them adds the
counters of equal keys.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

FACTOR = 0xD6E8FEB86659FD93
INVERSE = pow(FACTOR, -1, 1 << 64)


def _mixed(keys: np.ndarray, factor: int, bits: int) -> np.ndarray:
    half, mask = np.uint64((bits + 1) // 2), np.uint64((1 << bits) - 1)
    x = (keys ^ keys >> half) * np.uint64(factor) & mask
    return x ^ x >> half


def permuted(keys: np.ndarray, bits: int = 64) -> np.ndarray:
    """Every key of at most ``bits`` bits as another one, spread evenly."""
    return _mixed(keys, FACTOR, bits)


def restored(keys: np.ndarray, bits: int = 64) -> np.ndarray:
    """The keys that ``permuted`` has turned into ``keys``."""
    return _mixed(keys, INVERSE, bits)


def packed(keys: np.ndarray, counts: np.ndarray, bits: int = 64) -> bytes:
    """The filter of permuted keys of at most ``bits`` bits, ascending and distinct, and their counts."""
    n = len(keys)
    rest = bits - min(max(n.bit_length() - 1, 1), bits)
    steps = np.zeros(n + (1 << bits - rest), np.uint8)
    steps[(keys >> np.uint64(rest)).astype(np.int64) + np.arange(n)] = 1
    remainders = np.unpackbits(keys.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, count=rest, bitorder="little")
    more = counts[counts > 1]
    narrow = np.min_scalar_type(int(more.max(initial=0)))
    flags = np.concatenate([steps, remainders.ravel(), counts > 1])
    return bytes([bits, rest, narrow.itemsize]) + n.to_bytes(4, "little") + np.packbits(flags).tobytes() + more.astype(narrow).tobytes()


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Permuted keys, ascending, and their counts."""
    bits, rest, size = data[:3]
    n = int.from_bytes(data[3:7], "little")
    ends = np.cumsum([n + (1 << bits - rest), n * rest, n])
    length = (int(ends[-1]) + 7) // 8
    steps, remainders, several = np.split(np.unpackbits(np.frombuffer(data, np.uint8, length, 7), count=ends[-1]), ends[:-1])
    whole = np.zeros((n, 8), np.uint8)
    whole[:, : (rest + 7) // 8] = np.packbits(remainders.reshape(n, rest), axis=1, bitorder="little")
    quotients = (np.flatnonzero(steps) - np.arange(n)).astype(np.uint64)
    counts = np.ones(n, np.int64)
    counts[several > 0] = np.frombuffer(data, f"<u{size}", offset=7 + length) if several.any() else 1
    return quotients << np.uint64(rest) | whole.view("<u8").ravel(), counts


def merged(filters: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of several unpacked filters together."""
    keys = np.concatenate([k for k, _ in filters])
    order = np.argsort(keys, kind="stable")  # finds the sorted runs and merges them
    keys, counts = keys[order], np.concatenate([c for _, c in filters])[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts
