"""Static binary-fuse filters: compact sets of 64-bit keys that never miss a member.

A filter is built once from all its keys and never changed.  It takes about 18 bits a key and
reports a stranger as a member once in 65,536 times.
"""

from __future__ import annotations

import numpy as np

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit keys so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        h = keys + np.uint64(seed)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in neighbouring segments for every hash, and its 16-bit fingerprint."""
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inside = [h & np.uint64(segment - 1), (h >> np.uint64(18)) & np.uint64(segment - 1), (h >> np.uint64(36)) & np.uint64(segment - 1)]
    at = np.stack([(first + np.uint64(i)) * np.uint64(segment) + x for i, x in enumerate(inside)])
    return at.astype(np.int64), ((h ^ (h >> np.uint64(32))) & np.uint64(0xFFFF)).astype(np.uint16)


def build(keys: np.ndarray) -> bytes:
    """Filter over the given unsigned 64-bit keys; repeats are allowed."""
    keys = np.unique(np.asarray(keys, np.uint64))
    n = len(keys)
    segment = 1 << max(2, min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    spare = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    for seed in range(1, 1000):
        segments = max(1, int(np.ceil(n * spare / segment)) - 2)
        h = _mix(keys, seed * 0x9E3779B97F4A7C15 % 2**64)
        at, prints = _slots(h, segment, segments)
        order = _peel(at, (segments + 2) * segment)
        if order is not None:
            break
        spare *= 1.02
    table = np.zeros((segments + 2) * segment, np.uint16)
    for rows, own in reversed(order):
        three = at[:, rows]
        value = prints[rows] ^ table[three[0]] ^ table[three[1]] ^ table[three[2]]
        table[own] ^= value
    header = np.array([(seed * 0x9E3779B97F4A7C15 % 2**64, segment, segments)], _HEADER)
    return header.tobytes() + table.astype("<u2").tobytes()


def _peel(at: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slot that only this key still uses); None if some keys can't be freed."""
    count = np.bincount(at.ravel(), minlength=size)
    owners = np.zeros(size, np.int64)
    for row in at:
        np.bitwise_xor.at(owners, row, np.arange(at.shape[1]))
    left, rounds = at.shape[1], []
    alone = np.flatnonzero(count == 1)
    while len(alone):
        rows, first = np.unique(owners[alone], return_index=True)
        rounds.append((rows, alone[first]))
        left -= len(rows)
        three = at[:, rows]
        for row in three:
            np.subtract.at(count, row, 1)
            np.bitwise_xor.at(owners, row, rows)
        touched = np.unique(three)
        alone = touched[count[touched] == 1]
    return None if left else rounds


def contains(packed: bytes, keys: np.ndarray) -> np.ndarray:
    """For every key, whether the filter may hold it; never false for a member."""
    header = np.frombuffer(packed, _HEADER, 1)[0]
    table = np.frombuffer(packed, "<u2", offset=_HEADER.itemsize)
    h = _mix(np.asarray(keys, np.uint64), int(header["seed"]))
    at, prints = _slots(h, int(header["segment"]), int(header["segments"]))
    return table[at[0]] ^ table[at[1]] ^ table[at[2]] == prints
