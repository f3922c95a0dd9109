"""A log-frequency Bloom filter: roughly how often each key was counted, in few bits.

A count is rounded down to a level (1, 2, 3, 4, 6, 9, ... times). A key of level 5
puts five members into the filter: itself with each of the numbers 1 to 5. Asking
for one number after the other, until one is missing, gives the level back. A key
that was counted never comes out below its level; about one in eighty comes out a
level too high, and so does one in eighty that was never counted.
"""

from __future__ import annotations

import numpy as np

from lakediff.llm.spans import mixed

BITS_PER_MEMBER = 10
PROBES = 4
#: The least count of each level: every one half as much again as the one before.
LEVELS = np.unique(np.ceil(1.5 ** np.arange(54)).astype(np.int64))
#: What a level stands for, the middle of its counts; level 0 is "never".
COUNTS = np.concatenate([[0.0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2, [float(LEVELS[-1])]])


def _members(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys + mixed(np.array([level], np.uint64)))


def _place(members: np.ndarray, probe: int, size: int) -> np.ndarray:
    """The bit of each member for one of its probes, in a filter of ``size`` bits."""
    step = (members & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return ((members >> np.uint64(32)) + np.uint64(probe) * step) % np.uint64(size)


def build(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter of distinct ``keys`` with ``counts`` of 1 or more."""
    levels = np.searchsorted(LEVELS, counts, "right")
    size = max(64, -(-int(levels.sum()) * BITS_PER_MEMBER // 8) * 8)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        members = _members(keys[levels >= level], level)
        for probe in range(PROBES):
            bits[_place(members, probe, size)] = True
    return np.packbits(bits).tobytes()


def levels(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """The level of each key as bytes, 0 for keys that were never counted; ``COUNTS`` says what they mean."""
    bits, found = np.frombuffer(stored, np.uint8), np.zeros(len(keys), np.uint8)
    left = np.arange(len(keys))
    for level in range(1, len(LEVELS) + 1):
        members = _members(keys[left], level)
        for probe in range(PROBES):
            place = _place(members, probe, 8 * len(bits))
            there = (bits[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & np.uint8(128) > 0
            left, members = left[there], members[there]
        if not len(left):
            break
        found[left] = level
    return found
