"""Hashes of byte and word spans, computed for a whole batch of texts at once.

A text batch is one flat byte array plus the offset at which each text starts.
Every byte gets a random-looking 64-bit value, the values are weighted by
powers of an odd number and summed up; the hash of any span is then a
difference of two sums, so hashing all words or all windows costs a few array
operations per byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_powers = [np.ones(1, U64), np.ones(1, U64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


_VALUES = mixed(np.arange(1, 1025, dtype=U64))
#: A-Z in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that belong to words: all but the space and 0x09 to 0x0D.
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_STEP, _BACK)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=U64)
    return _powers[0], _powers[1]


class SpanHashes:
    """Hashes of spans ``[start, end)`` of ``codes``, whose values are below 1,024."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        up, self._down = _weights(n + 1)
        self._sums = np.zeros(n + 1, U64)
        np.cumsum(_VALUES[codes] * up[:n], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` codes."""
        n = len(self._sums) - length
        return (self._sums[length:] - self._sums[:n]) * self._down[:n] if n > 0 else np.zeros(0, U64)


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts (one more
    than texts); NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slabs(offsets: np.ndarray, most: int = 1 << 20):
    """Ranges ``(first, last)`` of texts with about ``most`` bytes together; a
    longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of the texts, in order, and for each text
    the position of its first word (one more than texts)."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = IN_WORD[data]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return mixed(SpanHashes(LOWER[data]).of(start, end)), np.searchsorted(start, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text as hashes, sorted within
    a text, and the offsets of the texts. A text with fewer words has all its
    words as one shingle; without words it has none."""
    hashes, at = words(data, offsets)
    n = np.diff(at)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(at[:-1], count)
    found = np.zeros(len(text), U64)
    short = np.repeat(n, count) < size
    for i in range(size):
        there = ~short | (i < np.repeat(n, count))
        word = hashes[np.minimum(start + i, max(len(hashes) - 1, 0))] if len(hashes) else found
        found = np.where(there, mixed(found * U64(3) + word + U64(1)), found)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(n) + 1))
