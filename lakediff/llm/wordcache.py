"""Token ids of words, kept between batches.

Tokenizers that treat the words of a text on their own give a word the same ids
wherever it stands. A corpus repeats its words, so each worker encodes a word
once and afterwards copies its ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordCache:
    """Maps word hashes to runs of token ids; starts anew beyond ``most`` words."""

    def __init__(self, most: int = 2_000_000):
        self.most = most
        self._empty()

    def _empty(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has.

        ``encode`` takes the positions of words not seen before and returns
        their ids, one after the other, and how many each has.
        """
        if not len(hashes):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        unique, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self._empty()
        at = np.searchsorted(self.keys, unique)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == unique[known]
        if not known.all():
            ids, length = encode(first[~known])
            order = np.argsort(np.concatenate([self.keys, unique[~known]]), kind="stable")
            start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
            self.keys = np.concatenate([self.keys, unique[~known]])[order]
            self.start, self.length = start[order], np.concatenate([self.length, length])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at = np.searchsorted(self.keys, unique)
        word = at[place]
        count = self.length[word]
        if not count.any():
            return np.zeros(0, np.int32), count
        shift = self.start[word] - (np.cumsum(count) - count)
        return self.ids[np.arange(count.sum()) + np.repeat(shift, count)], count
