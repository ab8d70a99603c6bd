"""A read-only hash table of 64-bit keys that answers whole numpy arrays at once."""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Lookup:
    """Finds rows of ``values`` by distinct, non-zero ``keys``; at most half of its slots are taken."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        keys = keys.astype(np.uint64)
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        at, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[at[left]] == 0
            self.keys[at[left[free]]] = keys[left[free]]
            left = left[self.keys[at[left]] != keys[left]]
            at[left] = (at[left] + 1) & self.mask
        self.values = []
        for column in values:
            self.values.append(np.zeros(1 << bits, column.dtype))
            self.values[-1][at] = column

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, to index :attr:`values` with; -1 for a key that is not there."""
        at = self._slots(keys)
        there = self.keys[at]
        found = np.where(there == keys, at, -1)
        left = np.flatnonzero((there != keys) & (there != 0))
        at = at[left]
        while len(left):
            at = (at + 1) & self.mask
            there, wanted = self.keys[at], keys[left]
            hit = there == wanted
            found[left[hit]] = at[hit]
            on = ~hit & (there != 0)
            left, at = left[on], at[on]
        return found
