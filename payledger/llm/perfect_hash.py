"""A minimal perfect hash: n known keys map to 0..n-1 without a table of keys.

Keys are placed level by level. At each level a key that has a bit to itself
sets it; keys that collide try again at the next one. A key's number is the
count of set bits before its own, so the structure holds a few bits a key.
"""

from __future__ import annotations

import numpy as np

from payledger.llm.words import mix

#: Bits a key at each level; more bits mean fewer levels.
_SPREAD = 2


class PerfectHash:
    """Numbers for a fixed set of distinct 64-bit key hashes."""

    def __init__(self, keys: np.ndarray) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        before, left = 0, np.unique(keys)
        if len(left) != len(keys):
            raise ValueError("The keys' 64-bit hashes must be distinct.")
        while len(left):
            slots = self._slots(left, len(self._levels), _SPREAD * len(left))
            taken = np.bincount(slots, minlength=_SPREAD * len(left)) == 1
            self._levels.append((taken, before + np.cumsum(taken) - taken))
            before += int(taken.sum())
            left = left[~taken[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys ^ seed) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each known key; for an unknown one any number, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (taken, rank) in enumerate(self._levels):
            slots = self._slots(keys[open_], level, len(taken))
            hit = taken[slots]
            found[open_[hit]] = rank[slots[hit]]
            open_ = open_[~hit]
        return found
