"""A hash table in two numpy arrays, for looking up many numbers at a time."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


class Lookup:
    """Slots are told apart by 31 bits of the key's hash, besides those that place it."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.bits = max(4, int(1.5 * len(keys) + 1).bit_length())
        self.checks, self.values = np.zeros(1 << self.bits, np.uint32), np.zeros(1 << self.bits, values.dtype)
        slot, check = self.place(keys)
        while len(slot):
            free = np.flatnonzero(self.checks[slot] == 0)
            self.checks[slot[free]], self.values[slot[free]] = check[free], values[free]
            # Of keys that went for one free slot, the last got it.
            left = (self.checks[slot] != check) | (self.values[slot] != values)
            slot, check, values = (slot[left] + 1) & ((1 << self.bits) - 1), check[left], values[left]

    def place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = (keys ^ (keys >> np.uint64(31))) * MIX
        mixed ^= mixed >> np.uint64(32)
        mixed *= MIX
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64), mixed.astype(np.uint32) | np.uint32(1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The keys' values; NaN for unknown ones."""
        slot, check = self.place(keys)
        there = self.checks[slot]
        out = np.where(there == check, self.values[slot], self.values.dtype.type(np.nan))
        open_places = np.flatnonzero((there != check) & (there != 0))
        slot, check = slot[open_places], check[open_places]
        while len(slot):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            there = self.checks[slot]
            hit = there == check
            out[open_places[hit]] = self.values[slot[hit]]
            left = ~hit & (there != 0)
            slot, check, open_places = slot[left], check[left], open_places[left]
        return out
