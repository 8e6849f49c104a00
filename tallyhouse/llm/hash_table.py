"""A hash table backed by two NumPy arrays, with vectorized lookups and inserts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NOT_FOUND = -1


@dataclass
class HashTable:
    """Maps well-mixed 64-bit keys to non-negative integers using linear probing."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def with_room_for(cls, n_entries: int, value_type: type = np.int32) -> HashTable:
        """Create an empty table that holds ``n_entries`` at a load factor of at most 2/3."""
        n_slots = 1 << (3 * max(n_entries, 1) // 2).bit_length()
        return cls(
            np.zeros(n_slots, np.uint64), np.full(n_slots, NOT_FOUND, value_type)
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``NOT_FOUND`` if the key is missing."""
        slots = self._wrap(keys.view(np.int64))
        values = self.values.take(slots)
        pending = np.flatnonzero(
            (self.keys.take(slots) != keys) & (values != NOT_FOUND)
        )
        slots = slots[pending]
        while len(pending):
            slots = self._wrap(slots + 1)
            values[pending] = self.values[slots]
            is_collision = (self.keys[slots] != keys[pending]) & (
                values[pending] != NOT_FOUND
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        slots = self._wrap(keys.view(np.int64))
        while len(keys):
            is_empty = self.values[slots] == NOT_FOUND
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (self.keys[slots] == keys)
            self.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._wrap(slots[~inserted] + 1)

    def _wrap(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self.keys) - 1)
