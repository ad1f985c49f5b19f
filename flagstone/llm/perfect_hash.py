"""Minimal perfect hashing with cascading bit arrays (BBHash; Limasset et al., 2017), using under 4 bits per key."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from flagstone.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2
_POPCOUNT_TABLE = np.array([value.bit_count() for value in range(256)], np.uint8)


def _bit_position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salted = keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))
    return (mix64(salted) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n distinct 128-bit keys (rows of two uint64 values) to slots 0 to n - 1 without collisions.

    Each key sets a bit in the first level where it does not collide. Its slot is the rank of that bit.
    """

    def __init__(self, bits: bytes, level_sizes: Sequence[int]):
        self.bits = bits
        self.level_sizes = list(level_sizes)
        self._bytes = np.frombuffer(bits, np.uint8)
        self._ranks = lengths_to_offsets(_POPCOUNT_TABLE[self._bytes]).astype(np.int32)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 8 * (_BITS_PER_KEY * len(keys) // 8 + 1)
            positions = _bit_position(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            b"".join(
                np.packbits(level, bitorder="little").tobytes() for level in levels
            ),
            map(len, levels),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. Unknown keys return either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            byte, bit = np.divmod(
                level_offset + _bit_position(keys[pending], level, size), 8
            )
            is_set = (self._bytes[byte] >> bit & 1) == 1
            ranks = (
                self._ranks[byte]
                + _POPCOUNT_TABLE[self._bytes[byte] & ((1 << bit) - 1)]
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots
