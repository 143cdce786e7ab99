"""A minimal perfect hash function that uses about three bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import splitmix64, lengths_to_offsets

_BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash:
    """Maps a fixed set of ``n`` distinct 64-bit keys to the slots 0 to ``n - 1`` without collisions.

    Each level is a bit array. A key sets its bit in the first level where it collides with no other remaining key, and
    its slot is that bit's rank (the number of set bits before it). A lookup probes 1.6 levels on average, regardless
    of ``n``.
    """

    def __init__(self, words_per_level: np.ndarray, words: np.ndarray):
        self._level_words = words_per_level
        self._words = words
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if (np.diff(np.sort(keys)) == 0).any():
            raise ValueError("the keys of a perfect hash function must be distinct")
        levels = []
        while len(keys):
            bit_count = 64 * (1 + _BITS_PER_KEY_AND_LEVEL * len(keys) // 64)
            bit_idx = _get_bit_index(keys, len(levels), bit_count)
            is_unique = np.bincount(bit_idx, minlength=bit_count) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_idx]]
        return cls(
            np.array([len(level) for level in levels], np.int64),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set maps to another key's slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, word_count in enumerate(self._level_words.tolist()):
            bit_idx = _get_bit_index(keys[pending], level, 64 * word_count)
            word_idx = level_offset + bit_idx // 64
            mask = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
            is_set = self._words[word_idx] & mask != 0
            rank = self._bits_before[word_idx] + np.bitwise_count(
                self._words[word_idx] & (mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + word_count
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, the level sizes in words, and the bit arrays as little-endian 64-bit integers."""
        return (
            np.array([len(self._level_words), *self._level_words], "<i8").tobytes()
            + self._words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        values = np.frombuffer(data, "<i8")
        return cls(values[1 : 1 + values[0]], values[1 + values[0] :].view("<u8"))


def _get_bit_index(keys: np.ndarray, level: int, bit_count: int) -> np.ndarray:
    return (
        splitmix64(splitmix64(keys) + np.uint64(level)) % np.uint64(bit_count)
    ).astype(np.int64)
