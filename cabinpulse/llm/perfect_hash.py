"""A minimal perfect hash function over 128-bit keys, using about 3.3 bits per key.

Keys are hashed into a bit array, and each key without a collision sets its bit. Colliding keys are
rehashed into a smaller array at the next level. A key's slot is its rank: the number of set bits
before its own. See Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets" (2017).
"""

from __future__ import annotations

from typing import BinaryIO

import numpy as np

from cabinpulse.llm.batches import sizes_to_offsets, splitmix64

_KEYS_PER_WORD = 32
_MAX_LEVELS = 64


class PerfectHash:
    """Maps n known keys, each a row of two unsigned 64-bit integers, onto 0 to n - 1."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray):
        self._level_words = level_words
        self._bits = bits
        self._ranks = sizes_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash function from one or more distinct keys."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            n_words = -(-len(keys) // _KEYS_PER_WORD)
            positions = _bit_positions(keys, len(levels), n_words)
            has_single_key = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(np.array([len(level) for level in levels]), np.concatenate(levels))

    @classmethod
    def read(cls, file: BinaryIO) -> PerfectHash:
        """Deserialize the output of ``write``, leaving the file positioned just after it."""
        n_levels = int.from_bytes(file.read(8), "little")
        level_words = np.frombuffer(file.read(8 * n_levels), "<i8")
        return cls(
            level_words, np.frombuffer(file.read(8 * int(level_words.sum())), "<u8")
        )

    def write(self, file: BinaryIO) -> None:
        """Write the number of levels, their sizes and their bits, as little-endian 64-bit words."""
        file.write(
            np.array([len(self._level_words), *self._level_words], "<i8").tobytes()
        )
        file.write(self._bits.tobytes())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to the slot of an arbitrary known key."""
        slots = np.zeros(len(keys), np.int64)
        pending, word_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self._level_words.tolist()):
            positions = _bit_positions(keys[pending], level, n_words)
            word = word_offset + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = self._bits[word] & mask > 0
            rank = self._ranks[word] + np.bitwise_count(
                self._bits[word] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = splitmix64(splitmix64(keys[:, 0], level) ^ keys[:, 1], level)
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)
