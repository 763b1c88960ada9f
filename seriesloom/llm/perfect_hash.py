"""Minimal perfect hash function over digests, built as a cascade of bit vectors (Limasset et al., 2017).

At each level, every digest is hashed to a bit position. Digests that do not collide set their bit, and
colliding digests move on to the next level. A digest's slot is the rank of its bit, i.e. the number of set
bits before it. The structure uses about four bits per digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from seriesloom.llm.arrays import RankBitVector, lengths_to_offsets

# Fibonacci hashing multiplier (2^64 divided by the golden ratio), which spreads nearby values far apart.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_LEVELS = 128


class PerfectHash(NamedTuple):
    """Maps n distinct digests, each a row of 64-bit words, to the slots 0 to n - 1."""

    level_sizes: Sequence[int]
    bits: bytes

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """Build the hash function for a set of digests. The result is independent of input order."""
        levels = []
        while len(digests):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the digests are not distinct")
            size = 64 * (len(digests) // 32 + 1)
            positions = _hash_positions(digests, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            digests = digests[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            b"".join(np.packbits(level).tobytes() for level in levels),
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest. Unknown digests map to -1 or to another digest's slot."""
        bit_vector = RankBitVector(np.unpackbits(np.frombuffer(self.bits, np.uint8)))
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        for level, (size, offset) in enumerate(
            zip(self.level_sizes, lengths_to_offsets(self.level_sizes))
        ):
            positions = offset + _hash_positions(digests[pending], level, size)
            found = bit_vector[positions]
            slots[pending[found]] = bit_vector.rank(positions[found])
            pending = pending[~found]
        return slots


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(digests), level + 1, np.uint64) * _HASH_MULTIPLIER
    for word in digests.T:
        hashes = (hashes ^ word) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return (hashes % size).astype(np.int64)
