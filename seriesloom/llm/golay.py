"""Fuzzy keys for 64-bit fingerprints, based on the binary Golay code: near-duplicate fingerprints share a key.

The (23, 12) Golay code is perfect, so every 23-bit word decodes to the index of exactly one codeword.
Decoding a word and each of its one-bit neighbours gives at most six indices. Words within Hamming
distance 2 have a neighbour in common, and therefore an index.

A fingerprint is split into three segments. A key combines one segment's codeword index with some of the
other bits, unchanged. Three differing bits can be distributed over the segments in two ways:

- At least one segment matches exactly. Then some matching segment is followed, cyclically, by one with at
  most two differing bits.
- Each segment has one differing bit. Then one half of the second segment and one half of the third match
  exactly.

This gives seven key types of about 33 bits each.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS = 23, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

_SEGMENTS = (range(0, 21), range(21, 42), range(42, 64))


def _bit_mask(bits: range) -> int:
    return (1 << bits.stop) - (1 << bits.start)


def _split_in_half(bits: range) -> tuple[range, range]:
    return bits[: len(bits) // 2], bits[len(bits) // 2 :]


# For each key type: the segment to decode, and a mask of the bits that must match exactly.
_KEY_TYPES = (
    *((segment, _bit_mask(_SEGMENTS[i - 1])) for i, segment in enumerate(_SEGMENTS)),
    *(
        (_SEGMENTS[0], _bit_mask(a) | _bit_mask(b))
        for a, b in product(_split_in_half(_SEGMENTS[1]), _split_in_half(_SEGMENTS[2]))
    ),
)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    for shift in reversed(range(_WORD_BITS - _CHECK_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.uint32
    )
    return errors[np.argsort(_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword within Hamming distance 3 of each 23-bit word."""
    return (words ^ _SYNDROME_TABLE[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of up to 42 keys per fingerprint, and the index of each key's fingerprint."""
    fingerprints = fingerprints.view(np.uint64)[:, None]
    codewords = {
        segment: _nearby_codewords(fingerprints, segment) for segment in _SEGMENTS
    }
    keys = np.hstack(
        [
            fingerprints & match_mask
            | (codewords[segment] * len(_KEY_TYPES) + key_type) << segment.start
            for key_type, (segment, match_mask) in enumerate(_KEY_TYPES)
        ]
    )
    is_distinct = np.diff(keys, axis=1, prepend=~keys[:, :1]) != 0
    return keys[is_distinct].view(np.int64), np.nonzero(is_distinct)[0]


def _nearby_codewords(fingerprints: np.ndarray, segment: range) -> np.ndarray:
    words = ((fingerprints & _bit_mask(segment)) >> segment.start).astype(np.uint32)
    flip_masks = np.array([0, *(1 << bit for bit in range(len(segment)))], np.uint32)
    return np.sort(decode(words ^ flip_masks), axis=1).astype(np.uint64)
