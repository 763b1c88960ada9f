"""NumPy and Arrow helpers for processing a batch of texts on an executor.

Variable-length segments, such as the words of each text, are stored as one flat array plus ``offsets``:
segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1, values.dtype if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``range(start, stop)`` for each pair and return the values and their offsets."""
    offsets = lengths_to_offsets(stops - starts)
    return (
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts),
        offsets,
    )


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group values into ``n_lists`` lists. ``parent_indices`` gives each value's list and must be sorted."""
    return pa.LargeListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a non-null string or binary array, and its offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray | bytes,
    offsets: np.ndarray,
    dtype: pa.DataType = pa.large_string(),
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def build_case_folding_table(should_keep: Callable[[bytes], bool]) -> bytes:
    """Build a :func:`translate` table that lowercases A-Z and maps ASCII bytes failing ``should_keep`` to spaces."""
    return bytes(
        code if code > 127 or should_keep(bytes([code])) else ord(" ")
        for code in range(256)
    ).lower()


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Map every byte of the texts through a translation table."""
    data, offsets = to_byte_buffer(texts)
    return from_byte_buffer(data.tobytes().translate(table), offsets)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, so that each distinct word is processed only once."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def sum_per_text(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per vocabulary entry, over the words of each text."""
        return segment_sums(vocab_values.take(self.ids), self.bounds)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    data, byte_offsets = to_byte_buffer(tokens.flatten())
    empty_idx = np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
    words = from_byte_buffer(
        data, np.delete(byte_offsets, empty_idx)
    ).dictionary_encode()
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        offsets - np.searchsorted(empty_idx, offsets),
    )


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    _BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words.view(np.uint8)[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & self._BELOW[positions & 63]
        )
