"""An FM-index over the words of one shard of documents (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

from seriesloom.llm.arrays import RankBitVector


class WaveletTree:
    """Answers rank queries over a symbol sequence, using one bit vector per tree level.

    Levels split on the least significant bit first, like a radix sort, so the leaves are in symbol order
    and a traversal also counts all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the smaller symbols in the whole sequence plus the equal symbols before each position.

        If ``symbols`` is omitted, the symbol at each position is used.
        """
        for level, bits in enumerate(self._levels):
            ones_before = bits.rank(positions)
            goes_right = bits[positions] if symbols is None else symbols >> level & 1
            positions = np.where(
                goes_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """Finds phrases in a symbol sequence without storing the sequence or its full suffix array.

    Symbols are integers less than the sequence length. The sequence must end with the sentinel 0, which
    must not occur anywhere else.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols.take(suffixes - 1))
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows matching each phrase, using backward search.

        A phrase is ``symbols[start:stop]`` and may only contain nonzero symbols of the indexed sequence.
        """
        ranges = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.flatnonzero(starts < stops)
        cursors = stops.copy()
        while len(active):
            cursors[active] -= 1
            ranges[:, active] = self._preceding.rank(
                ranges[:, active], symbols[cursors[active]]
            )
            active = active[
                (ranges[0, active] < ranges[1, active])
                & (starts[active] < cursors[active])
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, prefix_len = len(symbols), 1
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int32)
    while len(tied):
        starts = order.take(tied)
        keys = rank.take(starts).astype(np.int64) * size + rank.take(
            starts + prefix_len, mode="clip"
        )
        keys, starts = _sort_by_key(keys, starts, size.bit_length())
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_boundary[:-1]).astype(np.int32)
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_len = 2 * prefix_len
    return order


def _sort_by_key(
    keys: np.ndarray, starts: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Packs each key and start into one integer when they fit, which sorts 3x as fast."""
    if 3 * bits > 63:
        order = np.argsort(keys)
        return keys[order], starts[order]
    packed = keys << bits | starts
    packed.sort()
    return packed >> bits, packed & ((1 << bits) - 1)
