"""Vectorized constant-time range minimum queries (RMQ) and binary searches for range bounds."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """Precomputed minima of every range whose length is a power of two (Bender and Farach-Colton, 2000)."""

    def __init__(self, values: np.ndarray):
        self._count = len(values)
        self._minima = np.zeros(
            (max(len(values), 1).bit_length(), len(values) + 1), np.int64
        )
        self._minima[0, :-1] = values
        for level in range(1, len(self._minima)):
            half_width = 1 << (level - 1)
            prev_minima = self._minima[level - 1]
            self._minima[level, :-half_width] = np.minimum(
                prev_minima[:-half_width], prev_minima[half_width:]
            )

    def minimum(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``values[start:stop]`` from two covering ranges. Slices must be non-empty."""
        levels = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._minima[levels, starts], self._minima[levels, stops - (1 << levels)]
        )

    def extend_left(self, stops: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Binary search for the smallest start such that all of ``values[start:stop]`` are at least the threshold."""
        starts = stops
        for level in reversed(range(len(self._minima))):
            candidates = starts - (1 << level)
            can_extend = (candidates >= 0) & (
                self._minima[level, np.maximum(candidates, 0)] >= thresholds
            )
            starts = np.where(can_extend, candidates, starts)
        return starts

    def extend_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Binary search for the largest stop such that all of ``values[start:stop]`` are at least the threshold."""
        stops = starts
        for level in reversed(range(len(self._minima))):
            candidates = stops + (1 << level)
            can_extend = (candidates <= self._count) & (
                self._minima[level, stops] >= thresholds
            )
            stops = np.where(can_extend, candidates, stops)
        return stops
