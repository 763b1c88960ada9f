"""Iterative estimators that run in memory on one series, avoiding a Spark job per iteration."""

from __future__ import annotations

from itertools import count

import numpy as np

from seriesloom.kernels.loess import get_smoother


def peel_spikes(
    values: np.ndarray, *, sigmas: float, min_deviation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the iteration that flagged each value as a spike (0 if none) and the mean of the unflagged values."""
    flagged_iteration = np.zeros(len(values), dtype=np.int32)
    shifted = values - values.min()
    for iteration in count(1):
        is_inlier = flagged_iteration == 0
        n = float(is_inlier.sum())
        total = shifted[is_inlier].sum()
        sum_squares = shifted[is_inlier] @ shifted[is_inlier]
        # Avoid division so that integers exactly on the threshold compare as equal.
        scaled_deviation = n * shifted - total
        is_spike = (
            is_inlier
            & (scaled_deviation > sigmas * min_deviation * n)
            & (
                scaled_deviation**2 * (n - 1)
                > sigmas**2 * n * (n * sum_squares - total**2)
            )
        )
        if not is_spike.any():
            return flagged_iteration, np.full(len(values), values[is_inlier].mean())
        flagged_iteration[is_spike] = iteration


def reweighted_trend(
    days: np.ndarray,
    seasons: np.ndarray,
    values: np.ndarray,
    *,
    threshold: float,
    refits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a linear trend with per-season intercepts by iteratively reweighted least squares.

    Return the fitted values and Huber weights, or NaN for both if the slope cannot be estimated.
    """
    _, season_first_idx, season_idx = np.unique(
        seasons, return_index=True, return_inverse=True
    )
    if np.array_equal(days, days[season_first_idx][season_idx]):
        return np.full(len(values), np.nan), np.full(len(values), np.nan)

    def fit(weights: np.ndarray) -> np.ndarray:
        weight_sums = np.bincount(season_idx, weights)
        level = (np.bincount(season_idx, weights * values) / weight_sums)[season_idx]
        centered_days = (
            days - (np.bincount(season_idx, weights * days) / weight_sums)[season_idx]
        )
        return level + centered_days * (
            (weights * centered_days) @ (values - level)
        ) / (weights @ centered_days**2)

    weights = np.ones(len(values))
    for _ in range(refits):
        weights = threshold / np.maximum(np.abs(values - fit(weights)), threshold)
    return fit(weights), weights


def backfit_trend_and_season(
    times: np.ndarray,
    seasons: np.ndarray,
    values: np.ndarray,
    *,
    span: float,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a smooth trend and zero-sum seasonal effects by backfitting."""
    smooth = get_smoother(times, span)
    _, season_idx, season_counts = np.unique(
        seasons, return_inverse=True, return_counts=True
    )
    trend = np.full(len(values), np.nan)
    seasonal = np.zeros(len(values))
    for _ in range(passes):
        trend = smooth(values - seasonal)
        season_means = np.bincount(season_idx, values - trend) / season_counts
        seasonal = (season_means - season_means.mean())[season_idx]
    return trend, seasonal
