"""Brute-force reference implementations of the numerical methods, used to verify the optimized ones."""

from __future__ import annotations

import numpy as np


def loess_weights(times, target_time: float, span: float = 0.75) -> np.ndarray:
    """Return the LOESS weights that map values to their trend at ``target_time``, using one weighted fit."""
    offsets = np.asarray(times, dtype=float) - target_time
    n_neighbors = int(span * len(offsets))
    bandwidth = np.sort(np.abs(offsets))[n_neighbors - 1] if n_neighbors else 0
    in_window = np.abs(offsets) < bandwidth
    if len(np.unique(offsets[in_window])) < 3:
        return np.full(len(offsets), np.nan)
    sqrt_weights = (1 - np.abs(offsets[in_window] / bandwidth) ** 3) ** 1.5
    design = (
        np.vander(offsets[in_window] / np.abs(offsets[in_window]).max(), 3)
        * sqrt_weights[:, None]
    )
    weights = np.zeros(len(offsets))
    weights[in_window] = np.linalg.pinv(design)[-1] * sqrt_weights
    return weights


def loess_matrix(times, span: float = 0.75) -> np.ndarray:
    """Return the LOESS smoother matrix, which maps values to their trend at each input time."""
    return np.reshape(
        [loess_weights(times, time, span) for time in times], (len(times), len(times))
    )


def lagged_correlations(y, x, max_lag: int) -> np.ndarray:
    """Compute the cross-correlation of ``y`` with lagged ``x`` at each lag."""
    y, x = np.asarray(y) - np.mean(y), np.asarray(x) - np.mean(x)
    products = [
        y[lag:] @ x[: len(x) - lag] for lag in range(min(max_lag, len(y) - 1) + 1)
    ]
    return np.array(products) / np.sqrt((y @ y) * (x @ x))


def yule_walker(acf: np.ndarray) -> np.ndarray:
    """Compute partial autocorrelations by solving the Yule-Walker equations separately for each order."""
    lags = np.arange(len(acf))
    toeplitz = acf[np.abs(lags[:, None] - lags)]
    return np.array(
        [
            1.0,
            *(np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1] for k in lags[1:]),
        ]
    )


def weekday_design_matrix(days, *extra_regressors) -> np.ndarray:
    """Build a design matrix of one-hot weekdays, the day number and any extra regressors."""
    day_numbers = np.array([day.toordinal() for day in days]) - 737_000
    return np.column_stack([np.eye(7)[day_numbers % 7], day_numbers, *extra_regressors])


def least_squares(design: np.ndarray, values, weights=None) -> np.ndarray:
    """Return the coefficients of an optionally weighted least squares fit."""
    sqrt_weights = np.ones(len(design)) if weights is None else np.sqrt(weights)
    return np.linalg.lstsq(
        design * sqrt_weights[:, None], np.asarray(values) * sqrt_weights
    )[0]
