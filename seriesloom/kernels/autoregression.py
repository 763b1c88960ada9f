"""Fit an autoregressive model with the Yule-Walker equations, and forecast from it."""

from __future__ import annotations

import numpy as np

from seriesloom.kernels.correlation import lagged_products, partial_autocorrelation


def fit_autoregression(
    steps: np.ndarray, values: np.ndarray, *, max_order: int, min_variance: float
) -> list:
    """Fit an AR model and return one row: last step, order, innovation variance, coefficients and latest values.

    Both arrays start at lag 1 and have ``max_order`` entries. Returns no rows if there are no valid values.
    """
    is_valid = np.isfinite(steps + values)
    steps = steps[is_valid].astype(np.int64)
    count = int(is_valid.sum())
    if not count:
        return [
            np.empty(0, np.int64),
            np.empty(0, np.int32),
            np.empty(0),
            *np.empty((2, 0, max_order)),
        ]
    reversed_values = np.bincount(steps[-1] - steps, values[is_valid], max_order)
    covariances = (
        lagged_products(reversed_values, reversed_values, min(max_order, count - 1))
        / count
    )

    order = 0
    variance = covariances[0]
    coefficients = np.zeros(max_order)
    if variance >= min_variance:
        variances = variance * np.cumprod(
            [1, *1 - partial_autocorrelation(covariances / variance)[1:] ** 2]
        )
        order = int(
            np.argmin(count * np.log(variances) + 2 * np.arange(len(variances)))
        )
        lags = np.arange(order)
        variance = variances[order]
        coefficients[:order] = np.linalg.solve(
            covariances[np.abs(lags[:, None] - lags)], covariances[lags + 1]
        )
    row = (
        steps[-1],
        np.int32(order),
        variance,
        coefficients,
        reversed_values[:max_order],
    )
    return [np.array([field]) for field in row]


def run_forward(
    steps_ahead: np.ndarray, coefficients: np.ndarray, latest: np.ndarray
) -> list[np.ndarray]:
    """Forecast ``steps_ahead`` past the latest value for rows that share one model; NaN for non-future steps.

    Powers of the companion matrix are computed by repeated squaring, so an outlier date centuries ahead is cheap.
    """
    is_future = steps_ahead >= 1
    if not is_future.any():
        return [np.full(len(steps_ahead), np.nan)]
    remaining_steps = np.where(is_future, steps_ahead, 0).astype(np.int64)
    states = latest.copy()
    transition = np.eye(latest.shape[1], k=1)
    transition[:, 0] = coefficients[0]
    while remaining_steps.any():
        states[remaining_steps % 2 == 1] @= transition
        remaining_steps = remaining_steps // 2
        transition = transition @ transition
    return [np.where(is_future, states[:, 0], np.nan)]
