"""Compute lagged correlations with the standard estimator of Box and Jenkins (1970)."""

from __future__ import annotations

import numpy as np


def lagged_products(later: np.ndarray, earlier: np.ndarray, max_lag: int) -> np.ndarray:
    """Compute ``sum(later[i + k] * earlier[i])`` for each lag ``k`` using the FFT."""
    fft_size = 1 << max(len(later), len(earlier) + max_lag).bit_length()
    spectrum = np.fft.rfft(later, fft_size) * np.conj(np.fft.rfft(earlier, fft_size))
    return np.fft.irfft(spectrum, fft_size)[: max_lag + 1]


def cross_correlation(
    later: np.ndarray, earlier: np.ndarray, max_lag: int
) -> np.ndarray:
    """Compute cross-correlations centered on the full-series means; NaN if either series is constant or has a NaN."""
    if not (later.min() < later.max() and earlier.min() < earlier.max()):
        return np.full(max_lag + 1, np.nan)
    later = later - later.mean()
    earlier = earlier - earlier.mean()
    scale = np.sqrt((later @ later) * (earlier @ earlier))
    return np.clip(lagged_products(later, earlier, max_lag) / scale, -1, 1)


def partial_autocorrelation(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF, the last Yule-Walker coefficient of each order, with the recursion of Durbin (1960)."""
    pacf = np.where(np.isnan(acf), np.nan, 1.0)
    if np.isnan(acf[0]):
        return pacf
    coefficients, variance = np.zeros(len(acf)), 1.0
    for order in range(1, len(acf)):
        prev_coefficients = coefficients[: order - 1]
        reflection = (
            acf[order] - prev_coefficients @ acf[order - 1 : 0 : -1]
        ) / variance
        prev_coefficients -= reflection * prev_coefficients[::-1]
        coefficients[order - 1] = pacf[order] = reflection
        variance *= 1 - reflection * reflection
    return pacf


def block_correlations(
    places: np.ndarray,
    lengths: np.ndarray,
    later: np.ndarray,
    *earlier: np.ndarray,
    block_rows: int,
    max_lag: int,
) -> tuple[np.ndarray, ...]:
    """Return the lags and one block's contribution to each correlation of a standardized series.

    Only pairs that start in the block count. Rows with ``places >= block_rows`` are overlap and can only end a pair.
    """
    dof = int(lengths[0]) - 1
    block_end = np.searchsorted(places, block_rows)
    last_lag = min(max_lag, dof)
    contributions = (
        lagged_products(later, z_scores[:block_end], last_lag) / max(dof, 1)
        for z_scores in earlier
    )
    return np.arange(last_lag + 1, dtype=np.int32), *contributions


def block_products(
    means: np.ndarray,
    blocks: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    pack_starts: np.ndarray,
    pack_values: np.ndarray,
    *,
    block_steps: int,
    max_lag: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lags and lagged products of the pairs that start in one block of a zero-filled series.

    The last row holds the block and series metadata. Each preceding row is a packed array of values at
    consecutive steps. A block outside its series' range has no metadata row and produces no output.
    """
    if np.isnan(firsts[-1]):
        return np.empty(0, dtype=np.int32), np.empty(0)
    block = int(blocks[-1])
    first_step = int(firsts[-1])
    last_step = int(lasts[-1])
    start = max(block * block_steps, first_step)
    stop = (block + 1) * block_steps
    deviations = np.full(min(stop + max_lag, last_step + 1) - start, -means[-1])
    positions = (
        pack_starts[:-1, None].astype(int) - start + np.arange(pack_values.shape[1])
    )
    in_bounds = (positions >= 0) & (positions < len(deviations))
    deviations[positions[in_bounds]] += pack_values[:-1][in_bounds]
    last_lag = min(max_lag, last_step - first_step)
    return np.arange(last_lag + 1, dtype=np.int32), lagged_products(
        deviations, deviations[: stop - start], last_lag
    )
