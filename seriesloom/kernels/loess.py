"""Local quadratic regression with tricube weights (Cleveland, 1979), in linear time.

On either side of a point the tricube weight is a polynomial in time. Every weighted sum that the
local fit needs is therefore a combination of cumulative sums of powers of time, which avoids pairwise
computation between a point and its neighbours (Seifert, Brockmann, Engel and Gasser, 1994).
"""

from __future__ import annotations

from math import comb

import numpy as np

# The weight has degree 9 and the normal equations multiply it by powers up to 4.
_NUM_MOMENTS = 5
_NUM_POWERS = 9 + _NUM_MOMENTS

# Below this determinant of the scaled normal equations, cumulative sums lose too much precision.
_CONDITIONING_THRESHOLD = 1e-6

_MAX_KEPT_SMOOTHERS, _MAX_KEPT_LENGTH = 32, 2000
_smoother_cache: dict[tuple[bytes, float], LoessSmoother] = {}


def _compute_shifted_weights() -> np.ndarray:
    """Return the coefficients of ``s**m * x**j`` in ``tricube(x + s) * (x + s)**k``, indexed by ``[m, k, side, j]``."""
    coefficients = np.zeros((_NUM_POWERS, _NUM_MOMENTS, 2, _NUM_POWERS))
    for side, sign in enumerate((1, -1)):
        for k, term in np.ndindex(_NUM_MOMENTS, 4):
            power = k + 3 * term
            for j in range(power + 1):
                coefficients[power - j, k, side, j] = (
                    comb(3, term) * sign**term * comb(power, j)
                )
    return coefficients


_SHIFTED_WEIGHTS = _compute_shifted_weights()


def kth_neighbor_distance(times: np.ndarray, k: int) -> np.ndarray:
    """Return the distance from each sorted time to its ``k``-th nearest neighbour, counting itself as the first."""
    if k < 1:
        return np.zeros_like(times)
    start = np.searchsorted(times[:-k] + times[k:], 2 * times)
    return np.maximum(times - times[start], times[start + k - 1] - times)


class LoessSmoother:
    """A LOESS smoother that can be reused for any number of value arrays over the same sorted times.

    Each local fit uses the points strictly within its bandwidth, with ``mass`` as frequency weights. The
    result is NaN if those points cover fewer than three distinct times.
    """

    def __init__(
        self, times: np.ndarray, bandwidths: np.ndarray, mass: np.ndarray | None = None
    ):
        self._times, self._bandwidths = times, bandwidths
        self._mass = np.ones_like(times) if mass is None else mass
        self._start = np.searchsorted(times, times - bandwidths, side="right")
        self._stop = np.searchsorted(times, times + bandwidths, side="left")
        distinct_before = np.concatenate([[0, 1], 1 + np.cumsum(np.diff(times) > 0)])
        self._points = np.flatnonzero(
            distinct_before[self._stop] - distinct_before[self._start] > 2
        )
        self._runs, shift, scale = self._split_into_runs()

        # Expand each point's weights as polynomials about its run's centre. Applying them to the cumulative
        # sums of mass gives its normal equations, whose solution is a polynomial of the same form.
        weights = np.tensordot(
            np.vander(shift, _NUM_POWERS, increasing=True), _SHIFTED_WEIGHTS, 1
        )
        weights *= np.vander(scale, _NUM_POWERS, increasing=True)[:, None, None, :]
        s0, s1, s2, s3, s4 = np.einsum(
            "nksj,nsj->kn", weights, self._side_sums(self._mass)
        )
        cofactors = np.array([s2 * s4 - s3 * s3, s2 * s3 - s1 * s4, s1 * s3 - s2 * s2])
        determinant = s0 * cofactors[0] + s1 * cofactors[1] + s2 * cofactors[2]
        is_stable = determinant > _CONDITIONING_THRESHOLD * s0**3
        inverse_row = cofactors / np.where(is_stable, determinant, 1)
        self._kernel = np.einsum("kn,nksj->nsj", inverse_row, weights[:, :3])
        self._unstable = self._points[~is_stable]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        trend = np.full(len(values), np.nan)
        if len(self._points):
            weighted_mean = values @ self._mass / self._mass.sum()
            sums = self._side_sums(self._mass * (values - weighted_mean))
            trend[self._points] = weighted_mean + np.einsum(
                "nsj,nsj->n", self._kernel, sums
            )
            trend[self._unstable] = [
                self._fit_directly(point, values) for point in self._unstable
            ]
        return trend

    def _split_into_runs(self) -> tuple[list, np.ndarray, np.ndarray]:
        """Group points into runs of at most half a bandwidth, so that powers about a run's centre stay small."""
        times = self._times[self._points]
        bandwidths = self._bandwidths[self._points]
        centres = np.empty_like(times)
        scales = np.empty_like(times)
        runs = []
        start = 0
        while start < len(times):
            stop = np.searchsorted(
                times, times[start] + bandwidths[start] / 2, side="right"
            )
            run = slice(start, stop)
            points = self._points[start:stop]
            centres[run], scales[run] = (
                times[start] + times[stop - 1]
            ) / 2, bandwidths[start]
            window = slice(self._start[points].min(), self._stop[points].max())
            offsets = (self._times[window] - centres[start]) / scales[start]
            bounds = (
                np.stack([self._start[points], points, self._stop[points]], 1)
                - window.start
            )
            runs.append(
                (run, window, np.vander(offsets, _NUM_POWERS, increasing=True), bounds)
            )
            start = stop
        return runs, (centres - times) / bandwidths, scales / bandwidths

    def _side_sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weight * offset**j`` on each side of each point, indexed by ``[point, side, j]``."""
        sums = np.empty((len(self._points), 2, _NUM_POWERS))
        for run, window, powers, bounds in self._runs:
            prefix_sums = np.zeros((len(powers) + 1, _NUM_POWERS))
            np.cumsum(powers * weights[window, None], axis=0, out=prefix_sums[1:])
            sums[run] = np.diff(prefix_sums[bounds], axis=1)
        return sums

    def _fit_directly(self, point: int, values: np.ndarray) -> float:
        window = slice(self._start[point], self._stop[point])
        offsets = self._times[window] - self._times[point]
        tricube = (1 - np.abs(offsets / self._bandwidths[point]) ** 3) ** 3
        sqrt_weights = np.sqrt(self._mass[window] * tricube)
        design = np.vander(offsets / np.abs(offsets).max(), 3) * sqrt_weights[:, None]
        return (
            values[point]
            + np.linalg.lstsq(design, (values[window] - values[point]) * sqrt_weights)[
                0
            ][-1]
        )


def get_smoother(times: np.ndarray, span: float) -> LoessSmoother:
    """Return a smoother whose bandwidth is the distance to the ``floor(span * n)``-th nearest point.

    Many short series have the same spacing, so smoothers are kept in an LRU cache.
    """
    offsets = times - times[:1]
    key = (offsets.tobytes(), span)
    smoother = _smoother_cache.pop(key, None) or LoessSmoother(
        offsets, kth_neighbor_distance(offsets, int(span * len(times)))
    )
    if len(times) <= _MAX_KEPT_LENGTH:
        _smoother_cache[key] = smoother
    if len(_smoother_cache) > _MAX_KEPT_SMOOTHERS:
        del _smoother_cache[next(iter(_smoother_cache))]
    return smoother


def smooth_columns(
    times: np.ndarray, *columns: np.ndarray, span: float
) -> list[np.ndarray]:
    """Smooth each column, skipping rows with a missing or infinite time or value."""
    trends = []
    for values in columns:
        is_valid = np.isfinite(times + values)
        trend = np.full(len(values), np.nan)
        trend[is_valid] = get_smoother(times[is_valid], span)(values[is_valid])
        trends.append(trend)
    return trends


def place_knots(last_step: int, stride: int, span: float) -> np.ndarray:
    """Return knots at most ``stride`` apart on the steps 0 to ``last_step``, for :func:`smooth_binned`.

    The trend has a kink at the two steps where the bandwidth just reaches an end of the series.
    Interpolating across a kink would dominate the error, so the knots are aligned to those steps.
    """
    kink = max(int(span * (last_step + 1)) - 1, 0) // 2
    interior_knots = np.arange(kink % stride, last_step - kink, stride), np.arange(
        last_step - kink, last_step, stride
    )
    return np.unique(np.concatenate([*interior_knots, [0.0, last_step]]))


def smooth_binned(knots: np.ndarray, totals: np.ndarray, span: float) -> np.ndarray:
    """Return the trend at the knots of a linearly binned, gap-free series (Fan and Marron, 1994).

    ``knots`` are positions in the series, from its first step to its last.
    """
    half_gaps = (np.diff(knots) - 1) / 2
    mass = 1 + np.append(half_gaps, 0) + np.append(0, half_gaps)
    num_neighbours = int(span * (knots[-1] + 1))
    bandwidths = np.maximum(
        num_neighbours // 2, num_neighbours - 1 - np.minimum(knots, knots[-1] - knots)
    )
    return LoessSmoother(knots, bandwidths, mass)(totals / mass)
