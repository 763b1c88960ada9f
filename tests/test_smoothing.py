import math

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

import seriesloom as sl
from seriesloom.kernels.loess import place_knots, smooth_binned, smooth_columns
from seriesloom.operators.smoothing import KNOTS_PER_SPAN
from seriesloom.plans.forecasts import trend_weekday_decomposition
from seriesloom.plans.traffic import approx_hourly_trend
from tests.brute_force import loess_matrix


@search_settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 7, 300]), max_size=60),
    st.sampled_from([0.2, 0.75, 1.0]),
)
@example([1] * 20 + [3000], 0.75)
@example([1] * 10 + [5000] + [1] * 10, 0.75)
def test_running_sum_loess_matches_pointwise_fit(gaps, span):
    times = 18_000.0 + np.cumsum(gaps)
    values = np.random.default_rng(len(gaps)).normal(1000, 100, len(gaps))
    (trend,) = smooth_columns(times, values, span=span)
    assert_allclose(trend, loess_matrix(times, span) @ values, rtol=1e-10)


def test_loess_reproduces_quadratic_over_million_points():
    times = np.arange(1_000_000.0)
    values = (times / 1000 - 300) ** 2
    assert_allclose(smooth_columns(times, values, span=0.75)[0], values, atol=1e-4)


def binned_loess_matrix(length, span):
    """Return the smoother matrix that linearly bins values onto the knots, smooths them and interpolates back."""
    times = np.arange(float(length))
    knots = place_knots(
        length - 1, math.ceil((length - 1) / round(KNOTS_PER_SPAN / span)), span
    )
    bin_weights = np.array(
        [np.interp(times, knots, unit_vector) for unit_vector in np.eye(len(knots))]
    )
    knot_smoother = np.array(
        [smooth_binned(knots, unit_vector, span) for unit_vector in np.eye(len(knots))]
    ).T
    return bin_weights.T @ knot_smoother @ bin_weights


@pytest.mark.parametrize(
    ("length", "span"),
    [(173, 0.75), (174, 0.75), (345, 0.75), (1000, 0.75), (600, 0.3), (131, 1)],
)
def test_binned_trend_worst_case_error_is_within_bound(length, span):
    """The error is linear in the values, so the largest row norm of the error matrix gives the worst case."""
    error = binned_loess_matrix(length, span) - loess_matrix(np.arange(length), span)
    assert_allclose(error.sum(axis=1), 0, atol=1e-9)
    assert np.linalg.norm(error, axis=1).max() * math.sqrt(length - 1) < 0.01
