"""Unkeyed series: results match a plain Python loop for any partitioning, and no task holds the whole series."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

import seriesloom as sl
from seriesloom.kernels.loess_blocks import condense
from seriesloom.plans.traffic import network_hourly_trend

MICROSECOND = timedelta(microseconds=1)


def reference_global_index(rows):
    indexed, prev_time = [], None
    for position, row in enumerate(
        sorted(rows, key=lambda row: (row[1] or datetime.max, row[2])), 1
    ):
        indexed.append(
            (
                *row,
                position,
                (row[1] - prev_time) // MICROSECOND if row[1] and prev_time else None,
            )
        )
        prev_time = row[1]
    return indexed


def test_empty_series_returns_empty_results(spark):
    empty_df = spark.createDataFrame([], "on date, y double")
    results = (
        sl.index_rows(empty_df),
        sl.time_index(empty_df),
        sl.pad_by_time(empty_df, end="2020"),
        sl.smooth(empty_df, "y"),
    )
    results += (
        sl.describe_index(empty_df),
        sl.time_gaps(empty_df, "day"),
        sl.lag_correlations(empty_df, "y"),
    )
    assert all(result.isEmpty() for result in results)


def test_condense_preserves_moments_used_by_local_regression():
    rng = np.random.default_rng(0)
    for times in (
        np.arange(500.0),
        np.append(rng.integers(0, 40, 300), 10**6 + np.arange(9.0)),
        np.ones(50),
    ):
        values = rng.normal(100, 30, len(times))
        nodes, weights, node_values = condense(times, values)
        full_basis, condensed_basis = (
            np.vander(x / times.max(), 14, increasing=True) for x in (times, nodes)
        )
        assert len(nodes) <= 12 and (weights > 0).all()
        assert_allclose(weights @ condensed_basis, full_basis.sum(axis=0), rtol=1e-10)
        assert_allclose(
            (weights * node_values) @ condensed_basis[:, :12],
            values @ full_basis[:, :12],
            rtol=1e-10,
        )
