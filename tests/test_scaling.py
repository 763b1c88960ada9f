"""Scalability checks for query plans: pushdown, no pairwise row expansion, and no task skew from hot keys."""

import re

import pytest

import seriesloom as sl
from seriesloom.operators.repeats import limit_duplicates_per_batch
from seriesloom.plans import stored
from seriesloom.plans.catalog import named_queries

LAZY_QUERIES = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ != stored.__name__
}

# These queries end in a single-partition stage that reads only one row per upstream task or per lag.
SINGLE_PARTITION_QUERIES = {
    "export_missing_profile",
    "network_hourly_lags",
    "network_cross_correlation",
}

# These queries broadcast one summary per range partition of a long series, so at most one per shuffle partition.
RANGE_PARTITIONED_QUERIES = {
    "events_global_index",
    "events_moving_hour",
    "events_running_stats",
    "events_since_last_error",
    "network_cross_correlation",
    "network_hourly_trend",
}

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_limiting_to_two_rows_per_key_keeps_duplicates_detectable(spark):
    df = spark.createDataFrame(
        [(1,), (2,), (2,), *[(3,), (None,)] * 50], "k long"
    ).coalesce(1)
    assert dict(
        limit_duplicates_per_batch(df, "k", keep=2).groupBy("k").count().collect()
    ) == {1: 1, 2: 2, 3: 2, None: 2}


def attach_monthly_medians(df):
    return sl.attach_by_time(
        df, sl.describe_by_time(df, "x", "month", keys=["k"]), "month", keys=["k"]
    )
