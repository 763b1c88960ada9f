"""Stages that buffer a partition in memory scale their task count with input size without changing results."""

import re

import pytest

from seriesloom.jobs import members
from seriesloom.operators import partitioning
from tests.awkward import write_table

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Maps each query to the partition key of its largest stage.
PARTITION_KEYS = {
    "refresh_daily_optins": "member_id",
    "merge_optin_changes": "member_id",
    "hourly_traffic_filled": "site_id",
    "publish_model_frame": "site_id",
    "build_all_series": "site_id",
    "drop_missing": "site_id",
    "optins_traffic_joined": "site_id",
    "publish_daily_panel": "site_id",
    "joined_missing_profile": "site_id",
    "joined_feature_trends": "site_id",
    "joined_log_features": "site_id",
    "pooled_optins_model": "site_id",
    "standardized_log_features": "site_id",
    "lag_diagnostics": "site_id",
    "moving_window_stats": "site_id",
    "strongest_traffic_lead": "site_id",
    "traffic_cross_correlation": "site_id",
    "optins_traffic_regression": "site_id",
    "load_traffic_export": "_hash",
    "hourly_traffic_padded": "site_id",
}


def test_partition_size_does_not_grow_with_input_size(spark, monkeypatch):
    def get_max_partition_size(num_rows):
        partition_ids_df = partitioning.repartition_by_keys(
            spark.range(num_rows), ["id"]
        ).selectExpr("spark_partition_id() AS task")
        return max(
            row_count
            for _, row_count in partition_ids_df.groupBy("task").count().collect()
        )

    monkeypatch.setattr(partitioning, "_TASK_BYTES", 16_000)
    assert get_max_partition_size(100_000) < 1.5 * get_max_partition_size(10_000)


def test_estimated_task_count_is_one_when_size_is_unknown(spark):
    assert (
        partitioning.estimate_task_count(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "k long")
        )
        == 1
    )
