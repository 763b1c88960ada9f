"""Scale the number of partitions with the input size to keep per-task memory bounded.

Spark sizes tasks by compressed shuffle bytes. Time series compress well and padding multiplies their rows, so
such a task can need gigabytes to aggregate and sort. An explicit partition count is never coalesced.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from seriesloom.operators.columns import bind_rows
from seriesloom.session import setting

# Target input size per task: a few hundred thousand time series rows in Parquet.
_TASK_BYTES = 2 << 20

# Scan tasks can read more because they hold one copy of their rows, while aggregation and sorting hold several.
_SCAN_BYTES = 4 * _TASK_BYTES

# Upper limit on the task count, unless the session's number of shuffle partitions is higher.
_MANY_TASKS_THRESHOLD = 20_000

# The size Spark reports for a table when the real size is unknown.
_UNKNOWN_BYTES = (1 << 63) - 1


def estimate_task_count(df: DataFrame, weight: float = 1) -> int:
    """Estimate a task count from the size statistics of the source tables, without reading any data.

    Use a ``weight`` above 1 for operations that multiply the source rows, and below 1 for aggregated data.
    """
    if df.isStreaming:
        return 1
    conf = df.sparkSession.conf
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    estimated_tasks = (
        int(weight * sum(size for size in sizes if size < _UNKNOWN_BYTES))
        // _TASK_BYTES
        + 1
    )
    return min(
        estimated_tasks,
        max(_MANY_TASKS_THRESHOLD, int(conf.get("spark.sql.shuffle.partitions"))),
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, which defaults to :func:`estimate_task_count`."""
    tasks = tasks or estimate_task_count(df)
    return (
        df.repartition(*keys)
        if _is_small_input(df, tasks)
        else df.repartition(tasks, *keys)
    )


def union_and_repartition(
    dfs: Sequence[DataFrame], keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Union the DataFrames and partition them as in :func:`repartition_by_keys`.

    Large inputs are repartitioned before the union, so each can use all cores for its upstream stage, and any
    that already has the target partitioning is not shuffled again.
    """
    union_df = bind_rows(*dfs)
    tasks = tasks or estimate_task_count(union_df)
    if _is_small_input(union_df, tasks):
        return union_df.repartition(*keys)
    return bind_rows(*(df.repartition(tasks, *keys) for df in dfs))


def as_join_build_side(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make a DataFrame with unique ``keys`` the build side of a hash join, so the probe side needs no sort.

    Inputs within the session's broadcast threshold are left for Spark to broadcast. Larger ones get at least
    :func:`estimate_task_count` partitions. If the probe side is already partitioned by the keys, it must have
    that many too.
    """
    spark = df.sparkSession
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if size_bytes <= spark._jconf.autoBroadcastJoinThreshold():
        return df
    tasks = estimate_task_count(df)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        shuffle_partitions * math.ceil(tasks / shuffle_partitions), *keys
    ).hint("shuffle_hash")


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the session's file split size, unless it is already smaller.

    A task that shuffles to more than 200 partitions buffers all its rows uncompressed until it finishes. With
    Spark's default split size, that takes gigabytes and spills to disk. A Parquet row group is never split.
    """
    return setting(
        spark,
        "spark.sql.files.maxPartitionBytes",
        min(_SCAN_BYTES, spark._jconf.filesMaxPartitionBytes()),
    )


def _is_small_input(df: DataFrame, tasks: int) -> bool:
    """Return whether the input needs fewer tasks than there are cores, so Spark can choose the partition count."""
    return tasks < max(df.sparkSession.sparkContext.defaultParallelism, 2)
