"""Skew-tolerant operators for finding, flagging and removing duplicate rows by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from seriesloom.operators.joins import null_safe_join


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, compared in order with nulls lowest.

    The remaining columns break ties, so the result is deterministic across task retries. Each task
    deduplicates its own rows before the shuffle.
    """
    ranking_cols = _ranking_columns(df, keys, order_by)
    if not ranking_cols:
        return df.distinct()
    latest = F.max(struct(*ranking_cols)).alias("_winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "_winner.*").select(*df.columns)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once. Only keys and their counts are shuffled."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )


def limit_duplicates_per_batch(df: DataFrame, key: str, keep: int = 1) -> DataFrame:
    """Keep at most ``keep`` rows per key in each Arrow batch, to reduce hot-key skew in the next shuffle.

    Spark's partial aggregation has a similar effect, but holds all of a task's keys in memory.
    """

    def limit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _ in range(keep):
                is_first = np.zeros(len(batch), bool)
                is_first[pc.index_in(pc.unique(batch[key]), batch[key]).to_numpy()] = (
                    True
                )
                yield batch.filter(is_first)
                batch = batch.filter(~is_first)

    return df.mapInArrow(limit_batches, df.schema)


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), *, flag_col: str
) -> DataFrame:
    """Keep every row, and flag all but the one per key that :func:`get_latest_per_key` would return.

    Only rows whose key is in :func:`find_duplicate_keys` are ranked. They are ranked within each input partition
    first, and then the top rows are ranked across partitions, so no single task receives all rows of a hot key.
    The result does not depend on how the input is partitioned.
    """
    duplicate_keys_df = find_duplicate_keys(df, keys)
    sort_order = [desc(name) for name in _ranking_columns(df, keys, order_by)] or keys
    rank_window = Window.partitionBy(*keys, "_heat").orderBy(*sort_order)
    is_duplicate = row_number().over(rank_window) > 1
    flagged_df = (
        null_safe_join(df, duplicate_keys_df, keys, "left_semi")
        .withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(is_duplicate, col("_heat")))
        .withColumn(flag_col, col("_heat").isNotNull() | is_duplicate)
    )
    unique_df = null_safe_join(df, duplicate_keys_df, keys, "left_anti").withColumn(
        flag_col, lit(False)
    )
    return unique_df.unionByName(flagged_df.drop("_heat"))


def _ranking_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]
