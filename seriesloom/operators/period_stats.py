"""Per-period statistics of raw rows, returned as a summary table or joined back to each row."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from seriesloom.functions.aggregates import nan_to_null, row_count
from seriesloom.functions.buckets import time_bucket
from seriesloom.functions.periods import PeriodLike
from seriesloom.operators.columns import find_time_column
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.resample import alias_columns, summarise_by_time

_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY


def mutate_by_time(
    df: DataFrame,
    by: PeriodLike,
    aggregates: Mapping[str, Column],
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    week_start: str = "Sun",
) -> DataFrame:
    """Add per-period aggregates as columns, preserving every row and its original timestamp."""
    group_kwargs = {"keys": keys, "time_col": time_col, "week_start": week_start}
    return attach_by_time(
        df, summarise_by_time(df, by, aggregates, **group_kwargs), by, **group_kwargs
    )


def attach_by_time(
    df: DataFrame,
    summary_df: DataFrame,
    by: PeriodLike,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    week_start: str = "Sun",
) -> DataFrame:
    """Join the columns of the per-period ``summary_df`` to the rows of each period.

    A window would move all rows of a skewed period into one task. A join avoids shuffling
    the rows when the summary is small, and splits skewed periods when it is not.
    """
    time_col, dtype = find_time_column(df, time_col)
    summary_cols = [
        name for name in summary_df.columns if name not in (*keys, time_col)
    ]
    bucketed_df = df.withColumn(
        "_period", time_bucket(time_col, by, dtype, week_start=week_start)
    )
    periods_df = summary_df.withColumnRenamed(time_col, "_period")
    joined_df = null_safe_join(
        bucketed_df.drop(*summary_cols), periods_df, [*keys, "_period"]
    )
    return joined_df.select(*dict.fromkeys([*df.columns, *summary_cols]))


def describe_by_time(
    df: DataFrame,
    value_col: str,
    by: PeriodLike,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    week_start: str = "Sun",
    skip_missing: bool = False,
    discrete: bool = False,
) -> DataFrame:
    """Compute ``row_count``, ``<value_col>_sum``, ``_mean`` and exact ``_median`` per key and period.

    No task holds all of a period's values. A quantile sketch first bounds the median. Rows are then
    counted per distinct value within the bounds and in two overflow bins outside them, and the median
    is derived from the cumulative counts. ``discrete`` skips the sketch for low-cardinality values
    such as ratings; the result is the same either way.
    """
    time_col, dtype = find_time_column(df, time_col)
    group_cols = [*keys, time_col]
    values_df = df.select(
        *keys,
        time_bucket(time_col, by, dtype, week_start=week_start).alias(time_col),
        nan_to_null(value_col).alias("_value"),
    ).withColumn("_level", col("_value").cast("double"))
    if not discrete:
        values_df = _mask_levels_far_from_median(values_df, group_cols)

    histogram_df = values_df.groupBy(*group_cols, "_level").agg(
        row_count().alias("_rows"),
        count("_value").alias("_count"),
        F.sum("_value").alias("_sum"),
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy("_level")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = F.sum("_count").over(running_window)
    half_count = F.sum("_count").over(full_window) / 2
    is_median_bin = half_count.between(running_count - col("_count"), running_count)

    statistics = {
        f"{value_col}_sum": coalesce(F.sum("_sum"), lit(0)),
        f"{value_col}_mean": try_divide(F.sum("_sum"), F.sum("_count")),
        f"{value_col}_median": avg("_middle"),
    }
    if not skip_missing:
        is_complete = F.sum("_count") == F.sum("_rows")
        statistics = {
            name: when(is_complete, column) for name, column in statistics.items()
        }
    return (
        histogram_df.withColumn("_middle", when(is_median_bin, col("_level")))
        .groupBy(*group_cols)
        .agg(F.sum("_rows").alias("row_count"), *alias_columns(statistics))
    )


def _mask_levels_far_from_median(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Set ``_level`` to -inf or +inf where it is guaranteed to be below or above the group's median.

    The sketch's relative rank error is at most ``1 / _SKETCH_ACCURACY``, so the wider margin
    always contains the middle ranks. About 0.06% of a group's values remain unmasked.
    """
    quantiles = [0.5 - _BRACKET_MARGIN, 0.5 + _BRACKET_MARGIN]
    bounds = percentile_approx("_level", quantiles, _SKETCH_ACCURACY)
    bounds_df = df.groupBy(*group_cols).agg(
        bounds[0].alias("_low"), bounds[1].alias("_high")
    )
    level = col("_level")
    overflow_bin = when(level < col("_low"), -math.inf).when(
        level > col("_high"), math.inf
    )
    return null_safe_join(df, bounds_df, group_cols).withColumn(
        "_level", overflow_bin.otherwise(level)
    )


def approx_median_by_time(
    df: DataFrame,
    value_col: str,
    by: PeriodLike,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    rank_error: float = 0.01,
    overall: bool = False,
) -> DataFrame:
    """Compute the exact ``row_count`` and ``mean`` and an approximate ``median`` per key and period with values.

    Runs in one pass with constant memory per group. The median's relative rank error is at most
    ``rank_error``. ``overall`` adds one rollup row per period across all keys, with null keys.
    """
    time_col, dtype = find_time_column(df, time_col)
    values_df = df.select(
        *keys,
        time_bucket(time_col, by, dtype).alias(time_col),
        nan_to_null(value_col).alias("_value"),
    ).filter(col("_value").isNotNull())
    group_cols = [*keys, time_col]
    if overall and keys:
        grouped = values_df.groupingSets([group_cols, [time_col]], *group_cols)
    else:
        grouped = values_df.groupBy(*group_cols)
    approx_median = percentile_approx("_value", 0.5, math.ceil(2 / rank_error))
    return grouped.agg(
        row_count().alias("row_count"),
        avg("_value").alias("mean"),
        approx_median.cast("double").alias("median"),
    )
