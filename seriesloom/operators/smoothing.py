"""Smooth trends by local quadratic regression (LOESS).

A row's bandwidth is its distance in time to the ``floor(span * n)``-th nearest of the series' ``n``
rows, counting the row itself. Rows within the bandwidth get tricube weights, and the trend is the value
of their weighted least-squares quadratic fit. It is null where fewer than three rows have nonzero weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    lag,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from seriesloom.functions.aggregates import row_count
from seriesloom.functions.clock import TimeGrid, epoch_number, weekday_number
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.kernels.loess import place_knots, smooth_binned, smooth_columns
from seriesloom.kernels.refits import backfit_trend_and_season
from seriesloom.operators.columns import drop_missing, find_time_column
from seriesloom.operators.grids import explode_range
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.long_smoothing import smooth_long_series
from seriesloom.operators.packing import pack_steps
from seriesloom.operators.per_series import apply_per_series

DEFAULT_SPAN = 0.75

# This many knots per span bounds the error of the binned trend at 1% of the standard deviation
# for any series.
KNOTS_PER_SPAN = 128


def smooth(
    df: DataFrame,
    value_cols: str | Mapping[str, str],
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    span: float = DEFAULT_SPAN,
) -> DataFrame:
    """Add the exact trend of one column as ``trend``, or of several given as ``{column: trend name}``.

    Time gaps are not filled. Rows with a missing timestamp or value are excluded from the fit and get a
    null trend. With ``keys``, each series is smoothed in a single task. Without them, the single series is
    range-partitioned, materialized and smoothed across many tasks, each holding only a small part of it.
    """
    _validate_span(span)
    time_col, dtype = find_time_column(df, time_col)
    trend_cols = {value_cols: "trend"} if isinstance(value_cols, str) else value_cols
    if not keys:
        for value_col, trend_col in trend_cols.items():
            df = smooth_long_series(
                df, epoch_number(time_col, dtype), value_col, trend_col, span
            )
        return df
    return apply_per_series(
        df,
        keys,
        [epoch_number(time_col, dtype), *map(col, trend_cols)],
        partial(smooth_columns, span=span),
        dict.fromkeys(trend_cols.values(), DoubleType()),
        keep_rows=True,
    )


def decompose_by_weekday(
    df: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    span: float = DEFAULT_SPAN,
    passes: int = 5,
    min_rows: int = 14,
) -> DataFrame:
    """Decompose ``value_col`` into a smooth ``trend``, a ``weekday_effect`` and a ``remainder``.

    Each backfitting pass smooths the series minus its weekday effects, then re-estimates the effects
    around the new trend so that they sum to 0. Rows with a missing value are dropped, as are series
    with fewer than ``min_rows`` rows, for which trend and seasonality are not identifiable.
    """
    _validate_span(span)
    time_col, dtype = find_time_column(df, time_col)
    eligible_df = (
        drop_missing(df, [time_col, value_col])
        .withColumn("_rows", row_count().over(Window.partitionBy(*keys)))
        .filter(col("_rows") >= min_rows)
        .drop("_rows")
    )
    components_df = apply_per_series(
        eligible_df,
        keys,
        [epoch_number(time_col, dtype), weekday_number(time_col), col(value_col)],
        partial(backfit_trend_and_season, span=span, passes=passes),
        {"trend": DoubleType(), "weekday_effect": DoubleType()},
        keep_rows=True,
    )
    return components_df.withColumn(
        "remainder", col(value_col) - col("trend") - col("weekday_effect")
    )


def smooth_on_grid(
    df: DataFrame,
    value_col: str,
    by: PeriodLike,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    span: float = DEFAULT_SPAN,
) -> DataFrame:
    """Sum ``value_col`` per step of ``by``, fill empty steps with 0, and add a ``trend`` that scales to long series.

    The approximation error is at most 1% of the series' standard deviation, and the trend is exact for
    short series. Spark aggregates the values between a fixed number of knots per series, the fit runs
    on the knots alone, and Spark interpolates between them. The amount of data sent to Python is
    therefore bounded regardless of series length.
    """
    _validate_span(span)
    time_col, dtype = find_time_column(df, time_col)
    grid = TimeGrid.since_epoch(Period.step(by), dtype)
    packed_df = _with_knot_layout(
        pack_steps(df, value_col, grid, keys, time_col), keys, span
    )
    step = col("_step")

    observed_df = packed_df.select("*", posexplode("_sums").alias("_step", "_sum"))
    observed_df = observed_df.withColumn("_step", col("_start") + step).filter(
        (col("_sum") != 0) | (step == 0)
    )
    curves_df = _trend_at_knots(observed_df, keys, span)

    # The curves can be larger than their input rows, so prevent a broadcast based on Spark's size estimate.
    joined_df = null_safe_join(packed_df, curves_df.hint("shuffle_hash"), keys)
    dense_df = explode_range(joined_df, col("_covers_from"), col("_last"), "_step")
    left, right = (get("_curve", col("_knot") + offset) for offset in (0, 1))
    slope = (right["trend"] - left["trend"]) / (right["step"] - left["step"])
    trend = left["trend"] + when(step == left["step"], 0).otherwise(
        slope * (step - left["step"])
    )
    return dense_df.withColumn("_knot", _preceding_knot_index()).select(
        *keys,
        grid.at(col("_origin") + step).alias(time_col),
        coalesce(
            get("_sums", greatest(step - col("_start"), lit(-1)).cast("int")), lit(0)
        ).alias(value_col),
        trend.alias("trend"),
    )


def _with_knot_layout(
    packed_df: DataFrame, keys: Sequence[str], span: float
) -> DataFrame:
    """Reindex each series' steps relative to its ``_origin``, and add the columns that define its knot positions.

    Each packed row covers all steps after the previous row's last step, so the ranges are contiguous.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("_start")
    series_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    origin = F.min("_first").over(series_window)
    last_step = col("_last_step")
    reindexed_df = packed_df.select(
        *keys,
        "_sums",
        origin.alias("_origin"),
        (col("_start") - origin).alias("_start"),
        (col("_last") - origin).alias("_last"),
        (F.max("_last").over(series_window) - origin).alias("_last_step"),
        coalesce(lag("_last").over(ordered_window) + 1 - origin, lit(0)).alias(
            "_covers_from"
        ),
    )
    return reindexed_df.withColumns(
        {
            "_stride": greatest(ceil(last_step / round(KNOTS_PER_SPAN / span)), lit(1)),
            "_corner": ((floor((last_step + 1) * span) - 1) / 2).cast("long"),
        }
    )


def _preceding_knot_index() -> Column:
    """Return the index of the ``place_knots`` knot that starts the interval containing ``_step``."""
    step = col("_step")
    stride = col("_stride")
    left_breakpoint = col("_corner")
    right_breakpoint = col("_last_step") - left_breakpoint
    # Pad the short interval before each breakpoint so that all intervals are one stride long.
    padding = pmod(-left_breakpoint, stride) + when(
        step < right_breakpoint, 0
    ).otherwise(pmod(left_breakpoint - right_breakpoint, stride))
    return ((step + padding) / stride).cast("int")


def _trend_at_knots(
    observed_df: DataFrame, keys: Sequence[str], span: float
) -> DataFrame:
    """Return one row per series, with a ``_curve`` array of each knot's step and trend."""

    def fit_knots(interval, total, moment, last_step, stride):
        knots = place_knots(int(last_step[0]), int(stride[0]), span)
        left_idx = interval.astype(int)
        right_share = (moment - total * knots[left_idx]) / np.diff(
            knots, append=np.inf
        )[left_idx]
        knot_totals = np.bincount(
            np.append(left_idx, left_idx + 1),
            np.append(total - right_share, right_share),
            len(knots),
        )
        return knots, smooth_binned(knots, knot_totals[: len(knots)], span)

    value = col("_sum").cast("double")
    intervals_df = observed_df.groupBy(
        *keys, "_last_step", "_stride", _preceding_knot_index().alias("_knot")
    ).agg(F.sum(value).alias("_total"), F.sum(value * col("_step")).alias("_moment"))
    input_cols = [
        col(name) for name in ("_knot", "_total", "_moment", "_last_step", "_stride")
    ]
    output_types = {"step": DoubleType(), "trend": DoubleType()}
    fitted_df = apply_per_series(
        intervals_df, keys, input_cols, fit_knots, output_types, keep_rows=False
    )
    return fitted_df.groupBy(*keys).agg(
        sort_array(collect_list(struct(*output_types))).alias("_curve")
    )


def _validate_span(span: float) -> None:
    if not 0 < span <= 1:
        raise ValueError(f"span must be above 0 and at most 1, not {span}")
