"""Spike detection and outlier-robust model fitting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, first, row_number, when
from pyspark.sql.types import DoubleType, IntegerType

from seriesloom.functions.clock import epoch_number, weekday_number
from seriesloom.kernels.refits import peel_spikes, reweighted_trend
from seriesloom.operators.columns import drop_missing, find_time_column
from seriesloom.operators.per_series import apply_per_series


def find_spikes(
    df: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str] = (),
    sigmas: float = 4.0,
    min_deviation: float = 1.0,
) -> DataFrame:
    """Return the rows more than ``sigmas`` sample standard deviations above their series' mean.

    A large spike inflates the standard deviation and masks smaller ones, so the test repeats on the
    remaining rows until no more are found. ``pass_no`` is the 1-based iteration that flagged a row, and
    ``baseline`` is the mean of the remaining rows. The standard deviation is floored at
    ``min_deviation``, so that small fluctuations in a nearly constant series are not flagged.
    """
    flagged_df = apply_per_series(
        drop_missing(df, value_col),
        keys,
        [col(value_col)],
        partial(peel_spikes, sigmas=sigmas, min_deviation=min_deviation),
        {"pass_no": IntegerType(), "baseline": DoubleType()},
        keep_rows=True,
    )
    return flagged_df.filter(col("pass_no") > 0)


def summarise_after_peak(
    df: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Return each series' peak, the earliest on a tie, with statistics for the rows after it.

    The columns are ``peak_time``, ``peak_value``, the exact ``median`` of the whole series,
    ``rows_after`` and ``mean_after``. Rows with a missing timestamp or value are dropped.
    """
    time_col, _ = find_time_column(df, time_col)
    desc_window = Window.partitionBy(*keys).orderBy(desc(value_col), time_col)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_rank_offset = (
        row_number().over(desc_window) - (count("*").over(full_window) + 1) / 2
    )
    ranked_df = drop_missing(df, [time_col, value_col]).withColumns(
        {
            "peak_time": first(time_col).over(full_window),
            "_is_middle": F.abs(median_rank_offset) < 1,
        }
    )
    post_peak_value = when(col(time_col) > col("peak_time"), col(value_col))
    return ranked_df.groupBy(*keys, "peak_time").agg(
        F.max(value_col).alias("peak_value"),
        avg(when(col("_is_middle"), col(value_col))).alias("median"),
        count(post_peak_value).alias("rows_after"),
        avg(post_peak_value).alias("mean_after"),
    )


def robust_weekday_trend(
    df: DataFrame,
    value_col: str,
    *,
    threshold: float,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    refits: int = 10,
) -> DataFrame:
    """Fit a shared slope and per-weekday intercepts by iteratively reweighted least squares (Huber, 1964).

    After an unweighted fit, each of the ``refits`` iterations gives weight 1 to rows whose previous residual
    was within ``threshold`` and ``threshold / |residual|`` to the others. Adds ``fitted`` and ``weight``
    from the final fit. Rows with a missing value are dropped, as are series in which
    no weekday occurs twice, since their slope is undefined.
    """
    time_col, dtype = find_time_column(df, time_col)
    fitted_df = apply_per_series(
        drop_missing(df, [time_col, value_col]),
        keys,
        [epoch_number(time_col, dtype), weekday_number(time_col), col(value_col)],
        partial(reweighted_trend, threshold=threshold, refits=refits),
        {"fitted": DoubleType(), "weight": DoubleType()},
        keep_rows=True,
    )
    return fitted_df.filter(col("fitted").isNotNull())
