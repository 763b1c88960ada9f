"""Detect periodicity in series with gaps, without padding them (Lomb, 1976; Scargle, 1982)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when
from pyspark.sql.types import DoubleType, LongType

from seriesloom.functions.clock import TimeGrid, floor_div
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.kernels.harmonics import harmonic_sums, row_fourier_basis
from seriesloom.operators.columns import drop_missing, find_time_column
from seriesloom.operators.per_series import apply_per_series

_BLOCK_STEPS = 8192

# Output schema of ``harmonic_sums``, with one row per block and period.
_BLOCK_STATS_FIELDS = {
    **dict.fromkeys(("period", "_count"), LongType()),
    **dict.fromkeys(("_mean", "_squares", "_least", "_greatest"), DoubleType()),
    **dict.fromkeys(
        ("_y_cos", "_y_sin", "_cos", "_sin", "_cos2", "_sin2"), DoubleType()
    ),
    "_phase": LongType(),
}


def periodogram(
    df: DataFrame,
    value_col: str,
    by: PeriodLike,
    periods: Iterable[int],
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Compute ``row_count`` and Lomb-Scargle ``power`` per series and ``period``, measured in steps of ``by``.

    The power is the fraction of variance explained by the best-fitting sinusoid of that period, from 0 to 1.
    It is null for a constant series, and when all rows are a multiple of half a period apart,
    which leaves the fit underdetermined. Rows with a missing timestamp or value are ignored.

    Partial sums are computed per time block and merged by Spark, so a series never has to fit in one task.
    """
    periods = np.unique(np.fromiter(periods, np.int64))
    if not len(periods) or periods[0] < 1:
        raise ValueError("give at least one period, and none shorter than a step")
    time_col, dtype = find_time_column(df, time_col)
    step = TimeGrid.since_epoch(Period.step(by), dtype).index_of(col(time_col))
    observed_df = drop_missing(df, [time_col, value_col]).withColumn("_step", step)
    blocks_df = observed_df.withColumn("_block", floor_div(col("_step"), _BLOCK_STEPS))
    kernel = partial(harmonic_sums, periods=periods, table=row_fourier_basis(periods))
    sums_df = apply_per_series(
        blocks_df,
        [*keys, "_block"],
        [col("_step"), col(value_col)],
        kernel,
        _BLOCK_STATS_FIELDS,
        keep_rows=False,
    )

    # Each block's sums are centred on the block mean, so re-centre them on the series mean.
    window = Window.partitionBy(*keys, "period")
    count = col("_count")
    mean_offset = col("_mean") - F.sum(count * col("_mean")).over(window) / F.sum(
        count
    ).over(window)
    offsets_df, mean_offset = sums_df.withColumn("_excess", mean_offset), col("_excess")
    is_in_phase = (F.min("_phase") >= 0) & (F.min("_phase") == F.max("_phase"))
    totals_df = offsets_df.groupBy(*keys, "period").agg(
        F.sum(count).alias("row_count"),
        ((F.min("_least") < F.max("_greatest")) & ~is_in_phase).alias("_is_defined"),
        F.sum(col("_squares") + count * mean_offset**2).alias("_squares"),
        *(
            F.sum(col(f"_y{term}") + mean_offset * col(term)).alias(f"_y{term}")
            for term in ("_cos", "_sin")
        ),
        *(F.sum(term).alias(term) for term in ("_cos2", "_sin2")),
    )

    n, y_cos, y_sin, cos2, sin2 = map(
        col, ("row_count", "_y_cos", "_y_sin", "_cos2", "_sin2")
    )
    numerator = 2 * (
        y_cos**2 * (n - cos2) - 2 * y_cos * y_sin * sin2 + y_sin**2 * (n + cos2)
    )
    raw_power = try_divide(numerator, (n**2 - cos2**2 - sin2**2) * col("_squares"))
    power = when(
        col("_is_defined"),
        when(raw_power > 1, 1.0).when(raw_power < 0, 0.0).otherwise(raw_power),
    )
    return totals_df.select(*keys, "period", "row_count", power.alias("power"))
