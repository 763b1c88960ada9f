"""Autocorrelation, partial autocorrelation and cross-correlation.

The correlation of ``y`` with ``x`` at lag ``k`` is ``sum((y[i + k] - mean y) * (x[i] - mean x))``
divided by the square root of the product of both sums of squares. Means and sums of squares are
computed over the whole series. A positive lag means that ``x`` leads ``y``. Lags range from 0 to
``max_lag``, capped at the series length minus one. The result is null for a constant series.

A series without keys is numbered with a range-partitioned sort and split into overlapping blocks. Spark
sums the lagged products across blocks, so the series never has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

from seriesloom.functions.aggregates import total
from seriesloom.functions.clock import TimeGrid, epoch_number, floor_div
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.kernels import correlation
from seriesloom.kernels.arrow import Kernel
from seriesloom.operators.columns import (
    Columns,
    bind_rows,
    drop_missing,
    find_time_column,
    pivot_longer,
    resolve_columns,
)
from seriesloom.operators.grids import explode_range
from seriesloom.operators.ordering import number_rows
from seriesloom.operators.packing import pack_steps
from seriesloom.operators.per_series import apply_per_series
from seriesloom.operators.profile import standardize

DEFAULT_MAX_LAG = 1000

_BLOCK_ROWS = 4096


def lag_correlations(
    df: DataFrame,
    value_col: str,
    predictors: Columns = (),
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    max_lag: int = DEFAULT_MAX_LAG,
) -> DataFrame:
    """Compute ``acf``, ``pacf`` and one ``ccf_<predictor>`` column per predictor for each series and ``lag``.

    Lags are measured in rows ordered by time, so pad the series first if gaps matter. A missing value
    makes all correlations involving its column null.
    """
    predictors = resolve_columns(df, predictors)

    def build_lag_columns(length, acf, *ccfs):
        acf = acf / acf[0]
        return (
            np.arange(len(acf), dtype=np.int32),
            acf,
            correlation.partial_autocorrelation(acf),
            *ccfs,
        )

    correlation_cols = ["acf", "pacf", *(f"ccf_{name}" for name in predictors)]
    outputs = {"lag": IntegerType(), **dict.fromkeys(correlation_cols, DoubleType())}
    return _correlate_per_series(
        df,
        keys,
        time_col,
        [value_col, value_col, *predictors],
        max_lag,
        build_lag_columns,
        outputs,
    )


def cross_correlations(
    df: DataFrame,
    value_col: str,
    predictors: Columns,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    max_lag: int = DEFAULT_MAX_LAG,
) -> DataFrame:
    """Compute the cross-correlations of :func:`lag_correlations` in long format: ``predictor``, ``lag``, ``ccf``."""
    predictors = resolve_columns(df, predictors)

    def build_lag_columns(length, *ccfs):
        return np.arange(len(ccfs[0]), dtype=np.int32), *ccfs

    outputs = {"lag": IntegerType(), **dict.fromkeys(predictors, DoubleType())}
    wide_df = _correlate_per_series(
        df,
        keys,
        time_col,
        [value_col, *predictors],
        max_lag,
        build_lag_columns,
        outputs,
    )
    long_df = pivot_longer(wide_df, predictors, names_to="predictor", values_to="ccf")
    return long_df.select(*keys, "predictor", "lag", "ccf")


def strongest_lags(
    df: DataFrame,
    value_col: str,
    predictors: Columns,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    max_lag: int = DEFAULT_MAX_LAG,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Find the maximum cross-correlation and its lag for each series and ``predictor``.

    The columns are ``best_lag`` (the smallest lag whose correlation is within ``tolerance`` of the
    maximum), ``best_ccf``, ``unlagged_ccf`` and the series' ``row_count``. Series and predictor pairs
    with null correlations are omitted.
    """
    predictors = resolve_columns(df, predictors)

    def find_peaks(length, *ccfs):
        ccfs = np.array(ccfs)
        best_ccf = ccfs.max(axis=1)
        best_lag = np.argmax(ccfs >= best_ccf[:, None] - tolerance, axis=1).astype(
            np.int32
        )
        predictor_indices = np.arange(len(ccfs), dtype=np.int32)
        return (
            predictor_indices,
            best_lag,
            best_ccf,
            ccfs[:, 0].copy(),
            np.full(len(ccfs), length),
        )

    outputs = {
        "predictor": IntegerType(),
        "best_lag": IntegerType(),
        "best_ccf": DoubleType(),
        "unlagged_ccf": DoubleType(),
        "row_count": LongType(),
    }
    peaks_df = _correlate_per_series(
        df, keys, time_col, [value_col, *predictors], max_lag, find_peaks, outputs
    )
    predictor_name = get(lit(predictors), col("predictor"))
    return peaks_df.filter(col("best_ccf").isNotNull()).withColumn(
        "predictor", predictor_name
    )


def _correlate_per_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str | None,
    columns: Sequence[str],
    max_lag: int,
    finalize: Kernel,
    outputs: Mapping[str, DataType],
) -> DataFrame:
    """Correlate the first column with the others and return ``finalize(length, *correlations)`` per series."""
    time_col, dtype = find_time_column(df, time_col)
    valid_df = drop_missing(df, time_col)

    def correlate_and_finalize(times, target, *predictors):
        last_lag = min(max_lag, len(times) - 1)
        return finalize(
            len(times),
            *(correlation.cross_correlation(target, x, last_lag) for x in predictors),
        )

    def finalize_block_sums(lags, lengths, *ccfs):
        return finalize(int(lengths[0]), *np.clip(ccfs, -1, 1))

    if keys:
        inputs = [epoch_number(time_col, dtype), *map(col, columns)]
        return apply_per_series(
            valid_df, keys, inputs, correlate_and_finalize, outputs, keep_rows=False
        )
    per_lag_df = _correlate_in_blocks(valid_df, time_col, columns, max_lag)
    return apply_per_series(
        per_lag_df,
        keys,
        list(map(col, per_lag_df.columns)),
        finalize_block_sums,
        outputs,
        keep_rows=False,
    )


def _correlate_in_blocks(
    df: DataFrame, time_col: str, columns: Sequence[str], max_lag: int
) -> DataFrame:
    """Return a single series' ``_length`` and the correlation of its first column with each other, per ``lag``."""
    value_cols = [f"_value{i}" for i in range(len(columns))]
    points_df = df.select(
        time_col, *(col(column).cast("double") for column in columns)
    ).toDF("_time", *value_cols)
    standardized_df = standardize(number_rows(points_df, ["_time"]), value_cols)

    index = col("_position") - 1
    block_rows = max(_BLOCK_ROWS, 4 * max_lag)
    block_ids = sequence(
        *(
            floor_div(bound, block_rows)
            for bound in (greatest(index - max_lag, lit(0)), index)
        )
    )
    partial_sums_df = apply_per_series(
        standardized_df.withColumn("_block", explode(block_ids)),
        ["_block", "_length"],
        [index - col("_block") * block_rows, *map(col, ("_length", *value_cols))],
        partial(correlation.block_correlations, block_rows=block_rows, max_lag=max_lag),
        {"lag": IntegerType(), **dict.fromkeys(value_cols[1:], DoubleType())},
        keep_rows=False,
    )
    return partial_sums_df.groupBy("lag", "_length").agg(
        *(total(name).alias(name) for name in value_cols[1:])
    )


def autocorrelation_on_grid(
    df: DataFrame,
    value_col: str,
    by: PeriodLike,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    max_lag: int = DEFAULT_MAX_LAG,
    with_pacf: bool = False,
    block_steps: int = _BLOCK_ROWS,
) -> DataFrame:
    """Sum the values per ``by`` step and compute ``acf``, and optionally ``pacf``, for each ``lag``.

    Steps without a value count as 0. The series is never padded or collected into one task. It is split
    into blocks of ``block_steps``, each extended by the next ``max_lag`` steps, and Spark sums the lagged
    products across blocks. One very long series therefore parallelizes as well as many short ones.
    """
    time_col, dtype = find_time_column(df, time_col)
    packed_df = pack_steps(
        df, value_col, TimeGrid.since_epoch(Period.step(by), dtype), keys, time_col
    )
    # Only a block's summary row has a non-null mean, so sorting by the mean puts that row last.
    products_df = apply_per_series(
        _assign_blocks(packed_df, keys, block_steps, overlap=max_lag),
        [*keys, "_block"],
        [
            col(name)
            for name in ("_mean", "_block", "_first", "_last", "_start", "_sums")
        ],
        partial(correlation.block_products, block_steps=block_steps, max_lag=max_lag),
        {"lag": IntegerType(), "_sum": DoubleType()},
        keep_rows=False,
    )

    def normalize(lags, sums):
        acf = sums / sums[0] if sums[0] > 0 else np.full(len(lags), np.nan)
        return (acf, correlation.partial_autocorrelation(acf)) if with_pacf else (acf,)

    per_lag_df = products_df.groupBy(*keys, "lag").agg(F.sum("_sum").alias("_sum"))
    outputs = dict.fromkeys(["acf", "pacf"] if with_pacf else ["acf"], DoubleType())
    inputs = [col("lag"), col("_sum")]
    return apply_per_series(
        per_lag_df, keys, inputs, normalize, outputs, keep_rows=True
    ).drop("_sum")


def _assign_blocks(
    packed_df: DataFrame, keys: Sequence[str], block_steps: int, overlap: int
) -> DataFrame:
    """Replicate each packed row to every ``_block`` it overlaps, and add a summary row per block.

    The summary row holds the range and mean of the whole series.
    """
    first, last = col("_first"), col("_last")
    observed = F.slice(
        "_sums", (first - col("_start") + 1).cast("int"), (last - first + 1).cast("int")
    )
    min_value = F.min(array_min(observed))
    max_value = F.max(array_max(observed))
    length = F.max(last) - F.min(first) + 1
    value_sum = F.sum(aggregate("_sums", lit(0.0), lambda acc, x: acc + x))
    # The mean of a constant series must be exact, or rounding errors would produce spurious correlations.
    is_constant = (F.sum(last - first + 1) == length) & (min_value == max_value)
    summary_df = packed_df.groupBy(*keys).agg(
        F.min(first).alias("_first"),
        F.max(last).alias("_last"),
        when(is_constant, min_value).otherwise(value_sum / length).alias("_mean"),
    )
    block_bounds = floor_div(first, block_steps), floor_div(last, block_steps)
    block_ids = sequence(
        floor_div(first - overlap, block_steps), floor_div(last, block_steps)
    )
    return bind_rows(
        explode_range(summary_df, *block_bounds, "_block"),
        packed_df.withColumn("_block", explode(block_ids)).drop("_first", "_last"),
    )
