"""Aggregate functions that propagate missing values.

Spark skips nulls, so a day with a missing hourly value gets a plausible but wrong total. These
functions treat both null and NaN as missing, and return null if any value is missing unless
``skip_missing`` is set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnan,
    lit,
    stddev_samp,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from seriesloom.functions.clock import ColumnLike, as_column, quoted


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), as_column(value))


def zero_if_missing(value: ColumnLike) -> Column:
    """Cast to double, replacing null and NaN with 0."""
    return coalesce(nan_to_null(value).cast("double"), lit(0.0))


def is_present(field: StructField) -> Column:
    """Check that a column of any type is neither null nor NaN, in a form that allows Parquet predicate pushdown."""
    value = col(quoted(field.name))
    can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
    return value.isNotNull() & ~isnan(value) if can_be_nan else value.isNotNull()


def row_count() -> Column:
    """Count all rows, including those with missing values."""
    return count("*")


def total(value: ColumnLike, *, skip_missing: bool = False) -> Column:
    """Return the sum. With ``skip_missing``, return 0 if there are no non-missing values."""
    result = _aggregate_with_nulls(F.sum, value, skip_missing)
    return coalesce(result, lit(0)) if skip_missing else result


def mean(value: ColumnLike, *, skip_missing: bool = False) -> Column:
    """Return the arithmetic mean."""
    return _aggregate_with_nulls(avg, value, skip_missing)


def median(value: ColumnLike, *, skip_missing: bool = False) -> Column:
    """Return the exact median of a small group, such as one period of an aggregated series.

    This holds the group's distinct values in memory. For raw rows, use
    :func:`seriesloom.operators.period_stats.describe_by_time`, which does not.
    """
    return _aggregate_with_nulls(F.median, value, skip_missing)


def sample_stddev(value: ColumnLike, window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation of non-missing values, as an aggregate or over a window.

    Floating-point error can give a constant column a tiny deviation, so it is forced to 0 when min equals max.
    """
    stats = [agg_func(nan_to_null(value)) for agg_func in (F.min, F.max, stddev_samp)]
    min_value, max_value, stddev = (
        stats if window is None else (stat.over(window) for stat in stats)
    )
    return stddev * (min_value < max_value).cast("int")


def _aggregate_with_nulls(
    agg_func: Callable[[Column], Column], value: ColumnLike, skip_missing: bool
) -> Column:
    cleaned = nan_to_null(value)
    return (
        agg_func(cleaned)
        if skip_missing
        else when(count(cleaned) == row_count(), agg_func(cleaned))
    )
