"""Profile and standardize DataFrame columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, col, count_if, try_divide

from seriesloom.functions.aggregates import (
    is_present,
    nan_to_null,
    row_count,
    sample_stddev,
)
from seriesloom.functions.clock import quoted
from seriesloom.operators.columns import Columns, across, pivot_longer
from seriesloom.operators.joins import null_safe_join


def missing_profile(df: DataFrame, *, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count and fraction of null or NaN values per key and column (``feature``).

    All columns are counted in one pass. ``pct_missing`` ranges from 0 to 1 and is null for an empty
    DataFrame.
    """
    fields = [field for field in df.schema if field.name not in keys]
    counts_df = df.groupBy(*map(quoted, keys)).agg(
        row_count().alias("_rows"),
        *(count_if(~is_present(f)).alias(f.name) for f in fields),
    )
    unpivoted_df = pivot_longer(
        counts_df, [f.name for f in fields], names_to="feature", values_to="num_missing"
    )
    return unpivoted_df.withColumn(
        "pct_missing", try_divide("num_missing", "_rows")
    ).drop("_rows")


def standardize(
    df: DataFrame, columns: Columns, *, keys: Sequence[str] = ()
) -> DataFrame:
    """Centre and scale the selected columns to mean 0 and sample standard deviation 1 per series.

    Missing values are ignored and stay missing. A constant column has zero variance and becomes null. The
    moments are aggregated and joined back, so no series has to fit in one task.
    """
    values = across(df, columns, nan_to_null)
    stats = col("_moments")
    moments = (
        array(avg(value).cast("double"), sample_stddev(value))
        for value in values.values()
    )
    moments_df = df.groupBy(*keys).agg(array(*moments).alias("_moments"))
    z_scores = {
        name: try_divide(value - stats[i][0], stats[i][1])
        for i, (name, value) in enumerate(values.items())
    }
    joined_df = (
        null_safe_join(df, moments_df, keys)
        if keys
        else df.withColumn("_moments", moments_df.scalar())
    )
    return joined_df.withColumns(z_scores).drop("_moments")


def standardize_series(
    df: DataFrame, columns: Columns, *, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`standardize`, but uses a window per series so the input is scanned only once.

    No shuffle is needed if the input is already partitioned by its keys, as it is after padding.
    """
    window = Window.partitionBy(*keys)

    def z_score(value: Column) -> Column:
        return try_divide(
            nan_to_null(value) - avg(nan_to_null(value)).over(window),
            sample_stddev(value, window),
        )

    return df.withColumns(across(df, columns, z_score))
