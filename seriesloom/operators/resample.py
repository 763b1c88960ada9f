"""Aggregate rows by calendar period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, posexplode

from seriesloom.functions.buckets import time_bucket
from seriesloom.functions.periods import PeriodLike
from seriesloom.operators.columns import find_time_column


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Return the expressions as a list, each aliased to its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def summarise_by_time(
    df: DataFrame,
    by: PeriodLike,
    aggregates: Mapping[str, Column],
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    label: str = "floor",
    week_start: str = "Sun",
) -> DataFrame:
    """Aggregate to one row per key and non-empty period, with the period's label in the time column.

    Rows with a null timestamp form their own bucket. ``label`` and ``week_start`` are passed to
    :func:`seriesloom.functions.buckets.time_bucket`. Partial aggregation runs before the single
    shuffle, so a hot key or day shuffles only one row per task.
    """
    time_col, dtype = find_time_column(df, time_col)
    bucket = time_bucket(time_col, by, dtype, label=label, week_start=week_start)
    return df.groupBy(*keys, bucket.alias(time_col)).agg(*alias_columns(aggregates))


def summarise_by_buckets(
    df: DataFrame,
    buckets: Mapping[str, Column],
    aggregates: Mapping[str, Column],
    *,
    keys: Sequence[str] = (),
    names_to: str = "grain",
    buckets_to: str = "bucket",
) -> DataFrame:
    """Aggregate by several named bucket expressions in one pass, returning a single long-format table.

    Each input row is exploded into one row per bucket expression, so if many rows share a timestamp
    it is cheaper to pre-aggregate by that timestamp.
    """
    bucket_cols = {f"_bucket_{i}": bucket for i, bucket in enumerate(buckets.values())}
    exploded_df = df.withColumns(bucket_cols).select(
        "*", posexplode(array(*bucket_cols)).alias(names_to, buckets_to)
    )
    summary_df = exploded_df.groupBy(*keys, names_to, buckets_to).agg(
        *alias_columns(aggregates)
    )
    return summary_df.withColumn(names_to, get(lit(list(buckets)), col(names_to)))
