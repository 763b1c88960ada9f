"""Sessionize rows: aggregate them into sessions separated by inactivity gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lag, lit

from seriesloom.functions.aggregates import row_count, total
from seriesloom.functions.clock import ColumnLike, epoch_micros, floor_div
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.operators.columns import drop_missing, find_time_column


def summarise_by_session(
    df: DataFrame,
    idle_timeout: PeriodLike,
    sums: Mapping[str, ColumnLike] | None = None,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Return ``session_start``, ``session_end``, ``row_count`` and the ``sums`` per key and 1-based ``session_no``.

    A session ends when the gap to the key's next row exceeds ``idle_timeout``; a gap of exactly that length
    continues it. Rows with a null timestamp are dropped, and sums skip missing values.

    Rows in the same time bucket of length ``idle_timeout`` always share a session, so they are pre-aggregated
    per bucket before any shuffle. Even a hot key's buckets are spread over all tasks, and the number left to
    sort is bounded by the time range rather than the row count.
    """
    return merge_partial_sessions(
        summarise_partial_sessions(
            df, idle_timeout, sums, keys=keys, time_col=time_col
        ),
        idle_timeout,
        keys=keys,
    )


def summarise_partial_sessions(
    df: DataFrame,
    idle_timeout: PeriodLike,
    sums: Mapping[str, ColumnLike] | None = None,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Compute partial sessions per key and time bucket (``stretch_no``). As a plain aggregate, it supports streams."""
    time_col, dtype = find_time_column(df, time_col)
    bucket_index = floor_div(
        epoch_micros(time_col, dtype), Period.step(idle_timeout).micros
    )
    return (
        drop_missing(df, time_col)
        .groupBy(*keys, bucket_index.alias("stretch_no"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            row_count().alias("row_count"),
            *(
                total(value, skip_missing=True).alias(name)
                for name, value in (sums or {}).items()
            ),
        )
    )


def merge_partial_sessions(
    partial_df: DataFrame, idle_timeout: PeriodLike, *, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge :func:`summarise_partial_sessions` output into sessions, using the same or a longer ``idle_timeout``."""
    dtype = partial_df.schema["session_start"].dataType
    window = Window.partitionBy(*keys).orderBy("session_start")
    sum_cols = [
        name
        for name in partial_df.columns
        if name not in (*keys, "stretch_no", "session_start", "session_end")
    ]
    gap_micros = epoch_micros("session_start", dtype) - lag(
        epoch_micros("session_end", dtype)
    ).over(window)
    return (
        partial_df.withColumn(
            "_opens", coalesce(gap_micros > Period.step(idle_timeout).micros, lit(True))
        )
        .withColumn("session_no", count_if("_opens").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
