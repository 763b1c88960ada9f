"""Match time-indexed rows against many date ranges without a range join.

A range join would pair every range of a key with every day of that key. These operators use a sweep line
instead: each range becomes two boundary events on the key's timeline, evaluated with a running sum. Rows and
boundaries are first aggregated per day, so the timeline grows with the number of days rather than the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    struct,
)

from seriesloom.functions.clock import epoch_days
from seriesloom.operators.columns import bind_rows, find_time_column
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.partitioning import union_and_repartition

# Sentinel epoch days outside the valid date range, used for unbounded ranges.
_DISTANT_PAST, _DISTANT_FUTURE = -(2**32), 2**32


def total_in_ranges(
    ranges_df: DataFrame,
    df: DataFrame,
    amount: Column,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    first_col: str = "first_day",
    last_col: str = "last_day",
    total_col: str = "total",
) -> DataFrame:
    """Add to each range the sum of ``amount`` over its key's rows, from its first to its last day inclusive.

    A null bound is treated as unbounded. A reversed or empty range has a total of 0.
    """
    time_col, _ = find_time_column(df, time_col)
    first_day, last_day = _day_bounds(first_col, last_col)
    bounded_df = ranges_df.withColumns(
        {"_before": least(first_day - 1, last_day), "_through": last_day}
    )
    boundaries_df = bounded_df.select(
        *keys,
        explode(array("_before", "_through")).alias("_day"),
        lit(True).alias("_edge"),
    )
    amounts_df = df.filter(col(time_col).isNotNull()).select(
        *keys, epoch_days(time_col).alias("_day"), amount.alias("_amount")
    )
    running_totals_df = (
        bind_rows(amounts_df, boundaries_df)
        .groupBy(*keys, "_day")
        .agg(F.sum("_amount").alias("_amount"), F.max("_edge").alias("_edge"))
        .withColumn("_so_far", coalesce(_running_sum("_amount", keys), lit(0)))
        .filter("_edge")
    )
    for bound_col in ("_before", "_through"):
        lookup_df = running_totals_df.select(*keys, "_day", "_so_far").toDF(
            *keys, bound_col, f"{bound_col}_total"
        )
        bounded_df = null_safe_join(bounded_df, lookup_df, [*keys, bound_col])
    range_total = col("_through_total") - col("_before_total")
    return bounded_df.select(*ranges_df.columns, range_total.alias(total_col))


def flag_in_ranges(
    df: DataFrame,
    ranges_df: DataFrame,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    first_col: str = "first_day",
    last_col: str = "last_day",
    flag_col: str = "in_range",
    tasks: int | None = None,
) -> DataFrame:
    """Flag whether each row's day falls within any range for its key, bounds inclusive.

    A null bound is treated as unbounded, a reversed range matches nothing, and overlapping ranges never
    duplicate a row. If ``tasks`` is given, it sets the number of partitions to distribute the keys over.
    """
    time_col, _ = find_time_column(df, time_col)
    first_day, last_day = _day_bounds(first_col, last_col)
    start_event = struct(first_day.alias("_day"), lit(1).alias("_change"))
    end_event = struct((last_day + 1).alias("_day"), lit(-1).alias("_change"))
    boundaries_df = (
        ranges_df.filter(first_day <= last_day)
        .select(*keys, inline(array(start_event, end_event)))
        .groupBy(*keys, "_day")
        .agg(F.sum("_change").alias("_change"))
    )
    dfs = [df.withColumn("_day", epoch_days(time_col)), boundaries_df]
    timeline_df = (
        union_and_repartition(dfs, keys, tasks) if keys and tasks else bind_rows(*dfs)
    )
    flagged_df = timeline_df.withColumn(
        flag_col, coalesce(_running_sum("_change", keys), lit(0)) > 0
    )
    return flagged_df.filter(col("_change").isNull()).drop("_day", "_change")


def _day_bounds(first_col: str, last_col: str) -> tuple[Column, Column]:
    return (
        coalesce(epoch_days(first_col), lit(_DISTANT_PAST)),
        coalesce(epoch_days(last_col), lit(_DISTANT_FUTURE)),
    )


def _running_sum(column: str, keys: Sequence[str]) -> Column:
    """Return the cumulative sum per key, including all rows on the current row's day."""
    return F.sum(column).over(Window.partitionBy(*keys).orderBy("_day"))
