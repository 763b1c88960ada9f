"""Extract, profile and extend the time index of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    col,
    count,
    dayofmonth,
    lit,
    max_by,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import DataType

from seriesloom.functions import clock
from seriesloom.functions.aggregates import row_count
from seriesloom.functions.clock import DATE, TimeGrid
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.operators.columns import bind_rows, find_time_column
from seriesloom.operators.grids import explode_range
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.ordering import number_rows


def time_index(
    df: DataFrame, *, keys: Sequence[str] = (), time_col: str | None = None
) -> DataFrame:
    """Return the timestamps of each series with their 1-based ``position`` in ascending order."""
    time_col, _ = find_time_column(df, time_col)
    numbered_df = number_rows(df.select(*keys, time_col), [time_col], keys=keys)
    return numbered_df.select(*keys, col("_position").alias("position"), time_col)


def index_rows(
    df: DataFrame,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` in its series and ``gap_micros``, the time since the previous row.

    Rows are ordered by time, nulls last, with the ``ties`` columns as tie-breakers. The gap is null for the
    first row of a series and for null timestamps. Row numbers come from a single range-partitioned sort, so
    the data can be arbitrarily skewed towards one series or even one timestamp.
    """
    time_col, dtype = find_time_column(df, time_col)
    micros = clock.epoch_micros(time_col, dtype)
    numbered_df = number_rows(
        df, [*keys, asc_nulls_last(time_col), *ties], previous={"_previous": micros}
    )
    position = col("_position")
    if keys:
        numbered_df = null_safe_join(
            numbered_df,
            numbered_df.groupBy(*keys).agg((F.min(position) - 1).alias("_before")),
            keys,
        )
        position -= col("_before")
    new_columns = {
        "position": position,
        "gap_micros": when(position > 1, micros - col("_previous")),
    }
    return numbered_df.withColumns(new_columns).drop(
        "_position", "_length", "_previous", "_before"
    )


def describe_index(
    df: DataFrame, *, keys: Sequence[str] = (), time_col: str | None = None
) -> DataFrame:
    """Return one row per series summarizing its time range, inferred step and regularity.

    The columns are ``row_count``, ``stamp_count`` (distinct non-null timestamps), ``first_stamp``,
    ``last_stamp``, ``step_unit``, ``step_size``, ``odd_gaps`` and ``month_ends``. Gaps between
    consecutive timestamps are measured in the coarsest applicable unit: seconds if the time of day
    varies, months if all timestamps are month ends or have the same day of month, and otherwise days.
    The step is the most frequent gap (the smallest on a tie), or null with fewer than two timestamps.
    ``odd_gaps`` counts the gaps that differ from the step. A series without keys is distributed
    across all tasks.
    """
    time_col, dtype = find_time_column(df, time_col)
    timestamp = col(time_col)
    time_parts = {
        "day": dayofmonth(timestamp),
        **({} if dtype == DATE else {"second": clock.second_of_day(timestamp)}),
    }
    min_exprs = {"_ends": clock.is_month_end(timestamp)}
    for name, part in time_parts.items():
        min_exprs |= {f"_{name}": part, f"_negated_{name}": -part}

    def is_constant(name: str) -> Column:
        return col(f"_{name}") == -col(f"_negated_{name}")

    unit = when(col("_ends") | is_constant("day"), "month").otherwise("day")
    if dtype != DATE:
        unit = when(is_constant("second"), unit).otherwise("second")
    distinct_df = df.groupBy(*keys, time_col).agg(row_count().alias("_rows"))
    timestamps_df = number_rows(
        distinct_df,
        [time_col],
        keys=keys,
        previous={"_previous": timestamp},
        least=min_exprs,
    )
    timestamps_df = timestamps_df.withColumn("_unit", unit)

    gap = nullif(
        clock.units_between(col("_previous"), timestamp, col("_unit"), dtype), lit(0)
    )
    gap_counts_df = (
        timestamps_df.withColumn("_gap", gap.cast("long"))
        .groupBy(*keys, "_unit", "_ends", "_gap")
        .agg(
            F.sum("_rows").alias("_rows"),
            count(timestamp).alias("_stamps"),
            count("_gap").alias("_times"),
            F.min(timestamp).alias("_first"),
            F.max(timestamp).alias("_last"),
        )
    )
    step = max_by("_gap", struct("_times", -col("_gap")))
    return (
        gap_counts_df.groupBy(*keys, "_unit", "_ends")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_stamps").alias("stamp_count"),
            F.min("_first").alias("first_stamp"),
            F.max("_last").alias("last_stamp"),
            when(step.isNotNull(), col("_unit")).alias("step_unit"),
            step.alias("step_size"),
            (F.sum("_times") - F.max("_times")).alias("odd_gaps"),
            col("_ends").alias("month_ends"),
        )
        .drop("_unit", "_ends")
    )


def pad_at_own_step(
    df: DataFrame, *, keys: Sequence[str] = (), time_col: str | None = None
) -> DataFrame:
    """Pad each series from its first timestamp at the step inferred by :func:`describe_index`.

    The series may have different frequencies. Existing rows are unchanged. New rows have null values
    and are flagged as ``inserted``.
    """
    time_col, dtype = find_time_column(df, time_col)
    grid = _per_series_grid("first_stamp", dtype)
    summary_df = describe_index(df, keys=keys, time_col=time_col)
    step_counts_df = summary_df.withColumn(
        "_steps", grid.index_at_or_before(col("last_stamp"))
    )
    steps_df = explode_range(
        step_counts_df,
        lit(1),
        col("_steps"),
        "_step",
        spread_by="" if keys else "_steps",
    )
    expected_df = steps_df.select(*keys, grid.at(col("_step")).alias(time_col))
    missing_df = expected_df.subtract(df.select(*expected_df.columns).distinct())
    return bind_rows(
        df.withColumn("inserted", lit(False)),
        missing_df.withColumn("inserted", lit(True)),
    )


def _per_series_grid(origin_col: str, dtype: DataType) -> TimeGrid:
    """Build the time grid for each :func:`describe_index` row, anchored at its first or last timestamp."""
    return TimeGrid(
        col(origin_col), col("step_size"), col("step_unit"), dtype, col("month_ends")
    )


def extend_index(
    df: DataFrame,
    length: int | PeriodLike,
    *,
    by: PeriodLike | None = None,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Generate future timestamps for each series, with a 1-based ``step_no``.

    ``length`` is the horizon, as a number of steps or a period. The step is ``by`` if given, and
    otherwise inferred per series by :func:`describe_index`; a series too short to infer a step from
    produces no rows. Month-end series stay aligned to month ends.
    """
    time_col, dtype = find_time_column(df, time_col)
    if by is None:
        series_ends_df = describe_index(df, keys=keys, time_col=time_col)
        grid = _per_series_grid("last_stamp", dtype)
    else:
        step = Period.step(by)
        series_ends_df = df.groupBy(*keys).agg(
            F.max(time_col).alias("last_stamp"),
            bool_and(clock.is_month_end(time_col)).alias("month_ends"),
        )
        month_ends = col("month_ends") if step.base_unit == "month" else None
        grid = TimeGrid.every(step, col("last_stamp"), dtype, month_ends)
    return explode_future_steps(series_ends_df, grid, length, time_col).select(
        *keys, "step_no", time_col
    )


def future_frame(
    df: DataFrame,
    length: int | PeriodLike,
    *,
    by: PeriodLike | None = None,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Return the keys and future timestamps from :func:`extend_index`, ready for model scoring."""
    return extend_index(df, length, by=by, keys=keys, time_col=time_col).drop("step_no")


def explode_future_steps(
    series_ends_df: DataFrame, grid: TimeGrid, length: int | PeriodLike, time_col: str
) -> DataFrame:
    """Explode each row into one row per ``grid`` step after the origin, adding ``step_no`` and ``time_col``."""
    if isinstance(length, int):
        has_grid = grid.at(lit(1)).isNotNull()
        step_counts_df = series_ends_df.withColumn("_steps", when(has_grid, length))
    else:
        horizon = TimeGrid.every(
            Period.of(length), grid.origin, grid.dtype, grid.month_ends
        )
        with_limit_df = series_ends_df.withColumn("_limit", horizon.at(lit(1)))
        step_counts_df = with_limit_df.withColumn(
            "_steps", grid.index_at_or_before(col("_limit")).cast("int")
        )
    steps_df = explode_range(step_counts_df, lit(1), col("_steps"), "step_no")
    return steps_df.withColumn(time_col, grid.at(col("step_no"))).drop(
        "_limit", "_steps"
    )
