"""Detect and fill gaps in time series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)
from pyspark.sql.types import DataType, NumericType

from seriesloom.functions import clock
from seriesloom.functions.aggregates import nan_to_null
from seriesloom.functions.buckets import time_bucket
from seriesloom.functions.clock import TimeGrid
from seriesloom.functions.periods import DateLike, Period, PeriodLike, DateSpan
from seriesloom.functions.restarts import has_uneven_buckets
from seriesloom.operators.columns import bind_rows, drop_missing, find_time_column
from seriesloom.operators.grids import explode_range
from seriesloom.operators.ordering import number_rows
from seriesloom.operators.resample import summarise_by_buckets

Fill = float | Mapping[str, object] | None

# Number of bits in a long, excluding the sign bit.
_MASK_STEPS = 63


def pad_by_time(
    df: DataFrame,
    by: PeriodLike = "day",
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    fill: Fill = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Insert a row for every missing time step between a series' first and last timestamp.

    The grid is anchored at the series' first timestamp, which preserves weekdays and month ends. If all
    timestamps are bucket starts, as after aggregating by ``"10 days"``, the grid follows those buckets.

    ``start`` and ``end`` override the bounds but never shift the grid. Existing rows are always kept, even if
    their timestamp is null, out of bounds or off the grid. Values in inserted rows are null unless ``fill`` is
    given, either as one number for all numeric columns or as a value per column name. ``flag_col`` adds a
    column that is true for inserted rows.

    Each row is exploded to fill the preceding gap, so the input is scanned once, no grid join is needed, and the
    result stays partitioned by ``keys`` for downstream operations. A series without keys is range-partitioned
    by :func:`~seriesloom.operators.ordering.number_rows`, and even a single long gap is filled by many tasks.
    """
    time_col, dtype = find_time_column(df, time_col)
    gaps_df, grid = _with_preceding_gaps(
        df, Period.step(by), keys, time_col, dtype, start
    )
    timestamp = col(time_col)
    slot = col("_slot")
    zero = lit(0)

    # Slot 0 is the original row, negative slots fill the preceding gap, and positive slots pad up to `end`.
    last_slot = zero
    grid_index = col("_gap_last") + 1 + slot
    if end is not None:
        end_index = grid.index_at_or_before(
            clock.floor_time_literal(DateSpan.of(end).last, dtype)
        )
        is_last = col("_position") == col("_length")
        gaps_df = gaps_df.withColumns(
            {
                "_gap_last": when(timestamp.isNotNull(), least("_gap_last", end_index)),
                "_tail_first": greatest(
                    grid.index_at_or_before(timestamp) + 1, "_lowest"
                ),
                "_tail_last": when(is_last & timestamp.isNotNull(), end_index),
            }
        )
        last_slot = greatest(col("_tail_last") - col("_tail_first") + 1, zero)
        grid_index = when(slot < 0, grid_index).otherwise(col("_tail_first") - 1 + slot)
    first_slot = least(col("_gap_first") - col("_gap_last") - 1, zero)

    is_original = slot == 0
    inserted_values = {
        **_fill_values(df, fill, [*keys, time_col]),
        time_col: grid.at(grid_index),
    }
    columns = [
        (
            name
            if name in keys
            else when(is_original, col(name))
            .otherwise(inserted_values[name])
            .alias(name)
        )
        for name in df.columns
    ]
    if flag_col:
        columns.append((~is_original).alias(flag_col))
    return explode_range(
        gaps_df, first_slot, last_slot, "_slot", spread_by="" if keys else "_position"
    ).select(*columns)


def pad_rows_by_time(
    df: DataFrame,
    by: PeriodLike = "day",
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    fill: Fill = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Apply :func:`pad_by_time` to raw rows, where a key or timestamp may repeat any number of times.

    Only the distinct timestamps per key are shuffled, not the input rows.
    """
    time_col, _ = find_time_column(df, time_col)
    timestamps_df = df.select(*keys, time_col).distinct()
    padded_df = pad_by_time(
        timestamps_df,
        by,
        keys=keys,
        time_col=time_col,
        start=start,
        end=end,
        flag_col="_inserted",
    )
    inserted_df = padded_df.filter("_inserted").drop("_inserted")
    return bind_rows(
        df, inserted_df.withColumns(_fill_values(df, fill, timestamps_df.columns))
    )


def summarise_and_pad(
    df: DataFrame,
    grains: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    fill: Fill = None,
    start: DateLike | None = None,
) -> DataFrame:
    """Aggregate at several time grains and pad each series at its own ``grain``, flagging ``inserted`` rows.

    A grain is either a period, labelled by its start, or ``"month end"``. Empty periods are inserted from each
    series' first label, or from ``start``, up to its last. Rows with a null timestamp are dropped. Periods are
    represented by their grid index, so all grains share one sort.
    """
    time_col, dtype = find_time_column(df, time_col)
    month_end_grid = TimeGrid.every(
        Period(1, "month"), lit("1970-01-31").cast(dtype), dtype
    )
    grids = {
        by: (
            month_end_grid
            if by == "month end"
            else TimeGrid.since_epoch(Period.step(by), dtype)
        )
        for by in grains
    }

    def match_grain(build_expr: Callable[[TimeGrid], Column]) -> Column:
        return coalesce(
            *(when(col("grain") == by, build_expr(grid)) for by, grid in grids.items())
        )

    indexes = {by: grid.index_of(col(time_col)) for by, grid in grids.items()}
    agg_df = summarise_by_buckets(
        drop_missing(df, time_col), indexes, aggregates, keys=keys, buckets_to="_number"
    )
    first = lag("_number").over(time_ordered_window([*keys, "grain"], "_number")) + 1
    if start is not None:
        start_time = clock.ceil_time_literal(DateSpan.of(start).first, dtype)
        first = greatest(
            first, match_grain(lambda grid: grid.index_before(start_time) + 1)
        )
    padded_df = explode_range(
        agg_df.withColumn("_first", first),
        least("_first", "_number"),
        col("_number"),
        "_step",
    )

    is_inserted = col("_step") < col("_number")
    fills = _fill_values(agg_df, fill, [*keys, "grain", "_number"])
    label = match_grain(lambda grid: grid.at(col("_step"))).alias(time_col)
    values = (
        when(is_inserted, fills[name]).otherwise(col(name)).alias(name)
        for name in aggregates
    )
    return padded_df.select(
        *keys, "grain", label, *values, is_inserted.alias("inserted")
    )


def time_gaps(
    df: DataFrame,
    by: PeriodLike,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Return each run of consecutive empty periods as ``gap_start``, ``gap_end`` and ``missing_steps``.

    No gaps are reported before a series' first row or after its last. Rows are reduced to a bitmask with one bit
    per period, so only one mask per ``_MASK_STEPS`` periods is shuffled and sorted.
    """
    time_col, dtype = find_time_column(df, time_col)
    grid = TimeGrid.since_epoch(Period.step(by), dtype)
    step, start, offset, mask = (
        col(name) for name in ("_step", "_start", "_place", "_mask")
    )
    bit = expr("shiftleft(1L, int(_place))")
    masks_df = (
        drop_missing(df, time_col)
        .select(*keys, grid.index_of(col(time_col)).alias("_step"))
        .withColumn("_place", pmod(step, lit(_MASK_STEPS)))
        .groupBy(*keys, (step - offset).alias("_start"))
        .agg(bit_or(bit).alias("_mask"), F.max(step).alias("_last"))
        .transform(number_rows, ["_start"], keys=keys, previous={"_previous": "_last"})
    )
    offsets_df = masks_df.withColumn(
        "_place", explode(sequence(lit(0), lit(_MASK_STEPS - 1)))
    )
    run_starts_df = offsets_df.filter(mask.bitwiseAND(bit + shiftright(bit, 1)) == bit)

    lower_bits = mask.bitwiseAND(bit - 1)
    gap_start = when(lower_bits == 0, col("_previous") + 1).otherwise(
        start + length(F.bin(lower_bits))
    )
    gaps_df = run_starts_df.withColumns(
        {"_step": start + offset, "missing_steps": start + offset - gap_start}
    )
    return gaps_df.filter("missing_steps > 0").select(
        *keys,
        grid.at(step - col("missing_steps")).alias("gap_start"),
        grid.at(step - 1).alias("gap_end"),
        "missing_steps",
    )


def spread_over_period(
    df: DataFrame,
    value_col: str,
    by: PeriodLike,
    parts: int,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    week_start: str = "Sun",
) -> DataFrame:
    """Replace ``value_col`` with its period total divided by ``parts``.

    Missing values are ignored. The divisor is fixed, so a period with fewer than ``parts`` rows
    retains only the corresponding fraction of its total.
    """
    time_col, dtype = find_time_column(df, time_col)
    period_window = Window.partitionBy(
        *keys, time_bucket(time_col, by, dtype, week_start=week_start)
    )
    period_total = coalesce(F.sum(nan_to_null(value_col)).over(period_window), lit(0))
    return df.withColumn(value_col, period_total / parts)


def time_ordered_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``time_col`` ascending."""
    return Window.partitionBy(*keys).orderBy(time_col)


def _with_preceding_gaps(
    df: DataFrame,
    step: Period,
    keys: Sequence[str],
    time_col: str,
    dtype: DataType,
    start: DateLike | None,
) -> tuple[DataFrame, TimeGrid]:
    """Add the missing grid indexes before each row, ``_gap_first`` to ``_gap_last``, and the ``_lowest`` to fill."""
    min_cols = {"_origin": col(time_col)}
    grid = TimeGrid.every(step, col("_origin"), dtype)
    if step.base_unit == "month":
        min_cols["_month_ends"] = clock.is_month_end(time_col)
        grid = replace(grid, month_ends=col("_month_ends"))
    if has_uneven_buckets(step):
        min_cols["_on_buckets"] = time_bucket(time_col, step, dtype) == col(time_col)
        grid = replace(grid, on_buckets=col("_on_buckets"))

    min_index = lit(0)
    if start is not None:
        min_index = (
            grid.index_before(clock.ceil_time_literal(DateSpan.of(start).first, dtype))
            + 1
        )
    bounds = {
        "_lowest": min_index,
        "_gap_first": greatest(
            grid.index_at_or_before(col("_previous")) + 1, min_index
        ),
        "_gap_last": grid.index_before(col(time_col)),
    }
    numbered_df = number_rows(
        df, [time_col], keys=keys, previous={"_previous": time_col}, least=min_cols
    )
    return numbered_df.withColumns(bounds), grid


def _fill_values(
    df: DataFrame, fill: Fill, index_columns: Sequence[str]
) -> dict[str, Column]:
    """Map each value column to the literal used to fill it in inserted rows."""
    fields = [field for field in df.schema if field.name not in index_columns]
    if not isinstance(fill, Mapping):
        fill = {
            field.name: fill
            for field in fields
            if isinstance(field.dataType, NumericType)
        }
    unknown_cols = set(fill) - {field.name for field in fields}
    if unknown_cols:
        raise ValueError(
            f"cannot fill {sorted(unknown_cols)}: not among the value columns"
        )
    return {
        field.name: lit(fill.get(field.name)).cast(field.dataType) for field in fields
    }
