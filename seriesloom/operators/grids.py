"""Generate a time grid for each input row."""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, posexplode, sequence, when

from seriesloom.functions.clock import (
    DATE,
    TIMESTAMP_NTZ,
    TimeGrid,
    ceil_time_literal,
    floor_time_literal,
)
from seriesloom.functions.periods import (
    DateLike,
    Period,
    PeriodLike,
    DateSpan,
    offset_date,
)

_CHUNK_SIZE = 16_384


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str, *, spread_by: str = ""
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, inclusive; an empty range yields no rows.

    The range is generated in chunks, so an outlier timestamp centuries away never builds a huge array. If
    ``spread_by`` names a column that identifies the rows, the chunks are also repartitioned across all tasks.
    """
    chunk_starts = when(first <= last, sequence(first, last, lit(_CHUNK_SIZE)))
    chunk = sequence("_chunk", least(last, col("_chunk") + (_CHUNK_SIZE - 1)), lit(1))
    chunks_df = df.withColumn("_chunk", explode(chunk_starts))
    if spread_by:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks_df = chunks_df.repartition(num_partitions, spread_by, "_chunk")
    return chunks_df.withColumn(output_col, explode(chunk)).drop("_chunk")


def make_grid(
    df: DataFrame,
    start: DateLike,
    end: DateLike | None = None,
    *,
    by: PeriodLike = "day",
    length: int | PeriodLike | None = None,
    time_col: str = "time",
    position_col: str = "position",
) -> DataFrame:
    """Expand each row into a time grid beginning at ``start``, with 1-based positions.

    The grid runs to ``end``, or for ``length``, which is a number of points or a period. If neither
    is given, it covers the span of ``start``: ``"2011"`` by ``"quarter"`` gives four dates.
    The time column holds dates unless the start or the step requires a time of day.
    """
    if end is not None and length is not None:
        raise ValueError("give an end or a length, not both")
    grid = _build_grid(start, by)
    if length is None:
        inclusive_end = DateSpan.of(start if end is None else end).last
        last_index = grid.index_at_or_before(
            floor_time_literal(inclusive_end, grid.dtype)
        )
    elif isinstance(length, int):
        last_index = lit(length - 1)
    else:
        exclusive_end = DateSpan.of(offset_date(start, length)).first
        last_index = grid.index_before(ceil_time_literal(exclusive_end, grid.dtype))
    indexed_df = explode_range(df, lit(0), last_index, "_index")
    return indexed_df.select(
        *df.columns, *_position_and_timestamp(grid, position_col, time_col)
    )


def series_from_values(
    df: DataFrame,
    values_col: str,
    start: DateLike,
    *,
    by: PeriodLike = "day",
    time_col: str = "time",
    value_col: str = "value",
    position_col: str = "position",
) -> DataFrame:
    """Explode each row's array of values into a time series beginning at ``start``.

    Null elements keep their position; null and empty arrays yield no rows.
    """
    other_cols = [name for name in df.columns if name != values_col]
    indexed_df = df.select(
        *other_cols, posexplode(values_col).alias("_index", value_col)
    )
    grid_cols = _position_and_timestamp(_build_grid(start, by), position_col, time_col)
    return indexed_df.select(*other_cols, *grid_cols, value_col)


def _build_grid(start: DateLike, by: PeriodLike) -> TimeGrid:
    start_time = DateSpan.of(start).first
    step = Period.step(by)
    dtype = (
        DATE
        if start_time.time() == time.min and step.base_unit != "second"
        else TIMESTAMP_NTZ
    )
    return TimeGrid.every(step, ceil_time_literal(start_time, dtype), dtype)


def _position_and_timestamp(
    grid: TimeGrid, position_col: str, time_col: str
) -> list[Column]:
    index = col("_index")
    return [(index + 1).cast("int").alias(position_col), grid.at(index).alias(time_col)]
