"""Compute the exact LOESS trend of a single series that is too large for one task.

Points are numbered in time order and split into blocks. A point's neighbourhood is a contiguous range of
points, and on each side of the point the weights are a polynomial in time. A block that lies entirely on one
side can therefore be condensed to a dozen weighted points with the same moments.

A tile is the set of points in one block whose neighbourhoods start in the same block. Its task needs four
blocks at full resolution: its own, the one where the neighbourhoods start and the two where they end. The
blocks in between are read in condensed form. The block size is a small multiple of the square root of the
series length, which keeps each task at O(sqrt(n)) rows and the total work linear.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from seriesloom.functions.clock import floor_div
from seriesloom.kernels.loess_blocks import BlockLayout, condense, smooth_tile
from seriesloom.operators.columns import bind_rows
from seriesloom.operators.ordering import number_rows
from seriesloom.operators.per_series import apply_per_series

_TILE_KEY = ("own_block", "start_block")


def smooth_long_series(
    df: DataFrame, time_expr: Column, value_col: str, trend_col: str, span: float
) -> DataFrame:
    """Add or replace ``trend_col`` with the LOESS trend of ``value_col``.

    ``time_expr`` must be integer-valued. The trend is null where the time or the value is missing.
    """
    is_finite = F.abs(col(value_col).cast("double")) < math.inf
    numbered_df = number_rows(
        df.withColumn("_time", when(is_finite, time_expr)), [asc_nulls_last("_time")]
    )
    numbered_df = numbered_df.withColumn("_position", col("_position") - 1)
    points_df = numbered_df.filter(isnotnull("_time")).select(
        "_position", "_time", col(value_col).cast("double")
    )
    passthrough_cols = [name for name in df.columns if name != trend_col]
    num_points = points_df.count()
    if int(span * num_points) < 3:
        return numbered_df.select(
            *passthrough_cols, lit(None).cast("double").alias(trend_col)
        )
    trends_df = _compute_trends(
        points_df.toDF("index", "time", "value"), num_points, int(span * num_points)
    ).toDF("_position", trend_col)
    return (
        numbered_df.select("_position", *passthrough_cols)
        .join(trends_df.hint("merge"), "_position", "left")
        .drop("_position")
    )


def _compute_trends(
    points_df: DataFrame, num_points: int, num_neighbours: int
) -> DataFrame:
    """Return each point's ``index`` and ``trend``.

    Collects three timestamps per block to the driver to compute the tile layout.
    """
    index = col("index")
    block_size = 4 * math.isqrt(num_points)
    is_boundary = (
        (index % block_size).isin(0, block_size - 1)
        | ((index + 1 - num_neighbours) % block_size == 0)
        | (index == num_points - 1)
    )
    boundary_times = dict(
        points_df.filter(is_boundary).select("index", "time").collect()
    )
    time_by_index = {i: time - boundary_times[0] for i, time in boundary_times.items()}
    # A neighbourhood drops its first point once the point that would replace it is closer to the target.
    block_ends = range(block_size - 1, num_points - num_neighbours, block_size)
    blocks = BlockLayout(
        num_points,
        num_neighbours,
        block_size,
        [
            (time_by_index[i] + time_by_index[i + num_neighbours]) / 2
            for i in block_ends
        ],
    )

    relative_time = col("time") - boundary_times[0]
    full_df = points_df.withColumns(
        {"block": floor_div(index, block_size), "time": relative_time, "mass": lit(1.0)}
    )
    point_schema = dict.fromkeys(("time", "mass", "value"), DoubleType())
    condensed_df = apply_per_series(
        full_df,
        ["block"],
        [col("time"), col("value")],
        condense,
        point_schema,
        keep_rows=False,
    )
    union_df = bind_rows(full_df, condensed_df).withColumn("in_full", index.isNotNull())

    tiles_df = _map_tiles_to_blocks(points_df.sparkSession, blocks, time_by_index).join(
        union_df.hint("merge"), ["block", "in_full"]
    )
    inputs = [col(name) for name in (*point_schema, "index", *_TILE_KEY)]
    outputs = {"index": LongType(), "trend": DoubleType()}
    smoothed_df = apply_per_series(
        tiles_df,
        _TILE_KEY,
        inputs,
        partial(smooth_tile, blocks=blocks),
        outputs,
        keep_rows=False,
    )
    return smoothed_df.drop(*_TILE_KEY)


def _map_tiles_to_blocks(
    spark: SparkSession, blocks: BlockLayout, time_by_index: dict[int, int]
) -> DataFrame:
    """Return one row per tile and ``block`` it reads, with ``in_full`` set if it needs full resolution."""
    tiles = []
    for own_block, first_index in enumerate(range(0, blocks.count, blocks.size)):
        time_bounds = (
            time_by_index[first_index],
            time_by_index[min(first_index + blocks.size, blocks.count) - 1],
        )
        min_start, max_start = (
            bisect_left(blocks.handovers, time) for time in time_bounds
        )
        tiles += [
            dict(zip(_TILE_KEY, (own_block, start_block)))
            for start_block in range(min_start, max_start + 1)
        ]

    own_block, start_block = map(col, _TILE_KEY)
    end_block = start_block + (blocks.neighbours - 1) // blocks.size
    required_block = explode(
        array_union(sequence(start_block, end_block + 1), array(own_block))
    )
    tile_blocks_df = spark.createDataFrame(pa.Table.from_pylist(tiles)).withColumn(
        "block", required_block
    )
    return tile_blocks_df.withColumn(
        "in_full", col("block").isin(own_block, start_block, end_block, end_block + 1)
    )
