"""Pack long, fine-grained series into compact arrays, treating missing time steps as 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod

from seriesloom.functions.aggregates import nan_to_null
from seriesloom.functions.clock import TimeGrid
from seriesloom.operators.columns import drop_missing

PACK_STEPS = 24


def pack_steps(
    df: DataFrame, value_col: str, grid: TimeGrid, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Sum raw rows per ``grid`` step and pack ``PACK_STEPS`` consecutive steps into one array per row.

    ``_sums`` holds the sums from step ``_start`` onward, ignoring missing values. ``_first`` and
    ``_last`` are the first and last steps with any rows. Hourly aggregation alone barely shrinks an
    hourly export, whereas packing leaves only one row per day to shuffle and sort.
    """
    indexed_df = drop_missing(df, time_col).select(
        *keys,
        grid.index_of(col(time_col)).alias("_step"),
        coalesce(nan_to_null(value_col), lit(0)).alias("_value"),
    )
    sums_sql = ", ".join(
        f"sum(IF(_place = {offset}, _value, 0))" for offset in range(PACK_STEPS)
    )
    return (
        indexed_df.withColumn("_place", pmod("_step", lit(PACK_STEPS)))
        .groupBy(*keys, (col("_step") - col("_place")).alias("_start"))
        .agg(
            F.min("_step").alias("_first"),
            F.max("_step").alias("_last"),
            expr(f"array({sums_sql})").alias("_sums"),
        )
    )
