"""Running statistics, moving statistics and forward fill over raw rows.

A Spark window processes each key in one task, or the whole input if there are no keys. These operators use a
range-partitioned prefix scan instead, so they tolerate any key skew. They eagerly sort and materialize their input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from seriesloom.functions.aggregates import is_present, nan_to_null, row_count
from seriesloom.functions.clock import epoch_micros, floor_div, quoted
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.operators.columns import Columns, find_time_column, resolve_columns
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.ordering import (
    MAX,
    MIN,
    SUM,
    forward_fill,
    content_hash,
    prefix_scan,
)

# Partial aggregate columns and the operation that merges each one.
_AGGREGATES = {"_rows": SUM, "_values": SUM, "_sum": SUM, "_min": MIN, "_max": MAX}


def running_stats(
    df: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Add cumulative statistics over each row's series, up to and including the row's timestamp.

    The new columns are ``row_count`` and ``<value_col>_sum``, ``_mean``, ``_min`` and ``_max``. Rows with the same
    timestamp get the same results. Missing values are skipped; if none remain, the sum is 0 and the other three
    are null. Rows with a null timestamp are excluded from the statistics and get nulls.
    """
    micros_df = _with_micros(df, time_col)
    scan_aggs = {name: (op, name) for name, op in _AGGREGATES.items()}
    return _join_statistics(
        micros_df,
        prefix_scan(
            _aggregate_by_timestamp(micros_df, value_col, keys),
            ["_micros"],
            scan_aggs,
            keys=keys,
        ),
        value_col,
        keys,
    )


def moving_stats(
    df: DataFrame,
    value_col: str,
    window: PeriodLike,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Compute :func:`running_stats` over a trailing ``window`` of elapsed time, excluding its lower bound.

    Time is split into window-sized blocks, so every window is a suffix of one block plus a prefix of the next
    (van Herk, 1992). Both are computed by a scan, so the cost does not depend on the number of rows per window.
    Nothing is subtracted, so a very large value causes no precision loss after it leaves the window.
    """
    window_micros = Period.step(window).micros
    micros_df = _with_micros(df, time_col)
    block = floor_div(col("_micros"), window_micros)
    offset = pmod("_micros", lit(window_micros))
    scan_entries = array(
        _scan_entry(block, offset, backward=False, gives=True, asks=True),
        _scan_entry(block, offset, backward=True, gives=True, asks=False),
        _scan_entry(block - 1, offset, backward=True, gives=False, asks=True),
    )
    entries_df = _aggregate_by_timestamp(micros_df, value_col, keys).select(
        "*", inline(scan_entries)
    )
    scan_aggs = {
        name: (op, when(col("_gives"), col(name))) for name, op in _AGGREGATES.items()
    }
    # Query entries sort before value entries at the same offset, which makes the window's lower bound exclusive.
    scanned_df = prefix_scan(
        entries_df,
        ["_offset", "_gives"],
        scan_aggs,
        keys=[*keys, "_block", "_backward"],
    )
    merge_aggs = (
        op.aggregate(col(name)).alias(name) for name, op in _AGGREGATES.items()
    )
    return _join_statistics(
        micros_df,
        scanned_df.filter("_asks").groupBy(*keys, "_micros").agg(*merge_aggs),
        value_col,
        keys,
    )


def fill_forward(
    df: DataFrame,
    columns: Columns,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
    ties: Sequence[str] = (),
    max_age: PeriodLike | None = None,
    split_keys: bool = False,
) -> DataFrame:
    """Forward-fill missing values in ``columns``, of any type, with the last observed value in each series.

    A value stays missing if there is no earlier observation, or if it is more than ``max_age`` older. Rows with
    the same timestamp are ordered by ``ties``, then by a content hash. Rows with a null timestamp are neither
    filled nor used to fill others.

    With ``keys``, each series is one window partition, so a series that was just padded is not shuffled again.
    Set ``split_keys`` to use range partitioning when keys may be skewed; the result is the same.
    """
    time_col, dtype = find_time_column(df, time_col)
    row_micros = epoch_micros(quoted(time_col), dtype)
    temp_cols = {
        f"_known_{i}": name for i, name in enumerate(resolve_columns(df, columns))
    }

    def build_observation(name: str) -> Column:
        observation = struct(
            row_micros.alias("micros"), col(quoted(name)).alias("value")
        )
        return when(is_present(df.schema[name]) & row_micros.isNotNull(), observation)

    def fill_value(latest: Column, name: str) -> Column:
        is_usable = (
            latest.isNotNull()
            if max_age is None
            else row_micros - latest["micros"] <= Period.of(max_age).micros
        )
        return when(is_usable, latest["value"]).otherwise(col(quoted(name)))

    filled_cols = {
        name: fill_value(col(temp_col), name) for temp_col, name in temp_cols.items()
    }
    observations = {
        temp_col: build_observation(name) for temp_col, name in temp_cols.items()
    }
    order_by = [quoted(time_col), *ties, content_hash(df)]
    return (
        forward_fill(df, order_by, observations, keys=keys, split_keys=split_keys)
        .withColumns(filled_cols)
        .drop(*temp_cols)
    )


def _with_micros(df: DataFrame, time_col: str | None) -> DataFrame:
    time_col, dtype = find_time_column(df, time_col)
    return df.withColumn("_micros", epoch_micros(quoted(time_col), dtype))


def _aggregate_by_timestamp(
    micros_df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Aggregate per key and timestamp, so that tied rows are combined before any shuffle."""
    value = nan_to_null(quoted(value_col))
    aggs = row_count(), count(value), F.sum(value), F.min(value), F.max(value)
    grouped = micros_df.filter(isnotnull("_micros")).groupBy(*keys, "_micros")
    return grouped.agg(*(agg.alias(name) for name, agg in zip(_AGGREGATES, aggs)))


def _scan_entry(
    block: Column, offset: Column, *, backward: bool, gives: bool, asks: bool
) -> Column:
    """Build a block scan entry that contributes values (``gives``), queries the running result (``asks``), or both."""
    fields = {
        "_block": block,
        "_backward": backward,
        "_offset": -offset if backward else offset,
    }
    return struct(
        *(
            lit(field).alias(name)
            for name, field in {**fields, "_gives": gives, "_asks": asks}.items()
        )
    )


def _join_statistics(
    micros_df: DataFrame, aggregates_df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    statistics = {
        "row_count": col("_rows"),
        f"{value_col}_sum": when(isnotnull("_rows"), coalesce("_sum", lit(0))),
        f"{value_col}_mean": try_divide("_sum", "_values"),
        f"{value_col}_min": col("_min"),
        f"{value_col}_max": col("_max"),
    }
    return (
        null_safe_join(micros_df, aggregates_df, [*keys, "_micros"])
        .withColumns(statistics)
        .drop("_micros", *_AGGREGATES)
    )
