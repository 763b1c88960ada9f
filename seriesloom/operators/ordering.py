"""Row numbering and prefix scans that scale to series too long for a single task.

A window without partition keys would sort all rows in one task. These operators range-partition the data
instead, so each partition is sorted by its own task. The state a partition needs from earlier ones, such as
their row count and last row, comes from a summary table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from seriesloom.functions.aggregates import row_count
from seriesloom.functions.clock import ColumnLike, as_column, quoted
from seriesloom.sources.folders import materialize


class ScanAggregate(NamedTuple):
    """A null-ignoring ``aggregate`` and a ``combine`` function that merges its results for earlier and later rows."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = ScanAggregate(
    F.sum, lambda earlier, later: coalesce(earlier + later, earlier, later)
)
MIN = ScanAggregate(F.min, F.least)
MAX = ScanAggregate(F.max, greatest)
LAST_NON_NULL = ScanAggregate(
    lambda value: max_by(value, when(value.isNotNull(), col("_place"))),
    lambda earlier, later: coalesce(later, earlier),
)


def number_rows(
    rows: DataFrame,
    order: Sequence[ColumnLike],
    *,
    keys: Sequence[str] = (),
    previous: Mapping[str, ColumnLike] | None = None,
    least: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Add each row's 1-based ``_position`` in its series and the series' ``_length``.

    ``previous`` adds columns lagged by one row, which are null in the first row. ``least`` adds
    columns with a value's minimum over the series. Tied rows get consecutive positions.

    With ``keys``, each series is one window partition. Without keys, the rows are eagerly sorted and materialized
    in the session's shared folder to fix the range boundaries; the result is independent of input partitioning.
    """
    previous, least = previous or {}, least or {}
    if not keys:
        return _number_across_ranges(
            _materialize_range_partitions(rows, order), previous, least
        )
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "_position": row_number().over(ordered_window),
            "_length": row_count().over(full_window),
            **{
                name: lag(value).over(ordered_window)
                for name, value in previous.items()
            },
            **{name: F.min(value).over(full_window) for name, value in least.items()},
        }
    )


def prefix_scan(
    rows: DataFrame,
    order: Sequence[ColumnLike],
    scans: Mapping[str, tuple[ScanAggregate, ColumnLike]],
    *,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates per series, including the current row. They are null until the first non-null value.

    The rows are eagerly sorted and materialized in the session's shared folder. Range partitions ignore series
    boundaries, so short series share a task and a long one spans many. Only a partition's last series can continue
    into the next, so the carried state is one row per partition regardless of the number of series.
    """
    temp_scans = {f"_fold_{i}": scan for i, (scan, _) in enumerate(scans.values())}
    values = {
        name: as_column(value) for name, (_, value) in zip(temp_scans, scans.values())
    }
    aggregates = {name: scan.aggregate(col(name)) for name, scan in temp_scans.items()}
    keys = [quoted(key) for key in keys]
    ranges_df = _materialize_range_partitions(rows.withColumns(values), [*keys, *order])
    ranges_df = ranges_df.withColumn("_series", struct(lit(True).alias("_any"), *keys))

    def with_running_aggs(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("_place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    partials_df = ranges_df.groupBy("_range", "_series").agg(
        F.max("_place").alias("_place"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    tails_df = (
        partials_df.groupBy("_range")
        .agg(max_by(struct("*"), "_place").alias("_tail"))
        .select("_tail.*")
    )
    cross_range_window = Window.partitionBy(isnull("_range")).orderBy("_range")
    previous_state = (
        lag(struct("_series", *temp_scans)).over(cross_range_window).alias("_carried")
    )
    carry_df = with_running_aggs(tails_df, "_series").select("_range", previous_state)

    carry_in = when(col("_carried._series") == col("_series"), col("_carried"))
    results = (
        scan.combine(carry_in[name], col(name)) for name, scan in temp_scans.items()
    )
    return (
        with_running_aggs(ranges_df, "_range", "_series")
        .join(broadcast(carry_df), "_range")
        .withColumns(dict(zip(scans, results)))
        .drop("_range", "_place", "_series", "_carried", *temp_scans)
    )


def forward_fill(
    rows: DataFrame,
    order: Sequence[ColumnLike],
    values: Mapping[str, ColumnLike],
    *,
    keys: Sequence[str] = (),
    split_keys: bool = False,
) -> DataFrame:
    """Add columns with the last non-null value up to and including each row.

    Uses :func:`prefix_scan` if there are no keys or ``split_keys`` is set, otherwise one window partition per series.
    """
    if split_keys or not keys:
        return prefix_scan(
            rows,
            order,
            {name: (LAST_NON_NULL, value) for name, value in values.items()},
            keys=keys,
        )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {
            name: last(value, ignorenulls=True).over(window)
            for name, value in values.items()
        }
    )


def _materialize_range_partitions(
    rows: DataFrame, order: Sequence[ColumnLike]
) -> DataFrame:
    """Range-partition, sort and materialize the rows, adding a partition ID and a row ID.

    ``_range`` is the partition ID and ``_place`` increases by one within it. Ties are broken by content hash,
    then by source partition, so that even a heavily duplicated row is spread over many partitions.
    """
    sort_cols = [*order, "_content", "_source"]
    tie_breakers = {"_content": content_hash(rows), "_source": spark_partition_id()}
    sorted_df = (
        rows.withColumns(tie_breakers)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    indexed_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    return materialize(indexed_df.drop(*tie_breakers), "ranges")


def content_hash(rows: DataFrame) -> Column:
    """Return a hash of all columns. Maps and variants are cast to strings because Spark cannot hash them."""
    hashable_cols = (
        (
            col(quoted(name)).cast("string")
            if "map<" in dtype or "variant" in dtype
            else quoted(name)
        )
        for name, dtype in rows.dtypes
    )
    return xxhash64(*hashable_cols)


def _number_across_ranges(
    ranges_df: DataFrame,
    previous: Mapping[str, ColumnLike],
    least: Mapping[str, ColumnLike],
) -> DataFrame:
    summary_df = ranges_df.groupBy("_range").agg(
        row_count().alias("_length"),
        F.min("_place").alias("_first_place"),
        *(max_by(value, "_place").alias(name) for name, value in previous.items()),
        *(F.min(value).alias(name) for name, value in least.items()),
    )
    # At most one summary row per shuffle partition, so a single-partition window and a broadcast are safe.
    cross_range_window = Window.partitionBy(isnull("_range")).orderBy("_range")
    full_window = cross_range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = summary_df.coalesce(1).withColumns(
        {
            "_offset": F.sum("_length").over(cross_range_window) - col("_length"),
            "_length": F.sum("_length").over(full_window),
            **{name: lag(name).over(cross_range_window) for name in previous},
            **{name: F.min(name).over(full_window) for name in least},
        }
    )

    window = Window.partitionBy("_range").orderBy("_place")
    rank = col("_place") - col("_first_place")
    lag_cols = {
        name: when(rank == 0, col(name)).otherwise(lag(value).over(window))
        for name, value in previous.items()
    }
    return (
        ranges_df.join(broadcast(carry_df), "_range")
        .withColumns({"_position": col("_offset") + rank + 1, **lag_cols})
        .drop("_range", "_place", "_first_place", "_offset")
    )
