"""Join series on their keys and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, isnull, lit, struct

from seriesloom.operators.columns import bind_rows, drop_missing, find_time_column
from seriesloom.operators.ordering import forward_fill
from seriesloom.operators.partitioning import union_and_repartition


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats null keys as equal, as ``groupBy`` does.

    No broadcast hint is applied. Adaptive query execution broadcasts a side that is small at runtime,
    and otherwise splits skewed partitions across tasks. ``on`` may be empty only if ``right`` is the
    single summary row of a series without keys.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), conditions or lit(True), how
    )
    return joined_df.drop(*right_aliases.values())


def join_by_time(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str] = (),
    left_time: str | None = None,
    right_time: str | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left-join two series whose time columns may differ in name and type.

    Only the left time column is kept. A date matches the timestamp at midnight on that date. Other
    non-key columns present on both sides are renamed with ``suffixes``.
    """
    left_time, left_type = find_time_column(left, left_time)
    right_time, right_type = find_time_column(right, right_time)
    common_type = left_type if left_type == right_type else "timestamp_ntz"
    left = left.withColumn("_time", col(left_time).cast(common_type))
    right = right.withColumn("_time", col(right_time).cast(common_type)).drop(
        right_time
    )

    join_keys = [*keys, "_time"]
    overlapping_cols = [
        name for name in left.columns if name in right.columns and name not in join_keys
    ]
    left = left.withColumnsRenamed(
        {c: c + suffixes[0] for c in overlapping_cols if c != left_time}
    )
    right = right.withColumnsRenamed({c: c + suffixes[1] for c in overlapping_cols})
    # Use a sort-merge join: Spark estimates a padded series' size from its unpadded input and might broadcast it.
    return null_safe_join(left, right.hint("merge"), join_keys).drop("_time")


def align_by_time(
    *dfs: DataFrame, keys: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Combine series into a wide DataFrame with one row per key and timestamp found in any input.

    The time column takes its name from the first input, and value column names must be unique across
    inputs. This is a full outer join implemented as a union and aggregation. It needs one shuffle for any
    number of inputs and leaves the result partitioned by ``keys``, ready for padding or modelling. By
    default, the number of ``tasks`` scales with the size of the source tables.
    """
    time_cols = [find_time_column(df)[0] for df in dfs]
    index_cols = [*keys, time_cols[0]]
    renamed_dfs = [
        df.withColumnRenamed(name, time_cols[0]) for df, name in zip(dfs, time_cols)
    ]
    value_cols = [
        name for df in renamed_dfs for name in df.columns if name not in index_cols
    ]
    if len(set(value_cols)) < len(value_cols):
        raise ValueError(
            f"series to align must not share value columns, but they have {value_cols}"
        )
    union_df = (
        union_and_repartition(renamed_dfs, keys, tasks)
        if keys
        else bind_rows(*renamed_dfs)
    )
    return union_df.groupBy(*index_cols).agg(
        *(any_value(name, True).alias(name) for name in value_cols)
    )


def join_latest(
    df: DataFrame,
    readings_df: DataFrame,
    *,
    keys: Sequence[str] = (),
    each: Sequence[str] = (),
    time_col: str | None = None,
    reading_time: str | None = None,
    split_keys: bool = False,
) -> DataFrame:
    """As-of join each row to the latest reading at or before its timestamp, or to nulls if there is none.

    There is no limit on the age of a reading. ``each`` lists columns that identify separate series of
    readings under the same keys. Each row is then repeated once per such series, or kept once if there are
    none. Ties between readings with the same timestamp go to the greatest values in the remaining columns.
    Rows and readings with a null timestamp never match.

    Readings are deduplicated by timestamp, unioned with the rows, sorted and forward-filled, which avoids a
    range join. Without keys the sort is range-partitioned, so no single task holds all the data. Set
    ``split_keys`` to do the same for heavily skewed keys; it does not affect the result.
    """
    time_col = find_time_column(df, time_col)[0]
    reading_time = find_time_column(readings_df, reading_time)[0]
    reading_keys = [*keys, *each]
    value_cols = [name for name in readings_df.columns if name not in reading_keys]
    if (each and not keys) or set(df.columns) & {*each, *value_cols}:
        raise ValueError(
            "the two sides may share only their keys, and `each` needs keys"
        )
    deduplicated_df = (
        drop_missing(readings_df, reading_time)
        .groupBy(*reading_keys, col(reading_time).alias("_time"))
        .agg(F.max(struct(*value_cols)).alias("_reading"))
    )
    left_df = (
        null_safe_join(df, readings_df.select(*reading_keys).distinct(), keys)
        if each
        else df
    )
    union_df = bind_rows(left_df.withColumn("_time", col(time_col)), deduplicated_df)
    readings_first_order = ["_time", isnull("_reading")]
    filled_df = forward_fill(
        union_df,
        readings_first_order,
        {"_latest": "_reading"},
        keys=reading_keys,
        split_keys=split_keys,
    )
    return filled_df.filter(isnull("_reading")).select(*left_df.columns, "_latest.*")
