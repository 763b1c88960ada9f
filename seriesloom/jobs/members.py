"""Incrementally update the member table and its derived daily opt-in series from the change feed.

The feed arrives in complete batches numbered by ``batch_no``. Each job applies only the batches not yet
applied to its output directory, so it both resumes after an interruption and catches up on new data. The
latest change per member takes precedence regardless of its batch, and any change overrides the export.

Members are sharded by member ID and the series by site, both as plain Parquet. A batch reads and overwrites
only the shards it affects. Members that appear in the feed (``has_changes``) are stored in separate
shards, so a backlog of batches rewrites the unchanged majority at most once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from seriesloom.operators.columns import bind_rows, drop_missing
from seriesloom.operators.partitioning import (
    as_join_build_side,
    repartition_by_keys,
    small_input_splits,
    estimate_task_count,
)
from seriesloom.operators.repeats import get_latest_per_key, limit_duplicates_per_batch
from seriesloom.plans.prepare import SITE_KEYS, count_optins, pad_optins
from seriesloom.sources.exports import SCHEMAS, read_export, table_path
from seriesloom.sources.folders import (
    join_path,
    get_folder_size,
    is_file,
    materialize,
    read_text,
    write_text_atomic,
)
from seriesloom.sources.partitions import PartitionedTable, cached, shard_of

_CHANGE_ORDER = ("changed_at", "change_id")
_SITE_DAY_KEY = (*SITE_KEYS, "optin_time")
_SERIES_SCHEMA = "site_id bigint, optin_time date, optins bigint"

# Approximate amount of export data per shard.
_SHARD_BYTES = 128 << 20

# The series has several times fewer days with opt-ins than there are members.
_SERIES_WEIGHT = 1 / 8

# Maximum number of batches per pass when processing a backlog.
_BATCHES_PER_PASS = 32


def merge_members(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert pending batches into ``<output_dir>/members`` in order and return the current members.

    Deleted members are retained as tombstones (``is_deleted``) so that an older change cannot restore them.
    """
    columns = SCHEMAS["optins"].names
    changes = _read_changes(spark, data_dir)
    with small_input_splits(spark):
        members = _open_members_table(changes, data_dir, output_dir, "members", columns)
        for batches, batch_changes in _iter_batch_groups(
            changes, _get_pending_batches(members, _list_batch_numbers(changes))
        ):
            _repartition_changing_members(members, batch_changes)
            _merge_batches_sequentially(members, batch_changes, batches, _apply_changes)
    return members.read().filter(~col("is_deleted")).select(*columns)


def refresh_optins(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Apply pending batches to ``<output_dir>/daily_optins`` in order and return the series.

    Counts are adjusted only for members that a batch inserts, moves or deletes. Each member's previous site
    and day are tracked in ``<output_dir>/member_days``, which is read and updated once per pass.
    """
    changes = _read_changes(spark, data_dir)
    with small_input_splits(spark):
        members = _open_members_table(
            changes, data_dir, output_dir, "member_days", ["member_id", *_SITE_DAY_KEY]
        )
        num_shards = _get_shard_count(spark, data_dir, output_dir)
        shard = shard_of("site_id", num_shards)
        tasks = _round_up_to_shard_multiple(
            estimate_task_count(members.read(), _SERIES_WEIGHT), num_shards
        )
        series = PartitionedTable(
            spark,
            join_path(output_dir, "daily_optins"),
            StructType.fromDDL(_SERIES_SCHEMA),
            "shard",
            shard,
        )
        series.create(lambda: _build_initial_series(members.read(), tasks))

        # The member table is updated after the series, so an interruption between the two loses no data.
        all_batches = _list_batch_numbers(changes)
        pending_batches = _get_pending_batches(series, all_batches)
        _merge_batches_in_bulk(
            members,
            changes,
            _get_pending_batches(
                members, sorted(set(all_batches) - set(pending_batches))
            ),
        )
        for batches, batch_changes in _iter_batch_groups(changes, pending_batches):
            _repartition_changing_members(members, batch_changes)
            deltas = _compute_optin_deltas(
                members.read(members.partitions_of(batch_changes)), batch_changes
            )
            _merge_batches_sequentially(
                series,
                materialize(deltas, "moves"),
                batches,
                partial(_apply_optin_deltas, tasks=tasks),
            )
            _merge_batches_in_bulk(members, changes, batches)
    return series.read()


def _label(batch_no: int) -> str:
    return f"batch{batch_no}"


def _list_batch_numbers(changes: DataFrame) -> list[int]:
    """Return the sorted batch numbers, collecting only one value per batch to the driver."""
    return sorted(
        batch_no for (batch_no,) in changes.select("batch_no").distinct().collect()
    )


def _get_pending_batches(table: PartitionedTable, batches: list[int]) -> list[int]:
    return [batch_no for batch_no in batches if not table.has(_label(batch_no))]


def _iter_batch_groups(
    changes: DataFrame, batches: list[int]
) -> Iterator[tuple[list[int], DataFrame]]:
    for start in range(0, len(batches), _BATCHES_PER_PASS):
        group = batches[start : start + _BATCHES_PER_PASS]
        yield group, changes.filter(col("batch_no").isin(group))


def _get_shard_count(spark: SparkSession, data_dir: str, output_dir: str) -> int:
    """Return the saved shard count. The first run picks a divisor of the shuffle partition count by export size."""
    metadata_path = join_path(output_dir, "_shards")
    if not is_file(spark, metadata_path):
        min_shards = (
            get_folder_size(spark, table_path(data_dir, "optins")) // _SHARD_BYTES + 1
        )
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_text_atomic(
            spark,
            metadata_path,
            str(
                next(
                    (count for count in range(min_shards, tasks) if tasks % count == 0),
                    tasks,
                )
            ),
        )
    return int(read_text(spark, metadata_path))


def _round_up_to_shard_multiple(tasks: int, num_shards: int) -> int:
    """Round the task count up to a multiple of the shard count, so that each task writes to only one shard."""
    return tasks + -tasks % num_shards


def _open_members_table(
    changes: DataFrame,
    data_dir: str,
    output_dir: str,
    name: str,
    columns: Sequence[str],
) -> PartitionedTable:
    """Open a table of members and their last applied change, initializing it from the deduplicated export."""
    spark = changes.sparkSession
    schema = changes.select(
        *columns, *_CHANGE_ORDER, "is_deleted", "has_changes"
    ).schema
    num_shards = _get_shard_count(spark, data_dir, output_dir)
    shard = 2 * shard_of("member_id", num_shards) + col("has_changes").cast("int")
    members = PartitionedTable(
        spark, join_path(output_dir, name), schema, "shard", shard
    )

    def build_initial_snapshot() -> DataFrame:
        defaults = {
            column: lit(None).cast(schema[column].dataType) for column in _CHANGE_ORDER
        }
        defaults |= dict.fromkeys(("is_deleted", "has_changes"), lit(False))
        export = read_export(spark, data_dir, "optins", columns)
        tasks = _round_up_to_shard_multiple(
            max(estimate_task_count(export), estimate_task_count(changes)), num_shards
        )
        deduped_df = repartition_by_keys(
            limit_duplicates_per_batch(export, "member_id"), ["member_id"], tasks
        ).dropDuplicates(["member_id"])
        return _flag_members_with_changes(deduped_df.withColumns(defaults), changes)

    members.create(build_initial_snapshot)
    return members


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "optin_changes").withColumn(
        "has_changes", lit(True)
    )


def _flag_members_with_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    ids = changes.select(col("member_id").alias("changing_id")).distinct()
    joined = members.join(
        as_join_build_side(ids, ["changing_id"]),
        col("member_id") == col("changing_id"),
        "left",
    )
    return joined.withColumn(
        "has_changes", col("has_changes") | isnotnull("changing_id")
    )


def _repartition_changing_members(
    members: PartitionedTable, changes: DataFrame
) -> None:
    """Move members about to receive their first change into the ``has_changes`` shards, without applying it."""
    with cached(
        changes.select("member_id", lit(False).alias("has_changes")).distinct()
    ) as ids:
        unchanged_df = members.read(members.partitions_of(ids))
        to_move_df = unchanged_df.join(
            as_join_build_side(ids.select("member_id"), ["member_id"]),
            "member_id",
            "left_semi",
        )
        if shards := members.partitions_of(
            to_move_df.withColumn("has_changes", explode(lit([False, True])))
        ):
            members.replace(
                _flag_members_with_changes(members.read(shards), ids), shards
            )


def _merge_batches_sequentially(
    table: PartitionedTable,
    updates: DataFrame,
    batches: list[int],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """For each batch in order, overwrite the affected shards with ``merge_fn(existing_rows, batch_rows)``."""
    shards_by_batch = dict(
        updates.groupBy("batch_no").agg(collect_set(table.partition_name)).collect()
    )
    for batch_no in batches:
        shards = shards_by_batch.get(batch_no, [])
        batch_df = updates.filter(col("batch_no") == batch_no)
        table.replace(
            merge_fn(table.read(shards), batch_df), shards, label=_label(batch_no)
        )


def _merge_batches_in_bulk(
    members: PartitionedTable, changes: DataFrame, batches: list[int]
) -> None:
    """Merge several batches in one step. The merge is idempotent, so they can be marked as applied afterwards."""
    if batches:
        batch_changes = changes.filter(col("batch_no").isin(batches))
        members.replace(
            _apply_changes(
                members.read(members.partitions_of(batch_changes)), batch_changes
            )
        )
    for batch_no in batches:
        members.mark(_label(batch_no))


def _apply_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    return get_latest_per_key(
        bind_rows(members, changes.select(*members.columns)),
        ["member_id"],
        _CHANGE_ORDER,
    )


def _compute_optin_deltas(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the net change in ``optins`` per batch, site and day, applying batches in order.

    For each member, a batch emits -1 for the site and day of the latest version before the batch and
    +1 for those of the latest version after it. For a stale change the two cancel out.
    """
    changes = changes.select(*members.columns, "batch_no")
    latest_changes = get_latest_per_key(
        changes, ["member_id", "batch_no"], _CHANGE_ORDER
    )
    versions = bind_rows(
        members.join(latest_changes, "member_id", "left_semi"), latest_changes
    )
    version = struct(*_CHANGE_ORDER, "is_deleted", *_SITE_DAY_KEY)
    member_window = Window.partitionBy("member_id").orderBy(asc_nulls_first("batch_no"))

    def get_latest_version(frame_end: int, delta: int) -> Column:
        running_window = member_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.max(version).over(running_window).withField("optins", lit(delta))

    transitions = versions.select(
        "batch_no",
        array(get_latest_version(-1, delta=-1), get_latest_version(0, delta=1)).alias(
            "pair"
        ),
    )
    deltas = transitions.select("batch_no", inline("pair")).filter(~col("is_deleted"))
    valid_deltas = drop_missing(deltas, ["batch_no", "optin_time"])
    return (
        valid_deltas.groupBy("batch_no", *_SITE_DAY_KEY)
        .agg(F.sum("optins").alias("optins"))
        .filter("optins != 0")
    )


def _build_initial_series(members: DataFrame, tasks: int) -> DataFrame:
    """Build the daily series, repartitioning by site and day first because each member shard spans most days."""
    site_days = drop_missing(members.select(*_SITE_DAY_KEY), "optin_time")
    return pad_optins(
        repartition_by_keys(
            count_optins(repartition_by_keys(site_days, _SITE_DAY_KEY, tasks)),
            SITE_KEYS,
            tasks,
        )
    )


def _apply_optin_deltas(series: DataFrame, moves: DataFrame, tasks: int) -> DataFrame:
    """Add the deltas in ``moves`` to the counts, then gap-fill each site from its first opt-in to its last."""
    grouped = repartition_by_keys(
        bind_rows(series.filter("optins > 0"), moves), SITE_KEYS, tasks
    ).groupBy(*_SITE_DAY_KEY)
    return pad_optins(grouped.agg(F.sum("optins").alias("optins")).filter("optins > 0"))
