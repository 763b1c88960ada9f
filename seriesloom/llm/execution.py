"""Spark execution helpers for the corpus operators: bounded batches, size-checked broadcasts and salted joins."""

from __future__ import annotations

import pickle
import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesloom.sources.folders import materialize

MEGABYTE = 1 << 20
MAX_BATCH_BYTES = 4 * MEGABYTE
MAX_BROADCAST_BYTES = 256 * MEGABYTE
MAX_BROADCAST_TABLE_BYTES = 32 * MEGABYTE

# Per-row overhead of a broadcast table, on top of the column values.
_ROW_OVERHEAD_BYTES = 32

# Salting spreads the rows of one key across at most this many tasks.
_NUM_SALTS = 1024

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Value = TypeVar("Value")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text(name: str) -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD, for operators that decode the text."""
    return make_valid_utf8(text_or_empty(name))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at ``MAX_BATCH_BYTES``, unless a limit is already configured.

    By default a batch of text can reach 64 MB, and each task holds several copies off-heap: in Arrow
    vectors, in a socket buffer and in the Python worker. Rows are never split. Spark reads the setting
    at execution time, so it must remain set on the session.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, MAX_BATCH_BYTES)


def add_kernel_columns(
    df: DataFrame,
    outputs: str,
    kernel: Callable[..., Sequence],
    *inputs: Column,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply a kernel to ``inputs`` and add or replace the columns in the DDL schema ``outputs``.

    The kernel takes one Arrow array per input and returns one array or list per output. Each call receives
    whole rows, up to about ``chunk_bytes`` of the first input, and never more than one Arrow batch (see
    :func:`limit_arrow_batch_size`). Other columns stay in the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    fields = list(to_arrow_schema(StructType.fromDDL(outputs)))

    def to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype, safe=False)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for start, stop in _iter_chunk_bounds(batch.field(0), chunk_bytes):
                results = kernel(*batch[start:stop].flatten())
                columns = [
                    to_arrow_array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
            del batch
            release_memory()

    arguments = struct(*(column.alias(f"input{i}") for i, column in enumerate(inputs)))
    result_col = temp_column_name("result")
    # Wrap the UDF in a generator so it is evaluated once; a filter on a plain projection would re-evaluate it.
    result_df = df.withColumn(
        result_col, explode_outer(array(arrow_udf(run, outputs)(arguments)))
    )
    return result_df.withColumns(
        {field.name: col(result_col)[field.name] for field in fields}
    ).drop(result_col)


def release_memory() -> None:
    """Release this Python worker's unused memory to the operating system.

    Spark reuses workers across stages and their allocators retain freed pages, so each worker would
    otherwise stay at its peak memory usage.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_chunk_bounds(column: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    if pa.types.is_primitive(column.type):
        sizes = np.full(len(column), 8)
    elif pa.types.is_list(column.type):
        sizes = 8 * pc.list_value_length(column).to_numpy()
    else:
        sizes = pc.binary_length(column).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(column)]
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Value], *arguments
) -> Callable[[], Value]:
    """Return a getter for use in tasks that lazily computes ``build(*arguments)`` once per Python worker.

    The arguments are broadcast. Raises ``ValueError`` if they exceed ``MAX_BROADCAST_BYTES``.
    """
    payload = cloudpickle.dumps(partial(build, *arguments))
    if len(payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{len(payload)} bytes are too many to broadcast; the limit is {MAX_BROADCAST_BYTES}"
        )
    broadcast = spark.sparkContext.broadcast({"recipe": payload})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
        return cache["value"]

    return get_value


def split_into_blocks(
    entries: Iterable[Sequence[str | None]], block_bytes: int
) -> Iterator[list[tuple]]:
    """Split the entries into blocks small enough to broadcast.

    Each block holds at most ``block_bytes`` of text, or a single oversized entry. At least one block is
    always yielded, even if it is empty.
    """
    block, size = [], 0
    for entry in entries:
        entry_bytes = sum(len((field or "").encode()) + 1 for field in entry)
        if block and size + entry_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append(tuple(entry))
        size += entry_bytes
    yield block


def apply_in_blocks(
    df: DataFrame,
    entries: Iterable[Sequence[str | None]],
    block_bytes: int,
    transform: Callable[[DataFrame, list[tuple]], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the DataFrame once for each block from :func:`split_into_blocks`.

    The DataFrame is materialized between blocks, so no task holds two blocks at once.
    """
    for index, block in enumerate(split_into_blocks(entries, block_bytes)):
        df = transform(materialize(df, "block-pass") if index else df, block)
    return df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits in ``MAX_BROADCAST_TABLE_BYTES``. This scans it, so materialize it first."""
    values = concat_ws("", *(col(name).cast("string") for name in df.columns))
    (size,) = df.agg(F.sum(octet_length(values) + _ROW_OVERHEAD_BYTES)).first()
    return (size or 0) <= MAX_BROADCAST_TABLE_BYTES


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Semi-join on ``key`` to ``keys``, a materialized single-column table. Avoids a shuffle if it can be broadcast."""
    return _join_to_keys(df, key, keys, "left_semi")


def drop_duplicates_by_keys(
    df: DataFrame, key: Column, duplicate_keys: DataFrame
) -> DataFrame:
    """Drop rows whose ``key`` is in ``duplicate_keys``, keeping one row for each key where ``stays`` is true.

    If the keys can be broadcast, only the rows with a ``stays`` key are shuffled.
    """
    duplicate_keys = materialize(duplicate_keys.select("key", "stays"), "verdicts")
    key_col = temp_column_name("key")
    unmatched_df = _join_to_keys(df, key, duplicate_keys.select("key"), "left_anti")
    retained_keys = duplicate_keys.where("stays")
    if retained_keys.isEmpty():
        return unmatched_df
    candidates_df = filter_by_keys(df, key, retained_keys.select("key"))
    return unmatched_df.union(
        candidates_df.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)
    )


def _join_to_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    key_col = temp_column_name("key")
    keys_df = keys.toDF(key_col)
    return df.join(
        F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df,
        key == col(key_col),
        how,
    )


def collect_salts(spread_by: Column | str) -> Column:
    """Aggregate each group's distinct salts into the ``salts`` column required by :func:`salted_join`."""
    return collect_set(_salt(spread_by)).alias("salts")


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    spread_by: Column | str,
    salt_col: str | None = None,
) -> DataFrame:
    """Join each row to its group on a salted ``key``, so that skewed keys are spread across partitions.

    A group is replicated once per salt used by its rows, so only large groups are heavily replicated. If
    ``salt_col`` is given, the salt is kept in that column so that later steps can reuse the partitioning.
    """
    salt = salt_col or temp_column_name("salt")
    replicated_df = groups_df.withColumn(salt, explode("salts")).drop("salts")
    joined_df = df.withColumn(salt, _salt(spread_by)).join(replicated_df, [key, salt])
    return joined_df if salt_col else joined_df.drop(salt)


def join_hot_keys(
    df: DataFrame, hot_df: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    """Left join to ``hot_df``, a materialized table of frequent keys. Rows with other keys get nulls.

    If ``hot_df`` can be broadcast, ``df`` is not shuffled. Otherwise ``hot_df`` is replicated once per salt.
    """
    if fits_broadcast(hot_df):
        return df.join(F.broadcast(hot_df), key, "left")
    salt = temp_column_name("salt")
    replicated_df = hot_df.withColumn(
        salt, explode(sequence(lit(0), lit(_NUM_SALTS - 1)).cast("array<short>"))
    )
    return (
        df.withColumn(salt, _salt(spread_by))
        .join(replicated_df.hint("merge"), [key, salt], "left")
        .drop(salt)
    )


def _salt(spread_by: Column | str) -> Column:
    return pmod(xxhash64(spread_by), lit(_NUM_SALTS)).cast("short")
