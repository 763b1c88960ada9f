"""Pair each page with the nearest distinct page on the same host, skipping any number of near-duplicates.

Pages are sorted by URL, and consecutive near-duplicates (versions of the same article) form a run. A page's
partner is the closer of the two pages adjacent to its run. The sorted pages are split into bounded-size blocks,
so a skewed host or a very long run is spread across many tasks. A block needs only two external pages: the one
before its first run and the one after its last. These are propagated across the blocks of each range partition,
and then across partitions.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    last,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from seriesloom.llm.execution import (
    MEGABYTE,
    add_kernel_columns,
    get_shuffle_partitions,
)
from seriesloom.sources.folders import materialize

# Minimum length of a passage, i.e. a line that is more likely a sentence than a menu item or a counter.
PASSAGE_CHARS = 60

# Two pages are near-duplicates if either contains more than this fraction of the other's passage text.
_SHARED_PASSAGE_THRESHOLD = 1 / 3

# Pages with no passages are near-duplicates if their shared text reaches PASSAGE_CHARS and exceeds this fraction of each.
_SHARED_TEXT_THRESHOLD = 0.9

# A passage on every page of a host is template text, given at least this many distinct paths and passage sets.
_TEMPLATE_MIN_PAGES = 4

_MAX_BLOCK_PAGES = 8192
_MAX_BLOCK_LINES = 1 << 18
_BATCH_ROWS = 1024

AlignFn = Callable[[Sequence[int], Sequence[int]], list[bool]]


class _Page(NamedTuple):
    key: str
    digest: bytes
    id: object
    salts: list[int]
    hashes: list[int]
    sizes: list[int]
    passages: list[int]

    @property
    def host(self) -> str:
        return self.key.partition(" ")[0]

    @property
    def path(self) -> str:
        return self.key.split(" ", 2)[1]


def pair_pages(pages: DataFrame, align: AlignFn) -> DataFrame:
    """Return ``salts``, ``partner_id`` and ``shared`` (the result of ``align`` on the pair) for each ``digest``.

    ``pages`` has one row per ``digest``, with ``id``, ``salts``, the ``hashes`` and ``sizes`` of its lines,
    and a ``key`` that starts with host and path, each followed by a space. ``passages`` holds the sorted hashes
    of candidate article lines, and ``unmarked`` holds those that the markup does not classify.
    """
    id_type = pages.schema["id"].dataType
    # String ids may not be valid UTF-8, so pass them to Python as bytes.
    arrow_id_type = (
        "binary" if isinstance(id_type, StringType) else id_type.simpleString()
    )
    pages = _remove_template_passages(
        materialize(
            pages.withColumn("id", col("id").cast(arrow_id_type)), "page-outlines"
        )
    )
    sort_keys = [size("hashes") == 0, "key", "digest"]
    sorted_pages = pages.repartitionByRange(
        get_shuffle_partitions(pages), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    boundary_fields = (
        "first binary, last binary, after_first_run binary, before_last_run binary"
    )
    blocks = _map_rows(
        sorted_pages.select(*_Page._fields),
        _split_into_blocks,
        f"pages binary, {boundary_fields}",
    )
    id_columns = {"range": spark_partition_id(), "block": monotonically_increasing_id()}
    blocks = materialize(blocks.withColumns(id_columns), "page-blocks")

    with_neighbors = blocks.join(
        _find_block_neighbors(blocks.drop("pages")), "block"
    ).select("pages", "before", "after")
    output_schema = f"digest binary, salts array<short>, partner_id {arrow_id_type}, shared array<boolean>"
    paired = _map_rows(
        with_neighbors, partial(_pair_pages_in_blocks, align), output_schema
    )
    return paired.withColumn("partner_id", col("partner_id").cast(id_type))


def _remove_template_passages(pages: DataFrame) -> DataFrame:
    """Remove each host's template from ``passages``, so long boilerplate does not cause false near-duplicates."""
    pages = pages.withColumn("host", substring_index("key", " ", 1))
    n_paths, n_passage_sets = (
        count_distinct(xxhash64(column))
        for column in (substring_index("key", " ", 2), "passages")
    )
    host_counts = pages.where(size("hashes") > 0).groupBy("host").count()
    by_passage = pages.withColumn("passage", explode("unmarked")).groupBy(
        "host", "passage"
    )
    passage_counts = by_passage.agg(
        count("*").alias("count"), least(n_paths, n_passage_sets).alias("witnesses")
    )
    sitewide = passage_counts.where(col("witnesses") >= _TEMPLATE_MIN_PAGES).join(
        host_counts, ["host", "count"]
    )
    templates = materialize(
        sitewide.groupBy("host").agg(collect_list("passage").alias("template")),
        "templates",
    )
    content_passages = coalesce(array_except("passages", "template"), "passages")
    return pages.join(templates, "host", "left").withColumn(
        "passages", content_passages
    )


def _find_block_neighbors(blocks: DataFrame) -> DataFrame:
    """For each ``block``, find the page ``before`` its first run and the page ``after`` its last run.

    Either run may extend into other blocks.
    """

    def flag_run_starts(
        first_pages: pa.Array, previous_pages: pa.Array
    ) -> list[list[bool]]:
        pairs = zip(
            map(_deserialize_page, previous_pages.to_pylist()),
            map(_deserialize_page, first_pages.to_pylist()),
        )
        return [
            [
                not (previous and _are_near_duplicates(previous, first))
                for previous, first in pairs
            ]
        ]

    with_previous = _fill_from_adjacent_blocks(blocks, col("last"), "previous", asc)
    flagged = add_kernel_columns(
        with_previous, "opens boolean", flag_run_starts, col("first"), col("previous")
    )
    flagged = materialize(flagged, "page-runs")
    before_run_start, run_start = (
        when(col("opens"), col(name)) for name in ("previous", "first")
    )
    forward_filled = _fill_from_adjacent_blocks(
        flagged, coalesce("before_last_run", before_run_start), "before", asc
    )
    backfilled = _fill_from_adjacent_blocks(
        flagged, coalesce(run_start, "after_first_run"), "after", desc
    ).select("block", "after")
    return forward_filled.select(
        "block", coalesce(before_run_start, "before").alias("before")
    ).join(backfilled, "block")


def _fill_from_adjacent_blocks(
    blocks: DataFrame, page: Column, output_col: str, direction: Callable[[str], Column]
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``page`` among the preceding blocks in the given sort direction."""

    def last_non_null(
        value: Column, partition_col: Column | str, order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(direction(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(value, ignorenulls=True).over(window)

    within_range = blocks.withColumn("within", last_non_null(page, "range", "block"))
    last_by = max_by if direction is asc else min_by
    last_per_range = (
        blocks.where(page.isNotNull())
        .groupBy("range")
        .agg(last_by(page, "block").alias("across"))
    )
    # The global window is small: one row per range, so at most one per shuffle partition.
    all_ranges = blocks.select("range").distinct().join(last_per_range, "range", "left")
    across_ranges = all_ranges.withColumn(
        "across", last_non_null(col("across"), isnull("range"), "range")
    )
    return (
        within_range.join(across_ranges, "range")
        .withColumn(output_col, coalesce("within", "across"))
        .drop("within", "across")
    )


def _map_rows(
    rows: DataFrame, func: Callable[[Iterable[tuple]], Iterator[dict]], outputs: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, using small batches to bound memory when rows are large."""
    schema = to_arrow_schema(StructType.fromDDL(outputs))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            chunk_size = len(batch) * MEGABYTE // (batch.nbytes + 1) + 1
            for start in range(0, len(batch), chunk_size):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, chunk_size).columns
                    )
                )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, (bytes, list))
            )
            if buffer_size >= MEGABYTE or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return rows.mapInArrow(map_partition, outputs)


def _split_into_blocks(rows: Iterable[tuple]) -> Iterator[dict]:
    runs, n_pages, n_lines = [], 0, 0
    for page in map(_Page._make, rows):
        if n_pages >= _MAX_BLOCK_PAGES or n_lines >= _MAX_BLOCK_LINES:
            yield _serialize_block(runs)
            runs, n_pages, n_lines = [], 0, 0
        if not (runs and _are_near_duplicates(runs[-1][-1], page)):
            runs.append([])
        runs[-1].append(page)
        n_pages = n_pages + 1
        n_lines = n_lines + len(page.hashes)
    if runs:
        yield _serialize_block(runs)


def _serialize_block(runs: list[list[_Page]]) -> dict:
    """Pickle a block's runs and the boundary pages that other blocks may need.

    Pages are stored as plain tuples so they can be unpickled without importing this module.
    """
    boundary_pages = {"first": runs[0][0], "last": runs[-1][-1]}
    if len(runs) > 1:
        boundary_pages |= {
            "after_first_run": runs[1][0],
            "before_last_run": runs[-2][-1],
        }
    serialized = {
        name: pickle.dumps(tuple(page)) for name, page in boundary_pages.items()
    }
    return {
        "pages": pickle.dumps([list(map(tuple, run)) for run in runs]),
        **serialized,
    }


def _deserialize_page(stored: bytes | None) -> _Page | None:
    return _Page._make(pickle.loads(stored)) if stored else None


def _pair_pages_in_blocks(align: AlignFn, rows: Iterable[tuple]) -> Iterator[dict]:
    for serialized, before, after in rows:
        runs = [
            [_deserialize_page(before)],
            *(list(map(_Page._make, run)) for run in pickle.loads(serialized)),
            [_deserialize_page(after)],
        ]
        for previous_run, run, next_run in zip(runs, runs[1:], runs[2:]):
            for page in run:
                partner = _find_closest_by_url(page, previous_run[-1], next_run[0])
                shared = align(page.hashes, partner.hashes if partner else [])
                partner_id = partner.id if partner else None
                yield {
                    "digest": page.digest,
                    "salts": page.salts,
                    "partner_id": partner_id,
                    "shared": shared,
                }


def _find_closest_by_url(page: _Page, *candidates: _Page | None) -> _Page | None:
    """Return the non-duplicate candidate on the same host with the longest common URL prefix (the first, if tied)."""
    eligible = (
        other
        for other in candidates
        if other
        and _are_comparable(page, other)
        and not _are_near_duplicates(page, other)
    )
    return max(
        eligible,
        key=lambda other: len(os.path.commonprefix([page.key, other.key])),
        default=None,
    )


def _are_comparable(left: _Page, right: _Page) -> bool:
    return bool(left.host and left.host == right.host and left.hashes and right.hashes)


def _are_near_duplicates(left: _Page, right: _Page) -> bool:
    """Return whether two pages on a host are so similar that removing their shared lines could remove the article."""
    if not _are_comparable(left, right):
        return False
    size_by_hash = dict(zip(left.hashes + right.hashes, left.sizes + right.sizes))

    def measure_overlap(first: list[int], second: list[int]) -> list[int]:
        """Return the text sizes of the intersection, the smaller set of lines and the larger one."""
        return sorted(
            sum(map(size_by_hash.get, lines))
            for lines in (set(first) & set(second), set(first), set(second))
        )

    shared_size, min_size, max_size = measure_overlap(left.hashes, right.hashes)
    if left.path == right.path or shared_size == min_size:
        return True
    if not (left.passages or right.passages):
        return (
            shared_size >= PASSAGE_CHARS
            and shared_size > _SHARED_TEXT_THRESHOLD * max_size
        )
    shared_size, min_size, _ = measure_overlap(left.passages, right.passages)
    return shared_size > _SHARED_PASSAGE_THRESHOLD * min_size
