"""Pack documents into fixed-length token sequences that each contain the same mixture of sources.

Each source is a queue of its documents' tokens, with the documents in a seeded random order. The deficit
round-robin in :mod:`seriesloom.llm.mixture` interleaves the queues into one stream, which is split into
sequences, so only the last sequence needs padding.

Texts are tokenized once and materialized to the shared folder. The queues are then partitioned into blocks,
whose start offsets come from prefix sums across sections of blocks and then within each section. Each block
is split into pieces independently, so a skewed source is spread over many tasks. The schedule is a DataFrame
with one row per source, so the full source list is never collected to the driver and can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    rpad,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from seriesloom.llm.arrays import to_byte_buffer, from_byte_buffer
from seriesloom.llm.encoding import Encoding
from seriesloom.llm.execution import (
    release_memory,
    get_shuffle_partitions,
    text_or_empty,
)
from seriesloom.llm.mixture import (
    Quota,
    QuotaSchedule,
    plan_quotas,
    compute_turn_offsets,
)
from seriesloom.operators.ordering import number_rows
from seriesloom.sources.folders import materialize

_MAX_BLOCK_TOKENS = 16_000_000


def pack_mixture(
    docs: DataFrame,
    encoding: Encoding,
    *,
    length: int = 2048,
    weights: Mapping[str, float] | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Each token is in exactly one piece.

    The output columns are the document id, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` (token offset in the
    sequence) and ``source``. The result is independent of input partitioning.

    ``weights`` sets the target proportion of each source. Proportions are accurate to a few tokens per
    sequence among the sources not yet exhausted; unweighted sources are packed last. By default, sources are
    weighted by token count, the only mixture that stays constant to the end. A piece never exceeds its
    source's share of a sequence, so more sources means more fragmented documents.

    A null text is treated as empty and still gets its end token, and a null source is treated as ``""``.
    Duplicate rows and rows with a null id are packed normally. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if length < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError("length must be positive, and weights finite and not negative")
    input_df = docs.select(
        col(id_col).alias("id"),
        text_or_empty(source_col).alias("source"),
        col(text_col).alias("text"),
    )
    derived_cols = {
        "tokens": (F.length("ids") / encoding.id_bytes).cast("bigint"),
        "lot": xxhash64(lit(seed), "id", "source", "ids"),
    }
    encoded_df = materialize(
        encoding.add_ids(input_df).drop("text").withColumns(derived_cols), "token-ids"
    )

    sources_df = materialize(
        encoded_df.groupBy("source").agg(F.sum("tokens").alias("tokens")),
        "source-tokens",
    )
    n_sources, total_tokens, max_source_tokens = (
        n or 0
        for n in sources_df.agg(count("*"), F.sum("tokens"), F.max("tokens")).first()
    )
    schedules_df = _build_quota_schedules(
        _build_quotas(sources_df, weights or {}), n_sources
    )
    block_tokens = min(
        _MAX_BLOCK_TOKENS, total_tokens // (16 * get_shuffle_partitions(encoded_df)) + 1
    )
    queued_df = _assign_queue_offsets(
        encoded_df, schedules_df, n_blocks=max_source_tokens // block_tokens + 1
    )
    split_batches = partial(
        _split_into_pieces, length=length, id_bytes=encoding.id_bytes
    )
    schema = (
        f"id {input_df.schema['id'].dataType.simpleString()}, start bigint, length bigint, ids binary, "
        "doc_tokens bigint, sequence_id bigint, offset bigint, source string"
    )
    return queued_df.mapInArrow(split_batches, schema).withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, *, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` (padded to ``length``), ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def _build_quotas(sources_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Build a DataFrame of :class:`Quota` rows. Unweighted sources emit all their tokens in the last phase."""
    is_weighted = col("source").isin(
        [source for source, weight in weights.items() if weight]
    )
    sizes = dict(sources_df.filter(is_weighted).collect())
    last_phase_cols = {
        "phase": lit(sum(sizes.values())).cast("bigint"),
        "sent": lit(0).cast("bigint"),
    }
    unweighted_df = (
        sources_df.filter(~is_weighted)
        .withColumns(last_phase_cols)
        .select(*Quota._fields)
    )
    if not sizes:
        return unweighted_df
    weighted_table = pa.Table.from_pylist(
        [quota._asdict() for quota in plan_quotas(sizes, weights)]
    )
    return unweighted_df.union(sources_df.sparkSession.createDataFrame(weighted_table))


def _build_quota_schedules(quotas_df: DataFrame, n_sources: int) -> DataFrame:
    """Return one row per source with a :class:`QuotaSchedule` for each quota. Turns are ordered by source name."""
    numbered_df = number_rows(quotas_df.select("source").distinct(), ["source"])
    turns_df = quotas_df.join(
        numbered_df.select("source", (col("_position") - 1).alias("turn")), "source"
    )
    levels_df = turns_df.withColumn(
        "level", explode(sequence(lit(0), lit(n_sources.bit_length())))
    )
    tree_df = levels_df.withColumn("group", expr("shiftright(turn, level)"))
    group_keys = ["phase", "level", "group"]
    group_sizes_df = tree_df.drop("tokens").join(
        tree_df.groupBy(*group_keys).agg(F.sum("tokens").alias("tokens")), group_keys
    )
    sorted_group_sizes = sort_array(collect_list("tokens")).alias("groups")
    schedules_df = (
        group_sizes_df.repartition("source")
        .groupBy("source", "phase", "sent", "turn")
        .agg(sorted_group_sizes)
    )
    return schedules_df.groupBy("source").agg(
        sort_array(collect_list(struct(*QuotaSchedule._fields))).alias("routes")
    )


def _assign_queue_offsets(
    encoded_df: DataFrame, schedules_df: DataFrame, n_blocks: int
) -> DataFrame:
    """Add each document's token offset in its queue (``place``) and the quota schedules it overlaps (``routes``).

    Documents are ordered by the hash column ``lot`` and blocks are ranges of that hash, so ``n_blocks`` does
    not affect the offsets. Each queue has about ``sqrt(n_blocks)`` sections of ``sqrt(n_blocks)`` blocks.
    """
    hash_prefix = shiftright("lot", 33) + (1 << 30)
    docs = encoded_df.withColumn("block", shiftright(hash_prefix * n_blocks, 31))
    docs = docs.withColumn("section", floor(col("block") / math.isqrt(n_blocks)))
    offsets_df = _with_token_offsets(
        docs, ["source", "section", "block"], ["lot", "id"], schedules_df
    )
    start = col("place")
    end = col("place") + col("tokens")
    overlapping = F.filter(
        "routes",
        lambda schedule: (schedule["sent"] < end)
        & (schedule["sent"] + schedule["groups"][0] > start),
    )
    return offsets_df.select(
        "id", "source", "ids", "place", overlapping.alias("routes")
    )


def _with_token_offsets(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``place``, the exclusive prefix sum of ``tokens`` within the outermost group, and join ``lookup_df``.

    Rows are sorted only within their innermost group, whose start offset is computed recursively from the
    group totals. The sort-merge join reuses the window's partitioning and ordering. Without the hint, Spark
    may broadcast the rows instead, which would put each outermost group in a single task.
    """
    *outer_cols, innermost_col = group_cols
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = df.withColumn(
        "place", F.sum("tokens").over(running_window) - col("tokens")
    )
    if not outer_cols:
        return (
            offsets_df
            if lookup_df is None
            else offsets_df.join(lookup_df.hint("merge"), innermost_col)
        )
    group_starts_df = _with_token_offsets(
        df.groupBy(*group_cols).agg(F.sum("tokens").alias("tokens")),
        outer_cols,
        [innermost_col],
        lookup_df,
    )
    group_starts_df = (
        group_starts_df.drop("tokens")
        .withColumnRenamed("place", "origin")
        .hint("merge")
    )
    return (
        offsets_df.join(group_starts_df, group_cols)
        .withColumn("place", col("origin") + col("place"))
        .drop("origin")
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first_schedule = pc.list_element(batch["routes"], 0)
        starts = batch["place"].to_numpy()
        ends = starts + pc.binary_length(batch["ids"]).to_numpy() // id_bytes
        quota_changed = np.diff(first_schedule.field("turn").to_numpy()) | np.diff(
            first_schedule.field("phase").to_numpy()
        )
        run_boundaries = np.flatnonzero(quota_changed | (starts[1:] != ends[:-1])) + 1
        for start, stop in pairwise([0, *run_boundaries, len(batch)]):
            yield _split_document_run(batch[start:stop], length, id_bytes)
        release_memory()


def _split_document_run(
    docs: pa.RecordBatch, length: int, id_bytes: int
) -> pa.RecordBatch:
    """Split contiguous documents that start in the same quota at every document and turn boundary."""
    data, byte_offsets = to_byte_buffer(docs["ids"])
    doc_offsets = docs["place"][0].as_py() + byte_offsets // id_bytes
    schedules = (QuotaSchedule(**fields) for fields in docs["routes"][-1].as_py())
    queue_offsets, stream_offsets = np.hstack(
        [
            compute_turn_offsets(
                schedule, length, int(doc_offsets[0]), int(doc_offsets[-1])
            )
            for schedule in schedules
        ]
    )
    split_points = np.sort(np.append(doc_offsets, queue_offsets).clip(doc_offsets[0]))
    split_points = split_points[np.diff(split_points, prepend=-1) > 0]

    doc_idx, turn_idx = (
        np.searchsorted(starts, split_points[:-1], side="right") - 1
        for starts in (doc_offsets, queue_offsets)
    )
    sequence_id, offset = np.divmod(
        stream_offsets[turn_idx] + split_points[:-1] - queue_offsets[turn_idx], length
    )
    ids = from_byte_buffer(
        data.view(f"<u{id_bytes}").astype("<u4"),
        4 * (split_points - doc_offsets[0]),
        pa.large_binary(),
    )
    return pa.record_batch(
        {
            "id": docs["id"].take(doc_idx),
            "start": split_points[:-1] - doc_offsets[doc_idx],
            "length": np.diff(split_points),
            "ids": ids.cast(docs["ids"].type),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": sequence_id,
            "offset": offset,
            "source": docs["source"].take(doc_idx),
        }
    )
