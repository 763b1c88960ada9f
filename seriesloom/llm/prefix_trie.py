"""Prefix trie over conversation turns, used to measure how many tokens prefix sharing can save.

Sorting conversations by their turns makes those with a common prefix adjacent. The members of a node at depth
``d`` form an interval in which every adjacent pair has a longest common prefix (LCP) of at least ``d`` turns.
Each candidate prefix finds its interval bounds independently, without a stack, by binary search in a sparse
table over the LCP array. All other node statistics are a minimum or a sum over that interval.

Spark sorts the conversations and splits them into blocks, so a very common prefix or a heavily duplicated
conversation spans many blocks instead of causing skew. Each task computes partial aggregates for the nodes in
its block, and the few that touch a block boundary are merged afterwards. Turns are compared by SHA-256, so no
text is shuffled; a task holds about 40 bytes per turn in its block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from seriesloom.functions.clock import floor_div
from seriesloom.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    segment_ids,
)
from seriesloom.llm.execution import get_shuffle_partitions, text_or_empty
from seriesloom.llm.range_minimum import SparseTable
from seriesloom.operators.columns import bind_rows
from seriesloom.operators.ordering import number_rows
from seriesloom.sources.folders import materialize

_BATCH_ROWS = 10_000
_DIGEST_BYTES = 32
_NODE_KEY = ("conv_id", "depth")

# Columns merged by min and by sum when a node spans several blocks.
_MIN_COLUMNS = ("conv_id", "depth", "parent_conv_id", "first_position", "n_tokens")
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """A trie whose nodes are distinct turn prefixes, keyed by their smallest member ``conv_id`` and ``depth``.

    ``nodes`` has one row per node, including the root at depth 0, with these columns:

    - ``parent_conv_id``: the ``conv_id`` of the parent node; null for the root.
    - ``n_convs`` and ``first_position``: the number of conversations with this prefix, and their start in ``members``.
    - ``n_tokens``: the size of the last turn in the prefix.
    - ``n_children`` and ``n_leaves``: the number of children, and of leaves in the subtree (including the node itself).
    - ``saved_tokens``: the sum of ``(n_convs - 1) * n_tokens`` over that subtree.

    ``members`` maps each ``conv_id`` to its ``position``, ordered so that every node's members are contiguous.
    ``ends`` holds the ascending ``end_ids`` of the conversations that terminate at a node, split into
    bounded-size chunks ordered by ``first_position``.
    """

    nodes: DataFrame
    members: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    *,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_rows: int = 4096,
) -> PrefixTrie:
    """Build the trie from a table with one row per turn. Turns are equal if both role and full text match.

    ``tokens`` is the size of a turn and defaults to the text length in code points; it must be the same for
    equal turns. ``conversations`` may supply additional ids; those with no turns belong only to the root.

    A null role or text is treated as empty, and a null size as 0. Turns are ordered by ``turn_col``, nulls
    first, with ties broken by digest. Duplicate rows count as separate turns. Rows with a null id are ignored,
    and an input with no conversations produces no nodes, not even a root. ``block_rows`` limits the number of
    conversations per task and does not affect the resulting nodes.
    """
    paths = _build_conversation_paths(
        turns, conversations, tokens, id_col, turn_col, role_col, text_col
    )
    sorted_paths = number_rows(paths, ["path", "conv_id"]).withColumnRenamed(
        "_position", "position"
    )
    id_type = paths.schema["conv_id"].dataType.simpleString()
    bigint_fields = ", ".join(
        f"{name} bigint"
        for name in ("block", "depth", "first_position", "n_tokens", *_SUM_COLUMNS)
    )
    schema = f"conv_id {id_type}, parent_conv_id {id_type}, {bigint_fields}, end_ids array<{id_type}>, edge binary, parent_edge binary"
    blocks = _assign_blocks(sorted_paths, block_rows).groupBy("block")
    partial_nodes = _resolve_boundary_node_ids(
        materialize(blocks.applyInArrow(_build_block_nodes, schema), "trie-parts")
    )

    aggregations = [
        *(F.min(name).alias(name) for name in _MIN_COLUMNS),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    ]
    merged_nodes = (
        partial_nodes.where(isnotnull("edge")).groupBy("edge").agg(*aggregations)
    )
    return PrefixTrie(
        nodes=bind_rows(partial_nodes.where(isnull("edge")), merged_nodes).select(
            *_MIN_COLUMNS, *_SUM_COLUMNS
        ),
        members=sorted_paths.select("conv_id", "position"),
        ends=partial_nodes.where(F.size("end_ids") > 0).select(
            *_NODE_KEY, "first_position", "end_ids"
        ),
    )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-joined ids of conversations ending there.

    Partial SHA-256 hashes cannot be merged, so each chunk of ids is joined into a string before the
    shuffle, and a node's chunks are then streamed through the hash in order.
    """
    joined_ids = array_join(col("end_ids").cast("array<string>"), ",").alias(
        "ends_sha256"
    )
    chunks = trie.ends.select(*_NODE_KEY, "first_position", joined_ids).repartition(
        *_NODE_KEY
    )
    sorted_chunks = chunks.sortWithinPartitions(*_NODE_KEY, "first_position").drop(
        "first_position"
    )
    schema = to_arrow_schema(sorted_chunks.schema)
    digests = sorted_chunks.mapInArrow(
        lambda batches: _hash_runs(batches, schema), sorted_chunks.schema
    )
    return trie.nodes.join(digests, list(_NODE_KEY), "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _build_conversation_paths(
    turns: DataFrame,
    conversations: DataFrame | None,
    tokens: Column | None,
    id_col: str,
    turn_col: str,
    role_col: str,
    text_col: str,
) -> DataFrame:
    """Return one row per conversation, with its concatenated turn digests as ``path`` and the turn ``sizes``."""
    role = text_or_empty(role_col)
    text = text_or_empty(text_col)
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    size = coalesce(length(text) if tokens is None else tokens, lit(0)).cast("bigint")
    step = struct(
        col(turn_col).alias("turn"), digest.alias("digest"), size.alias("size")
    )
    steps = turns.select(col(id_col).alias("conv_id"), step.alias("step"))
    if conversations is not None:
        steps = bind_rows(steps, conversations.select(col(id_col).alias("conv_id")))
    sorted_steps = sort_array(collect_list("step"))
    grouped = (
        steps.where(isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(sorted_steps.alias("steps"))
    )
    path = unhex(array_join(transform("steps.digest", F.hex), ""))
    return grouped.select(
        "conv_id", path.alias("path"), col("steps.size").alias("sizes")
    )


def _assign_blocks(sorted_paths: DataFrame, block_rows: int) -> DataFrame:
    """Assign rows to blocks, copying each block's first row to the previous block to compare across the boundary."""
    block_size = least(
        ceil(col("_length") / get_shuffle_partitions(sorted_paths)), lit(block_rows)
    )
    index = col("position") - 1
    overlap_flags = when(
        (index > 0) & (index % block_size == 0), lit([False, True])
    ).otherwise(lit([False]))
    with_overlap = sorted_paths.withColumn("is_lent", explode(overlap_flags))
    return with_overlap.withColumn(
        "block", floor_div(index, block_size) - col("is_lent").cast("int")
    ).drop("_length")


def _resolve_boundary_node_ids(partial_nodes: DataFrame) -> DataFrame:
    """Set each boundary node's id to its smallest member across all blocks, and update its children's parent id.

    The joins include ``block`` in the key, so a node with many children does not cause skew.
    """
    boundary_nodes = partial_nodes.where(isnotnull("edge"))
    min_ids = boundary_nodes.groupBy("edge").agg(F.min("conv_id").alias("conv_id"))
    node_ids = materialize(
        boundary_nodes.select("block", "edge").join(min_ids, "edge"), "trie-edges"
    )
    parent_ids = node_ids.withColumnsRenamed(
        {"edge": "parent_edge", "conv_id": "parent_conv_id"}
    )
    is_block_local = isnull("edge") & isnull("parent_edge")
    resolved = (
        partial_nodes.where(~is_block_local)
        .drop("parent_conv_id")
        .join(parent_ids, ["block", "parent_edge"], "left")
        .join(node_ids.withColumnRenamed("conv_id", "name"), ["block", "edge"], "left")
        .withColumn("conv_id", coalesce("name", "conv_id"))
    )
    return bind_rows(partial_nodes.where(is_block_local), resolved.drop("name"))


def _build_block_nodes(block: pa.Table) -> pa.Table:
    """Return one row per node with members in this block, aggregated over those members only.

    Each node is emitted by its last member in the block. An adjacent pair is counted in the block of its first
    row, and a child or leaf in the block of its last member overall, so the partial aggregates can be summed.
    """
    block = block.sort_by("position").combine_chunks()
    data, offsets = to_byte_buffer(block["path"].chunk(0))
    digests, offsets = data.reshape(-1, _DIGEST_BYTES), offsets // _DIGEST_BYTES
    n_rows = len(block) - block["is_lent"][-1].as_py()
    lcp = np.append(_common_prefix_lengths(digests, offsets), -1)[:n_rows]
    starts = offsets[:n_rows]
    lengths = np.diff(offsets)[:n_rows]

    # A conversation's candidate depths range from its LCP with the next conversation to its full length.
    min_depths = np.append(lcp[:-1], 0)
    depths, candidate_offsets = concat_ranges(min_depths, lengths + 1)
    candidate_rows = segment_ids(candidate_offsets)
    lcp_table = SparseTable(lcp[:-1])
    lefts = lcp_table.extend_left(candidate_rows, depths)
    rights = lcp_table.extend_right(candidate_rows, depths)
    id_order = pc.sort_indices(block["conv_id"][:n_rows]).to_numpy()
    min_id_rows = id_order[SparseTable(np.argsort(id_order)).minimum(lefts, rights + 1)]

    nodes = np.flatnonzero(rights == candidate_rows)
    depth = depths[nodes]
    left = lefts[nodes]
    right = rights[nodes]
    parent = nodes - 1
    spans_next_block = depths <= lcp[rights]
    is_root = depth == 0
    candidate_to_node = candidate_offsets[rights] + depths - min_depths[rights]
    n_children = np.bincount(
        candidate_to_node[parent[~spans_next_block[nodes] & ~is_root]],
        minlength=len(depths),
    )[nodes]

    token_cumsum = lengths_to_offsets(block["sizes"].chunk(0).flatten().to_numpy())
    start = starts[right]
    ancestor_tokens = (
        token_cumsum[start + np.maximum(depth - 1, 0)] - token_cumsum[start]
    )
    shared_cumsum = lengths_to_offsets(
        token_cumsum[starts + np.maximum(lcp, 0)] - token_cumsum[starts]
    )
    n_pairs = right - left + spans_next_block[nodes]
    leaf_cumsum = lengths_to_offsets(lcp < lengths)

    # Conversations that terminate at a node sort first in its interval.
    end_rows, end_offsets = concat_ranges(
        left, np.minimum(SparseTable(-lengths).extend_right(left, -depth), right + 1)
    )
    boundary_digests = (
        _prefix_digests(digests[offsets[row] : offsets[row + 1]])
        for row in (0, n_rows - 1)
    )
    key_indices = pa.array(
        np.where(lefts == 0, depths, lengths[0] + 1 + depths),
        mask=(lefts > 0) & ~spans_next_block,
    )
    boundary_keys = pa.concat_arrays(list(boundary_digests)).take(key_indices)
    ids = block["conv_id"].chunk(0)
    return pa.table(
        {
            "conv_id": ids.take(min_id_rows[nodes]),
            "parent_conv_id": ids.take(pa.array(min_id_rows[parent], mask=is_root)),
            "block": pa.repeat(block["block"][0], len(nodes)),
            "depth": depth,
            "first_position": block["position"].take(left),
            "n_tokens": token_cumsum[start + depth]
            - token_cumsum[start]
            - ancestor_tokens,
            "n_convs": right - left + 1,
            "n_children": n_children,
            "n_leaves": leaf_cumsum[right + 1] - leaf_cumsum[left],
            "saved_tokens": shared_cumsum[left + n_pairs]
            - shared_cumsum[left]
            - n_pairs * ancestor_tokens,
            "end_ids": pa.ListArray.from_arrays(end_offsets, ids.take(end_rows)),
            "edge": boundary_keys.take(nodes),
            "parent_edge": boundary_keys.take(pa.array(parent, mask=is_root)),
        }
    )


def _common_prefix_lengths(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading turns shared by each pair of adjacent conversations."""
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    turn_indices, pair_offsets = concat_ranges(offsets[:-2], offsets[:-2] + min_lengths)
    is_mismatch = (
        digests[turn_indices]
        != digests[turn_indices + np.repeat(lengths[:-1], min_lengths)]
    ).any(axis=1)
    mismatches = np.append(np.flatnonzero(is_mismatch), pair_offsets[-1])
    return np.minimum(
        mismatches[np.searchsorted(mismatches, pair_offsets[:-1])] - pair_offsets[:-1],
        min_lengths,
    )


def _prefix_digests(digests: np.ndarray) -> pa.Array:
    """Hash every prefix of a conversation, starting at depth 0, to get keys that are consistent across blocks."""
    hasher = hashlib.sha256()
    prefix_keys = [hasher.digest()]
    for digest in digests:
        hasher.update(digest)
        prefix_keys.append(hasher.digest())
    return pa.array(prefix_keys, pa.binary())


def _hash_runs(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[-1].encode())
        for *_, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (*node_key, hash_chunks(chunks))
        for node_key, chunks in groupby(rows, key=lambda row: row[:-1])
    )
    while batch_rows := list(islice(digests, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
