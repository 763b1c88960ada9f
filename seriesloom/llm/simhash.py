"""Group near-duplicate documents using SimHash fingerprints (Charikar, 2002) and Golay-code bucket keys.

The first aggregation deduplicates fingerprints, so exact duplicates add no search cost. Distinct
fingerprints are bucketed by the keys from :mod:`seriesloom.llm.golay`, which guarantee a shared bucket for
every pair within Hamming distance 3. Candidate pairs are then verified by their exact distance.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from seriesloom.llm.arrays import to_list_array, lengths_to_offsets, segment_ids
from seriesloom.llm.components import connected_components
from seriesloom.llm.execution import (
    add_kernel_columns,
    drop_duplicates_by_keys,
    salted_join,
    join_hot_keys,
    collect_salts,
    get_shuffle_partitions,
    text_or_empty,
)
from seriesloom.llm.golay import MAX_DISTANCE, fuzzy_keys
from seriesloom.sources.folders import materialize

# Approximate number of fingerprints sampled per part when estimating key sizes.
_SAMPLES_PER_PART = 32

_VOTE_BATCH_SIZE = 16_384


def add_fingerprints(
    docs: DataFrame, *, shingle_words: int = 3, seed: int = 42, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of each full text, as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words (or all
    words of a shorter text) is joined with spaces and hashed with XXH64. A fingerprint bit is 1 if it is set
    in more than half of the hashes. Null texts and texts without words get fingerprint 0. A task tokenizes
    one text at a time, so its memory usage scales with the longest text.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_fingerprint(text, shingle_words, seed)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return add_kernel_columns(
        docs, "fingerprint bigint", compute_fingerprints, text_or_empty(text_col)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts share fingerprint 0
    and are matched like any other text. Duplicate rows get identical results. Rows with a null id are never
    matched and get a null component. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    fingerprints = materialize(
        add_fingerprints(texts, shingle_words=shingle_words).drop("text"),
        "fingerprints",
    )
    return cluster_fingerprints(
        fingerprints, max_distance=max_distance
    ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Rows that share an id are deduplicated to one row. Rows with a null id are all kept.
    """
    groups = find_near_duplicate_groups(docs, id_col=id_col, **options)
    by_id = groups.filter(isnotnull(id_col)).groupBy(col(id_col).alias("key"))
    keep_flags = by_id.agg(
        bool_or(col(id_col) == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    return drop_duplicates_by_keys(
        docs, col(id_col), keep_flags.filter("NOT stays OR rows > 1")
    )


def cluster_fingerprints(
    df: DataFrame, *, max_distance: int = MAX_DISTANCE, part_size: int = 1024
) -> DataFrame:
    """Add ``component_id`` to rows of ``id`` and ``fingerprint``; see :func:`find_near_duplicate_groups`.

    To handle skew, a hot key's fingerprints are split into parts of about ``part_size``, and each pair of
    parts is verified independently. The result does not depend on ``part_size``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    valid_df = df.filter(isnotnull("id"))
    nodes = valid_df.groupBy("fingerprint").agg(
        F.min("id").alias("node"), collect_salts("id")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    roots = connected_components(
        _build_verified_edges(
            _build_candidate_buckets(nodes.drop("salts"), part_size), max_distance
        )
    )
    components = nodes.join(roots, "node", "left").withColumn(
        "component_id", coalesce("root", "node")
    )
    clustered_df = salted_join(
        valid_df, components.drop("node", "root"), "fingerprint", "id"
    )
    return df.filter(isnull("id")).unionByName(clustered_df, allowMissingColumns=True)


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _build_candidate_buckets(fingerprints: DataFrame, part_size: int) -> DataFrame:
    """Build bounded-size buckets of ``members`` so that any two fingerprints sharing a key share a bucket.

    A bucket holds either an entire key or two parts of a hot key. Bucket id collisions are harmless: the
    colliding buckets are just verified together.
    """
    keyed_df = join_hot_keys(
        _explode_bucket_keys(fingerprints),
        _find_hot_keys(fingerprints, part_size),
        "key",
        "node",
    )
    part = pmod(xxhash64("fingerprint"), "parts")
    other_part = col("other")
    is_unsplit = isnull("parts")
    bucket_id = when(is_unsplit, col("key")).otherwise(
        xxhash64("key", least(part, other_part), greatest(part, other_part))
    )
    return (
        keyed_df.withColumn("other", explode_outer(sequence(lit(0), col("parts") - 1)))
        .filter(is_unsplit | (part != other_part))
        .select("node", "fingerprint", bucket_id.alias("list"))
        .withColumn("size", count("*").over(Window.partitionBy("list")))
        .filter("size > 1")
        .groupBy("list")
        .agg(sort_array(collect_list(struct("node", "fingerprint"))).alias("members"))
        .select("members")
    )


def _find_hot_keys(fingerprints: DataFrame, part_size: int) -> DataFrame:
    """Return each ``key`` with too many fingerprints for one bucket, and the number of ``parts`` to split it into.

    Sizes are estimated from a sample. This affects only how the work is partitioned, never which pairs match.
    """
    sample_interval = max(1, part_size // _SAMPLES_PER_PART)
    sample = fingerprints.filter(
        pmod(xxhash64(lit("sample"), "fingerprint"), lit(sample_interval)) == 0
    )
    part_counts = (
        _explode_bucket_keys(sample)
        .groupBy("key")
        .agg(ceil(count("*") * sample_interval / part_size).alias("parts"))
    )
    return materialize(part_counts.filter("parts > 2"), "crowded-keys")


def _explode_bucket_keys(fingerprints: DataFrame) -> DataFrame:
    """Return one row per fingerprint and bucket ``key``."""

    def compute_keys(values: pa.Array) -> list[pa.Array]:
        return [to_list_array(*fuzzy_keys(values.to_numpy()), len(values))]

    # Spark's size estimate misses the fan-out of about 35 keys per fingerprint, so it would create too few tasks.
    repartitioned_df = fingerprints.repartition(
        min(get_shuffle_partitions(fingerprints), fingerprints.count() // 20_000 + 1)
    )
    keyed_df = add_kernel_columns(
        repartitioned_df,
        "keys array<bigint>",
        compute_keys,
        col("fingerprint"),
        chunk_bytes=1 << 16,
    )
    return keyed_df.select("node", "fingerprint", explode("keys").alias("key"))


def _build_verified_edges(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Emit an edge from each member to its component's root within the bucket, keeping the edge count linear."""
    verify = partial(_find_bucket_components, max_distance=max_distance)
    verified_df = add_kernel_columns(
        candidates, "firsts array<int>", verify, col("members.fingerprint")
    )
    return verified_df.selectExpr(
        "inline(zip_with(members, firsts, (member, first) -> struct(member.node AS a, members[first].node AS b)))"
    )


def _find_bucket_components(lists: pa.Array, max_distance: int) -> list[pa.Array]:
    """Return each fingerprint's component root index in its bucket, comparing all pairs by increasing stride."""
    fingerprints = lists.flatten().to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    bucket_ids = segment_ids(offsets)
    left = np.arange(len(bucket_ids))
    roots = np.arange(len(bucket_ids))
    n_following = offsets[bucket_ids + 1] - left - 1
    for stride in range(1, n_following.max() + 1):
        left = left[n_following[left] >= stride]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + stride])
            <= max_distance
        ]
        roots = _union_find(roots, np.stack([matches, matches + stride]))
    return [to_list_array(roots - offsets[bucket_ids], bucket_ids, len(lists))]


def _union_find(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge ``pairs`` with vectorized union-find and return each element's root, the lowest index in its set."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
