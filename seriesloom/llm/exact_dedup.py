"""Remove exact duplicates, both against a previously ingested corpus (the history) and among new documents.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The history's
distinct SHA-256 digests are indexed by a minimal perfect hash, stored as a table of small shards. Each slot
holds the full digest and the id of its canonical document (``winner``), which is used to fetch that text. New
documents are looked up once per distinct digest, and each match is verified against the canonical text before
it counts as a duplicate. Documents not found in the history are deduplicated among themselves.

Texts are hashed once, and duplicates are resolved on a materialized table of ids and digests. Only the texts
that need verification are fetched again.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from seriesloom.llm.arrays import to_byte_buffer
from seriesloom.llm.execution import (
    add_kernel_columns,
    drop_duplicates_by_keys,
    salted_join,
    lower_ascii,
    filter_by_keys,
    temp_column_name,
    collect_salts,
    text_or_empty,
)
from seriesloom.llm.perfect_hash import PerfectHash
from seriesloom.sources.folders import exists, materialize, new_workspace_path, store

_DIGEST_WORDS = 4


@dataclass(frozen=True)
class DigestIndex:
    """A perfect hash index of the history's digests, with the ``texts`` that its canonical ids reference."""

    shards: DataFrame
    n_shards: int
    texts: DataFrame

    @classmethod
    def build(
        cls,
        history: DataFrame,
        folder: str | None = None,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        shard_size: int = 2048,
    ) -> DigestIndex:
        """Index a corpus into a new ``folder``, which defaults to a path in the session's shared workspace.

        Among duplicates, the largest id is canonical. Rows with a null id cannot be referenced and are skipped.
        Each shard holds at most roughly ``shard_size`` digests, regardless of the size of the history.
        """
        texts = _select_texts(history, id_col, text_col)
        folder = folder or new_workspace_path(history.sparkSession, "digest-index")
        if exists(history.sparkSession, folder):
            raise FileExistsError(
                f"{folder} exists; open that index, or build into a new folder"
            )
        n_shards = max(1, math.ceil(texts.count() / shard_size))
        canonical_ids = (
            _with_digest(texts, "text", "digest")
            .groupBy("digest")
            .agg(F.max("id").alias("winner"))
        )
        schema = f"shard bigint, level_sizes array<int>, bits binary, digests binary, winners array<{_id_type(texts)}>"
        by_shard = canonical_ids.withColumn(
            "shard", _hash_partition_id("shard", n_shards)
        ).groupBy("shard")
        shards = by_shard.applyInArrow(_build_index_shard, schema).withColumn(
            "n_shards", lit(n_shards)
        )
        return cls(store(shards, folder), n_shards, texts)

    @classmethod
    def open(
        cls,
        history: DataFrame,
        folder: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DigestIndex:
        """Load the index that :meth:`build` wrote for ``history``."""
        shards = history.sparkSession.read.parquet(folder)
        first_row = shards.select("n_shards").first()
        return cls(
            shards,
            first_row.n_shards if first_row else 1,
            _select_texts(history, id_col, text_col),
        )

    def look_up(self, digests: DataFrame, max_group_size: int = 100_000) -> DataFrame:
        """Return ``digest`` and its canonical id (``winner``) for each of the distinct ``digests`` in the index.

        If the input is much larger than the history, each shard is replicated across several salt values
        (``lane``), so that each group looks up at most roughly ``max_group_size`` digests.
        """
        n_replicas = max(
            1, math.ceil(digests.count() / (self.n_shards * max_group_size))
        )
        queries = digests.select("digest").withColumns(
            {
                "shard": _hash_partition_id("shard", self.n_shards),
                "lane": _hash_partition_id("lane", n_replicas),
            }
        )
        replica_ids = sequence(lit(0).cast("bigint"), lit(n_replicas - 1))
        shards = self.shards.drop("n_shards").withColumn("lane", explode(replica_ids))
        cogrouped = queries.groupBy("shard", "lane").cogroup(
            shards.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(
            _look_up_shard, f"digest binary, winner {_id_type(self.texts)}"
        )


def mark_exact_duplicates(
    docs: DataFrame,
    history: DigestIndex,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each row with the canonical document for its text.

    Adds or replaces ``in_history``, ``keep_id`` (the history's canonical id, otherwise the largest id with this
    text), ``kept`` (whether the row has that id), ``group_size`` (the number of rows in ``docs`` with this text)
    and ``text_sha256``. ``docs`` may overlap the history, but an id must identify the same document in both.

    If a canonical text was changed or deleted after indexing, verification fails and its duplicates are grouped
    as new texts rather than lost. Non-null ids take precedence over null ids. Duplicate rows get identical
    results, and an empty input gives an empty result.
    """
    key_col = temp_column_name("key")
    result_col = temp_column_name("verdict")
    resolved = _resolve_duplicates(docs, history, id_col, text_col).select(
        col("key").alias(key_col), struct("*").alias(result_col)
    )
    output_cols = {
        name: col(result_col)[name] for name in ("keep_id", "group_size", "kept")
    }
    output_cols |= {
        "text_sha256": lower(F.hex(col(result_col)["digest"])),
        "in_history": col(result_col)["in_history"],
    }
    # Add the join key as its own column; otherwise the text would be shuffled just to compute it.
    return (
        docs.withColumn(key_col, _row_key(id_col, text_col))
        .join(resolved, key_col)
        .withColumns(output_cols)
        .drop(key_col, result_col)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    history: DigestIndex,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one copy of each row that :func:`mark_exact_duplicates` marks as ``kept``, with the input schema."""
    duplicates = _resolve_duplicates(docs, history, id_col, text_col).filter(
        "NOT kept OR copies > 1"
    )
    return drop_duplicates_by_keys(
        docs, _row_key(id_col, text_col), duplicates.withColumnRenamed("kept", "stays")
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a composite join key that identifies a row even if its id is null or shared by different texts."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("mark")
    )


def _resolve_duplicates(
    docs: DataFrame, history: DigestIndex, id_col: str, text_col: str
) -> DataFrame:
    """Return each distinct row ``key`` with its number of ``copies``, its ``digest`` and its deduplication result."""
    key = _row_key(id_col, text_col)
    doc_id = col("key.id")
    texts = docs.select(key.alias("key"), text_or_empty(text_col).alias("text"))
    digests = materialize(_with_digest(texts, "text", "digest").drop("text"), "digests")
    groups = digests.groupBy("digest").agg(
        F.max(doc_id).alias("largest"), count("*").alias("size"), collect_salts("key")
    )
    groups = materialize(groups, "digest-groups")
    groups_with_history = groups.join(history.look_up(groups), "digest", "left")
    # The salt is derived from the key, so counting copies reuses the join's partitioning.
    joined = salted_join(digests, groups_with_history, "digest", "key", "salt")
    digests = materialize(
        joined.groupBy(*joined.columns).agg(count("*").alias("copies")), "digest-rows"
    )

    candidates = digests.filter(
        isnotnull("winner") & ~doc_id.eqNullSafe(col("winner"))
    ).select("key", "winner", "salt")
    mismatches = _find_text_mismatches(candidates, texts, history).withColumn(
        "differs", lit(True)
    )
    in_history = isnotnull("winner") & isnull("differs")
    keep_id = when(in_history, col("winner")).otherwise(col("largest"))
    output_cols = {
        "keep_id": keep_id,
        "kept": doc_id.eqNullSafe(keep_id),
        "in_history": in_history,
    }
    return (
        digests.join(mismatches, "key", "left")
        .withColumns(output_cols)
        .withColumnRenamed("size", "group_size")
    )


def _find_text_mismatches(
    candidates: DataFrame, texts: DataFrame, history: DigestIndex
) -> DataFrame:
    """Return the ``key`` of each candidate whose text differs bytewise from its canonical text, ignoring ASCII case.

    If the required keys can be broadcast, all other texts are filtered out during the scan on both sides. Each
    canonical text is replicated once per salt value, so its duplicates are not all skewed into one task.
    """
    canonical_keys = candidates.select(col("winner").alias("id"), "salt").distinct()
    canonical_texts = filter_by_keys(
        history.texts, col("id"), canonical_keys.select("id").distinct()
    ).join(canonical_keys, "id")
    candidate_texts = filter_by_keys(texts, col("key"), candidates.select("key")).join(
        candidates, "key"
    )
    renamed = canonical_texts.withColumnsRenamed({"id": "winner", "text": "original"})
    text, original = col("text"), col("original")
    is_same = coalesce(
        (text == original) | (lower_ascii(text) == lower_ascii(original)), lit(False)
    )
    joined = candidate_texts.join(renamed.hint("merge"), ["winner", "salt"], "left")
    return (
        joined.groupBy("key")
        .agg(bool_or(is_same).alias("is_same"))
        .filter("NOT is_same")
        .select("key")
    )


def _select_texts(history: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return history.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).filter(isnotnull("id"))


def _id_type(texts: DataFrame) -> str:
    return texts.schema["id"].dataType.simpleString()


def _hash_partition_id(namespace: str, n_partitions: int) -> Column:
    return pmod(xxhash64(lit(namespace), "digest"), lit(n_partitions))


def _with_digest(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add the SHA-256 digest of the ASCII-lowercased text.

    Hashing in Python is several times faster than ASCII-only lowercasing in Spark.
    """

    def compute_digests(texts: pa.Array) -> list[list[bytes]]:
        return [
            [
                hashlib.sha256(text.lower()).digest()
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return add_kernel_columns(
        df, f"{output_col} binary", compute_digests, text_or_empty(text_col)
    )


def _digests_to_uint64(column: pa.ChunkedArray) -> np.ndarray:
    return (
        to_byte_buffer(column.combine_chunks())[0]
        .view("<u8")
        .reshape(-1, _DIGEST_WORDS)
    )


def _build_index_shard(winners: pa.Table) -> pa.Table:
    digests = _digests_to_uint64(winners["digest"])
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "level_sizes": pa.array([perfect_hash.level_sizes], pa.list_(pa.int32())),
            "bits": pa.array([perfect_hash.bits], winners["digest"].type),
            "digests": pa.array(
                [digests[slot_order].tobytes()], winners["digest"].type
            ),
            "winners": pa.ListArray.from_arrays(
                [0, len(slot_order)],
                winners["winner"].combine_chunks().take(slot_order),
            ),
        }
    )


def _look_up_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up digests in one shard, comparing them in full because a perfect hash also maps unknown keys to slots."""
    match_idx = slots = np.empty(0, int)
    if asked.num_rows and shard.num_rows:
        digests = _digests_to_uint64(asked["digest"])
        slots = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        ).slots(digests)
        match_idx = np.flatnonzero(
            (_digests_to_uint64(shard["digests"])[slots] == digests).all(axis=1)
        )
    canonical_ids = shard["winners"].combine_chunks().flatten()
    return pa.table(
        {
            "digest": asked["digest"].take(match_idx),
            "winner": canonical_ids.take(slots[match_idx]),
        }
    )
