"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Rows are hash-partitioned by id into shards, and anchors into blocks, both of bounded size, so neither frequent
labels nor duplicate vectors cause skew. Each task bulk-loads one shard into an R-tree and queries it with one
block of anchors. Spark then merges the per-shard results into a global top k. The search is exact.

Shards are searched in rounds of increasing size, the first just large enough to use every core. Each round uses
the k-th best scores so far as lower bounds, so it prunes bounding boxes from the start and returns only rows
that can still reach the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from seriesloom.functions.clock import floor_div
from seriesloom.llm.arrays import lengths_to_offsets, segment_ids
from seriesloom.llm.execution import MEGABYTE, get_shuffle_partitions
from seriesloom.llm.rtree import HIGHEST, LOWEST, RTree, SearchBatch
from seriesloom.operators.repeats import get_latest_per_key
from seriesloom.sources.folders import materialize

_PERCENT = 100

# A block's anchors query the tree in batches of this size, which bounds the scores a task holds in memory.
_ANCHOR_BATCH_SIZE = 4096

# Each round multiplies the number of shards searched by this factor, so on average fewer than factor * k of
# its rows beat the current k-th score.
_ROUND_GROWTH_FACTOR = 8

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    shard_bytes: int = 32 * MEGABYTE,
    block_anchors: int = 32_768,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    Each component is quantized to ``floor(scale * x)``, and a row's score is its integer inner product with
    the anchor. Rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives
    are the top ``positives`` other rows with the same label. For each positive, the negatives are the top
    ``negatives`` rows with a different label whose score is within ``window_percent`` of the positive's score,
    inclusive. The upper bound excludes rows that are probably mislabelled positives.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Rows are deduplicated
    by id, keeping the greatest label and vector. Shorter vectors, including empty ones, are zero-padded. A
    positive without negatives produces no rows, and an empty input gives an empty result. Raises ``ValueError``
    if components are large enough to overflow a score. ``shard_bytes`` and ``block_anchors`` control task size
    and do not affect the result.
    """
    if min(positives, negatives) < 1:
        raise ValueError("ask for at least one positive and one negative")
    df = materialize(
        _quantize_embeddings(
            embeddings, is_anchor, scale, id_col, vector_col, label_col
        ),
        "vectors",
    )
    shards = _ShardedEmbeddings.measure(
        df,
        shard_bytes,
        block_anchors,
        headroom=max(_PERCENT, *map(abs, window_percent)),
    )
    anchors = shards.rows.filter("is_anchor").select(
        col("id").alias("anchor_id"), "label", "vector"
    )

    # Fetch one extra row because the anchor also matches itself.
    unbounded_anchors = anchors.withColumn(
        "windows", array(_score_window(col("anchor_id"), lit(0), LOWEST, HIGHEST))
    )
    positives_df = shards.search(
        unbounded_anchors, positives + 1, same_label=True
    ).filter("id != anchor_id")
    low, high = (col("score") * percent for percent in window_percent)
    window = _score_window(
        col("id"), col("score"), -floor_div(-low, _PERCENT), floor_div(high, _PERCENT)
    )
    windows = (
        _top_k_per_group(positives_df, positives, "anchor_id")
        .groupBy("anchor_id")
        .agg(collect_list(window).alias("windows"))
    )

    negatives_df = shards.search(
        anchors.join(windows, "anchor_id"), negatives, same_label=False
    )
    return _top_k_per_group(negatives_df, negatives, "anchor_id", "positive_id").select(
        "anchor_id",
        "positive_id",
        "rank",
        col("id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantize_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: float,
    id_col: str,
    vector_col: str,
    label_col: str,
) -> DataFrame:
    vector = col(vector_col).cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.filter(
        isnotnull(id_col) & isnotnull(label_col) & is_finite
    ).select(
        col(id_col).alias("id"),
        col(label_col).alias("label"),
        transform(vector, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    return get_latest_per_key(valid_df, ["id"], ["label", "vector"])


def _score_window(
    positive_id: Column, positive_score: Column, low: Column | int, high: Column | int
) -> Column:
    values = {"positive_score": positive_score, "low": low, "high": high}
    fields = (lit(value).cast("bigint").alias(name) for name, value in values.items())
    return struct(positive_id.alias("positive_id"), *fields)


def _top_k_per_group(df: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Return each group's top ``k`` rows with their ``rank``. Spark also applies this limit before the shuffle."""
    window_spec = Window.partitionBy(*group_cols).orderBy(desc("score"), "id")
    return df.withColumn("rank", row_number().over(window_spec)).filter(
        col("rank") <= k
    )


def _tighten_lower_bounds(anchors: DataFrame, kth_best_df: DataFrame) -> DataFrame:
    """Raise each window's lower bound to its k-th best score, if any. Inclusive, as a smaller id wins a tie."""
    scores = map_from_entries(collect_list(struct("positive_id", "score")))
    lower_bounds_df = kth_best_df.groupBy("anchor_id").agg(scores.alias("floors"))

    def tighten_window(window: Column) -> Column:
        return window.withField(
            "low",
            coalesce(try_element_at("floors", window["positive_id"]), window["low"]),
        )

    joined_df = anchors.join(lower_bounds_df, "anchor_id", "left")
    return joined_df.withColumn("windows", transform("windows", tighten_window)).drop(
        "floors"
    )


@dataclass(frozen=True)
class _ShardedEmbeddings:
    """Materialized embeddings in the narrowest integer type that fits, with their partitioning and max dimension."""

    rows: DataFrame
    shards: int
    first_wave: int
    blocks: int
    width: int

    @classmethod
    def measure(
        cls, df: DataFrame, shard_bytes: int, block_anchors: int, headroom: int
    ) -> _ShardedEmbeddings:
        min_max = F.min(array_min("vector")), F.max(array_max("vector"))
        stats = df.agg(
            count("*"), count_if("is_anchor"), F.max(size("vector")), *min_max
        ).first()
        num_rows, num_anchors, width, min_value, max_value = (
            stat or 0 for stat in stats
        )
        width = max(width, 1)
        max_abs = max(-min_value, max_value)
        if headroom * (width * max_abs**2 + 1) > HIGHEST:
            raise ValueError(
                f"scaled components of up to {max_abs} could overflow a score; lower the scale"
            )
        num_blocks = max(
            math.ceil(num_anchors / block_anchors),
            math.ceil(8 * width * num_anchors / shard_bytes),
            1,
        )
        min_shards = math.ceil(
            df.sparkSession.sparkContext.defaultParallelism / num_blocks
        )
        num_shards = max(math.ceil(8 * width * num_rows / shard_bytes), min_shards)
        element_type = next(
            type_name
            for type_name, bits in _INTEGER_BITS.items()
            if max_abs.bit_length() < bits
        )
        downcast_df = df.withColumn(
            "vector", col("vector").cast(f"array<{element_type}>")
        )
        return cls(downcast_df, num_shards, min_shards, num_blocks, width)

    def search(self, anchors: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return the ``id`` and ``score`` of a superset of the top ``k`` rows for each of the anchors' ``windows``."""
        first_round, *later_rounds = self._waves()
        anchors = materialize(anchors, "anchors") if later_rounds else anchors
        candidates_df = self._search_wave(first_round, anchors, k, same_label)
        for shard_ids in later_rounds:
            top_k_df = materialize(
                _top_k_per_group(candidates_df, k, "anchor_id", "positive_id"),
                "best-so-far",
            )
            bounded_anchors = _tighten_lower_bounds(
                anchors, top_k_df.filter(col("rank") == k)
            )
            candidates_df = top_k_df.drop("rank").unionByName(
                self._search_wave(shard_ids, bounded_anchors, k, same_label)
            )
        return candidates_df

    def _waves(self) -> Iterator[range]:
        start, stop = 0, self.first_wave
        while start < self.shards:
            yield range(start, min(stop, self.shards))
            start, stop = stop, stop * _ROUND_GROWTH_FACTOR

    def _search_wave(
        self, shard_ids: range, anchors: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        sharded_df = _assign_partitions(
            self.rows.drop("is_anchor"),
            "id",
            ("shard", self.shards),
            ("block", range(self.blocks)),
        )
        vectors_df = sharded_df.filter(
            col("shard").between(shard_ids[0], shard_ids[-1])
        )
        renamed_df = anchors.withColumnsRenamed(
            {"label": "anchor_label", "vector": "anchor_vector"}
        )
        queries_df = _assign_partitions(
            renamed_df, "anchor_id", ("block", self.blocks), ("shard", shard_ids)
        )
        id_type = self.rows.schema["id"].dataType.simpleString()
        schema = f"anchor_id {id_type}, positive_id {id_type}, positive_score bigint, id {id_type}, score bigint"
        search = partial(_search_shard, width=self.width, k=k, same_label=same_label)
        cogrouped = vectors_df.groupBy("shard", "block").cogroup(
            queries_df.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(lambda shard, block: search(shard, block), schema)


def _assign_partitions(
    df: DataFrame,
    id_col: str,
    hash_spec: tuple[str, int],
    replica_spec: tuple[str, range],
) -> DataFrame:
    """Hash each row into one bucket of ``hash_spec`` and replicate it to every bucket of ``replica_spec``."""
    (hash_col, num_buckets), (replica_col, replica_ids) = hash_spec, replica_spec
    hashed_df = df.withColumn(
        hash_col, pmod(xxhash64(id_col), lit(num_buckets)).cast("int")
    )
    replicated_df = hashed_df.withColumn(
        replica_col, explode(sequence(lit(replica_ids[0]), lit(replica_ids[-1])))
    )
    # These partitions are small but compute-heavy, so set an explicit count to stop Spark from coalescing them.
    return replicated_df.repartition(get_shuffle_partitions(df), "shard", "block")


def _search_shard(
    shard: pa.Table, block: pa.Table, *, width: int, k: int, same_label: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    window_lists = block["windows"].combine_chunks()
    anchor_indices = pc.list_parent_indices(window_lists).to_numpy()
    windows = window_lists.flatten()
    hits = [np.empty((3, 0), np.int64)]
    if len(shard) and len(block):
        labels = pc.unique(shard["label"])
        tree = RTree(
            _to_matrix(shard["vector"], width), _encode_labels(shard["label"], labels)
        )
        for start in range(0, len(block), _ANCHOR_BATCH_SIZE):
            anchors = block.slice(start, _ANCHOR_BATCH_SIZE)
            window_slice = slice(
                *np.searchsorted(anchor_indices, [start, start + len(anchors)])
            )
            queries = _to_matrix(anchors["anchor_vector"], width), _encode_labels(
                anchors["anchor_label"], labels
            )
            bounds = (
                windows.field(bound).to_numpy()[window_slice]
                for bound in ("low", "high")
            )
            result = tree.search(
                SearchBatch(*queries, anchor_indices[window_slice] - start, *bounds),
                k,
                same_label=same_label,
            )
            hits.append(
                [result.windows + window_slice.start, result.rows, result.scores]
            )
    hit_windows, hit_rows, scores = np.hstack(hits)
    return pa.table(
        {
            "anchor_id": block["anchor_id"].take(anchor_indices[hit_windows]),
            "positive_id": windows.field("positive_id").take(hit_windows),
            "positive_score": windows.field("positive_score").take(hit_windows),
            "id": shard["id"].take(hit_rows),
            "score": scores,
        }
    )


def _encode_labels(labels: pa.ChunkedArray, known_labels: pa.Array) -> np.ndarray:
    return pc.index_in(labels, known_labels).fill_null(-1).to_numpy()


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    row_indices = segment_ids(offsets)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[row_indices, np.arange(offsets[-1]) - offsets[row_indices]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
