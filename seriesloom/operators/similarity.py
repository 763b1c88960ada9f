"""Find correlated series with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

The correlation of two series is the cosine of the angle between them once centred, and a random hyperplane
separates them with probability proportional to that angle (Charikar, 2002). Each series is hashed to one bucket
per band of hyperplanes. Exact correlations are computed within each bucket, and a task emits only the top
matches per series. The number of bits per band grows with the number of series to keep random collisions low.
A series is shuffled once per band, so it is first losslessly packed into a few bits per step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from seriesloom.functions.aggregates import row_count, zero_if_missing
from seriesloom.functions.clock import TimeGrid
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.kernels.sketches import PACKED_SCHEMA, best_in_tiles, pack, sketch
from seriesloom.operators.columns import bind_rows, drop_missing, find_time_column
from seriesloom.sources.folders import materialize

_TILE_KEY = ("bucket", "low_piece", "high_piece")
_MIN_BITS, _CHANCE_MEMBERS = 8, 16

# Approximate limits on series and cells per chunk of an oversized bucket; a task correlates two chunks (a tile).
_PIECE_SERIES, _PIECE_CELLS = 1024, 1 << 22


def most_correlated(
    df: DataFrame,
    value_col: str,
    by: PeriodLike = "day",
    *,
    keys: Sequence[str],
    time_col: str | None = None,
    top: int = 5,
    min_correlation: float = 0.8,
    recall: float = 0.99,
    seed: int = 0,
) -> DataFrame:
    """Return each series' ``top`` matches, as ``other_<key>`` columns with their exact ``correlation``.

    All series are aligned to steps of ``by`` from the table's first timestamp to its last, with missing values
    treated as 0. A match has a correlation of at least ``min_correlation``; constant series have no matches. A
    series without a match gets one row of nulls. Even the weakest match is found with probability ``recall``.

    Buckets are never truncated: an oversized one is split into chunks that are compared pairwise. Identical
    series are each other's best matches, so only ``top + 1`` of them are included in the search.
    """
    if not (keys and top >= 1 and 0 < min_correlation < 1 and 0 < recall < 1):
        raise ValueError(
            "give keys, a positive top, and a min_correlation and a recall between 0 and 1"
        )
    vectors_df = materialize(
        _vectors(df, value_col, by, keys, time_col), "series-vectors"
    )
    num_series, first_step, last_step = (
        n or 0
        for n in vectors_df.agg(row_count(), F.min("first"), F.max("last")).first()
    )
    num_steps = last_step - first_step + 1
    num_nonzero = size("steps")
    values = col("values")
    non_constant_df = vectors_df.filter(
        num_nonzero.between(1, num_steps - 1) | (array_min(values) < array_max(values))
    )
    search_df, duplicate_matches_df = _split_duplicate_series(non_constant_df, top)
    sparse_df = search_df.select(
        "series",
        transform("steps", lambda n: (n - first_step).cast("int")).alias("steps"),
        values,
    )
    packed_schema = StructType(
        [vectors_df.schema["series"], *StructType.fromDDL(PACKED_SCHEMA)]
    )
    packed_df = sparse_df.mapInArrow(partial(pack, length=num_steps), packed_schema)

    bits_per_band = max(_MIN_BITS, (num_series // _CHANCE_MEMBERS).bit_length())
    collision_prob = (1 - math.acos(min_correlation) / math.pi) ** bits_per_band
    num_bands = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    chunk_size = max(min(_PIECE_SERIES, _PIECE_CELLS // num_steps), 1)
    key_type = vectors_df.schema["series"].dataType
    sketch_fn = partial(
        sketch,
        length=num_steps,
        bands=num_bands,
        bits=bits_per_band,
        seed=seed,
        max_rows=chunk_size,
    )
    buckets_df = sparse_df.mapInArrow(
        sketch_fn, StructType().add("series", key_type).add("bucket", "long")
    )

    tiles_df = _assign_tiles(
        materialize(buckets_df, "series-buckets"), chunk_size
    ).join(packed_df.hint("merge"), "series")
    search_fn = partial(
        best_in_tiles,
        tile=_TILE_KEY,
        length=num_steps,
        top=top,
        least=min_correlation,
        max_rows=chunk_size,
    )
    pair_schema = (
        StructType()
        .add("series", key_type)
        .add("other", key_type)
        .add("correlation", "double")
    )
    pairs_df = (
        tiles_df.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "series")
        .mapInArrow(search_fn, pair_schema)
    )

    unique_pairs_df = pairs_df.groupBy("series", "other").agg(
        F.max("correlation").alias("correlation")
    )
    rank = row_number().over(
        Window.partitionBy("series").orderBy(desc("correlation"), "other")
    )
    matches_df = bind_rows(
        unique_pairs_df.withColumn("rank", rank).filter(col("rank") <= top),
        duplicate_matches_df,
    )
    other_key_cols = (col("other")[key].alias(f"other_{key}") for key in keys)
    return vectors_df.join(matches_df, "series", "left").select(
        "series.*", *other_key_cols, "correlation"
    )


def _vectors(
    df: DataFrame,
    value_col: str,
    by: PeriodLike,
    keys: Sequence[str],
    time_col: str | None,
) -> DataFrame:
    """Build a sparse vector per ``series``.

    Each row has the ``first`` and ``last`` step, the ``steps`` and ``values`` of nonzero points, and their ``digest``.
    """
    time_col, dtype = find_time_column(df, time_col)
    step = TimeGrid.since_epoch(Period.step(by), dtype).index_of(col(time_col))
    value = zero_if_missing(value_col)
    points = sort_array(
        collect_list(
            when(value != 0, struct(step.alias("steps"), value.alias("values")))
        )
    )
    grouped = drop_missing(df, time_col).groupBy(struct(*keys).alias("series"))
    vectors_df = grouped.agg(
        F.min(step).alias("first"), F.max(step).alias("last"), points.alias("points")
    )
    digest = unhex(sha2(col("points").cast("string"), 256)).alias("digest")
    return vectors_df.select(
        "series", "first", "last", "points.steps", "points.values", digest
    )


def _split_duplicate_series(
    vectors_df: DataFrame, top: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first ``top + 1`` of each group of identical series, and matches from the rest to its first ``top``."""
    digests_df = vectors_df.select("series", "digest")
    rank = row_number().over(Window.partitionBy("digest").orderBy("series"))
    representatives_df = digests_df.withColumn("place", rank).filter(
        col("place") <= top + 1
    )
    targets_df = representatives_df.filter(col("place") <= top).select(
        "digest", col("series").alias("other")
    )
    matches_df = digests_df.join(representatives_df, "series", "left_anti").join(
        targets_df, "digest"
    )
    return vectors_df.join(
        representatives_df, "series", "left_semi"
    ), matches_df.withColumn("correlation", lit(1.0))


def _assign_tiles(buckets_df: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate each ``series`` to every tile (pair of chunks) that includes its chunk, skipping singleton buckets."""
    bucket_sizes_df = buckets_df.groupBy("bucket").count().filter("count > 1")
    num_chunks = ceil(col("count") / chunk_size)
    chunk = pmod(xxhash64("series"), num_chunks)
    other_chunk = col("other_piece")
    paired_df = buckets_df.join(bucket_sizes_df, "bucket").withColumn(
        "other_piece", explode(sequence(lit(0), num_chunks - 1))
    )
    return paired_df.select(
        "series", "bucket", least(chunk, other_chunk), greatest(chunk, other_chunk)
    ).toDF("series", *_TILE_KEY)
