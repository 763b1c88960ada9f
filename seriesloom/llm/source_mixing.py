"""Mix sources to target weights by upsampling small ones and downsampling large ones. No Python runs on executors.

Each source is first repeated for as many full epochs as its target allows. The remainder is filled by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is an exponential
variate divided by its quality, and documents are selected in key order until their sizes fill the remainder.

To avoid computing that running sum over an entire source in one task, the log keys are bucketed into
equal-width slices. Their density is at most ``1 / e`` regardless of the qualities, so the width bounds the
expected fraction of a source in any slice. Only the slice totals are then accumulated per source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from seriesloom.functions.aggregates import zero_if_missing
from seriesloom.functions.clock import floor_div
from seriesloom.llm.execution import temp_column_name, text_or_empty
from seriesloom.operators.ordering import number_rows
from seriesloom.sources.folders import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"

# Quality is clamped to this range so that the log of every sampling key is finite.
_LEAST_QUALITY, _GREATEST_QUALITY = 1e-300, 1e300


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = 4,
    quality: Column | None = None,
    whole_documents: bool = False,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, source, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    Sizes are counts of words split on ASCII whitespace. The total budget is ``total_share`` times the corpus
    size, allocated to sources by ``weights``, a table of ``source_col`` and ``weight``. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight.

    ``taken`` is the number of words the document contributes and ``copies`` its number of full copies. One
    document per source is truncated to meet the target exactly. With ``whole_documents`` it is instead included
    or dropped, whichever is closer to the target. ``quality`` is a positive sampling weight per document,
    defaulting to 1.

    Null texts are treated as empty and get no copies. A null source is treated like any other source. Sources
    without a positive weight get no budget, and multiple weights for a source are summed. Documents without a
    positive quality are sampled last. Duplicate rows are counted separately. The random draw depends only on
    ``seed``, id and text, so reruns are deterministic. Empty input returns an empty result.
    """
    if not (0 <= total_share < math.inf and 0 <= max_epochs < math.inf):
        raise ValueError("total_share and max_epochs must be finite and not negative")
    text = text_or_empty(text_col)
    quality = lit(1) if quality is None else quality
    keyed_df = docs.select(
        col(id_col).alias("id"),
        _null_safe_source_key(source_col),
        regexp_count(text, lit(_WORD_PATTERN)).cast("bigint").alias("size"),
        _log_sampling_key(xxhash64(lit(seed), id_col, text), quality).alias("key"),
    )
    keyed_df = materialize(keyed_df, "mix-keys")
    # This width keeps both documents per slice and slices per source at a small multiple of sqrt(document count).
    sliced_df = keyed_df.withColumn(
        "slice", floor(col("key") * (1 + math.isqrt(keyed_df.count()) // 8))
    )
    slice_totals = materialize(_running_totals(sliced_df), "mix-slices")
    targets = _compute_source_targets(
        slice_totals,
        weights.select(_null_safe_source_key(source_col), "weight"),
        total_share,
        max_epochs,
    )

    slice_window = Window.partitionBy("source", "slice").orderBy("key", "id", "size")
    size = col("size")
    source_size = greatest("source_size", lit(1))
    preceding_words = (
        col("before")
        + F.sum(size).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
        - size
    )
    budget = floor(col("target") + 0.5)
    sampled_words = greatest(
        least(budget % source_size - preceding_words, size), lit(0)
    )
    if whole_documents:
        sampled_words = when(2 * sampled_words >= size, size).otherwise(0)
    joined_df = sliced_df.join(
        slice_totals.join(targets, "source").hint("merge"), ["source", "slice"]
    )
    return joined_df.withColumn(
        "taken", floor_div(budget, source_size) * size + sampled_words
    ).select(
        col("id").alias(id_col),
        col("source.name").alias(source_col),
        *("size", "source_size", "target"),
        floor_div(col("taken"), greatest(size, lit(1))).alias("copies"),
        "taken",
    )


def apply_mix(
    docs: DataFrame, mix: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build the mixed corpus, with one row per document and 1-based ``epoch`` selected by :func:`mix_sources`.

    A partial copy is truncated after its last selected word. Documents are joined on id, so those with a null
    id are dropped, and those that share an id all use the plan with the largest ``taken``.
    """
    plan_col = temp_column_name("plan")
    plans = (
        mix.filter("taken > 0")
        .groupBy(id_col)
        .agg(F.max(struct("taken", "size")).alias(plan_col))
    )
    taken = col(plan_col)["taken"]
    size = col(plan_col)["size"]
    epochs = explode(sequence(lit(1), ceil(taken / size).cast("int")))
    remaining = taken - (col("epoch") - 1) * size
    words = regexp_extract_all(
        text_col, lit(rf"\G[{_WHITESPACE_CHARS}]*+{_WORD_PATTERN}"), 0
    )
    text = when(
        remaining < size, array_join(F.slice(words, 1, remaining.cast("int")), "")
    ).otherwise(col(text_col))
    return (
        docs.join(plans, id_col)
        .withColumn("epoch", epochs)
        .withColumn(text_col, text)
        .drop(plan_col)
    )


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``cycle``, ordering sources by code point with nulls last."""
    sources = number_rows(
        docs.select(source_col).distinct(), [asc_nulls_last(source_col)]
    )
    cycle_idx = ((col("_position") - 1) % len(cycle)).cast("int")
    return sources.select(
        source_col,
        get(lit([float(weight) for weight in cycle]), cycle_idx).alias("weight"),
    )


def plain_prose_score(text_col: str = "text") -> Column:
    """Return a heuristic quality score in [0, 1]: the letter-and-whitespace ratio times the distinct-line ratio."""
    text = text_or_empty(text_col)
    lines = split(text, "\n+")
    n_non_prose_chars = length(
        regexp_replace(text, rf"[\p{{L}}\p{{M}}{_WHITESPACE_CHARS}]+", "")
    )
    prose_ratio = 1 - n_non_prose_chars / greatest(length(text), lit(1))
    return prose_ratio * F.size(array_distinct(lines)) / F.size(lines)


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source in a struct so that null sources match in joins."""
    return struct(col(source_col).alias("name")).alias("source")


def _log_sampling_key(random_bits: Column, quality: Column) -> Column:
    """Return the log of the sampling key, which is an exponential variate divided by the quality."""
    uniform = (shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52
    weight = least(
        greatest(zero_if_missing(quality), lit(_LEAST_QUALITY)), lit(_GREATEST_QUALITY)
    )
    return log(-log(uniform)) - log(weight)


def _running_totals(sliced_df: DataFrame) -> DataFrame:
    """Return, per source and slice, the word count (``words``) and the total of earlier slices (``before``)."""
    totals = sliced_df.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    running_total = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    return totals.withColumn("before", running_total - col("words"))


def _compute_source_targets(
    slice_totals: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``.

    Each iteration runs one aggregation over the sources. It caps those that exceed their limit at the current
    rate (words per unit of weight) and redistributes the remaining budget among the others. The rate only
    increases, so the loop converges quickly.
    """
    sizes = slice_totals.groupBy("source").agg(F.sum("words").alias("source_size"))
    positive_weights = weights.filter(zero_if_missing("weight") > 0).groupBy("source")
    weighted_df = sizes.join(
        positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
        "source",
        "left",
    )
    sources = materialize(weighted_df.fillna(0.0, "weight"), "mix-sources")

    weight = col("weight")
    limit = col("source_size") * float(max_epochs)
    allocation, rate = lit(0.0), 0.0
    while True:
        is_capped = allocation > limit
        totals = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = (
            total or 0 for total in totals.first()
        )
        remainder = total_share * total_words - capped_words
        if not uncapped_weight or remainder / uncapped_weight <= rate:
            return sources.select(
                "source", "source_size", least(allocation, limit).alias("target")
            )
        allocation = weight * remainder / uncapped_weight
        rate = remainder / uncapped_weight
