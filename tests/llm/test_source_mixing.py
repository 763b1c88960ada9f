"""Tests for source mixing against a sort-based reference, and for its sampling properties."""

import math
import re
import struct
from collections import Counter
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seriesloom.llm import queries
from seriesloom.llm.source_mixing import (
    apply_mix,
    mix_sources,
    assign_round_robin_weights,
)
from seriesloom.sources.exports import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    make_df,
)

SCHEMA = "doc_id bigint, source string, text string, quality double"
WEIGHTS = {"web": 1.0, "books": 3.0, "code": 2.0, None: 9.0, "spam": 0.0, "absent": 5.0}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_source_targets(sizes, weights, total_share, max_epochs):
    targets, remaining_budget = dict.fromkeys(sizes, 0), Fraction(total_share) * sum(
        sizes.values()
    )
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    while active_weights:
        targets |= {
            source: remaining_budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source
            for source in active_weights
            if targets[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            break
        for source in capped_sources:
            targets[source] = Fraction(max_epochs) * sizes[source]
            remaining_budget -= targets[source]
            del active_weights[source]
    return targets


def exponential_key(doc_id, text, quality):
    hash_value = 42
    for value in (
        struct.pack("<i", 0),
        struct.pack("<q", doc_id),
        (text or "").encode(),
    ):
        hash_value = xxhash.xxh64_intdigest(value, hash_value)
    return -math.log(((hash_value >> 12) + 0.5) / 2**52) / (
        quality if quality and quality > 0 else 1e-300
    )


def reference_sample(rows, weights, total_share, max_epochs):
    sizes, sampled_words = Counter(), {}
    for _, source, text, _ in rows:
        sizes[source] += len(words(text))
    for source, target in reference_source_targets(
        sizes, weights, total_share, max_epochs
    ).items():
        epochs, remaining = divmod(
            math.floor(target + Fraction(1, 2)), sizes[source] or 1
        )
        source_docs = [
            (doc_id, text, quality)
            for doc_id, doc_source, text, quality in rows
            if doc_source == source
        ]
        for doc_id, text, _ in sorted(
            source_docs, key=lambda doc: exponential_key(*doc)
        ):
            extra_words = min(remaining, len(words(text)))
            sampled_words[doc_id], remaining = (
                epochs * len(words(text)) + extra_words,
                remaining - extra_words,
            )
    return sampled_words


@pytest.fixture(scope="module")
def rows():
    sources = (
        ["web"] * 300
        + ["books"] * 80
        + ["code"] * 40
        + [None] * 5
        + ["spam"] * 5
        + ["unlisted"] * 5
    )
    qualities = [1.0, 0.2, 7.0, None, 0.0, -1.0, math.nan]
    corpus = [
        (n, source, generate_text(n, 1 + n * 7 % 40), qualities[n % 7])
        for n, source in enumerate(sources)
    ]
    return (
        corpus
        + [(1000 + n, "code", text, 1.0) for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(2000, "blank", "", 1.0)]
    )


def make_weights_df(spark, weights=WEIGHTS):
    return make_df(spark, list(weights.items()), "source string, weight double")


def test_small_sample_selects_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'web' AS source", "'word' AS text", "1 + id % 2 * 3 AS q"
    )
    sample_dfs = [
        mix_sources(
            docs_df,
            make_weights_df(spark),
            total_share=0.05,
            quality=col("q"),
            seed=seed,
        ).filter("taken > 0")
        for seed in (0, 1)
    ]
    first_ids, second_ids = (set(collect_by_id(sample_df)) for sample_df in sample_dfs)
    assert (
        len(first_ids) == len(second_ids) == 2000 and len(first_ids & second_ids) < 300
    )
    assert sum(doc_id % 2 for doc_id in first_ids) / 2000 == pytest.approx(
        0.8, abs=0.03
    )


def test_whole_document_sampling_is_within_half_a_document_of_target(spark, rows):
    mix_df = mix_sources(
        make_df(spark, rows, SCHEMA), make_weights_df(spark), whole_documents=True
    )
    assert mix_df.filter("taken != copies * size").isEmpty()
    deviations_df = mix_df.groupBy("source").agg(
        (F.abs(F.sum("taken") - F.max("target")) - F.max("size") / 2).alias("miss")
    )
    assert max(row.miss for row in deviations_df.collect()) <= 0.5


def test_apply_mix_outputs_exact_sampled_word_counts(spark, rows):
    docs_df = make_df(
        spark, [*rows, (3000, "books", generate_text(1, 200_000), 1.0)], SCHEMA
    )
    mix_df = mix_sources(docs_df, make_weights_df(spark), total_share=1.5)
    texts = {row.doc_id: row.text for row in docs_df.collect()}
    word_counts = Counter()
    for sampled_doc in apply_mix(docs_df, mix_df).collect():
        assert texts[sampled_doc.doc_id].startswith(sampled_doc.text)
        word_counts[sampled_doc.doc_id] += len(words(sampled_doc.text))
    assert word_counts == {
        doc_id: row.taken for doc_id, row in collect_by_id(mix_df).items() if row.taken
    }


def test_duplicate_and_null_id_rows_are_counted_separately(spark):
    docs_df = make_df(
        spark, [(1, "web", "a b", 1.0)] * 3 + [(None, "web", "c d", 1.0)] * 2, SCHEMA
    )
    mix_df = mix_sources(docs_df, make_weights_df(spark), total_share=1.5)
    assert sorted(row.taken for row in mix_df.collect()) == [2, 2, 3, 4, 4]
    assert (
        mix_sources(
            docs_df.limit(0), assign_round_robin_weights(docs_df.limit(0), [1])
        ).collect()
        == []
    )


def test_sample_corpus_meets_all_source_targets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sizes = Counter()
    sampled_words = Counter()
    docs = collect_by_id(read_table(spark, data_dir, "documents"))
    mix = collect_by_id(queries.mixed_sources(spark, data_dir))
    for doc_id, doc in docs.items():
        sizes[doc.source] += len(words(doc.text))
        sampled_words[doc.source] += mix[doc_id].taken
    targets = reference_source_targets(
        sizes,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    for doc_id, doc in docs.items():
        expected = (
            len(words(doc.text)),
            sizes[doc.source],
            pytest.approx(float(targets[doc.source]), rel=1e-12),
        )
        assert (
            tuple(mix[doc_id])[1:4] == expected
            and mix[doc_id].taken <= 2 * mix[doc_id].size
        )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
