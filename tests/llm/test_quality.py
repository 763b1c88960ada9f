"""Tests for quality ranking of held-out documents and quantile threshold selection."""

import math
import re
import string
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from seriesloom.llm.quality import (
    QualityThreshold,
    QualityRanker,
    build_preference_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_text,
    make_df,
)


def generate_corrupted_text(seed):
    """Return text corrupted by symbol noise, repetition or uppercasing, depending on the seed."""
    words = generate_text(seed, 60).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(words[:4] * 15),
        " ".join(words).upper(),
    ][seed % 3]


def reference_quality_signals(text):
    text, words = text or "", re.findall(r"[a-z0-9\x80-\U0010ffff]+", lower_ascii(text))
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".",
        ",",
        "\n",
        set(string.punctuation) - set(".,"),
    )
    ratios = [
        sum(character in char_class for character in text) / (len(text.encode()) + 30)
        for char_class in char_classes
    ]
    lengths = [len(word.encode()) for word in words]
    counts = [
        sum(n <= 3 for n in lengths),
        sum(n > 12 for n in lengths),
        sum(a == b for a, b in pairwise(words)),
    ]
    for ngram_size in (1, 2, 4):
        ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
        counts.append(len(ngrams) - len(set(ngrams)))
    ratios += [count / (len(words) + 5) for count in counts]
    bins = pairwise([0, 0.02, 0.06, 0.15, 0.4, 1])
    binned_features = [
        min(max((ratio - low) / (high - low), 0), 1)
        for low, high in bins
        for ratio in ratios
    ]
    return np.array(
        [*binned_features, math.log1p(len(words)) / 10, 5 / (len(words) + 5)]
    )


def test_limits_preference_pairs_per_document(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(900)] + [
        (1, 1),
        (None, 0),
        (1000, None),
    ]
    pairs = build_preference_pairs(
        make_df(spark, labels, "doc_id bigint, quality int"), rivals=2
    ).collect()
    assert len(set(pairs)) == len(pairs) == 2 * 600
    assert all(winner % 3 > 0 and loser % 3 == 0 for winner, loser in pairs)


def test_selects_threshold_quantile_from_labels(spark):
    labels = {5: 0, 10: 0, 20: 0, 41: 1, 50: 1, 60: 1, 70: 0, 80: 1}
    ranked_df = make_df(
        spark,
        [(float(n), labels.get(n)) for n in range(100)],
        "strength double, quality int",
    )
    assert QualityThreshold.from_labels(ranked_df).quantile == 0.31
    assert (
        QualityThreshold.from_labels(
            ranked_df.withColumn("quality", lit(None))
        ).quantile
        == 0
    )


def test_edge_case_documents_pass_without_training_labels(spark):
    rows = [
        (None, text, "old") for text in [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    ] * 2
    docs_df = make_df(spark, rows, "doc_id bigint, text string, score string")
    ranker = QualityRanker.fit(
        docs_df,
        build_preference_pairs(make_df(spark, [], "doc_id bigint, quality int")),
    )
    threshold = QualityThreshold.at_quantile(ranker.add_strength(docs_df.limit(0)), 0.5)
    results = threshold.apply(ranker.add_strength(docs_df)).collect()
    assert len(results) == len(rows) and all(
        row.passes and row.strength == 0 for row in results
    )
