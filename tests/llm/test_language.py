"""Tests for language identification accuracy and rejection on held-out text in synthetic languages."""

import re

import numpy as np
import pytest

from seriesloom.llm.language import LanguageModel
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text, make_df

SYLLABLES = {
    "aa": "ka ki ko ta to na mi ra",
    "bb": "sch ung ein ber na zu ver",
    "cc": "да не по ка ли ст",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    counts = {"aa": 200, "bb": 40, "cc": 3}
    rows = [
        (generate_text(seed, 150, SYLLABLES[lang]), lang)
        for lang, count in counts.items()
        for seed in range(count)
    ]
    return make_df(
        spark,
        [*rows, rows[0], ("unlabelled", None), (None, "dd"), ("12345", "ee")],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(training, max_passages=3000)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(0, 2000, SYLLABLES['aa'])} {generate_text(1, 60_000, SYLLABLES['bb'])}"
    assert model.predict(make_documents_df(spark, [text])).first().lang_pred == "bb"


def test_fit_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        LanguageModel.fit(training.repartition(3), max_passages=3000).embeddings,
        model.embeddings,
    )


def test_scores_are_calibrated_between_similar_languages(spark):
    similar_langs = {"x": "ka ki ko ta to na mi", "y": "ka ki ko ta to na ra"}
    rows = [
        (generate_text(2 * seed + (lang == "x"), 60, similar_langs[lang]), lang)
        for seed in range(300)
        for lang in similar_langs
    ]
    model = LanguageModel.fit(make_df(spark, rows, LABELLED_SCHEMA), precision=0.99)
    held_out_rows = [
        (generate_text(2 * seed + (lang == "x"), 3, similar_langs[lang]), lang)
        for seed in range(500, 900)
        for lang in similar_langs
    ]
    predictions = model.predict(
        make_df(spark, held_out_rows, LABELLED_SCHEMA)
    ).toPandas()
    is_correct = predictions.lang == predictions.lang_pred
    assert abs(is_correct.mean() - predictions.score.mean()) < 0.08
    assert (
        is_correct[~predictions.rejected].mean()
        > is_correct[predictions.rejected].mean() + 0.1
    )


def test_handles_edge_case_and_empty_inputs(spark, model, training):
    docs_df = make_df(
        spark,
        [(None, text, "old") for text in EDGE_CASE_TEXTS] * 2,
        "doc_id bigint, text string, score string",
    )
    predictions = [
        tuple(row)
        for row in model.predict(docs_df)
        .select("lang_pred", "score", "rejected")
        .collect()
    ]
    assert (
        predictions[:4] == [("und", 0, True)] * 4 and predictions[:8] == predictions[8:]
    )
    assert all(
        lang in SYLLABLES and 0 < score <= 1 for lang, score, _ in predictions[4:8]
    )
    assert model.predict(docs_df.limit(0)).collect() == []
    assert {
        row.lang_pred
        for row in LanguageModel.fit(training.limit(0)).predict(docs_df).collect()
    } == {"und"}
