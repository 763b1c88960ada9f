"""Test the FM-index against linear scans, and decontamination against brute-force window matching."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriesloom.llm.decontamination import find_contamination
from seriesloom.llm.fm_index import FMIndex, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lower_ascii,
    make_df,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_contamination(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1 if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@given(st.lists(st.integers(1, 3), min_size=1, max_size=150), st.data())
def test_fm_index_finds_all_occurrences(values, data):
    symbols = np.unique([*values, 0], return_inverse=True)[1]
    assert list(suffix_array(symbols)) == sorted(
        range(len(symbols)), key=lambda start: list(symbols[start:])
    )
    pattern = data.draw(
        st.lists(st.sampled_from(list(symbols[:-1])), min_size=1, max_size=4)
    )
    index = FMIndex(symbols, sample_every=5)
    (lo,), (hi,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if list(symbols[start : start + len(pattern)]) == pattern
    ]
    assert sorted(index.locate(np.arange(lo, hi))) == expected


def test_suffix_array_handles_shard_too_long_for_packed_sort():
    symbols = np.append(np.random.default_rng(0).integers(1, 5000, 1 << 21), 0)
    starts = suffix_array(symbols)[1:]
    prefix_keys = sum(
        symbols.take(starts + offset, mode="clip") * 5000 ** (2 - offset)
        for offset in range(3)
    )
    assert (np.diff(prefix_keys) >= 0).all()


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "block_bytes": 130}])
def test_contamination_spans_match_brute_force(spark, limits):
    rng = random.Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice("aBéÉ7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(n + 5, random_text(rng.randint(3, 12))) for n in range(10)]
    items += [
        items[0],
        (20, None),
        (21, "..."),
        (22, "X"),
        (None, "世界"),
        (5, "other spaces"),
    ]
    texts = [
        *(random_text(rng.randint(0, 90)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "a " * 30_000,
        items[3][1],
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts, 2),
            make_df(spark, items, ITEMS_SCHEMA),
            window=4,
            **limits,
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.stop)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == reference_contamination(
            text, items, 4
        )
        assert row.n_hit == len(hit_positions) and all(
            a.stop < b.start for a, b in zip(row.spans, row.spans[1:])
        )


def test_windows_do_not_cross_document_boundaries(spark):
    docs_df = make_documents_df(spark, ["one two", "three four"]).coalesce(1)
    result_df = find_contamination(
        docs_df, make_df(spark, [(1, "two three")], ITEMS_SCHEMA)
    )
    assert [row.n_hit for row in result_df.collect()] == [0, 0]
