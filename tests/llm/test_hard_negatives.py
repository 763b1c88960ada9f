"""Tests for hard negative mining and its R-tree, compared against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from seriesloom.llm import hard_negatives
from seriesloom.llm.hard_negatives import mine_hard_negatives
from seriesloom.llm.rtree import HIGHEST, LOWEST, RTree, SearchBatch
from tests.llm.support import make_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"
ANCHOR_FILTER = "vec_id % 3 = 0"


def reference_triplets(
    rows, is_anchor, positives=5, negatives=10, window_percent=(30, 90), scale=256
):
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor, query, anchor_label in (row for row in valid_rows if is_anchor(row[0])):
        scored = [
            (sum(map(math.prod, zip(query, v))), other_id, label)
            for other_id, v, label in valid_rows
            if other_id != anchor
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for score, positive, _ in [row for row in scored if row[2] == anchor_label][
            :positives
        ]:
            low, high = (percent * score for percent in window_percent)
            in_window = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ][:negatives]
            triplets += [
                (anchor, positive, rank, row[1], score, row[0])
                for rank, row in enumerate(in_window, 1)
            ]
    return sorted(triplets)


def generate_embedding_rows(seed, count, width, num_labels):
    rng = np.random.default_rng(seed)
    return [
        (n, rng.normal(0, 0.2, width).tolist(), int(rng.integers(num_labels)))
        for n in range(count)
    ]


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(
    ("width", "spread", "labels"),
    [(1, 3, 2), (3, 2, 40), (8, 50, 3), (2, 2**30, 1), (5, 2**29, 4)],
)
def test_rtree_returns_top_k_rows_per_window(width, spread, labels, same_label):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread, (500, width))
    row_labels = rng.integers(labels, size=500)
    queries = rng.integers(-spread, spread, (12, width))
    query_indices = rng.integers(12, size=40)
    scores = queries @ vectors.T
    low, high = np.sort(scores[query_indices, :2]).T.copy()
    low[:5], high[:5], high[5] = LOWEST, HIGHEST, low[5] - 1
    batch = SearchBatch(queries, rng.integers(-1, labels, 12), query_indices, low, high)

    result = RTree(vectors, row_labels, leaf_rows=7, fan_out=3).search(
        batch, 4, same_label=same_label
    )
    for window, query_idx in enumerate(query_indices):
        label_mask = (row_labels == batch.labels[query_idx]) == same_label
        in_window = np.flatnonzero(
            label_mask
            & (low[window] <= scores[query_idx])
            & (scores[query_idx] <= high[window])
        )
        expected = sorted(in_window, key=lambda row: (-scores[query_idx, row], row))[:4]
        assert result.rows[result.windows == window].tolist() == expected
        assert (
            result.scores[result.windows == window].tolist()
            == scores[query_idx, expected].tolist()
        )


def test_rtree_prunes_boxes_outside_window_or_below_kth_score():
    rng = np.random.default_rng(0)
    tree = RTree(
        rng.integers(-1000, 1000, (20_000, 2)),
        rng.integers(2, size=20_000),
        leaf_rows=16,
    )
    for low, high, max_fraction in [
        (LOWEST, HIGHEST, 0.01),
        (LOWEST, 0, 0.06),
        (10**9, HIGHEST, 0),
    ]:
        batch = SearchBatch(
            np.array([[30, -40]]),
            np.array([0]),
            np.array([0]),
            np.array([low]),
            np.array([high]),
        )
        assert (
            tree.search(batch, 10, same_label=False).products <= max_fraction * 20_000
        )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [], 1), (3, [], 1)], [(1, [1.0], 0), (2, [0.5], 1), (4, [1.0], 0)]],
)
def test_returns_no_rows_without_anchors_or_negatives(spark, rows):
    assert (
        mine_hard_negatives(make_df(spark, rows, SCHEMA), expr(ANCHOR_FILTER)).collect()
        == []
    )


def test_rejects_embeddings_that_could_overflow_score(spark):
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(make_df(spark, [(0, [1e30], 0)], SCHEMA), lit(True))
