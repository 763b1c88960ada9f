"""An R-tree over one shard's integer vectors, for exact inner product search.

The tree is bulk-loaded bottom-up with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997). A bounding
box limits each coordinate to an interval, and therefore also its product with the query's coordinate. Summing
those intervals bounds the score of every vector in the box. Labels are indexed as an extra dimension, so
boxes can also be pruned by label.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1

# Up to this magnitude, float64 arithmetic on integers is exact and much faster than integer arithmetic.
_MAX_EXACT_DOUBLE_INT = 2**53


class SearchBatch(NamedTuple):
    """Query ``vectors``, their ``labels``, and score windows with inclusive bounds ``low`` and ``high``.

    ``owners`` maps each window to its query index, so windows of the same query reuse its inner products.
    """

    vectors: np.ndarray
    labels: np.ndarray
    owners: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SearchResults(NamedTuple):
    """The matches for all windows, and the number of query-vector inner products computed to find them."""

    windows: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    products: int


class _TreeLevel(NamedTuple):
    """One level's bounding boxes: ``low`` and ``high`` corners (label first) and each box's child indices."""

    low: np.ndarray
    high: np.ndarray
    members: list[np.ndarray]


class RTree:
    """An index over a non-empty set of vectors. Row indices identify the vectors and break ties."""

    def __init__(
        self,
        vectors: np.ndarray,
        labels: np.ndarray,
        leaf_rows: int = 256,
        fan_out: int = 16,
    ):
        self._vectors, self._labels = vectors, labels
        low = high = np.column_stack([labels, vectors])
        axes_by_std = 1 + np.argsort(-vectors.std(axis=0), kind="stable")
        slabs = _partition_by_label(labels, leaf_rows)
        groups = [
            tile
            for slab in slabs
            for tile in _sort_tile_recursive(low, slab, leaf_rows, axes_by_std)
        ]
        self._levels = []
        while True:
            low = np.array([low[group].min(axis=0) for group in groups])
            high = np.array([high[group].max(axis=0) for group in groups])
            self._levels.append(_TreeLevel(low, high, groups))
            if len(groups) == 1:
                return
            groups = list(
                _sort_tile_recursive(
                    low + high,
                    np.arange(len(groups)),
                    fan_out,
                    np.append(0, axes_by_std),
                )
            )

    def search(self, batch: SearchBatch, k: int, *, same_label: bool) -> SearchResults:
        """Return each window's top ``k`` rows whose label matches the query's, or differs if not ``same_label``.

        All windows share one best-first priority queue, so a single matrix product scores a leaf for all of
        them. A window prunes a box that has no eligible label, lies outside the window, or scores strictly
        below its current k-th result. Tied boxes are still visited because they may contain an earlier row.
        """
        score_bound = int(np.abs(batch.vectors).sum(axis=1).max(initial=0)) * int(
            np.abs(self._vectors).max()
        )
        if score_bound <= _MAX_EXACT_DOUBLE_INT:
            batch = batch._replace(vectors=batch.vectors.astype(np.float64))
        top_k = _TopK(batch.low, k)
        n_products = 0
        tie_breaker = count(1)
        valid_windows = np.flatnonzero(batch.low <= batch.high)
        queue = [
            (0, 0, len(self._levels) - 1, 0, valid_windows, batch.high[valid_windows])
        ]
        while queue:
            _, _, height, box, windows, upper_bounds = heapq.heappop(queue)
            windows = windows[upper_bounds >= top_k.floor[windows]]
            children = self._levels[height].members[box]
            if not len(windows):
                continue
            if height == 0:
                n_products += self._score_leaf(
                    children, batch, windows, same_label, top_k
                )
                continue
            upper_bounds, is_candidate = _compute_box_bounds(
                self._levels[height - 1], children, batch, windows, same_label
            )
            is_candidate &= upper_bounds >= top_k.floor[windows]
            for child, child_bounds, mask in zip(children, upper_bounds, is_candidate):
                if mask.any():
                    priority = (-int(child_bounds[mask].max()), next(tie_breaker))
                    heapq.heappush(
                        queue,
                        (
                            *priority,
                            height - 1,
                            child,
                            windows[mask],
                            child_bounds[mask],
                        ),
                    )
        windows, ranks = np.nonzero(top_k.rows >= 0)
        return SearchResults(
            windows,
            top_k.rows[windows, ranks],
            top_k.scores[windows, ranks],
            n_products,
        )

    def _score_leaf(
        self,
        rows: np.ndarray,
        batch: SearchBatch,
        windows: np.ndarray,
        same_label: bool,
        top_k: _TopK,
    ) -> int:
        queries, query_idx = np.unique(batch.owners[windows], return_inverse=True)
        products = (
            batch.vectors[queries] @ self._vectors[rows].T.astype(batch.vectors.dtype)
        ).astype(np.int64)
        label_mask = (batch.labels[queries, None] == self._labels[rows]) == same_label
        scores = products[query_idx]
        is_hit = (
            label_mask[query_idx]
            & (scores >= top_k.floor[windows, None])
            & (scores <= batch.high[windows, None])
        )
        hit_windows, hit_rows = np.nonzero(is_hit)
        top_k.offer(windows[hit_windows], rows[hit_rows], scores[hit_windows, hit_rows])
        return products.size


class _TopK:
    """The running top-k rows per window, padded with -1. ``floor`` is the minimum score a candidate needs."""

    def __init__(self, low: np.ndarray, k: int):
        self.rows = np.full((len(low), k), -1)
        self.scores = np.full((len(low), k), LOWEST)
        self.floor = low.copy()

    def offer(self, windows: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        updated = np.unique(windows)
        k = self.rows.shape[1]
        windows = np.append(np.repeat(updated, k), windows)
        rows = np.append(self.rows[updated], rows)
        scores = np.append(self.scores[updated], scores)
        order = np.lexsort((rows, -scores, windows))
        top_idx = order[
            np.searchsorted(windows[order], updated)[:, None] + np.arange(k)
        ]
        self.rows[updated], self.scores[updated] = rows[top_idx], scores[top_idx]
        self.floor[updated] = np.maximum(self.floor[updated], scores[top_idx[:, -1]])


def _compute_box_bounds(
    level: _TreeLevel,
    boxes: np.ndarray,
    batch: SearchBatch,
    windows: np.ndarray,
    same_label: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per box and window, the score upper bound capped to the window and whether a match is possible."""
    queries, query_idx = np.unique(batch.owners[windows], return_inverse=True)
    low = level.low[boxes]
    high = level.high[boxes]
    label = batch.labels[queries]
    positive = np.maximum(batch.vectors[queries], 0).T
    negative = np.minimum(batch.vectors[queries], 0).T
    max_scores = (high[:, 1:] @ positive + low[:, 1:] @ negative).astype(np.int64)[
        :, query_idx
    ]
    min_scores = (low[:, 1:] @ positive + high[:, 1:] @ negative).astype(np.int64)[
        :, query_idx
    ]
    min_label, max_label = low[:, :1], high[:, :1]
    label_mask = (
        (min_label <= label) & (label <= max_label)
        if same_label
        else (min_label != label) | (max_label != label)
    )
    return np.minimum(max_scores, batch.high[windows]), label_mask[:, query_idx] & (
        min_scores <= batch.high[windows]
    )


def _partition_by_label(labels: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
    """Partition row indices into slabs without splitting a label. Labels too small to fill a leaf share a slab."""
    order = np.argsort(labels, kind="stable")
    slab_ids = np.searchsorted(labels[order], labels[order]) // leaf_rows
    return np.split(order, np.flatnonzero(np.diff(slab_ids)) + 1)


def _sort_tile_recursive(
    points: np.ndarray, indices: np.ndarray, capacity: int, axes: np.ndarray
) -> Iterator[np.ndarray]:
    """Sort by the first axis, split into slabs of whole tiles, and tile each slab along the remaining axes."""
    n_tiles = math.ceil(len(indices) / capacity)
    if n_tiles == 1:
        yield indices
        return
    sorted_indices = indices[np.argsort(points[indices, axes[0]], kind="stable")]
    slab_rows = capacity * math.ceil(n_tiles / math.ceil(n_tiles ** (1 / len(axes))))
    for start in range(0, len(indices), slab_rows):
        yield from _sort_tile_recursive(
            points, sorted_indices[start : start + slab_rows], capacity, axes[1:]
        )
