"""Hierarchical deficit round-robin over token queues (Shreedhar and Varghese, 1996), resumable at any offset.

Each window is one round, in which every queue gets one turn in a fixed order. The queues are the leaves of
a binary tree. At each node, the left child is credited with its share of the node's tokens for the window,
emits as many whole tokens as its deficit covers, and carries the fraction over to the next window. The right
child emits the remainder. Every window is therefore exactly full, and each queue stays within a few tokens
of its target regardless of the number of queues.

The deficit after any number of windows can be computed with one multiplication. A task can therefore start
from the exact state left by all earlier windows, using only the sizes of the groups that contain its queue.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Quota(NamedTuple):
    """The number of ``tokens`` a source emits in one phase.

    ``phase`` is the phase's start offset in the stream, and ``sent`` counts the source's tokens in earlier phases.
    """

    source: str
    phase: int
    sent: int
    tokens: int


class QuotaSchedule(NamedTuple):
    """A quota's position in the round: its zero-based ``turn`` and the token counts of its ``groups``, leaf to root."""

    phase: int
    sent: int
    turn: int
    groups: Sequence[int]


def plan_quotas(
    sizes: Mapping[str, int], weights: Mapping[str, float]
) -> Iterator[Quota]:
    """Yield quotas for sources with positive weights, starting a new phase whenever a source is exhausted."""
    sent = dict.fromkeys(sizes, 0)
    for tokens_per_weight in sorted(
        {size / Fraction(weights[source]) for source, size in sizes.items()}
    ):
        phase = sum(sent.values())
        for source, size in sizes.items():
            if (
                tokens := min(
                    size, math.floor(tokens_per_weight * Fraction(weights[source]))
                )
                - sent[source]
            ):
                yield Quota(source, phase, sent[source], tokens)
                sent[source] += tokens


def compute_turn_offsets(
    schedule: QuotaSchedule, window_size: int, start: int, stop: int
) -> np.ndarray:
    """Compute the start offsets of a quota's turns that overlap the queue range ``[start, stop)``.

    Returns two rows: each turn's offset in the queue and its offset in the output stream.
    """
    first = max(start - schedule.sent, 0)
    last = min(stop - schedule.sent, schedule.groups[0]) - 1
    first_window, last_window = (
        _compute_stream_positions(schedule, np.array([first, last])) // window_size
    )
    if last_window - first_window <= last - first:
        windows = np.arange(first_window, last_window + 1)
    else:
        windows = np.unique(
            _compute_stream_positions(schedule, np.arange(first, last + 1))
            // window_size
        )

    # Cumulative tokens emitted by the current group before and after each window, traversing from root to leaf.
    sent = np.clip(
        np.array([windows, windows + 1]) * window_size - schedule.phase,
        0,
        schedule.groups[-1],
    )
    stream_offsets = schedule.phase + sent[0]
    for is_right_child, child_size, parent_size in reversed(
        _get_group_pairings(schedule)
    ):
        left_sent = _mul_div(
            sent,
            parent_size - child_size if is_right_child else child_size,
            parent_size,
        )
        if is_right_child:
            stream_offsets += left_sent[1] - left_sent[0]
        sent = sent - left_sent if is_right_child else left_sent
    return np.array([schedule.sent + sent[0], stream_offsets])[:, sent[0] < sent[1]]


def _get_group_pairings(schedule: QuotaSchedule) -> list[tuple[int, int, int]]:
    """Return ``(is_right_child, child_size, parent_size)`` for each tree level, from leaf to root."""
    return [
        (schedule.turn >> level & 1, *sizes)
        for level, sizes in enumerate(pairwise(schedule.groups))
    ]


def _compute_stream_positions(
    schedule: QuotaSchedule, positions: np.ndarray
) -> np.ndarray:
    """Map token positions within a quota to the stream positions at which the deficits first cover them."""
    for is_right_child, child_size, parent_size in _get_group_pairings(schedule):
        positions = (
            _mul_div(positions, parent_size, child_size)
            if is_right_child
            else -_mul_div(-positions - 1, parent_size, child_size) - 1
        )
    return schedule.phase + positions


def _mul_div(values: np.ndarray, numerator: int, denominator: int) -> np.ndarray:
    """Compute ``values * numerator // denominator`` exactly.

    The intermediate products may overflow, but their difference is small and therefore still correct.
    """
    estimate = (values * (numerator / denominator)).astype(np.int64)
    return estimate + (values * numerator - estimate * denominator) // denominator
