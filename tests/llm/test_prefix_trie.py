"""Tests for the prefix trie, compared against a dictionary of all prefixes. The chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from seriesloom.llm.range_minimum import SparseTable
from tests.llm.support import make_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def reference_trie_nodes(conversations):
    """Return the ``COLUMNS`` values of every trie node, given each conversation as a list of (role, text)."""
    conv_ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in conv_ids_by_prefix:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)

    def build_node_row(node):
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids_by_prefix[node]
            if len(conversations[conv_id]) == len(node)
        )
        return (
            *(
                conv_ids_by_prefix[node][0],
                len(node),
                conv_ids_by_prefix[node[:-1]][0] if node else None,
                len(conv_ids_by_prefix[node]),
            ),
            sum(len(descendant) == len(node) + 1 for descendant in subtrees[node]),
            sum(len(subtrees[descendant]) == 1 for descendant in subtrees[node]),
            sum(
                (len(conv_ids_by_prefix[descendant]) - 1) * len(descendant[-1][1])
                for descendant in subtrees[node]
                if descendant
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(map(build_node_row, conv_ids_by_prefix))


def to_turn_rows(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def generate_branching_conversations(seed, count):
    rng = random.Random(seed)
    messages = [("user", "hi"), ("user", "héllo 🙂"), ("bot", "hi")]
    ids = rng.sample(range(-50, 999), count)
    return {
        conv_id: rng.choices(messages, [5, 2, 1], k=rng.randint(0, 6))
        for conv_id in ids
    }


@given(st.lists(st.integers(0, 4), max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values, int))
    positions = np.arange(len(values) + 1)
    spans = [
        [
            b
            for b in positions
            if min(values[min(a, b) : max(a, b)], default=9) >= threshold
        ]
        for a in positions
    ]
    assert table.extend_left(positions, threshold).tolist() == [
        span[0] for span in spans
    ]
    assert table.extend_right(positions, threshold).tolist() == [
        span[-1] for span in spans
    ]
    starts, stops = np.triu_indices(len(positions), 1)
    assert table.minimum(starts, stops).tolist() == [
        min(values[a:b]) for a, b in zip(starts, stops)
    ]
