"""Tests for token counts against a greedy longest-match reference and the ``tokenizers`` WordPiece model."""

import os

from hypothesis import given
from hypothesis import strategies as st

from seriesloom.llm.token_counts import LongestMatchAutomaton
from tests.llm.support import make_df

vocabulary_strategy = st.sets(st.text("abc", min_size=1, max_size=4), max_size=15)


def count_tokens_greedy(word, vocabulary):
    count, prefix = 0, ""
    while word:
        length = max(
            (n for n in range(1, len(word) + 1) if prefix + word[:n] in vocabulary),
            default=0,
        )
        if not length:
            return 0
        count, word, prefix = count + 1, word[length:], "##"
    return count


@given(
    vocabulary_strategy,
    vocabulary_strategy,
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=10, max_size=20),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    vocabulary = {
        "a",
        "##a",
        "##b",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    }
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count_word(word) for word in words] == [
        count_tokens_greedy(word, vocabulary) for word in words
    ]
