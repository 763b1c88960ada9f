"""Count greedy longest-match WordPiece tokens in linear time, without materializing them (Song et al., 2021).

The vocabulary is stored as a trie. When a character has no transition, a failure link leads to the state
that remains after popping the longest matching pieces, whose count is precomputed. Each character is
therefore read once. The corpus is not shuffled; only the vocabulary is broadcast.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from seriesloom.llm.arrays import split_words
from seriesloom.llm.execution import (
    MEGABYTE,
    add_kernel_columns,
    cache_per_worker,
    valid_utf8_text,
)

# A word is a single punctuation mark or ASCII symbol, or a run of other non-whitespace characters.
_WORD_PATTERN = r"[^\p{White_Space}\p{P}$+<=>^`|~]+|\P{White_Space}"


def count_tokens(
    docs: DataFrame,
    vocabulary: Iterable[str],
    *,
    inner_prefix: str = "##",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text.

    Continuation pieces are marked with ``inner_prefix`` in the vocabulary. Words of any length are tokenized
    greedily, longest match first. A word that cannot be tokenized counts as one unknown token. Texts are not
    normalized, so lowercase them first when using an uncased vocabulary.

    Null and empty texts get counts of 0. Rows are processed independently, so duplicates are preserved, and
    empty input returns an empty result.
    """
    get_automaton = cache_per_worker(
        docs.sparkSession, LongestMatchAutomaton, list(vocabulary), inner_prefix
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        counts = np.array(
            list(map(get_automaton().count_text, words.vocabulary.to_pylist())), int
        ).reshape(-1, 3)
        return [words.sum_per_text(column) for column in counts.T]

    output_schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return add_kernel_columns(
        docs,
        output_schema,
        count_batch,
        valid_utf8_text(text_col),
        chunk_bytes=8 * MEGABYTE,
    )


def load_sentencepiece_vocabulary(
    path: str | os.PathLike, inner_prefix: str = "##"
) -> list[str]:
    """Load a SentencePiece model's text pieces in WordPiece format. Pieces marked ``▁`` start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = (
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    return [
        piece[1:] if piece[0] == "▁" else inner_prefix + piece
        for piece in pieces
        if piece.strip("▁")
    ]


class LongestMatchAutomaton:
    """Tries of word-initial and continuation pieces, with failure links and popped-piece counts."""

    _FIRST, _INNER, _DEAD = 0, 1, -1

    def __init__(self, vocabulary: Iterable[str], inner_prefix: str = "##"):
        self._words_of = regex.compile(_WORD_PATTERN).findall
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece, inner_prefix) for piece in vocabulary}
        self._links, self._pops = [self._DEAD] * len(self._edges), [0] * len(
            self._edges
        )
        queue = deque([self._FIRST, self._INNER])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                fallback = (
                    (self._INNER, 1)
                    if node in terminal_nodes
                    else self._fail(parent, char)
                )
                self._links[node], self._pops[node] = fallback
                queue.append(node)

    def count_text(self, text: str) -> tuple[int, int, int]:
        """Return the word, token and unknown-word counts."""
        counts = [
            self.count_word(word)
            for word in ([text] if text.isalnum() else self._words_of(text))
        ]
        n_unknown = counts.count(0)
        return len(counts), sum(counts) + n_unknown, n_unknown

    def count_word(self, word: str) -> int:
        """Return the number of pieces, or 0 if the word cannot be tokenized."""
        node = self._FIRST
        n_pieces = 0
        edges = self._edges
        for char in word:
            if char in edges[node]:
                node = edges[node][char]
                continue
            node, n_popped = self._fail(node, char)
            if node == self._DEAD:
                return 0
            n_pieces += n_popped
        while node not in (self._INNER, self._DEAD):
            node, n_pieces = self._links[node], n_pieces + self._pops[node]
        return n_pieces if node == self._INNER else 0

    def _insert(self, piece: str, inner_prefix: str) -> int:
        is_continuation = piece.startswith(inner_prefix) and piece != inner_prefix
        node = self._INNER if is_continuation else self._FIRST
        for char in piece[len(inner_prefix) :] if is_continuation else piece:
            if char not in self._edges[node]:
                self._edges[node][char] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][char]
        return node

    def _fail(self, node: int, char: str) -> tuple[int, int]:
        """Follow failure links until ``char`` has a transition; return the next node and the popped-piece count."""
        n_popped = 0
        while True:
            node, n_popped = self._links[node], n_popped + self._pops[node]
            if node == self._DEAD:
                return node, 0
            if char in self._edges[node]:
                return self._edges[node][char], n_popped
