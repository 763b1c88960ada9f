"""Detect and remove benchmark passages in training documents, using one FM-index per shard.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an
n-gram of ``window`` words from a benchmark item, or the whole item if it is shorter. A word in a document is
contaminated if it falls within an occurrence of a window.

Each task splits its documents into shards of about ``shard_bytes``, then indexes one shard at a time and
searches it for all windows, so the corpus is never shuffled. The benchmark is broadcast in blocks of at most
``block_bytes``; each additional block costs one more pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
)

from seriesloom.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    build_case_folding_table,
    concat_ranges,
    segment_ids,
    split_words,
    translate,
)
from seriesloom.llm.execution import (
    MEGABYTE,
    add_kernel_columns,
    apply_in_blocks,
    split_into_blocks,
    cache_per_worker,
    temp_column_name,
    text_or_empty,
    valid_utf8_text,
)
from seriesloom.llm.fm_index import FMIndex
from seriesloom.sources.folders import materialize

_WORD_TRANSLATION_TABLE = build_case_folding_table(bytes.isalnum)
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text_col: str = "text",
    shard_bytes: int = 2 * MEGABYTE,
    block_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Mark the passages that each document shares with ``benchmark`` (columns ``item_id`` and ``text``).

    Adds or replaces ``n_words``, ``spans`` (merged ranges of contaminated words, as half-open word indices
    ``[start, stop)``), ``n_hit`` (the number of words in those spans) and ``item_ids`` (the ids of the matched
    items, as sorted strings).

    Each row's result depends only on its own full text, so duplicate rows are kept and get identical results.
    Null and empty texts have no words, in either input. Benchmark rows with the same id count as one item, and
    an item with a null id is matched but not listed in ``item_ids``. An empty benchmark matches nothing.
    """
    block_ids_col = temp_column_name("item_ids")

    def mark_block(df: DataFrame, items: list[tuple]) -> DataFrame:
        get_windows = cache_per_worker(
            docs.sparkSession, _BenchmarkWindows, items, window
        )
        marked = add_kernel_columns(
            df,
            f"n_words bigint, spans {_SPANS_TYPE}, {block_ids_col} array<string>",
            lambda texts, spans: _mark_shard(texts, spans, get_windows()),
            text_or_empty(text_col),
            col("spans"),
            chunk_bytes=shard_bytes,
        )
        return marked.withColumn(
            "item_ids", sort_array(array_union("item_ids", block_ids_col))
        ).drop(block_ids_col)

    unmarked = docs.withColumns(
        {"spans": array().cast(_SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    marked = apply_in_blocks(
        unmarked, _iter_benchmark_items(benchmark, window), block_bytes, mark_block
    )
    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    return marked.withColumn("n_hit", n_hit)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text_col: str = "text",
    shard_bytes: int = 2 * MEGABYTE,
    block_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Remove each span found by :func:`find_contamination`, from its first word through its last.

    Removing a span can join words into a new match, so modified texts are searched again until no matches
    remain. Adds or replaces ``n_removed`` and ``n_words``, the removed and remaining word counts. All rows are
    kept, and texts without matches, including nulls, are unchanged. The result is independent of ``block_bytes``.
    """
    items, *extra_blocks = islice(
        split_into_blocks(_iter_benchmark_items(benchmark, window), block_bytes), 2
    )
    if extra_blocks:
        options = {
            "window": window,
            "shard_bytes": shard_bytes,
            "block_bytes": block_bytes,
        }
        return _remove_spans_iteratively(
            docs, partial(find_contamination, benchmark=benchmark, **options), text_col
        )

    cleaned_col = temp_column_name("text")
    get_windows = cache_per_worker(docs.sparkSession, _BenchmarkWindows, items, window)
    cleaned = add_kernel_columns(
        docs,
        f"{cleaned_col} binary, n_removed bigint, n_words bigint",
        lambda texts: _decontaminate_shard(texts, get_windows()),
        text_or_empty(text_col),
        chunk_bytes=shard_bytes,
    )
    return cleaned.withColumn(
        text_col, coalesce(col(cleaned_col).cast("string"), text_col)
    ).drop(cleaned_col)


def _remove_spans_iteratively(
    docs: DataFrame, find_spans: Callable[[DataFrame], DataFrame], text_col: str
) -> DataFrame:
    """Alternate between finding and removing spans until no matches remain.

    All benchmark blocks are searched before each removal, since removing one block's matches could break or
    create a match for another. Only modified texts enter the next iteration, and each iteration shortens them,
    so the loop terminates.
    """
    initial_count = lit(0).cast("bigint").alias("n_removed")
    pending = docs.select(
        struct("*").alias("doc"), col(text_col).alias("text"), initial_count
    )
    finished = []
    while True:
        marked = materialize(find_spans(pending).drop("item_ids"), "marked-passages")
        finished.append(marked.filter("n_hit = 0"))
        contaminated = marked.filter("n_hit > 0")
        if contaminated.isEmpty():
            break
        cleaned = add_kernel_columns(
            contaminated, "text binary", _remove_marked_spans, col("text"), col("spans")
        )
        pending = cleaned.selectExpr(
            "doc", "string(text) AS text", "n_removed + n_hit AS n_removed"
        )

    result_col = temp_column_name("result")
    fields = {text_col: "text", "n_removed": "n_removed", "n_words": "n_words"}
    combined = reduce(DataFrame.union, finished).select(
        "doc.*", struct(*fields.values()).alias(result_col)
    )
    return combined.withColumns(
        {name: col(result_col)[field] for name, field in fields.items()}
    ).drop(result_col)


def _iter_benchmark_items(benchmark: DataFrame, window: int) -> Iterator[Row]:
    if window < 1:
        raise ValueError("a window needs at least one word")
    return benchmark.select(
        col("item_id").cast("string"), valid_utf8_text("text")
    ).toLocalIterator()


class _BenchmarkWindows:
    """The windows of one block of benchmark items, stored as index ranges into the items' words."""

    def __init__(self, items: list[tuple], window: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self.words = split_words(
            translate(
                pa.array([text for _, text in items], pa.string()),
                _WORD_TRANSLATION_TABLE,
            )
        )
        item_starts = self.words.bounds[:-1]
        item_stops = self.words.bounds[1:]
        self.starts, item_offsets = concat_ranges(
            item_starts,
            np.minimum(item_stops, np.maximum(item_stops - window, item_starts) + 1),
        )
        self.items = segment_ids(item_offsets)
        self.stops = np.minimum(self.starts + window, item_stops[self.items])


class _ShardMatches(NamedTuple):
    """Window matches in a shard. Positions count the shard's words plus one separator after each text.

    Identical windows share a phrase id. ``phrase_items`` pairs each phrase with every item that contains it.
    """

    text_bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    phrases: np.ndarray
    phrase_items: np.ndarray

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_bounds, positions, side="right") - 1


def _search_shard(texts: pa.Array, windows: _BenchmarkWindows) -> _ShardMatches:
    words = split_words(translate(texts, _WORD_TRANSLATION_TABLE))
    n_texts = len(texts)
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    index = FMIndex(
        np.insert(words.ids + n_texts, words.bounds[1:], np.arange(n_texts)[::-1])
    )

    benchmark_vocab_idx = pc.index_in(
        words.vocabulary, value_set=windows.words.vocabulary
    )
    word_to_symbol = np.full(len(windows.words.vocabulary), -1, np.int32)
    word_to_symbol[benchmark_vocab_idx.drop_null().to_numpy()] = (
        np.flatnonzero(benchmark_vocab_idx.is_valid()) + n_texts
    )
    symbols = word_to_symbol.take(windows.words.ids)
    missing_cumsum = lengths_to_offsets(symbols < 0)
    candidates = np.flatnonzero(
        missing_cumsum[windows.starts] == missing_cumsum[windows.stops]
    )

    start_rows, stop_rows = index.search(
        symbols, windows.starts[candidates], windows.stops[candidates]
    )
    has_match = start_rows < stop_rows
    matches = np.stack(
        [start_rows, stop_rows, windows.stops[candidates] - windows.starts[candidates]]
    )[:, has_match]
    (start_rows, stop_rows, lengths), window_to_phrase = np.unique(
        matches, axis=1, return_inverse=True
    )
    rows, phrase_offsets = concat_ranges(start_rows, stop_rows)
    starts = index.locate(rows)
    phrases = segment_ids(phrase_offsets)
    phrase_items = np.unique(
        [window_to_phrase.ravel(), windows.items[candidates[has_match]]], axis=1
    )
    return _ShardMatches(
        words.bounds + np.arange(n_texts + 1),
        starts,
        starts + lengths[phrases],
        phrases,
        phrase_items,
    )


def _merge_spans(
    matches: _ShardMatches, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent spans and return one list of spans per text."""
    starts, stops = np.sort(starts), np.sort(stops)
    merge_idx = np.flatnonzero(starts[1:] <= stops[:-1])
    starts = np.delete(starts, merge_idx + 1)
    stops = np.delete(stops, merge_idx)
    text_idx = matches.texts_at(starts)
    text_starts = matches.text_bounds[text_idx]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return to_list_array(spans, text_idx, len(matches.text_bounds) - 1)


def _mark_shard(
    texts: pa.Array, previous_spans: pa.Array, windows: _BenchmarkWindows
) -> tuple:
    matches = _search_shard(texts, windows)
    text_starts = np.repeat(
        matches.text_bounds[:-1], pc.list_value_length(previous_spans).to_numpy()
    )
    starts, stops = (
        text_starts + field.to_numpy() for field in previous_spans.flatten().flatten()
    )
    spans = _merge_spans(
        matches, np.append(matches.starts, starts), np.append(matches.stops, stops)
    )

    text_idx, phrases = np.unique(
        [matches.texts_at(matches.starts), matches.phrases], axis=1
    )
    lookup_phrases, lookup_items = matches.phrase_items
    lookup_idx, offsets = concat_ranges(
        *(np.searchsorted(lookup_phrases, phrases, side) for side in ("left", "right"))
    )
    pairs = np.stack([text_idx[segment_ids(offsets)], lookup_items[lookup_idx]])
    text_idx, item_idx = np.unique(
        pairs[:, np.asarray(windows.item_ids.is_valid())[pairs[1]]], axis=1
    )
    return (
        np.diff(matches.text_bounds) - 1,
        spans,
        to_list_array(windows.item_ids.take(item_idx), text_idx, len(texts)),
    )


def _decontaminate_shard(texts: pa.Array, windows: _BenchmarkWindows) -> tuple:
    """Return the cleaned texts (None where unchanged) and their removed and remaining word counts."""
    cleaned_texts = [None] * len(texts)
    n_removed = np.zeros(len(texts), int)
    n_words = np.zeros(len(texts), int)
    pending_rows = np.arange(len(texts))
    while len(pending_rows):
        matches = _search_shard(texts, windows)
        n_words[pending_rows] = np.diff(matches.text_bounds) - 1
        spans = _merge_spans(matches, matches.starts, matches.stops)
        contaminated_idx = np.unique(matches.texts_at(matches.starts))
        for i, text_spans in zip(
            contaminated_idx, spans.take(contaminated_idx).to_pylist()
        ):
            cleaned_texts[pending_rows[i]] = _remove_spans(texts[i : i + 1], text_spans)
            n_removed[pending_rows[i]] += sum(
                span["stop"] - span["start"] for span in text_spans
            )
        pending_rows = pending_rows[contaminated_idx]
        texts = pa.array(
            [cleaned_texts[row] for row in pending_rows], pa.large_binary()
        )
    return cleaned_texts, n_removed, n_words


def _remove_marked_spans(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
    return [
        [
            _remove_spans(texts[row : row + 1], text_spans)
            for row, text_spans in enumerate(spans.to_pylist())
        ]
    ]


def _remove_spans(text: pa.Array, spans: list[dict]) -> bytes:
    data = to_byte_buffer(text)[0].tobytes()
    is_word_byte = np.frombuffer(
        data.translate(_WORD_TRANSLATION_TABLE), np.uint8
    ) != ord(" ")
    word_starts, word_ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    keep_starts = [0, *(word_ends[span["stop"] - 1] for span in spans)]
    keep_stops = [*(word_starts[span["start"]] for span in spans), len(data)]
    return b"".join(data[start:stop] for start, stop in zip(keep_starts, keep_stops))
