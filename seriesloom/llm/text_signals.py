"""Document-level features that separate prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriesloom.llm.arrays import (
    TokenizedTexts,
    to_byte_buffer,
    build_case_folding_table,
    segment_ids,
    segment_sums,
    split_words,
    translate,
)

_WORD_BYTES = build_case_folding_table(bytes.isalnum)

# Uppercase letters, digits, periods, commas, newlines and other ASCII punctuation. All other bytes are class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",",
    "\n",
    string.punctuation,
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)

# Pseudo-counts of plain text added to ratio denominators, so very short texts do not produce extreme values.
_PRIOR_BYTES, _PRIOR_WORDS = 30, 5

# Bin edges for piecewise-linear encoding of each ratio, which lets a linear model tolerate small values.
_LEVELS = (0, 0.02, 0.06, 0.15, 0.4)

N_SIGNALS = (len(_CHAR_CLASSES) + 6) * len(_LEVELS) + 2


def extract_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``N_SIGNALS`` features, each roughly in [0, 1], per text. Texts must be non-null."""
    words = split_words(translate(texts, _WORD_BYTES))
    n_words = np.diff(words.bounds)
    ratios = np.hstack(
        [
            _char_class_ratios(texts),
            _word_counts(words) / (n_words + _PRIOR_WORDS)[:, None],
        ]
    )
    binned_ratios = [
        np.clip((ratios - low) / (high - low), 0, 1)
        for low, high in zip(_LEVELS, (*_LEVELS[1:], 1))
    ]
    return np.column_stack(
        [
            *binned_ratios,
            np.log1p(n_words) / 10,
            _PRIOR_WORDS / (n_words + _PRIOR_WORDS),
        ]
    )


def _char_class_ratios(texts: pa.Array) -> np.ndarray:
    class_ids, offsets = to_byte_buffer(translate(texts, _BYTE_TO_CHAR_CLASS))
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == i + 1), offsets))
        for i in range(len(_CHAR_CLASSES))
    ]
    return np.column_stack(counts) / (np.diff(offsets) + _PRIOR_BYTES)[:, None]


def _word_counts(words: TokenizedTexts) -> np.ndarray:
    """Count short words, long words, consecutive duplicate words, and repeated 1-, 2- and 4-grams per text."""
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()
    text_ids = segment_ids(words.bounds)
    n_texts = len(words.bounds) - 1
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    counts = [
        words.sum_per_text(word_lengths <= 3),
        words.sum_per_text(word_lengths > 12),
        segment_sums(repeats_previous, words.bounds),
    ]

    # N-grams are dictionary-encoded per text, and a 2n-gram is keyed by the ids of its two halves. Only
    # positions where both halves are repeated can start a longer repeated n-gram.
    positions = np.arange(len(text_ids))
    keys = text_ids * len(word_lengths) + words.ids
    for n in (1, 2, 4):
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
        counts.append(np.bincount(text_ids[positions[~is_first]], minlength=n_texts))
        repeated_ids = np.full(len(text_ids), -1)
        repeated_ids[positions] = np.where(
            np.bincount(ngram_ids)[ngram_ids] > 1, ngram_ids, -1
        )
        left_ids = repeated_ids[:-n]
        right_ids = repeated_ids[n:]
        positions = np.flatnonzero(
            (left_ids >= 0) & (right_ids >= 0) & (text_ids[:-n] == text_ids[n:])
        )
        keys = left_ids[positions] * len(text_ids) + right_ids[positions]
    return np.column_stack(counts)
