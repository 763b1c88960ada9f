"""Identify a text's language from the mean embedding of its hashed subwords (Joulin et al., 2017).

Subwords are the byte n-grams of length 2 to 5 in each lowercased word, including word boundary markers.
Their embeddings and a linear softmax classifier are trained jointly by stochastic gradient descent. A
holdout set is then used to calibrate the probabilities and to choose the rejection threshold.

Only training uses a sample, of at most ``max_passages`` short passages from random positions in the
labeled texts. Prediction uses the full text of every document and requires no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    create_map,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    substring,
    xxhash64,
)

from seriesloom.llm.arrays import (
    TokenizedTexts,
    to_byte_buffer,
    lengths_to_offsets,
    build_case_folding_table,
    concat_ranges,
    segment_ids,
    segment_sums,
    split_words,
    translate,
)
from seriesloom.llm.execution import (
    MEGABYTE,
    add_kernel_columns,
    cache_per_worker,
    valid_utf8_text,
)

UNDETERMINED = "und"

_LETTER_TRANSLATION_TABLE = build_case_folding_table(bytes.isalpha)
_LETTER = r"\p{L}"
_SUBWORD_BYTES = range(2, 6)
_PASSAGE_CHARS = (16, 32, 64, 128, 256)
_MAX_LANGUAGES = 2000
_BATCH_SIZE = 32
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Logits are scaled by ``sharpness * n_words ** growth`` before the softmax."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        *,
        max_passages: int = 10_000,
        dimensions: int = 16,
        bucket_bits: int = 16,
        epochs: int = 2,
        precision: float = 0.995,
        seed: int = 0,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageModel:
        """Train a classifier on a sample of passages balanced across the languages in ``lang_col``.

        20% of the sampled documents are held out. ``min_score`` is the lowest threshold at which holdout
        predictions reach the given ``precision``, with a floor of 0.5. Rows with a null language or no
        letters are ignored; if no rows remain, the model has no languages.
        """
        sample = _sample_passages(
            labeled_df, valid_utf8_text(text_col), col(lang_col), max_passages, seed
        )
        languages, targets = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        passages = sample["passage"].combine_chunks()
        is_holdout = sample["held_back"].to_numpy().astype(bool)
        is_holdout &= np.isin(targets, targets[~is_holdout])

        rng = np.random.default_rng(seed)
        embeddings = np.zeros((dimensions, 1 << bucket_bits), np.float32)
        weights = rng.normal(
            0, dimensions**-0.5, (len(languages), dimensions)
        ).astype(np.float32)
        _train_adagrad(
            embeddings,
            weights,
            passages.filter(~is_holdout),
            targets[~is_holdout],
            epochs,
            rng,
        )
        model = cls(tuple(languages), embeddings, weights)
        return model._calibrated(
            passages.filter(is_holdout), targets[is_holdout], precision
        )

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the columns ``lang_pred``, ``score`` (its probability) and ``rejected``.

        Null texts and texts without letters are labeled ``und`` with score 0 and rejected, as are all
        texts if the model has no languages. Ties resolve to the first entry in ``languages``. Predictions
        depend only on the text, so duplicate rows are preserved and get the same result. Empty input
        returns an empty DataFrame.
        """
        get_model = cache_per_worker(docs.sparkSession, lambda: self)
        text = valid_utf8_text(text_col)
        return add_kernel_columns(
            docs,
            "lang_pred string, score double, rejected boolean",
            lambda texts, has_letter: get_model()._guess(texts, np.asarray(has_letter)),
            text,
            text.rlike(_LETTER),
            chunk_bytes=2 * MEGABYTE,
        )

    def _guess(
        self, texts: pa.Array, has_letter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        probs[has_letter, 1:] = self._chances(*self._logits(texts))[has_letter]
        best = probs.argmax(axis=1)
        score = probs.max(axis=1)
        return (
            np.array([UNDETERMINED, *self.languages])[best],
            score,
            (best == 0) | (score < self.min_score),
        )

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and word count of each text.

        Mean pooling commutes with the linear layer, so pool over whichever matrix has fewer rows.
        """
        words, buckets, offsets = _hash_subwords(texts, self.embeddings.shape[1])
        project_first = len(self.weights) < len(self.embeddings)
        table = self.weights @ self.embeddings if project_first else self.embeddings
        sums = [
            words.sum_per_text(segment_sums(row.take(buckets), offsets).astype(float))
            for row in table
        ]
        means = np.reshape(sums, (len(table), len(texts))) / np.maximum(
            words.sum_per_text(np.diff(offsets)), 1
        )
        return (means if project_first else self.weights @ means).T, np.diff(
            words.bounds
        )

    def _chances(self, logits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return class probabilities. Confidence grows with word count, capped at the lengths seen in calibration."""
        capped_n_words = np.minimum(n_words, max(_PASSAGE_CHARS) // 4)[:, None]
        return _softmax(logits * self.sharpness * capped_n_words**self.growth)

    def _calibrated(
        self, passages: pa.Array, targets: np.ndarray, precision: float
    ) -> LanguageModel:
        if not len(targets):
            return replace(self, min_score=0.5)
        logits, n_words = self._logits(passages)
        # Label smoothing with one pseudo-observation keeps the logit scale finite when every prediction is correct.
        smoothed = (
            np.eye(len(self.languages))[targets] * len(targets)
            + 1 / len(self.languages)
        ) / (len(targets) + 1)

        def cross_entropy(model: LanguageModel) -> float:
            return -np.sum(smoothed * np.log(model._chances(logits, n_words) + 1e-300))

        grid = product(np.geomspace(1 / 8, 16, 15).tolist(), (0.0, 0.25, 0.5))
        model = min(
            (
                replace(self, sharpness=sharpness, growth=growth)
                for sharpness, growth in grid
            ),
            key=cross_entropy,
        )
        probs = model._chances(logits, n_words)
        by_score_desc = np.argsort(-probs.max(axis=1), kind="stable")
        n_correct = np.cumsum((probs.argmax(axis=1) == targets)[by_score_desc])
        valid_cutoffs = by_score_desc[
            n_correct >= precision * np.arange(1, len(n_correct) + 1)
        ]
        return replace(
            model,
            min_score=max(float(probs[valid_cutoffs].max(axis=1).min(initial=1)), 0.5),
        )


def _sample_passages(
    labeled_df: DataFrame, text: Column, lang: Column, max_passages: int, seed: int
) -> pa.Table:
    """Sample passages with their ``lang``. Sampling is based on text hashes, so it is independent of partitioning."""
    df = labeled_df.select(
        lang.cast("string").alias("lang"), text.alias("text")
    ).dropna()
    counts = dict(df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect())
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"more than {_MAX_LANGUAGES} languages; is this the right column?"
        )
    rates = create_map(
        *(
            lit(x)
            for name, n in counts.items()
            for x in (name, max_passages / len(counts) / n)
        )
    )

    def hash_mod(salt: str, modulus: Column | int, *cols: str) -> Column:
        return pmod(xxhash64(lit(f"{salt} {seed}"), *cols), modulus).cast("int")

    n_samples = rates.cast("map<string, double>")[col("lang")] + hash_mod(
        "count", 1 << 30, "doc"
    ) / (1 << 30)
    exploded_df = (
        df.withColumn("doc", xxhash64("text"))
        .select(
            "*",
            posexplode(array_repeat(lit(0), floor(n_samples).cast("int"))).alias(
                "turn", "unused"
            ),
        )
        .withColumn("lot", xxhash64("doc", "turn", "lang"))
    )
    length = lit(list(_PASSAGE_CHARS))[hash_mod("length", len(_PASSAGE_CHARS), "lot")]
    start = hash_mod("start", greatest(F.length("text") - length + 1, lit(1)), "lot")
    # Include one extra character on each side to detect truncated words at the boundaries.
    snippet = substring(concat(lit(" "), "text", lit(" ")), start + 1, length + 2)
    passage = regexp_replace(snippet, r"(?s)^\S*\s(.*\S.*)\s\S*$", "$1")
    passages_df = exploded_df.select(
        "lot",
        "lang",
        passage.alias("passage"),
        (hash_mod("part", 5, "doc") == 0).alias("held_back"),
    )
    sample = passages_df.orderBy("lot").limit(max_passages).toArrow()
    return sample.filter(pc.match_substring_regex(sample["passage"], _LETTER))


def _hash_subwords(
    texts: pa.Array, n_buckets: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts, the subword hash buckets, and each vocabulary entry's offsets into them."""
    words = split_words(translate(texts, _LETTER_TRANSLATION_TABLE))
    vocab_bytes, vocab_offsets = to_byte_buffer(pc.utf8_lower(words.vocabulary))
    padded = np.concatenate(
        [
            np.insert(vocab_bytes, vocab_offsets, ord(" ")),
            np.zeros(_SUBWORD_BYTES.stop, np.uint8),
        ]
    )
    space_indices = vocab_offsets + np.arange(len(vocab_offsets))
    size = space_indices[-1]
    bytes_left = np.repeat(space_indices[1:] + 1, np.diff(space_indices)) - np.arange(
        size
    )

    hashes = np.empty((size, len(_SUBWORD_BYTES)), np.uint32)
    running_hash = np.zeros(size, np.uint32)
    for length in range(1, _SUBWORD_BYTES.stop):
        # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio, which mixes the high bits well.
        running_hash = (
            running_hash + padded[length - 1 : size + length - 1]
        ) * np.uint32(0x9E3779B1)
        if length in _SUBWORD_BYTES:
            hashes[:, length - _SUBWORD_BYTES.start] = running_hash >> (
                32 - int(math.log2(n_buckets))
            )
    counts = np.minimum(bytes_left, _SUBWORD_BYTES[-1]) - _SUBWORD_BYTES.start + 1
    return (
        words,
        hashes[bytes_left[:, None] >= np.array(_SUBWORD_BYTES)].astype(np.intp),
        lengths_to_offsets(counts)[space_indices],
    )


def _train_adagrad(
    embeddings: np.ndarray,
    weights: np.ndarray,
    passages: pa.Array,
    targets: np.ndarray,
    epochs: int,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy over shuffled mini-batches, updating ``embeddings`` and ``weights`` in place.

    AdaGrad reduces the step size as squared gradients accumulate, so rare subwords are learned quickly
    while frequent ones stay stable.
    """
    words, buckets, offsets = _hash_subwords(passages, embeddings.shape[1])
    indices, word_offsets = concat_ranges(offsets[words.ids], offsets[words.ids + 1])
    buckets = buckets[indices]
    offsets = word_offsets[words.bounds]
    embedding_accum = np.full(embeddings.shape[1], 1e-5)
    weight_accum = 1e-5
    order = np.concatenate([rng.permutation(len(targets)) for _ in range(epochs)])
    for batch_start in range(0, len(order), _BATCH_SIZE):
        batch = order[batch_start : batch_start + _BATCH_SIZE]
        indices, passage_offsets = concat_ranges(offsets[batch], offsets[batch + 1])
        encoded = pa.array(buckets[indices]).dictionary_encode()
        active_buckets = encoded.dictionary.to_numpy()
        flat_indices = encoded.indices.to_numpy() * len(batch) + segment_ids(
            passage_offsets
        )
        freqs = np.bincount(
            flat_indices, minlength=len(active_buckets) * len(batch)
        ).reshape(len(active_buckets), -1) / np.diff(passage_offsets)

        means = np.einsum("db,bp->dp", embeddings[:, active_buckets], freqs)
        logit_grads = _softmax((weights @ means).T)
        logit_grads[np.arange(len(batch)), targets[batch]] -= 1
        embedding_grads = np.einsum("pd,bp->db", logit_grads @ weights, freqs)
        weight_grads = (means @ logit_grads).T
        embedding_accum[active_buckets] += np.mean(embedding_grads**2, axis=0)
        weight_accum += np.mean(weight_grads**2)
        embeddings[:, active_buckets] -= (
            _LEARNING_RATE * embedding_grads / np.sqrt(embedding_accum[active_buckets])
        )
        weights -= _LEARNING_RATE * weight_grads / np.sqrt(weight_accum)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
