"""Rank documents by quality with a Bradley-Terry model fit on pairwise preferences, and threshold at a quantile.

A document's strength is a weighted sum of its :mod:`~seriesloom.llm.text_signals`. One document is preferred
to another with probability ``sigmoid(difference of their strengths)``, so the weights are fit by minimising
the logistic loss on the signal differences of the preference pairs.

Only fitting uses a sample, of at most ``max_pairs`` pairs. Every document is scored on its full text
without a shuffle, and quantiles are computed over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from seriesloom.llm.arrays import lengths_to_offsets
from seriesloom.llm.execution import add_kernel_columns, text_or_empty
from seriesloom.llm.text_signals import N_SIGNALS, extract_text_signals

# Bin width of the strength histogram. Signals are bounded, so the number of bins stays small for any corpus.
_BIN_WIDTH = 1 / 256
_POOL_SIZE = 256


def build_preference_pairs(
    labels: DataFrame,
    *,
    rivals: int = 8,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Build pairs of a ``winner`` (label 1) and a ``loser`` (label 0).

    Documents are hashed into small pools, and each winner is paired with up to ``rivals`` losers from its
    pool, so the number of pairs grows linearly with the number of labels. Duplicate rows count once; rows
    with a null id or any other label are ignored.
    """
    labelled = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    ).dropna()
    pool_id = pmod(xxhash64("id"), lit(labelled.count() // _POOL_SIZE + 1))

    def collect_ids(label: int, name: str) -> Column:
        return sort_array(collect_set(when(col("label") == label, col("id")))).alias(
            name
        )

    pools = (
        labelled.groupBy(pool_id)
        .agg(collect_ids(1, "winners"), collect_ids(0, "losers"))
        .filter(size("losers") > 0)
    )
    exploded = pools.select("losers", posexplode("winners").alias("place", "winner"))
    exploded = exploded.withColumn(
        "turn", explode(sequence(lit(1), least(lit(rivals), size("losers"))))
    )
    loser = get("losers", (col("place") * rivals + col("turn")) % size("losers"))
    return exploded.select("winner", loser.alias("loser"))


@dataclass(frozen=True)
class QualityRanker:
    """A fitted Bradley-Terry model with one weight per text signal."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        *,
        max_pairs: int = 20_000,
        penalty: float = 0.005,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> QualityRanker:
        """Fit the model on at most ``max_pairs`` pairs of ``winner`` and ``loser`` ids, sampled by hash.

        ``penalty`` controls L2 regularisation, which weakens as the pairs cover more documents. Pairs with an
        id that is null or missing from ``docs`` are ignored. Rows with the same id are deduplicated by keeping
        the smallest signal vector. With no pairs, all strengths are 0.
        """
        pairs = preferences.select("winner", "loser").dropna()
        pairs = (
            pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser")
            .limit(max_pairs)
            .toArrow()
        )
        ids = pa.table(
            {
                "id": pa.chunked_array(
                    [*pairs[0].chunks, *pairs[1].chunks], pairs[0].type
                ).unique()
            }
        )
        texts = docs.select(
            col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        train_docs = texts.join(
            broadcast(docs.sparkSession.createDataFrame(ids)), "id", "left_semi"
        )
        features = add_kernel_columns(
            train_docs,
            "signals array<double>",
            lambda t: [list(extract_text_signals(t))],
            col("text"),
        )
        features = (
            features.groupBy("id").agg(F.min("signals").alias("signals")).toArrow()
        )

        signals = (
            features["signals"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_SIGNALS)
        )
        index_by_id = {
            doc_id: index for index, doc_id in enumerate(features["id"].to_pylist())
        }
        pair_indices = np.array(
            [
                [index_by_id.get(doc_id, -1) for doc_id in column.to_pylist()]
                for column in pairs
            ],
            int,
        )
        winners, losers = pair_indices[:, (pair_indices >= 0).all(axis=0)]
        sample_size = max(min(len(set(winners)), len(set(losers))), 1)
        return cls(
            tuple(
                _fit_logistic_weights(
                    signals[winners] - signals[losers], penalty / sample_size
                ).tolist()
            )
        )

    def add_strength(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``strength``, computed from the text only. Null text counts as empty; no rows are dropped."""
        weights = np.array(self.weights)

        def compute_strengths(texts: pa.Array) -> list[np.ndarray]:
            return [
                sum(
                    weight * signal
                    for weight, signal in zip(weights, extract_text_signals(texts).T)
                )
            ]

        return add_kernel_columns(
            docs, "strength double", compute_strengths, text_or_empty(text_col)
        )


@dataclass(frozen=True)
class QualityThreshold:
    """A threshold that rejects documents below ``strength``; ``quantile`` is the fraction of the corpus rejected."""

    quantile: float
    strength: float
    pass_score: float

    @classmethod
    def at_quantile(
        cls, ranked: DataFrame, quantile: float, *, pass_score: float = 0.5
    ) -> QualityThreshold:
        """Return the highest threshold that rejects at most this fraction of scored rows, without splitting ties."""
        if not 0 <= quantile <= 1:
            raise ValueError("a quantile lies from 0 to 1")
        return _StrengthDistribution.of(ranked, lit(None)).cut(quantile, pass_score)

    @classmethod
    def from_labels(
        cls, ranked: DataFrame, label_col: str = "quality", *, pass_score: float = 0.5
    ) -> QualityThreshold:
        """Return the threshold, at a quantile of all rows, that best separates the rows labelled 0 and 1.

        Errors are weighted so that a document passes if its probability of label 1 is at least ``pass_score``.
        If no rows are labelled 0, nothing is rejected.
        """
        distribution = _StrengthDistribution.of(ranked, col(label_col).cast("int"))
        return distribution.cut(distribution.best_quantile(pass_score), pass_score)

    def apply(self, ranked: DataFrame) -> DataFrame:
        """Add or replace ``score`` (from 0 to 1, equal to ``pass_score`` at the threshold) and the ``passes`` flag."""
        odds_against = (
            exp(self.strength - col("strength"))
            * (1 - self.pass_score)
            / self.pass_score
        )
        score = 1 / (1 + odds_against)
        return ranked.withColumns({"score": score, "passes": score >= self.pass_score})


@dataclass(frozen=True)
class _StrengthDistribution:
    """Candidate thresholds between histogram bins, with the fraction of rows and the label counts below each."""

    strengths: np.ndarray
    quantiles: np.ndarray
    good_below: np.ndarray
    bad_below: np.ndarray

    @classmethod
    def of(cls, ranked: DataFrame, label: Column) -> _StrengthDistribution:
        binned = ranked.filter(isnotnull("strength")).groupBy(
            floor(col("strength") / _BIN_WIDTH)
        )
        counts = binned.agg(
            count("*"), count_if(label == 1), count_if(label == 0)
        ).collect()
        bins, n_rows, n_positive, n_negative = np.array(
            sorted(counts) or [(0, 1, 0, 0)]
        ).T
        centres = (bins + 0.5) * _BIN_WIDTH
        thresholds = np.concatenate(
            [centres[:1] - 1, (centres[:-1] + centres[1:]) / 2, centres[-1:] + 1]
        )
        return cls(
            thresholds,
            lengths_to_offsets(n_rows) / n_rows.sum(),
            lengths_to_offsets(n_positive),
            lengths_to_offsets(n_negative),
        )

    def best_quantile(self, pass_score: float) -> float:
        """Return the quantile with the lowest weighted error, breaking ties midway between the labelled rows."""
        cost = (1 - pass_score) * self.good_below - pass_score * self.bad_below
        best = np.argmin(cost)
        if not self.bad_below[best]:
            return 0.0
        tied = np.flatnonzero(
            (self.good_below == self.good_below[best])
            & (self.bad_below == self.bad_below[best])
        )
        midpoint = self.strengths[tied[[0, -1]]].mean()
        return self.quantiles[tied[np.argmin(np.abs(self.strengths[tied] - midpoint))]]

    def cut(self, quantile: float, pass_score: float) -> QualityThreshold:
        if not 0 < pass_score < 1:
            raise ValueError("pass_score lies strictly between 0 and 1")
        index = np.searchsorted(self.quantiles, quantile, side="right") - 1
        return QualityThreshold(
            float(self.quantiles[index]), float(self.strengths[index]), pass_score
        )


def _fit_logistic_weights(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-differences @ weights))`` plus an L2 penalty using Newton's method."""
    weights = np.zeros(N_SIGNALS)
    n_pairs = max(len(differences), 1)
    for _ in range(50):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_probs @ differences / n_pairs
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences / n_pairs + l2_penalty * np.eye(N_SIGNALS)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
