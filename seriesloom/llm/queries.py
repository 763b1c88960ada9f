"""Queries that run the corpus operators with production settings on the tables in an input directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from seriesloom.llm.decontamination import find_contamination
from seriesloom.llm.encoding import Encoding
from seriesloom.llm.exact_dedup import DigestIndex, mark_exact_duplicates
from seriesloom.llm.language import LanguageModel
from seriesloom.llm.licenses import scan_licenses
from seriesloom.llm.packing import pack_mixture
from seriesloom.llm.page_diff import extract_main_text
from seriesloom.llm.quality import (
    QualityThreshold,
    QualityRanker,
    build_preference_pairs,
)
from seriesloom.llm.simhash import find_near_duplicate_groups
from seriesloom.llm.source_mixing import (
    mix_sources,
    plain_prose_score,
    assign_round_robin_weights,
)
from seriesloom.llm.token_counts import count_tokens, load_sentencepiece_vocabulary
from seriesloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from seriesloom.sources.exports import read_table
from seriesloom.sources.folders import materialize

BENCHMARK_WINDOW = 10
MIX_OPTIONS = {"total_share": 1.5, "max_epochs": 2}
MIX_WEIGHTS = (3, 1, 2)
QUALITY_PASS_SCORE = 0.3
SEQUENCE_LENGTH = 2048
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 3}
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark n-grams, and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with boilerplate removed, and the id of the page it was compared with."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, greedy word pieces (32,000-piece vocabulary) and unknown words."""
    vocabulary = load_sentencepiece_vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out one fifth of the labels from training."""
    is_held_out = _fold_id(5) == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    docs = read_table(spark, data_dir, "documents")
    ranker = QualityRanker.fit(docs, build_preference_pairs(train_labels))
    ranked = materialize(
        ranker.add_strength(docs).select("doc_id", "strength"), "strengths"
    )
    predicted = col("passes").cast("int").alias("predicted")
    return (
        fit_quality_threshold(ranked, train_labels)
        .apply(ranked)
        .select("doc_id", is_held_out.alias("held_out"), "score", predicted)
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match, if any, and the license notices found in its lines."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("notices", array_join("notices", ","))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence, holding out one third of the corpus from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(3) == 1
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and its position in a packed sequence that preserves the source mix."""
    pieces = pack_for_training(read_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep, which is the group's largest."""
    docs = read_table(spark, data_dir, "documents")
    return mark_exact_duplicates(docs, build_initial_digest_index(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching URL rule and verdict for each page. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), URL_RULES, default=ALLOW
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs,
        assign_round_robin_weights(docs, MIX_WEIGHTS),
        quality=plain_prose_score(),
        **MIX_OPTIONS,
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def fit_quality_threshold(ranked: DataFrame, labels: DataFrame) -> QualityThreshold:
    """Fit the threshold that best matches the labels, for a corpus with ``doc_id`` and ``strength`` columns."""
    max_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = ranked.select("doc_id", "strength").join(max_labels, "doc_id", "left")
    return QualityThreshold.from_labels(labelled, pass_score=QUALITY_PASS_SCORE)


def build_initial_digest_index(docs: DataFrame) -> DigestIndex:
    """Bootstrap a digest index from the documents whose id is above the approximate median.

    Indexed documents take precedence over new ones, so indexing the larger ids first keeps the largest id in
    each duplicate group. Ids may be numeric or strings. The median is estimated from a sample, and its exact
    value does not affect the deduplication result.
    """
    sample = docs.select("doc_id").dropna().orderBy(xxhash64("doc_id")).take(1001)
    median_id = sorted(sample)[len(sample) // 2].doc_id if sample else None
    return DigestIndex.build(docs.filter(col("doc_id") > lit(median_id)))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Tokenize with the word-level BPE tokenizer and pack into sequences, ending each document with token id 1."""
    encoding = Encoding.from_file(
        resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )
    return pack_mixture(docs, encoding, length=SEQUENCE_LENGTH)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
