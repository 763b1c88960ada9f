"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the input directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from seriesloom.llm import queries
from seriesloom.llm.decontamination import remove_contamination
from seriesloom.llm.exact_dedup import drop_exact_duplicates
from seriesloom.llm.quality import QualityRanker, build_preference_pairs
from seriesloom.llm.simhash import drop_near_duplicates
from seriesloom.sources.exports import read_table
from seriesloom.sources.folders import join_path, materialize, new_workspace_path, store


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality model trained on the corpus in ``sf_dir``.

    Null text is scored as an empty string, and identical texts get the same result. If no document is
    labelled as bad, all documents are kept.
    """
    corpus_df, labels_df = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    ranker = QualityRanker.fit(corpus_df, build_preference_pairs(labels_df))
    scored_df = materialize(
        ranker.add_strength(_nest_row_as_struct(docs)).drop("text"), "ranked-documents"
    )
    # When this stage runs first, its input is the corpus itself, so reuse the scores.
    corpus_scores_df = (
        scored_df.select("doc.doc_id", "strength")
        if docs.sameSemantics(corpus_df)
        else ranker.add_strength(corpus_df)
    )
    return (
        queries.fit_quality_threshold(corpus_scores_df, labels_df)
        .apply(scored_df)
        .filter("passes")
        .select("doc.*")
    )


def remove_exact_repeats(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Ignores ASCII case and treats null as empty."""
    return drop_exact_duplicates(docs, queries.build_initial_digest_index(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping one row with the smallest id per cluster.

    Null and empty texts form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, **queries.SIMHASH_OPTIONS)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the text, update ``n_chars`` and drop fully contaminated documents.

    Uncontaminated rows are unchanged, including duplicates and rows with null or empty text.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    cleaned_df = remove_contamination(
        _nest_row_as_struct(docs), benchmark_df, window=queries.BENCHMARK_WINDOW
    )
    is_contaminated = col("n_removed") > 0
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars",
            when(is_contaminated, length("text")).otherwise(col("doc.n_chars")),
        )
    return (
        cleaned_df.filter(~is_contaminated | (col("n_words") > 0))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into training sequence segments, each with its token ``ids`` and their checksum.

    Null or empty text produces one segment containing only the EOS token. Duplicate rows and rows with a
    null id are packed like any other.
    """
    return queries.pack_for_training(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_quality),
    ("exact_dedup", remove_exact_repeats),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the session's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = new_workspace_path(spark, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), join_path(workspace, name))
    return docs


def _nest_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a ``doc`` struct, so operators cannot overwrite input columns."""
    return docs.select(struct("*").alias("doc"), "text")
