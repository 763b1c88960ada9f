"""Helpers for building small corpora in the corpus operator tests. All text is synthetic."""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "Ünï çödé 世界 🙂",
    "nul\x00byte and other spaces",
    "a" * 5000,
]


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def make_df(spark, rows, schema: str, num_partitions: int = 0) -> DataFrame:
    """Create a DataFrame from tuples, optionally repartitioning it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [list(column) for column in zip(*rows)] or [[]] * len(arrow_schema)
    df = spark.createDataFrame(pa.table(columns, schema=arrow_schema))
    return df.repartition(num_partitions) if num_partitions else df


def make_documents_df(spark, texts, num_partitions: int = 0) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string", num_partitions
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "an be co di er fo ga hi in jo"
) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by ``id_col``."""
    return {row[id_col]: row for row in df.collect()}
