"""Detect licenses by the digest of their canonical form, using only built-in Spark functions.

Canonicalization removes differences that do not affect the license terms: case, copyright notices, list
numbering, spelling variants, punctuation, whitespace and comment markers. Any other change, even a single
word, produces a different digest, so a modified license never matches the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    when,
)

from seriesloom.llm.execution import text_or_empty
from seriesloom.llm.license_texts import (
    NAMES,
    NOTICE_OPENINGS,
    OTHER_NOTICES,
    TEXTS,
    load_long_license_texts,
)

# Wrapped license lines can start with "copyright notice" or the list item "(c)", so a match requires a copyright
# symbol, year or placeholder. It stops at the end of the sentence or the start of the license terms, preserving the
# rest of the line. A period does not end the sentence inside an address, after an initial, or before more holder names.
_COPYRIGHT_START = r"(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4})"
_SENTENCE_END = r"(?<![ .]\p{L})[.;] +(?![<(&]|(?:and|inc|ltd|llc|co|et al)\b)"
_TERMS_START = r"all rights reserved|permission (?:is|to) |redistribution and |(?:licen[cs]ed|released) under "
_COPYRIGHT_NOTICES = (
    rf"(?:{_COPYRIGHT_START}[^\r\n]*?(?:{_SENTENCE_END}|(?={_TERMS_START})|$)){{1,8}}"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= +\S)"
_IGNORED_LINE_PREFIX = rf"(?m)^[ \t#*/;!<>%-]*+(?:{_COPYRIGHT_NOTICES}|{_LIST_NUMBER})"
_ALL_RIGHTS_RESERVED = "allrightsreserved(?:(?=.)|(?<=.allrightsreserved))"

# Maps equivalent spellings and stems to their canonical form.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

_NUM_SALTS = 256


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses and notices as ``license_id`` and ``text`` rows.

    Short licenses are listed with and without a title, and long ones with and without their appendix.
    """
    variants = list(OTHER_NOTICES.items())
    for license_id, text in load_long_license_texts().items():
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        variants += [
            (license_id, variant)
            for variant in dict.fromkeys([text, terms + end_marker, terms])
        ]
    for license_id, names in NAMES.items():
        titles = [
            f"{article} {name}"
            for name in (license_id, *names)
            for article in ("", "a", "the")
        ]
        variants += [
            (license_id, f"{prefix} {title}")
            for prefix in NOTICE_OPENINGS
            for title in titles
        ]
        if license_id in TEXTS:
            variants += [
                (license_id, title + TEXTS[license_id]) for title in ("", *titles)
            ]
    records = split(lit("\x1e".join(map("\x1f".join, variants))), "\x1e")
    fields_df = (
        spark.range(1, numPartitions=1)
        .select(explode(records))
        .select(split("col", "\x1f"))
    )
    return fields_df.toDF("fields").selectExpr(
        "fields[0] AS license_id", "fields[1] AS text"
    )


def scan_licenses(
    docs: DataFrame,
    reference_df: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_rows: int = 100_000,
) -> DataFrame:
    """Match documents against ``reference_df`` (``license_id``, ``text``), which defaults to the built-in licenses.

    Returns one row per document with its id, ``text_digest`` (SHA-256 of the canonical form), ``license_id``
    (the license matching the full text, or null) and ``notices`` (the sorted licenses matching a full line).

    A text that is null or empty after canonicalization has a null digest and never matches, on either side
    of the join. If reference licenses share a digest, the smallest id is used; null license ids are ignored.
    Duplicate rows are deduplicated. Other columns are ignored, and empty input returns an empty DataFrame.

    Texts are never shuffled, only one small row per document. The reference digests are broadcast if there
    are at most ``max_broadcast_rows`` reference rows. Otherwise the join is salted to avoid skew from common lines.
    """
    reference_df = (
        known_licenses(docs.sparkSession) if reference_df is None else reference_df
    )
    digests_df = (
        reference_df.groupBy(
            _digest(_canonicalize_lines(text_or_empty("text"))).alias("digest")
        )
        .agg(F.min("license_id").alias("license_id"))
        .filter(isnotnull("license_id"))
    )
    use_broadcast = (
        reference_df.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    )
    n_salts = 1 if use_broadcast else _NUM_SALTS
    digests_df = digests_df.withColumn(
        "salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )

    # Wrapping an expression in explode() makes Spark evaluate it once per document instead of once per line.
    canonical_df = docs.select(
        col(id_col).alias("id"),
        explode(array(_canonicalize_lines(text_or_empty(text_col)))),
    )
    hashed_df = canonical_df.toDF("id", "lines").withColumn(
        "text_digest", explode(array(_digest(col("lines"))))
    )
    lines_df = hashed_df.select(
        "id", "text_digest", posexplode(split(concat(lit("\n"), "lines"), "\n"))
    )
    is_full_text = col("pos") == 0
    lines_df = lines_df.withColumn(
        "digest", when(is_full_text, col("text_digest")).otherwise(_digest(col("col")))
    )
    return (
        lines_df.filter(is_full_text | (col("col") != ""))
        .withColumn("salt", pmod(F.hash("id", "pos"), lit(n_salts)))
        .drop("col")
        .join(
            broadcast(digests_df) if use_broadcast else digests_df,
            ["digest", "salt"],
            "left",
        )
        .filter(is_full_text | isnotnull("license_id"))
        .groupBy(col("id").alias(id_col), "text_digest")
        .agg(
            F.min(when(is_full_text, col("license_id"))).alias("license_id"),
            sort_array(collect_set(when(~is_full_text, col("license_id")))).alias(
                "notices"
            ),
        )
    )


def _canonicalize_lines(text: Column) -> Column:
    """Convert text to its canonical form, preserving line breaks."""
    text = regexp_replace(lower(text), _IGNORED_LINE_PREFIX, "")
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    """Return the SHA-256 digest of canonicalized lines, or null if they are empty.

    Phrases are normalized last because they can span line breaks. "All rights reserved" is removed unless
    it is the entire text.
    """
    joined = replace(
        replace(lines, lit("\n")), lit("copyrightowner"), lit("copyrightholder")
    )
    return nullif(
        sha2(regexp_replace(joined, _ALL_RIGHTS_RESERVED, ""), 256), sha2(lit(""), 256)
    )
