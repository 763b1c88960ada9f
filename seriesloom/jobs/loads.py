"""Validate a raw export, write its valid rows and quarantine the rest.

An output directory holds a single export. Reloading that export is a no-op, and loading a different one
fails. The first pass scans the key columns for duplicate keys. The second writes the rejected rows and
stages the rows with duplicate keys, since only those need deduplication. The third writes all remaining rows.
If the duplicate keys are few enough for Spark to broadcast, the remaining rows are neither shuffled nor sorted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from seriesloom.operators.columns import parse_hours
from seriesloom.operators.partitioning import repartition_by_keys
from seriesloom.operators.repeats import (
    flag_duplicates,
    find_duplicate_keys,
    limit_duplicates_per_batch,
)
from seriesloom.plans.prepare import MEASURES, SITE_KEYS
from seriesloom.sources.exports import fingerprint_files, read_export
from seriesloom.sources.folders import (
    join_path,
    create_once,
    exists,
    materialize,
    rename,
)

ACCEPTED = "accepted"

_DUPLICATE_CANDIDATE = "contested"


@dataclass(frozen=True)
class LoadResult:
    """The output of a load. Every input row is in either ``accepted`` or ``quarantined``."""

    accepted: DataFrame
    quarantined: DataFrame
    report: DataFrame


def load_optins(spark: SparkSession, data_dir: str, output_dir: str) -> LoadResult:
    """Load the member export into ``<output_dir>/members``, partitioned by outcome.

    The first matching rule sets the outcome: ``repeat`` for a duplicate of a member, ``undated`` for a null
    opt-in date, and ``out_of_order`` if another date precedes the opt-in date. All other rows are accepted.
    """
    export = read_export(spark, data_dir, "optins")
    is_out_of_order = least("confirm_time", "last_changed", "unsub_time") < col(
        "optin_time"
    )
    checks = [
        when(isnull("optin_time"), "undated"),
        when(is_out_of_order, "out_of_order"),
    ]
    rules = _LoadRules(["member_id"], after_repeats=checks)
    origin = fingerprint_files(spark, data_dir, "optins")
    return _to_load_result(
        rules.store(export, output_dir, "members", origin),
        export.columns,
        export.columns,
    )


def load_traffic(spark: SparkSession, data_dir: str, output_dir: str) -> LoadResult:
    """Load the traffic export into ``<output_dir>/traffic``, partitioned by outcome.

    A row is marked ``bad_hour`` if its hour cannot be parsed, or else ``bad_measure`` if a measure is
    null or negative. The remaining rows are deduplicated by site and hour: the latest is accepted,
    with ties broken by the highest measures, and the rest are marked ``repeat``.
    """
    export = read_export(spark, data_dir, "traffic_hourly")
    min_measure = least(*(coalesce(name, lit(-1)) for name in MEASURES))
    checks = [
        when(isnull("hour_start"), "bad_hour"),
        when(min_measure < 0, "bad_measure"),
    ]
    rules = _LoadRules(
        [*SITE_KEYS, "hour_start"], ["received_at", *MEASURES], before_repeats=checks
    )
    parsed_df = parse_hours(export, "date_hour", "hour_start")
    origin = fingerprint_files(spark, data_dir, "traffic_hourly")
    typed_cols = [*SITE_KEYS, "hour_start", *MEASURES, "received_at"]
    return _to_load_result(
        rules.store(parsed_df, output_dir, "traffic", origin),
        typed_cols,
        export.columns,
    )


@dataclass(frozen=True)
class _LoadRules:
    """Deduplication keys and precedence, plus the validation checks applied before and after deduplication.

    Rows rejected by a ``before_repeats`` check are excluded from deduplication.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    before_repeats: Sequence[Column] = ()
    after_repeats: Sequence[Column] = ()

    def store(
        self, df: DataFrame, output_dir: str, name: str, origin: str
    ) -> DataFrame:
        """Write all rows with their ``outcome`` atomically, so the row counts always reconcile with the input."""
        spark = df.sparkSession
        path = join_path(output_dir, name)

        def write(staging_dir: str) -> None:
            # A partitioned write sorts all rows of a task, so write the accepted majority directly to its partition.
            classified_df = self._sort_out(df)
            is_accepted = col("outcome") == ACCEPTED
            classified_df.filter(~is_accepted).write.parquet(
                staging_dir, partitionBy="outcome"
            )
            classified_df.filter(is_accepted).drop("outcome").write.parquet(
                join_path(staging_dir, f"outcome={ACCEPTED}")
            )
            candidates_dir = join_path(staging_dir, f"outcome={_DUPLICATE_CANDIDATE}")
            work_dir = join_path(output_dir, "work", uuid.uuid4().hex)
            if exists(spark, candidates_dir):
                rename(spark, candidates_dir, work_dir)
                resolved_df = self._settle(
                    spark.read.schema(df.schema).parquet(work_dir)
                )
                resolved_df.write.parquet(
                    staging_dir, mode="append", partitionBy="outcome"
                )

        create_once(spark, path, write, origin=origin)
        return spark.read.schema(
            df.withColumn("outcome", lit(ACCEPTED)).schema
        ).parquet(path)

    def _sort_out(self, df: DataFrame) -> DataFrame:
        """Assign preliminary outcomes, finding duplicate candidates by key hash. Collisions only cost extra work."""
        hashed_df = df.withColumn("_hash", xxhash64(*self.keys))
        # Nearly all keys are distinct, so count only after the shuffle. Two copies are enough to detect a duplicate.
        hashes = repartition_by_keys(
            limit_duplicates_per_batch(hashed_df.select("_hash"), "_hash", keep=2),
            ["_hash"],
        )
        duplicate_hashes = materialize(
            find_duplicate_keys(hashes, ["_hash"]), "repeated-keys"
        )
        flagged_df = hashed_df.join(
            duplicate_hashes.withColumn("_repeat", lit(_DUPLICATE_CANDIDATE)),
            "_hash",
            "left",
        )
        return flagged_df.select(*df.columns, self._outcome(col("_repeat")))

    def _settle(self, candidates_df: DataFrame) -> DataFrame:
        flagged_df = flag_duplicates(
            candidates_df, self.keys, self.precedence, flag_col="_repeat"
        )
        return flagged_df.select(
            *candidates_df.columns, self._outcome(when(col("_repeat"), "repeat"))
        )

    def _outcome(self, duplicate_outcome: Column) -> Column:
        return coalesce(
            *self.before_repeats, duplicate_outcome, *self.after_repeats, lit(ACCEPTED)
        ).alias("outcome")


def _to_load_result(
    df: DataFrame, typed_cols: Sequence[str], raw_cols: Sequence[str]
) -> LoadResult:
    is_accepted = col("outcome") == ACCEPTED
    return LoadResult(
        accepted=df.filter(is_accepted).select(*typed_cols),
        quarantined=df.filter(~is_accepted).select(*raw_cols, "outcome"),
        report=df.groupBy(*SITE_KEYS, "outcome").agg(count("*").alias("row_count")),
    )
