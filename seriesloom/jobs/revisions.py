"""Incrementally update daily traffic totals as individual hours are revised.

A replaced hour cannot be subtracted from a total that is already null, so each affected day is recomputed
from its hourly rows. The output directory contains three plain Parquet tables partitioned by month:
``exported_hours`` (written once), ``revised_hours`` (the latest revision of each hour) and ``days``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hour, struct
from pyspark.sql.types import StructType

from seriesloom.functions.aggregates import total
from seriesloom.operators.columns import bind_rows, drop_missing, parse_hours
from seriesloom.operators.repeats import get_latest_per_key
from seriesloom.plans.prepare import MEASURES, SITE_KEYS
from seriesloom.sources.exports import read_export
from seriesloom.sources.folders import join_path
from seriesloom.sources.partitions import PartitionedTable, cached

_DAY_KEY = [*SITE_KEYS, "traffic_date"]
HOUR_KEY = [*_DAY_KEY, "hour"]
REVISION_ORDER = ("received_at", "revision_id")

_SHARED_COLUMNS = "site_id bigint, traffic_date date, page_views bigint, organic_searches bigint, sessions bigint"
SCHEMAS = {
    "exported_hours": f"{_SHARED_COLUMNS}, hour tinyint",
    "revised_hours": f"{_SHARED_COLUMNS}, hour tinyint, received_at timestamp_ntz, revision_id bigint",
    "days": f"{_SHARED_COLUMNS}, revised_hours int",
}


def revise_traffic(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Apply the revisions to the daily totals in ``<output_dir>/days`` and return those totals.

    The first run initializes the totals from the export. An hour's latest revision replaces all exported rows
    for that hour, regardless of when they arrived. Applying revisions is idempotent and order-independent. Only
    partitions with a newer revision are read and rewritten, so a run without any writes nothing.
    """
    revisions = drop_missing(
        parse_hourly_feed(
            read_export(spark, data_dir, "traffic_revisions"), *REVISION_ORDER
        ),
        "hour",
    )
    exported_table, revised_table, daily_table = (
        open_table(spark, output_dir, name) for name in SCHEMAS
    )
    exported_table.create(
        lambda: drop_missing(
            parse_hourly_feed(read_export(spark, data_dir, "traffic_hourly")), "hour"
        )
    )
    daily_table.create(
        lambda: aggregate_daily_totals(exported_table.read(), revised_table.read())
    )

    with cached(_get_newer_revisions(revisions, revised_table.read())) as updates:
        if months := daily_table.partitions_of(updates):
            latest_revisions = bind_rows(
                revised_table.read(months).join(updates, HOUR_KEY, "left_anti"), updates
            )
            updated_totals = aggregate_daily_totals(
                *(
                    df.join(updates, _DAY_KEY, "left_semi")
                    for df in (exported_table.read(months), latest_revisions)
                )
            )
            daily_table.replace(
                bind_rows(
                    daily_table.read(months).join(updates, _DAY_KEY, "left_anti"),
                    updated_totals,
                )
            )
            # Write the revisions last, so a retry after an interruption simply recomputes the affected days.
            revised_table.replace(latest_revisions)
    return daily_table.read()


def open_table(spark: SparkSession, output_dir: str, name: str) -> PartitionedTable:
    """Open one of the month-partitioned tables defined in ``SCHEMAS``."""
    return PartitionedTable.by_month(
        spark,
        join_path(output_dir, name),
        StructType.fromDDL(SCHEMAS[name]),
        "traffic_date",
    )


def parse_hourly_feed(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the site keys, measures and ``extra_cols``, plus ``traffic_date`` and ``hour`` (null if unparseable)."""
    time_cols = {
        "traffic_date": col("hour_start").cast("date"),
        "hour": hour("hour_start").cast("tinyint"),
    }
    return (
        parse_hours(feed, "date_hour", "hour_start")
        .withColumns(time_cols)
        .select(*HOUR_KEY, *MEASURES, *extra_cols)
    )


def aggregate_daily_totals(
    exported: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Sum the measures by day, using each hour's latest revision if it has one, or else all its exported rows."""
    merged = bind_rows(
        exported.join(latest_revisions, HOUR_KEY, "left_anti"), latest_revisions
    )
    sums = (total(name).alias(name) for name in MEASURES)
    return merged.groupBy(*_DAY_KEY).agg(
        *sums, count("revision_id").cast("int").alias("revised_hours")
    )


def _get_newer_revisions(revisions: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each hour's latest revision, unless the same or a newer one is already applied."""
    same_hour = [col(f"old.{name}") == col(f"new.{name}") for name in HOUR_KEY]
    old_version, new_version = (
        struct(*(f"{side}.{name}" for name in REVISION_ORDER))
        for side in ("old", "new")
    )
    latest = get_latest_per_key(revisions, HOUR_KEY, REVISION_ORDER).alias("new")
    return latest.join(
        applied.alias("old"), [*same_hour, old_version >= new_version], "left_anti"
    )
