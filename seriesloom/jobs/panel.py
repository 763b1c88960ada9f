"""Publish daily opt-ins, traffic and revenue as a single table partitioned by month.

``<output_dir>/panel`` is plain Parquet partitioned by ``month_start``. A rebuilt partition is written to
``panel_staged`` and then swapped in, and its old files are kept in ``panel_replaced``. Readers therefore see
at most one copy of it, and other partitions are untouched. The partition is missing between the swap's two
renames; if a run is interrupted at that point, the next publish or rebuild completes the swap.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from seriesloom.functions.periods import DateSpan
from seriesloom.operators.filters import clamp_days_outside_range, filter_by_time
from seriesloom.operators.joins import join_by_time
from seriesloom.plans import prepare
from seriesloom.plans.prepare import MEASURES, REPORTING_START, SITE_KEYS
from seriesloom.sources.exports import fingerprint_files, read_export
from seriesloom.sources.folders import join_path, is_complete, write_once
from seriesloom.sources.partitions import swap_in

_SCHEMA = (
    "site_id bigint, optin_time date, optins bigint, page_views bigint, organic_searches bigint, "
    "sessions bigint, revenue double, month_start date"
)
_REST_OF_WEEK = timedelta(days=6)


def publish_panel(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write all partitions, unless these exports are already published. Use ``rebuild_month`` for changed exports."""
    _publish_staged_months(spark, output_dir)
    panel_df = _build_panel_rows(spark, data_dir).withColumn(
        "month_start", trunc("optin_time", "month")
    )
    fingerprint = fingerprint_files(
        spark, data_dir, "optins", "traffic_hourly", "revenue_weekly"
    )
    write_once(
        panel_df.hint("rebalance", "month_start"),
        join_path(output_dir, "panel"),
        ["month_start"],
        origin=fingerprint,
    )


def rebuild_month(
    spark: SparkSession, data_dir: str, output_dir: str, month: str
) -> None:
    """Rebuild one monthly partition, such as ``"2019-12"``, from the current exports."""
    span = DateSpan.of(month)
    if span != DateSpan.of(span.first.date().isoformat()[: len("yyyy-MM")]):
        raise ValueError(f"{month!r} does not name a month; write it as yyyy-MM")
    if not is_complete(spark, join_path(output_dir, "panel")):
        raise FileNotFoundError(f"no panel is published in {output_dir}")
    first_day = span.first.date()
    last_day = span.last.date()
    _publish_staged_months(spark, output_dir)
    write_once(
        _build_panel_rows(spark, data_dir, (first_day, last_day)),
        join_path(output_dir, "panel_staged", f"month_start={first_day}"),
    )
    _publish_staged_months(spark, output_dir)


def read_panel(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the panel with an explicit schema, so it loads even if empty. Filters on ``month_start`` prune partitions."""
    return spark.read.schema(_SCHEMA).parquet(join_path(output_dir, "panel"))


def _publish_staged_months(spark: SparkSession, output_dir: str) -> None:
    swap_in(
        spark, join_path(output_dir, "panel_staged"), join_path(output_dir, "panel")
    )


def _build_panel_rows(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Build the panel's rows, optionally limited to an inclusive date range."""
    optins = read_export(spark, data_dir, "optins", [*SITE_KEYS, "optin_time"])
    traffic = read_export(
        spark, data_dir, "traffic_hourly", [*SITE_KEYS, "date_hour", *MEASURES]
    )
    traffic = prepare.parse_traffic_dates(traffic)
    revenue = read_export(spark, data_dir, "revenue_weekly")
    start = DateSpan.of(REPORTING_START).first.date()
    if date_range:
        # Earlier rows don't affect the result, except revenue in a week that spans the range boundary.
        # Later rows are only needed to indicate that the series continues past the range.
        first_day, last_day = date_range
        start = max(start, first_day)
        optins = clamp_days_outside_range(
            filter_by_time(optins, first_day), "optin_time", end=last_day
        )
        traffic = filter_by_time(traffic, first_day, last_day)
        revenue = filter_by_time(revenue, first_day - _REST_OF_WEEK)
        revenue = clamp_days_outside_range(
            revenue, "purchased_at", end=last_day + _REST_OF_WEEK
        )

    daily_traffic = prepare.sum_by_traffic_date(traffic)
    joined = prepare.join_traffic(prepare.count_optins(optins), daily_traffic, start)
    panel_df = join_by_time(
        joined, prepare.revenue_by_day(revenue, start), keys=SITE_KEYS
    )
    return filter_by_time(panel_df, *date_range) if date_range else panel_df
