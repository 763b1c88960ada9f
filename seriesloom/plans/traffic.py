"""Time series queries over the hourly traffic export and raw events.

Duplicate rows and negative values are included. Rows with an unparseable hour string are dropped unless a
query states otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, date_add, explode, expr, lit

from seriesloom.functions import clock
from seriesloom.functions.aggregates import row_count, total
from seriesloom.functions.buckets import LABELS, time_bucket
from seriesloom.operators.columns import across, drop_missing, parse_hours
from seriesloom.operators.lags import autocorrelation_on_grid, cross_correlations
from seriesloom.operators.padding import pad_by_time, time_gaps
from seriesloom.operators.partitioning import repartition_by_keys, estimate_task_count
from seriesloom.operators.period_stats import approx_median_by_time, describe_by_time
from seriesloom.operators.periodogram import periodogram
from seriesloom.operators.resample import alias_columns, summarise_by_buckets
from seriesloom.operators.running import fill_forward
from seriesloom.operators.smoothing import smooth, smooth_on_grid
from seriesloom.plans.prepare import (
    MEASURE_RANGE,
    MEASURES,
    SITE_KEYS,
    traffic_date_to_date_hour,
    parse_traffic_dates,
    parse_traffic_hours,
    traffic_by_day,
)
from seriesloom.sources.exports import read_table

REPORTING_ZONES = ("America/New_York", "Australia/Adelaide")

# From the shortest period detectable in hourly data up to two weeks.
CYCLE_PERIODS_HOURS = range(3, 2 * clock.HOURS_PER_WEEK + 1)


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all three measures per site and day; any null input makes its sum null.

    Rows with unparseable hours are aggregated into one null-date row per site, so no traffic goes unreported.
    """
    return traffic_date_to_date_hour(
        traffic_by_day(read_table(spark, data_dir, "traffic_hourly"))
    )


def traffic_by_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled traffic per site, reporting time zone and local date, with each day's actual length.

    Input hours are in UTC, and each is assigned to the local date on which it starts. Nulls are ignored.
    """
    traffic_df = parse_traffic_hours(read_table(spark, data_dir, "traffic_hourly"))
    zoned_df = traffic_df.withColumn("zone", explode(lit(list(REPORTING_ZONES))))
    # A day always has fewer than 64 hours, so a bitmask counts distinct hours without a second shuffle.
    hour_bit = expr(
        "shiftleft(1L, pmod(unix_date(date(hour_start)) * 24 + hour(hour_start), 64))"
    )
    distinct_hours = bit_count(bit_or(hour_bit))
    daily_df = zoned_df.groupBy(
        *SITE_KEYS, "zone", clock.local_date("hour_start", "zone").alias("local_date")
    ).agg(
        distinct_hours.alias("hours_present"),
        *(total(name, skip_missing=True).alias(name) for name in MEASURES),
    )
    start, end = (
        clock.utc_day_start(date_add("local_date", offset), "zone") for offset in (0, 1)
    )
    day_hours = F.round(
        (clock.epoch_seconds(end) - clock.epoch_seconds(start)) / 3600
    ).cast("int")
    day_cols = [start.alias("day_start_utc"), day_hours.alias("day_hours")]
    padded_df = pad_by_time(daily_df, keys=[*SITE_KEYS, "zone"], fill=0)
    return padded_df.select(
        *SITE_KEYS, "zone", "local_date", *day_cols, "hours_present", *MEASURES
    )


def hour_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every traffic row with its parsed hour, epoch time and weekday, which are null if parsing fails."""
    traffic_df = parse_hours(
        read_table(spark, data_dir, "traffic_hourly"), "date_hour", "hour_start"
    )
    return traffic_df.select(
        *SITE_KEYS,
        "date_hour",
        "page_views",
        "hour_start",
        clock.epoch_seconds("hour_start").alias("epoch_seconds"),
        clock.epoch_days("hour_start").alias("epoch_days"),
        clock.weekday_label("hour_start").alias("weekday"),
        clock.weekday_number("hour_start").alias("weekday_number"),
    )


def hourly_traffic_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour in each site's range; missing hours are flagged ``inserted`` with null measures.

    Hourly aggregation barely reduces an hourly export, so the aggregation and padding share one shuffle by site.
    """
    traffic_df = parse_traffic_hours(read_table(spark, data_dir, "traffic_hourly"))
    by_site_df = repartition_by_keys(
        traffic_df, SITE_KEYS, estimate_task_count(traffic_df, weight=2)
    )
    hourly_df = by_site_df.groupBy(*SITE_KEYS, "hour_start").agg(
        *alias_columns(across(traffic_df, MEASURE_RANGE, total))
    )
    return pad_by_time(hourly_df, "hour", keys=SITE_KEYS, flag_col="inserted")


def hourly_traffic_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each site's padded hourly measures for up to three hours; the rest of an outage stays null."""
    return fill_forward(
        hourly_traffic_padded(spark, data_dir),
        MEASURES,
        keys=SITE_KEYS,
        max_age="3 hours",
    )


def traffic_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of missing hours within a site's range, to distinguish outages from low overnight traffic."""
    traffic_df = parse_traffic_hours(read_table(spark, data_dir, "traffic_hourly"))
    gaps_df = time_gaps(traffic_df, "hour", keys=SITE_KEYS, time_col="hour_start")
    return gaps_df.withColumnRenamed("missing_steps", "missing_hours")


def traffic_six_hour_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and sum page views per site and six-hour bucket, for each bucket labelling rule."""
    traffic_df = parse_traffic_hours(read_table(spark, data_dir, "traffic_hourly"))
    buckets = {
        label: time_bucket("hour_start", "6 hours", clock.TIMESTAMP_NTZ, label=label)
        for label in LABELS
    }
    aggregations = {
        "row_count": row_count(),
        "page_views": total("page_views", skip_missing=True),
    }
    return summarise_by_buckets(
        traffic_df,
        buckets,
        aggregations,
        keys=SITE_KEYS,
        names_to="labelling",
        buckets_to="bucket_time",
    )


def _read_hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_traffic_hours(read_table(spark, data_dir, "traffic_hourly")).select(
        *SITE_KEYS, "hour_start", "page_views"
    )


def hourly_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's autocorrelation of hourly page views at lags up to one week, to detect seasonality."""
    page_views_df = _read_hourly_page_views(spark, data_dir)
    return autocorrelation_on_grid(
        page_views_df,
        "page_views",
        "hour",
        keys=SITE_KEYS,
        max_lag=clock.HOURS_PER_WEEK,
    )


def network_hourly_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of hourly page views summed across all sites."""
    page_views_df = _read_hourly_page_views(spark, data_dir)
    return autocorrelation_on_grid(page_views_df, "page_views", "hour", with_pacf=True)


def _aggregate_network_hourly(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Sum the measures across all sites into one hourly series, ignoring nulls and zero-filling missing hours."""
    traffic_df = parse_traffic_hours(read_table(spark, data_dir, "traffic_hourly"))
    sums = (total(name, skip_missing=True).alias(name) for name in measures)
    return pad_by_time(traffic_df.groupBy("hour_start").agg(*sums), "hour", fill=0)


def network_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled hourly page views summed across all sites, with their exact trend."""
    return smooth(
        _aggregate_network_hourly(spark, data_dir, "page_views"), "page_views"
    )


def network_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate network-wide hourly page views with searches and sessions lagged by up to one week."""
    hourly_df = _aggregate_network_hourly(spark, data_dir, *MEASURES)
    return cross_correlations(
        hourly_df,
        "page_views",
        ["organic_searches", "sessions"],
        max_lag=clock.HOURS_PER_WEEK,
    )


def irregular_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the periodogram of each site's unpadded hourly page views for periods from three hours to two weeks."""
    hourly_df = (
        _read_hourly_page_views(spark, data_dir)
        .groupBy(*SITE_KEYS, "hour_start")
        .agg(total("page_views").alias("views"))
    )
    power_df = periodogram(
        hourly_df, "views", "hour", CYCLE_PERIODS_HOURS, keys=SITE_KEYS
    )
    return power_df.withColumn("period", col("period").cast("int")).toDF(
        *SITE_KEYS, "period_hours", "hour_count", "power"
    )


def approx_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views for every hour of each site, with a trend accurate to 1% of a standard deviation."""
    page_views_df = _read_hourly_page_views(spark, data_dir)
    return smooth_on_grid(page_views_df, "page_views", "hour", keys=SITE_KEYS)


def approx_quarter_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly mean and approximate median of hourly page views, per site and overall (null site).

    The median has a rank error of at most 1%.
    """
    traffic_df = parse_traffic_dates(read_table(spark, data_dir, "traffic_hourly"))
    medians_df = approx_median_by_time(
        traffic_df,
        "page_views",
        "quarter",
        keys=SITE_KEYS,
        time_col="traffic_date",
        overall=True,
    )
    return medians_df.toDF(
        *SITE_KEYS, "quarter_start", "row_count", "mean_page_views", "median_page_views"
    )


def events_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly series per event type with the event count and value sum, mean and median."""
    events_df = drop_missing(read_table(spark, data_dir, "events"), "ts")
    keys = ["event_type"]
    hourly_df = describe_by_time(
        events_df, "value", "hour", keys=keys, time_col="ts", skip_missing=True
    )
    hourly_df = hourly_df.withColumnsRenamed(
        {"ts": "hour_start", "row_count": "event_count"}
    )
    return pad_by_time(
        hourly_df, "hour", keys=keys, fill={"event_count": 0, "value_sum": 0}
    )
