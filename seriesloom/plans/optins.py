"""Time series queries on the mailing-list export. Duplicate rows are counted unless a query says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, log1p, posexplode

from seriesloom.functions.buckets import time_bucket
from seriesloom.functions.clock import DATE, add_period, subtract_period
from seriesloom.functions.periods import DateLike, offset_date
from seriesloom.operators import index
from seriesloom.operators.cohorts import cohort_retention
from seriesloom.operators.columns import drop_missing
from seriesloom.operators.filters import clamp_days_outside_range, filter_by_time
from seriesloom.operators.outliers import find_spikes, summarise_after_peak
from seriesloom.operators.padding import (
    time_ordered_window,
    pad_by_time,
    summarise_and_pad,
)
from seriesloom.operators.period_stats import attach_by_time, describe_by_time
from seriesloom.operators.resample import summarise_by_buckets, summarise_by_time
from seriesloom.operators.similarity import most_correlated
from seriesloom.operators.smoothing import smooth
from seriesloom.plans.prepare import (
    REPORTING_START,
    SITE_KEYS,
    count_optins,
    pad_optins,
)
from seriesloom.sources.exports import read_table

GRAINS = ("10 days", "2 weeks", "month", "quarter", "6 months", "year")

# Maps each member activity type to its date column in the export.
ACTIVITY_TIME_COLUMNS = {
    "optins": "optin_time",
    "confirms": "confirm_time",
    "changes": "last_changed",
    "unsubs": "unsub_time",
}


def daily_optins_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily opt-ins per site, zero-filling gaps between the site's first and last date."""
    return pad_optins(count_optins(read_table(spark, data_dir, "optins")))


def weekly_optins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opt-ins per site and Sunday-to-Saturday week; rows with a null date are grouped under a null week."""
    return count_optins(read_table(spark, data_dir, "optins"), "1 week")


def daily_optins_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily opt-ins per site and member rating, without padding."""
    return count_optins(
        read_table(spark, data_dir, "optins"), keys=[*SITE_KEYS, "member_rating"]
    )


def optins_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up one daily opt-in count per site to every grain in ``GRAINS``, excluding null dates."""
    daily_df = count_optins(
        drop_missing(read_table(spark, data_dir, "optins"), "optin_time")
    )
    buckets = {grain: time_bucket("optin_time", grain, DATE) for grain in GRAINS}
    aggs = {"optins": F.sum("optins")}
    return summarise_by_buckets(
        daily_df, buckets, aggs, keys=SITE_KEYS, buckets_to="period_start"
    )


def summarise_and_pad_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up one daily opt-in count per site to eight grains, padding each from June 2018 at its own interval."""
    daily_df = count_optins(
        drop_missing(read_table(spark, data_dir, "optins"), "optin_time")
    ).repartition(*SITE_KEYS)
    grains = (*GRAINS, "week", "month end")
    aggs = {"optins": F.sum("optins")}
    padded_df = summarise_and_pad(
        daily_df, grains, aggs, keys=SITE_KEYS, fill=0, start=REPORTING_START
    )
    return padded_df.withColumnRenamed("optin_time", "period_date")


def optin_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsubscribed and retained members per site, sign-up month and cohort age in months."""
    members_df = (
        read_table(spark, data_dir, "optins")
        .select("member_id", *SITE_KEYS, "optin_time", "unsub_time")
        .distinct()
    )
    return cohort_retention(
        members_df, "optin_time", "unsub_time", keys=SITE_KEYS
    ).withColumnRenamed("leavers", "unsubs")


def optin_trend(
    optins: DataFrame, start: DateLike | None, end: DateLike | None = None
) -> DataFrame:
    """Filter each site's padded daily opt-ins to a date range and fit a smoothed trend on that range only."""
    padded_df = pad_optins(
        count_optins(clamp_days_outside_range(optins, "optin_time", start, end))
    )
    return smooth(filter_by_time(padded_df, start, end), "optins", keys=SITE_KEYS)


def optins_trend_after_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opt-ins and their trend from 2018-11-20, excluding the previous day's spike."""
    return optin_trend(read_table(spark, data_dir, "optins"), "2018-11-20")


def optins_trend_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opt-ins and their trend for December 2019."""
    return optin_trend(read_table(spark, data_dir, "optins"), "2019-12", "2019-12")


def optins_trend_six_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opt-ins and their trend from 2019-12-01 to six weeks later, inclusive."""
    end = offset_date("2019-12-01", "6 weeks")
    return optin_trend(read_table(spark, data_dir, "optins"), "2019-12", end)


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of each site's padded opt-in series with a 1-based index."""
    return index.time_index(daily_optins_padded(spark, data_dir), keys=SITE_KEYS)


def optin_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each site's outlier days iteratively, including those masked by larger spikes."""
    spikes_df = find_spikes(
        daily_optins_padded(spark, data_dir), "optins", keys=SITE_KEYS
    )
    return spikes_df.withColumnRenamed("pass_no", "round_no")


def optins_after_own_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's peak opt-in day, its overall daily median and its daily mean after the peak."""
    peaks_df = summarise_after_peak(
        daily_optins_padded(spark, data_dir), "optins", keys=SITE_KEYS
    )
    return peaks_df.toDF(
        *SITE_KEYS,
        "peak_day",
        "peak_optins",
        "median_optins",
        "days_after",
        "mean_after",
    )


def member_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sign-ups, confirmations, changes and unsubscribes per site, with cumulative net members.

    Member rows are deduplicated before counting, and missing days are zero-filled.
    """
    optins_df = read_table(spark, data_dir, "optins")
    members_df = optins_df.select(
        "member_id", *SITE_KEYS, *ACTIVITY_TIME_COLUMNS.values()
    ).distinct()
    exploded_dates = posexplode(array(*ACTIVITY_TIME_COLUMNS.values())).alias(
        "kind", "activity_date"
    )
    activities_df = drop_missing(
        members_df.select(*SITE_KEYS, exploded_dates), "activity_date"
    )
    aggs = {
        name: count_if(col("kind") == pos)
        for pos, name in enumerate(ACTIVITY_TIME_COLUMNS)
    }
    daily_df = pad_by_time(
        summarise_by_time(activities_df, "day", aggs, keys=SITE_KEYS),
        keys=SITE_KEYS,
        fill=0,
    )
    net_members = F.sum(col("optins") - col("unsubs")).over(
        time_ordered_window(SITE_KEYS, "activity_date")
    )
    return daily_df.withColumn("net_members", net_members)


def member_rating_vs_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each member row with the opt-in count and rating statistics for its site and sign-up month."""
    members_df = read_table(spark, data_dir, "optins").select(
        "member_id", *SITE_KEYS, "optin_time", "member_rating"
    )
    monthly_stats_df = describe_by_time(
        members_df,
        "member_rating",
        "month",
        keys=SITE_KEYS,
        skip_missing=True,
        discrete=True,
    ).toDF(
        *SITE_KEYS,
        "optin_time",
        "month_optins",
        "rating_sum",
        "rating_mean",
        "rating_median",
    )
    return attach_by_time(members_df, monthly_stats_df, "month", keys=SITE_KEYS)


def shift_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each opt-in date forward and backward by day, week, month and year offsets."""
    return read_table(spark, data_dir, "optins").select(
        "member_id",
        "optin_time",
        add_period("optin_time", "1 day").alias("plus_day"),
        subtract_period("optin_time", "1 day").alias("minus_day"),
        add_period("optin_time", "6 weeks").alias("plus_six_weeks"),
        add_period("optin_time", "1 month").alias("plus_month"),
        subtract_period("optin_time", "1 month").alias("minus_month"),
        add_period("optin_time", "1 year").alias("plus_year"),
        subtract_period("optin_time", "1 year").alias("minus_year"),
    )


def most_correlated_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site, return up to five other sites with a daily log opt-in correlation of at least 0.8."""
    daily_df = count_optins(read_table(spark, data_dir, "optins")).withColumn(
        "optins", log1p("optins")
    )
    return most_correlated(
        daily_df, "optins", keys=SITE_KEYS, top=5, min_correlation=0.8
    )
