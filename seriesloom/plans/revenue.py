"""Time series built from the weekly revenue export. NaN is treated as null, and rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    date_add,
    lit,
    posexplode,
    when,
)

from seriesloom.functions.aggregates import mean, nan_to_null, total
from seriesloom.functions.clock import WEEKDAYS, subtract_period, weekday_number
from seriesloom.operators.columns import (
    containing,
    drop_missing,
    mutate_across,
    pivot_longer,
)
from seriesloom.operators.period_stats import (
    attach_by_time,
    describe_by_time,
    mutate_by_time,
)
from seriesloom.operators.resample import summarise_by_time
from seriesloom.plans.prepare import (
    SITE_KEYS,
    parse_traffic_dates,
    revenue_by_day,
    revenue_by_month,
)
from seriesloom.sources.exports import read_table


def _read_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutate_across(
        read_table(spark, data_dir, "revenue_weekly"), "revenue", nan_to_null
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per site and month, labelled with the month start; any missing value makes the sum null."""
    return revenue_by_month(_read_revenue(spark, data_dir))


def monthly_revenue_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`monthly_revenue` totals, labelled with the first day of the next month."""
    return revenue_by_month(_read_revenue(spark, data_dir), "ceiling")


def monthly_revenue_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per site and nearest month start, so periods run from mid-month to mid-month."""
    return revenue_by_month(_read_revenue(spark, data_dir), "round")


def monthly_revenue_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`monthly_revenue` totals, labelled with the last day of the month."""
    by_next_month = monthly_revenue_ceiling(spark, data_dir)
    return by_next_month.withColumn(
        "purchased_at", subtract_period("purchased_at", "1 day")
    )


def weekly_revenue_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample revenue to a daily series from June 2018, allocating 1/7 of the weekly total to each day."""
    return revenue_by_day(_read_revenue(spark, data_dir))


def revenue_vs_month_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's revenue and its monthly mean in long format for plotting."""
    aggregations = {"revenue_mean": mean("revenue")}
    with_mean = mutate_by_time(
        _read_revenue(spark, data_dir), "month", aggregations, keys=SITE_KEYS
    )
    return pivot_longer(with_mean, containing("revenue"))


def revenue_vs_quarter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's revenue and its quarterly mean and exact median in long format for plotting."""
    revenue = _read_revenue(spark, data_dir)
    quarterly_stats = describe_by_time(revenue, "revenue", "3 months", keys=SITE_KEYS)
    averages = quarterly_stats.drop("row_count", "revenue_sum")
    with_stats = attach_by_time(revenue, averages, "3 months", keys=SITE_KEYS)
    return pivot_longer(with_stats, containing("revenue"))


def revenue_spread_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate weekly revenue to days, weighted by each weekday's share of the site's sessions.

    Unlike an even split, this preserves weekly seasonality. Sites without sessions fall back to 1/7 per day.
    """
    traffic = parse_traffic_dates(
        read_table(spark, data_dir, "traffic_hourly").filter("sessions > 0")
    )
    weekday_sessions = [
        when(col("weekday") == weekday_num, col("sessions")).otherwise(0)
        for weekday_num, _ in enumerate(WEEKDAYS, start=1)
    ]
    weekday_shares = (
        traffic.withColumn("weekday", weekday_number("traffic_date"))
        .groupBy(*SITE_KEYS)
        .agg(
            array(
                *(F.sum(sessions) / F.sum("sessions") for sessions in weekday_sessions)
            ).alias("shares")
        )
    )

    dated_revenue = drop_missing(_read_revenue(spark, data_dir), "purchased_at")
    aggregations = {"revenue": total("revenue", skip_missing=True)}
    weekly = summarise_by_time(
        dated_revenue, "week", aggregations, keys=SITE_KEYS
    ).join(weekday_shares, list(SITE_KEYS), "left")
    shares = coalesce("shares", array_repeat(lit(1 / len(WEEKDAYS)), len(WEEKDAYS)))
    return weekly.select("*", posexplode(shares).alias("day", "share")).select(
        *SITE_KEYS,
        date_add("purchased_at", "day").alias("purchased_at"),
        "share",
        (col("share") * col("revenue")).alias("revenue"),
    )
