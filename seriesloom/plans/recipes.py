"""Example queries, one per operator, to use as templates for custom workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, try_divide, when

import seriesloom as sl
from seriesloom.plans.calendars import KPI_SERIES_KEYS
from seriesloom.plans.combined import optins_traffic_joined
from seriesloom.plans.optins import (
    daily_optins_padded,
    member_activity_daily,
    weekly_optins,
)
from seriesloom.plans.prepare import (
    MEASURE_RANGE,
    REPORTING_START,
    SITE_KEYS,
    count_optins,
    pad_optins,
)
from seriesloom.plans.traffic import daily_traffic
from seriesloom.sources.exports import read_table


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the KPI readings table with its stored schema."""
    return read_table(spark, data_dir, "kpi_readings")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select daily page views; the other measures are pruned from the scan."""
    return sl.select_columns(
        daily_traffic(spark, data_dir), SITE_KEYS, "date_hour", "page_views"
    )


def select_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the member ID and the four date columns using a column range."""
    optins = read_table(spark, data_dir, "optins")
    return sl.select_columns(
        optins, "member_id", sl.column_range("optin_time", "unsub_time")
    )


def select_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the change feed's ID columns by substring match on the column name."""
    return sl.select_columns(
        read_table(spark, data_dir, "optin_changes"), sl.containing("_id")
    )


def mutate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the daily traffic timestamp to a date and add a pages-per-session column."""
    return daily_traffic(spark, data_dir).withColumns(
        {
            "date_hour": col("date_hour").cast("date"),
            "pages_per_session": try_divide("page_views", "sessions"),
        }
    )


def mutate_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative measures in the traffic export (sentinels for unknown values) with null."""
    traffic = read_table(spark, data_dir, "traffic_hourly")
    return sl.mutate_across(
        traffic, MEASURE_RANGE, lambda measure: when(measure >= 0, measure)
    )


def add_constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label daily page views as actuals so they can be unioned with predictions."""
    return select_columns(spark, data_dir).withColumn("type", lit("actual"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with any missing value from the joined opt-ins and traffic."""
    return sl.drop_missing(optins_traffic_joined(spark, data_dir))


def pivot_longer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot daily traffic to one row per measure."""
    return sl.pivot_longer(daily_traffic(spark, data_dir), MEASURE_RANGE)


def bind_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union hourly traffic with its revisions; ``revision_id`` is null for the original rows."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("traffic_hourly", "traffic_revisions")
    )
    return sl.bind_rows(*tables)


def filter_time_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to members who signed up on or after 2018-11-20."""
    members = read_table(spark, data_dir, "optins").select(
        "member_id", *SITE_KEYS, "optin_time"
    )
    return sl.filter_by_time(members, "2018-11-20")


def filter_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to traffic rows received during December 2019."""
    return sl.filter_by_time(
        read_table(spark, data_dir, "traffic_hourly"), "2019-12", "2019-12"
    )


def filter_time_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to revenue rows from 2019-12-01 to six weeks later, inclusive."""
    revenue = read_table(spark, data_dir, "revenue_weekly")
    return sl.filter_by_time(
        revenue, "2019-12", sl.offset_date("2019-12-01", "6 weeks")
    )


def count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opt-ins per site and day, without gap filling; null dates form their own group."""
    return count_optins(read_table(spark, data_dir, "optins"))


def _count_unsubs(optins: DataFrame, by: str, week_start: str = "Sun") -> DataFrame:
    unsubs = sl.drop_missing(optins.select(*SITE_KEYS, "unsub_time"))
    return sl.summarise_by_time(
        unsubs, by, {"unsubs": sl.row_count()}, keys=SITE_KEYS, week_start=week_start
    )


def count_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsubscribes per site and week, with weeks starting on Monday."""
    return _count_unsubs(
        read_table(spark, data_dir, "optins"), "1 week", week_start="Mon"
    )


def count_by_group_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily opt-ins per sign-up source across all sites."""
    return count_optins(read_table(spark, data_dir, "optins"), keys=["signup_source"])


def sum_across_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum traffic per site and arrival date, for comparison with totals by event date."""
    traffic = read_table(spark, data_dir, "traffic_hourly")
    return sl.summarise_by_time(
        traffic, "day", sl.across(traffic, MEASURE_RANGE, sl.total), keys=SITE_KEYS
    )


def _sum_readings_by_month(readings: DataFrame, label: str) -> DataFrame:
    aggregations = {"reading": sl.total("reading")}
    return sl.summarise_by_time(
        readings, "1 month", aggregations, keys=KPI_SERIES_KEYS, label=label
    )


def sum_by_month_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each KPI series by month, labelled with the first day of the month."""
    return _sum_readings_by_month(scan_table(spark, data_dir), "floor")


def sum_by_month_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each KPI series by month, labelled with the first day of the next month."""
    return _sum_readings_by_month(scan_table(spark, data_dir), "ceiling")


def sum_by_month_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each KPI series by date rounded to the nearest month start."""
    return _sum_readings_by_month(scan_table(spark, data_dir), "round")


def sum_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each KPI series by month, labelled with the last day of the month."""
    by_next_month = sum_by_month_ceiling(spark, data_dir)
    return by_next_month.withColumn(
        "observed_on", sl.subtract_period("observed_on", "1 day")
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in each column of the KPI readings, per metric."""
    return sl.missing_profile(scan_table(spark, data_dir), keys=["metric"])


def left_join_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily opt-ins to traffic, matching dates to midnight timestamps; null times also match."""
    return sl.join_by_time(
        count_by_day(spark, data_dir), daily_traffic(spark, data_dir), keys=SITE_KEYS
    )


def pad_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily unsubscribes per site, zero-filling gaps between its first and last dates."""
    return sl.pad_by_time(
        _count_unsubs(read_table(spark, data_dir, "optins"), "day"),
        keys=SITE_KEYS,
        fill=0,
    )


def pad_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad daily opt-ins back to June 2018 so that all sites share a start date."""
    return pad_optins(count_by_day(spark, data_dir), start=REPORTING_START)


def pad_upsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample raw revenue to daily, adding a null-revenue row for each missing day since June 2018."""
    revenue = read_table(spark, data_dir, "revenue_weekly")
    return sl.pad_rows_by_time(revenue, "day", keys=SITE_KEYS, start=REPORTING_START)


def spread_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 1/7 of each week's opt-ins to each day, from a site's first to its last week start."""
    padded = sl.pad_by_time(
        sl.drop_missing(weekly_optins(spark, data_dir)), "day", keys=SITE_KEYS
    )
    return sl.spread_over_period(padded, "optins", "week", parts=7, keys=SITE_KEYS)


def month_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the monthly mean of its series to each KPI reading."""
    aggregations = {"reading_mean": sl.mean("reading")}
    return sl.mutate_by_time(
        scan_table(spark, data_dir), "month", aggregations, keys=KPI_SERIES_KEYS
    )


def multi_month_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean and median per site and quarter to the weekly opt-in counts."""
    aggregations = {
        "optins_mean": sl.mean("optins"),
        "optins_median": sl.median("optins"),
    }
    return sl.mutate_by_time(
        weekly_optins(spark, data_dir), "3 months", aggregations, keys=SITE_KEYS
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert padded daily opt-ins to per-site z-scores."""
    return sl.standardize(
        daily_optins_padded(spark, data_dir), "optins", keys=SITE_KEYS
    )


def log1p_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``ln(1 + x)`` to daily traffic; negative totals become null."""
    return sl.mutate_across(daily_traffic(spark, data_dir), MEASURE_RANGE, log1p)


def parse_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the traffic revisions' ``date_hour`` strings to timestamps; malformed values become null."""
    return sl.parse_hours(
        read_table(spark, data_dir, "traffic_revisions"), "date_hour", into="date_hour"
    )


def add_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset each member change timestamp by 36 hours and by one month."""
    return read_table(spark, data_dir, "optin_changes").select(
        "change_id",
        "changed_at",
        sl.add_period("changed_at", "36 hours").alias("plus_36_hours"),
        sl.add_period("changed_at", "1 month").alias("plus_month"),
    )


def subtract_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add prior-quarter and prior-year dates to each reading for period-over-period comparisons."""
    return scan_table(spark, data_dir).withColumns(
        {
            "quarter_earlier": sl.subtract_period("observed_on", "1 quarter"),
            "year_earlier": sl.subtract_period("observed_on", "1 year"),
        }
    )


def epoch_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each member change's timestamp to epoch seconds and its opt-in date to epoch days."""
    changes = read_table(spark, data_dir, "optin_changes")
    time_fields = (changes.schema[name] for name in ("changed_at", "optin_time"))
    return changes.select(
        "change_id",
        *(sl.epoch_number(f.name, f.dataType).alias(f.name) for f in time_fields),
    )


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opt-ins per site and day of the week."""
    weekday = sl.weekday_label("optin_time").alias("weekday")
    weekday_num = sl.weekday_number("optin_time").alias("weekday_number")
    return (
        count_by_day(spark, data_dir)
        .groupBy(*SITE_KEYS, weekday, weekday_num)
        .agg(F.sum("optins").alias("optins"))
    )


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the next two months of revenue dates at each site's inferred frequency."""
    return sl.future_frame(
        read_table(spark, data_dir, "revenue_weekly"), "2 months", keys=SITE_KEYS
    )


def series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one daily traffic series per site and measure, sorted for plotting and excluding null dates."""
    points = sl.drop_missing(pivot_longer(spark, data_dir), "date_hour")
    return sl.series_lines(points, "value", keys=[*SITE_KEYS, "name"])


def series_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a smoothed trend to weekly opt-ins, fitted over each site's full history."""
    return sl.smooth(
        sl.drop_missing(weekly_optins(spark, data_dir)), "optins", keys=SITE_KEYS
    )


def _compute_optin_lag_correlations(daily_optins: DataFrame) -> DataFrame:
    return sl.lag_correlations(daily_optins, "optins", keys=SITE_KEYS)


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation (ACF) of daily opt-ins per site, for lags up to 1,000 days."""
    return _compute_optin_lag_correlations(daily_optins_padded(spark, data_dir)).drop(
        "pacf"
    )


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of daily opt-ins per site, for lags up to 1,000 days."""
    return _compute_optin_lag_correlations(daily_optins_padded(spark, data_dir)).drop(
        "acf"
    )


def cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each site's daily unsubscribes with opt-ins and confirmations lagged up to 1,000 days."""
    activity = member_activity_daily(spark, data_dir)
    return sl.cross_correlations(
        activity, "unsubs", ["optins", "confirms"], keys=SITE_KEYS
    )
