"""Transformations from raw exports to per-site time series, shared by queries, jobs and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, log1p, when

from seriesloom.functions.aggregates import row_count, total
from seriesloom.functions.periods import DateLike, DateSpan
from seriesloom.operators.columns import (
    Columns,
    across,
    bind_rows,
    column_range,
    drop_missing,
    mutate_across,
    parse_days,
    parse_hours,
    resolve_columns,
)
from seriesloom.operators.forecast import SeasonalTrend
from seriesloom.operators.joins import align_by_time
from seriesloom.operators.lags import lag_correlations
from seriesloom.operators.padding import pad_by_time, spread_over_period
from seriesloom.operators.partitioning import repartition_by_keys, estimate_task_count
from seriesloom.operators.resample import summarise_by_time

SITE_KEYS = ("site_id",)
MEASURES = ("page_views", "organic_searches", "sessions")
MEASURE_RANGE = column_range("page_views", "sessions")
FEATURE_RANGE = column_range("optins", "sessions")

# Common start month for series that are compared across sources.
REPORTING_START = "2018-06"

# First and last year of the business calendar.
CALENDAR_YEARS = (2011, 2021)

# Models evaluated on the holdout set train only on data before this date.
HOLDOUT_START = "2020-01-01"

FORECAST_HORIZON = "2 months"
PAGE_VIEW_MODEL = SeasonalTrend("page_views", "traffic_date", SITE_KEYS)

# Each weekly row expands to seven daily rows; padding before a site's first sale roughly doubles that.
_DAYS_PER_REVENUE_ROW = 14


def count_optins(
    optins_df: DataFrame, by: str = "day", keys: Sequence[str] = SITE_KEYS
) -> DataFrame:
    """Count member rows per key and ``optin_time`` period; null dates are grouped under a null period."""
    return summarise_by_time(
        optins_df, by, {"optins": row_count()}, keys=keys, time_col="optin_time"
    )


def pad_optins(daily_counts_df: DataFrame, start: DateLike | None = None) -> DataFrame:
    """Drop null dates from the daily counts and zero-fill missing days, from ``start`` if given."""
    return pad_by_time(
        drop_missing(daily_counts_df, "optin_time"), keys=SITE_KEYS, fill=0, start=start
    )


def log_optins_by_day(optins_df: DataFrame) -> DataFrame:
    """Return each site's padded daily series with ``log_optins = ln(1 + optins)``."""
    return pad_optins(count_optins(optins_df)).select(
        *SITE_KEYS, "optin_time", log1p("optins").alias("log_optins")
    )


def with_calendar_code(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add the ``calendar_code`` of each row's site; null for an unknown site."""
    return df.join(
        sites_df.select(*SITE_KEYS, "calendar_code"), list(SITE_KEYS), "left"
    )


def parse_traffic_hours(traffic_df: DataFrame) -> DataFrame:
    """Parse ``date_hour`` into ``hour_start``, dropping rows that fail to parse."""
    return drop_missing(
        parse_hours(traffic_df, "date_hour", "hour_start"), "hour_start"
    )


def parse_traffic_dates(traffic_df: DataFrame) -> DataFrame:
    """Parse ``date_hour`` into ``traffic_date``, dropping rows that fail to parse."""
    return drop_missing(
        parse_days(traffic_df, "date_hour", "traffic_date"), "traffic_date"
    )


def sum_by_traffic_date(
    traffic_df: DataFrame, measures: Columns = MEASURE_RANGE
) -> DataFrame:
    """Sum measures per site and ``traffic_date``; a sum is null if any of its inputs is null."""
    aggs = across(traffic_df, measures, total)
    return summarise_by_time(
        traffic_df, "day", aggs, keys=SITE_KEYS, time_col="traffic_date"
    )


def traffic_by_day(
    traffic_df: DataFrame, measures: Columns = MEASURE_RANGE
) -> DataFrame:
    """Sum the raw traffic export by day; unparseable hours are grouped into one null-date row per site."""
    return sum_by_traffic_date(
        parse_days(traffic_df, "date_hour", "traffic_date"), measures
    )


def page_views_by_day(traffic_df: DataFrame) -> DataFrame:
    """Sum page views per site and day, excluding rows with an unparseable hour."""
    return sum_by_traffic_date(parse_traffic_dates(traffic_df), "page_views")


def traffic_date_to_date_hour(daily_traffic_df: DataFrame) -> DataFrame:
    """Rename ``traffic_date`` to the export's ``date_hour`` and cast it to a midnight timestamp."""
    renamed_df = daily_traffic_df.withColumnRenamed("traffic_date", "date_hour")
    return renamed_df.withColumn("date_hour", col("date_hour").cast("timestamp_ntz"))


def revenue_by_month(revenue_df: DataFrame, label: str = "floor") -> DataFrame:
    """Sum revenue per site and month; a month is null if any of its values is missing."""
    return summarise_by_time(
        revenue_df, "month", {"revenue": total("revenue")}, keys=SITE_KEYS, label=label
    )


def revenue_by_day(
    revenue_df: DataFrame, start: DateLike = REPORTING_START
) -> DataFrame:
    """Upsample weekly revenue to daily from ``start`` to each site's last date, at one seventh per day.

    The partition count is based on the daily rows generated and sorted, not on the much smaller input.
    """
    aggs = {"revenue": total("revenue", skip_missing=True)}
    totals_df = summarise_by_time(
        drop_missing(revenue_df, "purchased_at"), "day", aggs, keys=SITE_KEYS
    )
    partitioned_df = repartition_by_keys(
        totals_df, SITE_KEYS, estimate_task_count(revenue_df, _DAYS_PER_REVENUE_ROW)
    )
    padded_df = pad_by_time(partitioned_df, keys=SITE_KEYS, start=start)
    return spread_over_period(padded_df, "revenue", "week", parts=7, keys=SITE_KEYS)


def join_active_days(
    daily_counts_df: DataFrame,
    daily_traffic_df: DataFrame,
    start: DateLike = REPORTING_START,
) -> DataFrame:
    """Return the rows of :func:`join_traffic` that have opt-ins or traffic.

    Complete-case analyses use this directly, since they would drop the remaining padded days anyway.
    """
    joined_df = align_by_time(
        drop_missing(daily_counts_df, "optin_time"), daily_traffic_df, keys=SITE_KEYS
    )
    day = col("optin_time")
    has_optins = isnotnull("optins")
    last_optin = F.max(when(has_optins, day)).over(Window.partitionBy(*SITE_KEYS))
    return (
        joined_df.withColumn("last_optin", last_optin)
        .filter(
            has_optins | day.between(DateSpan.of(start).first.date(), col("last_optin"))
        )
        .drop("last_optin")
        .fillna(0, "optins")
    )


def join_traffic(
    daily_counts_df: DataFrame,
    daily_traffic_df: DataFrame,
    start: DateLike = REPORTING_START,
) -> DataFrame:
    """Return each site's daily opt-ins, padded from ``start`` and left-joined to daily traffic."""
    return pad_by_time(
        join_active_days(daily_counts_df, daily_traffic_df, start),
        keys=SITE_KEYS,
        fill={"optins": 0},
        start=start,
    )


def log_features(
    joined_df: DataFrame, columns: Columns = FEATURE_RANGE, times: int = 2
) -> DataFrame:
    """Drop rows with missing or negative values, then apply ``ln(1 + x)`` the given number of ``times``.

    One pass compresses the scale of counts; a second also keeps single spikes from dominating correlations.
    """
    min_value = least(lit(0), *resolve_columns(joined_df, columns))
    features_df = drop_missing(joined_df, columns).filter(min_value == 0)
    for _ in range(times):
        features_df = mutate_across(features_df, columns, log1p)
    return features_df


def compute_lag_diagnostics(features_df: DataFrame) -> DataFrame:
    """Compute opt-in autocorrelation and cross-correlation with lagged traffic, per site and lag."""
    return lag_correlations(features_df, "optins", MEASURE_RANGE, keys=SITE_KEYS)


def history_and_forecast(daily_traffic_df: DataFrame) -> DataFrame:
    """Union actual daily page views with their forecast, labelling each row in the ``type`` column."""
    history_df = drop_missing(daily_traffic_df, "traffic_date").select(
        *SITE_KEYS, "traffic_date", "page_views"
    )
    forecast_df = PAGE_VIEW_MODEL.forecast(
        PAGE_VIEW_MODEL.fit(history_df), FORECAST_HORIZON
    )
    combined_df = bind_rows(
        history_df.withColumn("type", lit("actual")),
        forecast_df.withColumnRenamed("prediction", "page_views").withColumn(
            "type", lit("prediction")
        ),
    )
    return traffic_date_to_date_hour(combined_df)
