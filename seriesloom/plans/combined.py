"""Queries that join opt-ins, traffic and revenue and analyse their relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, inline, lit, struct

from seriesloom.functions.aggregates import nan_to_null
from seriesloom.operators.columns import (
    across,
    bind_rows,
    drop_missing,
    resolve_columns,
)
from seriesloom.operators.joins import join_latest
from seriesloom.operators.lags import cross_correlations, strongest_lags
from seriesloom.operators.moving import MovingWindow
from seriesloom.operators.padding import pad_by_time
from seriesloom.operators.profile import missing_profile, standardize_series
from seriesloom.operators.regression import fit_regression
from seriesloom.operators.resample import summarise_by_time
from seriesloom.operators.smoothing import smooth
from seriesloom.plans.prepare import (
    FEATURE_RANGE,
    MEASURE_RANGE,
    MEASURES,
    SITE_KEYS,
    join_active_days,
    count_optins,
    compute_lag_diagnostics,
    join_traffic,
    log_features,
    pad_optins,
    parse_traffic_dates,
    traffic_by_day,
)
from seriesloom.sources.exports import read_table

EXPORT_TABLES = ("optins", "traffic_hourly", "revenue_weekly")


def _daily_optins_and_traffic(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    optins = read_table(spark, data_dir, "optins")
    traffic = read_table(spark, data_dir, "traffic_hourly")
    return count_optins(optins), traffic_by_day(traffic)


def optins_traffic_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join daily traffic onto each site's daily opt-ins, padded from June 2018."""
    return join_traffic(*_daily_optins_and_traffic(spark, data_dir))


def joined_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per site in each column of :func:`optins_traffic_joined`."""
    return missing_profile(optins_traffic_joined(spark, data_dir), keys=SITE_KEYS)


def export_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and NaN values in each column of the three raw exports."""
    profiles = {
        name: missing_profile(read_table(spark, data_dir, name))
        for name in EXPORT_TABLES
    }
    return bind_rows(
        *(
            profile.select(lit(name).alias("table_name"), "*")
            for name, profile in profiles.items()
        )
    )


def joined_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``ln(1 + ln(1 + x))`` to each feature in the complete rows of :func:`optins_traffic_joined`."""
    return log_features(join_active_days(*_daily_optins_and_traffic(spark, data_dir)))


def standardized_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``ln(1 + x)`` to the complete joined rows, then standardize each feature per site."""
    features = log_features(
        join_active_days(*_daily_optins_and_traffic(spark, data_dir)), times=1
    )
    return standardize_series(features, FEATURE_RANGE, keys=SITE_KEYS)


def joined_feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's log features and their smoothed trends in long format for plotting.

    The features share the same dates, so they are smoothed in wide format and then unpivoted.
    """
    features = joined_log_features(spark, data_dir)
    trend_cols = {
        name: f"{name}_trend" for name in resolve_columns(features, FEATURE_RANGE)
    }
    feature_structs = [
        struct(
            lit(name).alias("name"),
            col(name).alias("value"),
            col(trend_col).alias("trend"),
        )
        for name, trend_col in trend_cols.items()
    ]
    unpivoted = smooth(features, trend_cols, keys=SITE_KEYS).select(
        "*", inline(array(*feature_structs))
    )
    return unpivoted.select(*SITE_KEYS, "name", "optin_time", "value", "trend")


def lag_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF and PACF of log opt-ins and their cross-correlation with traffic, per site and lag."""
    return compute_lag_diagnostics(joined_log_features(spark, data_dir))


def traffic_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each traffic measure with opt-ins ``lag`` rows later, per site and lag."""
    features = joined_log_features(spark, data_dir)
    return cross_correlations(features, "optins", MEASURE_RANGE, keys=SITE_KEYS)


def strongest_traffic_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lag with the highest cross-correlation with opt-ins, per site and traffic measure."""
    best_lags = strongest_lags(
        joined_log_features(spark, data_dir), "optins", MEASURE_RANGE, keys=SITE_KEYS
    )
    return best_lags.withColumnsRenamed(
        {"unlagged_ccf": "same_day_ccf", "row_count": "day_count"}
    )


def optins_traffic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of log opt-ins on the three log traffic measures for each site."""
    models = fit_regression(
        joined_log_features(spark, data_dir), "optins", MEASURE_RANGE, keys=SITE_KEYS
    )
    return models.withColumnRenamed("row_count", "day_count")


def weekly_site_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate opt-ins, traffic and revenue to a gap-free weekly series per site, ignoring missing values.

    The sources are unioned before aggregation, which aligns them without an outer join.
    """
    optins, traffic, revenue = (
        read_table(spark, data_dir, name) for name in EXPORT_TABLES
    )
    unioned = bind_rows(
        optins.select(
            *SITE_KEYS, col("optin_time").alias("week_start"), lit(1).alias("optins")
        ),
        parse_traffic_dates(traffic).select(
            *SITE_KEYS, col("traffic_date").alias("week_start"), *MEASURES
        ),
        revenue.select(
            *SITE_KEYS,
            col("purchased_at").alias("week_start"),
            nan_to_null("revenue").alias("revenue"),
        ),
    )
    aggregations = {
        "optins": count("optins"),
        **across(unioned, [*MEASURES, "revenue"], F.sum),
    }
    weekly = summarise_by_time(
        drop_missing(unioned, "week_start"), "week", aggregations, keys=SITE_KEYS
    )
    return pad_by_time(weekly, "week", keys=SITE_KEYS, fill={"optins": 0})


def moving_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 28-day means and correlation of log opt-ins and page views, and the opt-in median."""
    window = MovingWindow("optin_time", days=28, keys=SITE_KEYS)
    return joined_log_features(spark, data_dir).select(
        *SITE_KEYS,
        "optin_time",
        window.row_count().alias("day_count"),
        window.mean("optins").alias("optins_mean"),
        window.median("optins").alias("optins_median"),
        window.mean("page_views").alias("page_views_mean"),
        window.correlation("optins", "page_views").alias("correlation"),
    )


def optins_with_latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each site's padded daily opt-ins to the latest reading of each of its KPIs."""
    daily = pad_optins(count_optins(read_table(spark, data_dir, "optins")))
    kpis = read_table(spark, data_dir, "kpi_readings").select(
        *SITE_KEYS, "metric", "observed_on", "reading"
    )
    joined = join_latest(
        daily,
        drop_missing(kpis, ["observed_on", "reading"]),
        keys=SITE_KEYS,
        each=["metric"],
    )
    age_days = datediff("optin_time", "observed_on").alias("age_days")
    return joined.select(
        *SITE_KEYS, "optin_time", "metric", "optins", "observed_on", "reading", age_days
    )
