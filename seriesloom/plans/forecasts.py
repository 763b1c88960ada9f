"""Per-site page view models. Days with a null total are excluded from training, and gaps are not filled."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    when,
)

from seriesloom.functions.clock import HOURS_PER_WEEK, WEEKDAYS, hour_of_week
from seriesloom.operators.autoregression import Autoregression
from seriesloom.operators.forecast import SeasonalTrend
from seriesloom.operators.holidays import flag_holidays
from seriesloom.operators.index import future_frame
from seriesloom.operators.outliers import robust_weekday_trend
from seriesloom.operators.padding import pad_by_time
from seriesloom.operators.smoothing import decompose_by_weekday
from seriesloom.plans.prepare import (
    CALENDAR_YEARS,
    FORECAST_HORIZON,
    HOLDOUT_START,
    PAGE_VIEW_MODEL,
    SITE_KEYS,
    traffic_date_to_date_hour,
    history_and_forecast,
    page_views_by_day,
    parse_traffic_dates,
    parse_traffic_hours,
)
from seriesloom.sources.exports import read_table

# Log-scale threshold: a day within about 25% of its fitted value is an inlier.
MAX_INLIER_LOG_RESIDUAL = 0.25

# A perfect fit has zero-width intervals, which must still cover the actuals despite rounding error.
ROUNDING_TOLERANCE = 1e-6


def _daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views_by_day(read_table(spark, data_dir, "traffic_hourly"))


def traffic_future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per day for the two months after each site's last traffic date."""
    traffic = parse_traffic_dates(read_table(spark, data_dir, "traffic_hourly"))
    future = future_frame(
        traffic, FORECAST_HORIZON, by="day", keys=SITE_KEYS, time_col="traffic_date"
    )
    return traffic_date_to_date_hour(future)


def trend_weekday_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily page view slope and per-weekday levels as of its last training day."""
    models = PAGE_VIEW_MODEL.fit(_daily_page_views(spark, data_dir))
    return PAGE_VIEW_MODEL.coefficients(models).select(
        *SITE_KEYS,
        element_at(lit(list(WEEKDAYS)), col("season")).alias("weekday"),
        col("train_rows").alias("train_days"),
        "slope",
        "level",
    )


def trend_weekday_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's page views for the next two months from trend and weekday seasonality."""
    models = PAGE_VIEW_MODEL.fit(_daily_page_views(spark, data_dir))
    return traffic_date_to_date_hour(PAGE_VIEW_MODEL.forecast(models, FORECAST_HORIZON))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily page views (``actual``) followed by a two-month forecast (``prediction``)."""
    return history_and_forecast(_daily_page_views(spark, data_dir))


def forecast_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-month forecast with each day's standard error, for building prediction intervals."""
    daily = _daily_page_views(spark, data_dir)
    models = PAGE_VIEW_MODEL.with_residual_variance(PAGE_VIEW_MODEL.fit(daily), daily)
    return traffic_date_to_date_hour(PAGE_VIEW_MODEL.forecast(models, FORECAST_HORIZON))


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout coverage of each site's 95% prediction intervals.

    Models are fitted on days before 2020 and evaluated on the rest. Coverage well below 0.95
    means the site's standard errors are underestimated and unreliable for planning.
    """
    daily = _daily_page_views(spark, data_dir)
    is_holdout = col("traffic_date") >= HOLDOUT_START
    # Null out holdout values instead of filtering rows so training and testing share one scan.
    training = daily.withColumn("page_views", when(~is_holdout, col("page_views")))
    models = PAGE_VIEW_MODEL.with_residual_variance(
        PAGE_VIEW_MODEL.fit(training), training
    )

    is_test_day = is_holdout & isnotnull("page_views")
    half_width = when(is_test_day, NormalDist().inv_cdf(0.975) * col("standard_error"))
    is_covered = (
        F.abs(col("page_views") - col("prediction")) <= half_width + ROUNDING_TOLERANCE
    )
    return (
        PAGE_VIEW_MODEL.predict(daily, models)
        .groupBy(*SITE_KEYS)
        .agg(
            count(is_covered).alias("test_days"),
            avg(is_covered.cast("int")).alias("coverage"),
            avg(2 * half_width).alias("mean_width"),
        )
        .filter("test_days > 0")
    )


def forecast_with_correlated_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily forecast errors from 2020 on, with and without autoregressive residual correction.

    Both the trend and the AR model of its residuals are fitted only on days before 2020. Sites with too little
    history to fit a trend are excluded.
    """
    daily = _daily_page_views(spark, data_dir)
    views = col("page_views")
    is_holdout = col("traffic_date") >= HOLDOUT_START
    trend_models = PAGE_VIEW_MODEL.fit(
        daily.withColumn("page_views", when(~is_holdout, views))
    )
    scored = PAGE_VIEW_MODEL.predict(daily, trend_models).withColumn(
        "plain_error", views - col("prediction")
    )

    autoregression = Autoregression("residual", "traffic_date", SITE_KEYS)
    ar_models = autoregression.fit(
        scored.withColumn("residual", when(~is_holdout, col("plain_error")))
    )
    holdout = autoregression.predict(
        scored.filter(when(is_holdout, views).isNotNull()), ar_models
    )
    corrected = col("prediction") + col("correction")
    result_cols = [
        corrected.alias("prediction"),
        (views - corrected).alias("ar_error"),
        "plain_error",
    ]
    return holdout.filter(isnotnull("ar_order")).select(
        *SITE_KEYS, "traffic_date", views, "ar_order", *result_cols
    )


def daily_page_views_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing and null days with page views predicted by the site's model, flagging them as ``imputed``.

    Dropping these days would shift every later lag, and zero-filling would bias the level downward. Imputed
    values are clipped at zero. A day stays null if the site has no model for its weekday.
    """
    daily = _daily_page_views(spark, data_dir)
    scored = PAGE_VIEW_MODEL.predict(
        pad_by_time(daily, keys=SITE_KEYS), PAGE_VIEW_MODEL.fit(daily)
    )
    is_imputed = isnull("page_views") & isnotnull("prediction")
    filled = when(is_imputed, greatest("prediction", lit(0.0))).otherwise(
        col("page_views")
    )
    return scored.select(
        *SITE_KEYS,
        "traffic_date",
        filled.alias("page_views"),
        is_imputed.alias("imputed"),
    )


def forecast_with_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-month forecast with an exchange holiday effect, where one can be estimated from history."""
    model = replace(PAGE_VIEW_MODEL, regressors=["is_holiday"])
    add_holidays = partial(flag_holidays, time_col="traffic_date", years=CALENDAR_YEARS)
    models = model.fit(add_holidays(_daily_page_views(spark, data_dir)))
    forecast = model.forecast(models, FORECAST_HORIZON, add_regressors=add_holidays)
    effect = get("effects", 0).alias("holiday_effect")
    return traffic_date_to_date_hour(
        forecast.select(*SITE_KEYS, "traffic_date", "is_holiday", effect, "prediction")
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each site's two-month forecast, using every past month start as a forecast origin."""
    folds = PAGE_VIEW_MODEL.backtest(
        _daily_page_views(spark, data_dir), horizon_months=2
    )
    return folds.withColumnsRenamed(
        {"train_rows": "train_days", "test_rows": "test_days"}
    )


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's hourly page views for two months from trend and hour-of-week seasonality.

    Hours without rows count as 0 in training. A site needs more than a week of history to estimate a slope.
    """
    model = SeasonalTrend("page_views", "hour_start", SITE_KEYS, season=hour_of_week)
    hourly = parse_traffic_hours(read_table(spark, data_dir, "traffic_hourly"))
    models = model.fit_on_grid(hourly, "hour", cycle=HOURS_PER_WEEK)
    return model.forecast(models, FORECAST_HORIZON, by="hour")


def robust_trend_weekday_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust trend and weekday model to log page views, downweighting promotion spikes."""
    daily = _daily_page_views(spark, data_dir).filter("page_views >= 0")
    log_views = daily.select(
        *SITE_KEYS, "traffic_date", log1p("page_views").alias("log_views")
    )
    return robust_weekday_trend(
        log_views, "log_views", threshold=MAX_INLIER_LOG_RESIDUAL, keys=SITE_KEYS
    )


def trend_weekday_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily page views into trend, weekday effect and remainder, for sites with at least 14 days."""
    return decompose_by_weekday(
        _daily_page_views(spark, data_dir), "page_views", keys=SITE_KEYS
    )
