"""Train, save and apply a separate formula model of daily page views for each site.

A formula may use ``page_views``, the date ``traffic_date``, the categorical ``weekday`` and the 0/1 exchange
holiday flag ``is_holiday``. Days with a null total are excluded from training. In the output directory,
``site_days`` and ``site_models/fits`` are plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesloom.functions.clock import weekday_label
from seriesloom.functions.periods import PeriodLike
from seriesloom.operators.formula import SeriesModels
from seriesloom.operators.holidays import flag_holidays
from seriesloom.operators.index import future_frame
from seriesloom.plans.prepare import (
    CALENDAR_YEARS,
    FORECAST_HORIZON,
    SITE_KEYS,
    page_views_by_day,
)
from seriesloom.sources.exports import fingerprint_files, read_export
from seriesloom.sources.folders import join_path, is_complete_with_fingerprint, store

# Each weekday has its own intercept and trend.
FORMULA = "page_views ~ traffic_date * weekday + is_holiday"


def train_site_models(
    spark: SparkSession, data_dir: str, output_dir: str, formula: str = FORMULA
) -> None:
    """Fit a formula to each site's daily page views, and save the models with their training data.

    Does nothing if the directory already contains these models, and raises an error if it contains different ones.
    """
    data_fingerprint = fingerprint_files(spark, data_dir, "traffic_hourly")
    model_dir = join_path(output_dir, "site_models")
    model_fingerprint = f"{formula} on {data_fingerprint}"
    if is_complete_with_fingerprint(spark, model_dir, model_fingerprint):
        return
    traffic = read_export(
        spark, data_dir, "traffic_hourly", [*SITE_KEYS, "date_hour", "page_views"]
    )
    daily_df = store(
        page_views_by_day(traffic),
        join_path(output_dir, "site_days"),
        origin=data_fingerprint,
    )
    SeriesModels.fit(_with_predictors(daily_df), formula, keys=SITE_KEYS).save(
        spark, model_dir, origin=model_fingerprint
    )


def forecast_sites(
    spark: SparkSession, output_dir: str, horizon: PeriodLike = FORECAST_HORIZON
) -> DataFrame:
    """Forecast the days after each site's last date, with a ``prediction`` wherever it is estimable from the history."""
    models = SeriesModels.load(spark, join_path(output_dir, "site_models"))
    daily_df = spark.read.parquet(join_path(output_dir, "site_days"))
    return models.predict(
        _with_predictors(future_frame(daily_df, horizon, by="day", keys=SITE_KEYS))
    )


def _with_predictors(daily_df: DataFrame) -> DataFrame:
    return flag_holidays(
        daily_df.withColumn("weekday", weekday_label("traffic_date")),
        years=CALENDAR_YEARS,
    )
