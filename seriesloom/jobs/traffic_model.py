"""Train, save and apply a single formula model of hourly traffic across all sites.

A formula may use ``log_views``, which is ``ln(1 + page_views)``; the site's ``level``, its mean training
``log_views``; the timestamp ``hour_start``; and the categoricals ``weekday``, ``hour`` and ``holiday``. The level
replaces per-site fixed effects, so the model size is independent of the number of sites. In the output
directory, ``site_levels`` is plain Parquet and ``traffic_model`` is the saved model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, hour, lit, log1p, lpad

from seriesloom.functions.aggregates import total
from seriesloom.functions.clock import weekday_label
from seriesloom.functions.periods import DateLike, offset_date
from seriesloom.operators.filters import filter_by_time
from seriesloom.operators.formula import FormulaModel
from seriesloom.operators.holidays import holiday_calendar
from seriesloom.plans.prepare import (
    CALENDAR_YEARS,
    HOLDOUT_START,
    SITE_KEYS,
    parse_traffic_hours,
)
from seriesloom.sources.exports import fingerprint_files, read_export
from seriesloom.sources.folders import (
    join_path,
    is_complete_with_fingerprint,
    materialize,
    store,
)

FORMULA = "log_views ~ level + hour_start + weekday:hour + holiday"


def train_traffic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    formula: str = FORMULA,
    before: DateLike = HOLDOUT_START,
) -> None:
    """Fit a formula to all sites' hourly traffic before a date, and save the model with the site levels.

    Does nothing if the directory already contains this model, and raises an error if it contains a different one.
    """
    data_fingerprint = (
        f"{fingerprint_files(spark, data_dir, 'traffic_hourly')}, before {before}"
    )
    model_dir = join_path(output_dir, "traffic_model")
    model_fingerprint = f"{formula} on {data_fingerprint}"
    if is_complete_with_fingerprint(spark, model_dir, model_fingerprint):
        return
    hourly_df = materialize(
        _read_hourly_log_views(
            spark, data_dir, end=offset_date(before, "day", times=-1)
        ),
        "training-hours",
    )
    levels = hourly_df.groupBy(*SITE_KEYS).agg(avg("log_views").alias("level"))
    train_df = _with_predictors(
        hourly_df,
        store(levels, join_path(output_dir, "site_levels"), origin=data_fingerprint),
    )
    FormulaModel.fit(train_df, formula).save(spark, model_dir, origin=model_fingerprint)


def score_traffic(
    spark: SparkSession, data_dir: str, output_dir: str, since: DateLike = HOLDOUT_START
) -> DataFrame:
    """Score hourly traffic ``since`` a date with the saved model; ``prediction`` is null for unseen sites or categories."""
    model = FormulaModel.load(spark, join_path(output_dir, "traffic_model"))
    hourly_df = _with_predictors(
        _read_hourly_log_views(spark, data_dir, since),
        spark.read.parquet(join_path(output_dir, "site_levels")),
    )
    return model.predict(hourly_df).select(
        *SITE_KEYS, "hour_start", "holiday", "log_views", "prediction"
    )


def _read_hourly_log_views(
    spark: SparkSession,
    data_dir: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Return ``log_views`` for each site and hour whose page view total is non-null and non-negative."""
    traffic = parse_traffic_hours(
        read_export(
            spark, data_dir, "traffic_hourly", [*SITE_KEYS, "date_hour", "page_views"]
        )
    )
    hourly_df = (
        filter_by_time(traffic, start, end)
        .groupBy(*SITE_KEYS, "hour_start")
        .agg(total("page_views").alias("views"))
    )
    return hourly_df.filter("views >= 0").select(
        *SITE_KEYS, "hour_start", log1p("views").alias("log_views")
    )


def _with_predictors(hourly_df: DataFrame, levels: DataFrame) -> DataFrame:
    holidays = holiday_calendar(hourly_df.sparkSession, *map(str, CALENDAR_YEARS))
    holiday_condition = col("hour_start").cast("date") == col("holiday_date")
    categorical_cols = {
        "weekday": weekday_label("hour_start"),
        "hour": lpad(hour("hour_start").cast("string"), 2, "0"),
        "holiday": coalesce("holiday_name", lit("none")),
    }
    joined = hourly_df.join(levels, list(SITE_KEYS), "left").join(
        holidays, holiday_condition, "left"
    )
    return joined.withColumns(categorical_cols).drop(*holidays.columns)
