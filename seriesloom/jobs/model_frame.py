"""Publish a single feature table for training and scoring daily opt-in models.

``model_frame`` contains each site's ``actual`` days followed by two months of ``future`` days. Every feature
is available for both, since all lags exceed the forecast horizon. ``target_scales`` contains the statistics
needed to convert a predicted target back to opt-ins. Both are plain Parquet in the output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    expm1,
    isnotnull,
    lit,
    try_divide,
    when,
)

from seriesloom.functions.aggregates import sample_stddev
from seriesloom.functions.clock import weekday_label
from seriesloom.operators.columns import bind_rows
from seriesloom.operators.holidays import tag_custom_holidays
from seriesloom.operators.index import future_frame
from seriesloom.operators.joins import align_by_time
from seriesloom.operators.moving import MovingWindow
from seriesloom.operators.partitioning import estimate_task_count
from seriesloom.operators.ranges import flag_in_ranges
from seriesloom.plans import prepare
from seriesloom.plans.prepare import FORECAST_HORIZON, SITE_KEYS
from seriesloom.plans.promotions import parse_promotion_bounds
from seriesloom.sources.exports import fingerprint_files, read_export, read_table
from seriesloom.sources.folders import join_path, store, write_once

# The smallest whole number of weeks beyond the horizon, so lagged values fall on the same weekday.
LAG_DAYS = 63
ROLLING_MEAN_DAYS = 28


def publish_frame(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write each site's actual and future days with a standardized target, lags, weekday, holidays and promotions."""
    optins = read_export(spark, data_dir, "optins", [*SITE_KEYS, "optin_time"])
    optins_fingerprint = fingerprint_files(spark, data_dir, "optins")
    history = store(
        prepare.log_optins_by_day(optins),
        join_path(output_dir, "log_optins"),
        origin=optins_fingerprint,
    )
    moments = history.groupBy(*SITE_KEYS).agg(
        avg("log_optins").alias("mean"), sample_stddev("log_optins").alias("sd")
    )
    scales = store(
        moments, join_path(output_dir, "target_scales"), origin=optins_fingerprint
    )

    target = try_divide(col("log_optins") - col("mean"), "sd").alias("target")
    actual = history.join(scales, list(SITE_KEYS)).select(
        *SITE_KEYS, "optin_time", lit(False).alias("is_future"), target
    )
    future = future_frame(
        history, FORECAST_HORIZON, by="day", keys=SITE_KEYS
    ).withColumn("is_future", lit(True))
    features_fingerprint = fingerprint_files(
        spark, data_dir, "traffic_hourly", "promotions", "sites", "holiday_calendars"
    )
    # The stored history is mostly zeros, so the export's size is a better proxy for its row count than its own size.
    frame = _with_features(
        spark, data_dir, bind_rows(actual, future), estimate_task_count(optins)
    )
    write_once(
        frame,
        join_path(output_dir, "model_frame"),
        origin=f"{optins_fingerprint}; {features_fingerprint}",
    )


def read_model_frame(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published ``model_frame`` table."""
    return spark.read.parquet(join_path(output_dir, "model_frame"))


def inverse_transform_optins(df: DataFrame, column: str, output_dir: str) -> DataFrame:
    """Convert a column from the target scale back to opt-ins. A site with no variance gets its constant value."""
    scales = df.sparkSession.read.parquet(join_path(output_dir, "target_scales")).toDF(
        *SITE_KEYS, "_mean", "_sd"
    )
    deviation = when(col("_sd") > 0, col(column) * col("_sd")).otherwise(0.0)
    restored = df.join(scales, list(SITE_KEYS), "left").withColumn(
        column, expm1(col("_mean") + deviation)
    )
    return restored.select(*df.columns)


def _with_features(
    spark: SparkSession, data_dir: str, daily_df: DataFrame, tasks: int
) -> DataFrame:
    traffic = read_export(
        spark, data_dir, "traffic_hourly", [*SITE_KEYS, "date_hour", "page_views"]
    )
    lagged_traffic = prepare.page_views_by_day(traffic).withColumn(
        "traffic_date", date_add("traffic_date", LAG_DAYS)
    )
    tasks = max(tasks, estimate_task_count(traffic))
    with_traffic = align_by_time(
        daily_df, lagged_traffic, keys=SITE_KEYS, tasks=tasks
    ).filter(isnotnull("is_future"))
    bounds = parse_promotion_bounds(read_table(spark, data_dir, "promotions")).filter(
        "readable"
    )
    lags = {
        name: MovingWindow("optin_time", window_size, SITE_KEYS, lag=LAG_DAYS).mean(
            "target", complete=True
        )
        for name, window_size in (
            ("target_lag", 1),
            ("target_lag_mean", ROLLING_MEAN_DAYS),
        )
    }
    with_lags = flag_in_ranges(
        with_traffic, bounds, keys=SITE_KEYS, flag_col="is_promoted", tasks=tasks
    ).withColumns(lags)
    with_calendar = prepare.with_calendar_code(
        with_lags, read_table(spark, data_dir, "sites")
    )
    return tag_custom_holidays(
        with_calendar, read_table(spark, data_dir, "holiday_calendars")
    ).select(
        *SITE_KEYS,
        "optin_time",
        when(col("is_future"), "future").otherwise("actual").alias("type"),
        "target",
        *lags,
        col("page_views").alias("page_views_lag"),
        weekday_label("optin_time").alias("weekday"),
        "is_holiday",
        col("is_promoted").cast("int"),
    )
