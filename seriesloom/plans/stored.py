"""Query wrappers that run each batch or streaming job in a new directory and return its persisted output.

The directory is created under ``spark.checkpoint.dir``. To persist a table across runs, call the job
directly with an output directory, or use the CLI.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    col,
    size,
    when,
)

from seriesloom.jobs import (
    best_models,
    build,
    forecast_runs,
    holiday_features,
    loads,
    members,
    model_frame,
    panel,
    pooled_model,
    revisions,
    site_models,
    traffic_model,
)
from seriesloom.operators.filters import filter_by_time
from seriesloom.plans.combined import joined_log_features
from seriesloom.plans.prepare import HOLDOUT_START
from seriesloom.sources.folders import join_path, new_workspace_path, store
from seriesloom.streaming import jobs as streams
from seriesloom.streaming.runner import LiveTable, StreamRun


def build_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the ten main outputs, and return the size and date range of each."""
    return build.build_series(spark, data_dir, new_workspace_path(spark, "series"))


def load_optin_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the member export and count the accepted and rejected rows per site and outcome."""
    return loads.load_optins(
        spark, data_dir, new_workspace_path(spark, "optin-load")
    ).report


def load_traffic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the traffic export and return the typed table, deduplicated by site and hour."""
    return loads.load_traffic(
        spark, data_dir, new_workspace_path(spark, "traffic-load")
    ).accepted


def merge_optin_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches of inserts, updates and deletes into the member table and return it."""
    return members.merge_members(spark, data_dir, new_workspace_path(spark, "members"))


def refresh_daily_optins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the padded daily opt-ins with each batch of member changes and return them."""
    return members.refresh_optins(
        spark, data_dir, new_workspace_path(spark, "daily-optins")
    )


def upsert_traffic_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving hourly revisions and return the updated daily traffic totals."""
    return revisions.revise_traffic(
        spark, data_dir, new_workspace_path(spark, "revised-traffic")
    )


def scheduled_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of monthly page-view forecasts, each trained on traffic received before its run date."""
    return forecast_runs.run_due_forecasts(
        spark, data_dir, new_workspace_path(spark, "forecast-runs"), until=date.max
    )


def publish_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all months of the daily panel, rebuild December 2019 and read the panel back."""
    output_dir = new_workspace_path(spark, "panel")
    panel.publish_panel(spark, data_dir, output_dir)
    panel.rebuild_month(spark, data_dir, output_dir, "2019-12")
    return panel.read_panel(spark, output_dir)


def pooled_optins_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a pooled model of all sites' log opt-ins before 2020, then score the holdout period."""
    output_dir = new_workspace_path(spark, "optins-model")
    features = store(
        joined_log_features(spark, data_dir), join_path(output_dir, "features")
    )
    pooled_model.train_optins_model(features, output_dir, before=HOLDOUT_START)
    return pooled_model.score_optins(
        filter_by_time(features, HOLDOUT_START), output_dir
    )


def formula_traffic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a formula model of hourly log page views before 2020, then score the holdout period."""
    output_dir = new_workspace_path(spark, "traffic-model")
    traffic_model.train_traffic_model(spark, data_dir, output_dir)
    return traffic_model.score_traffic(spark, data_dir, output_dir)


def site_formula_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two months of daily page views from saved per-site models with weekday trends and holiday effects."""
    output_dir = new_workspace_path(spark, "site-models")
    site_models.train_site_models(spark, data_dir, output_dir)
    return site_models.forecast_sites(spark, output_dir)


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two months of opt-ins per site from the saved model that scored best on an eight-week holdout."""
    output_dir = new_workspace_path(spark, "best-models")
    best_models.select_optin_models(spark, data_dir, output_dir)
    return best_models.forecast_optins(spark, output_dir)


def publish_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the feature table covering each site's opt-in history and forecast horizon."""
    output_dir = new_workspace_path(spark, "model-frame")
    model_frame.publish_frame(spark, data_dir, output_dir)
    return model_frame.read_model_frame(spark, output_dir)


def site_holiday_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opt-ins with the persisted user-defined holiday flags as a bit string, plus a holiday count."""
    output_dir = new_workspace_path(spark, "holiday-signature")
    holiday_features.publish_holiday_signature(spark, data_dir, output_dir)
    flagged, flag_cols = holiday_features.read_holiday_signature(spark, output_dir)
    daily = flagged.withColumn(
        "flags", array(*flag_cols.values()).cast("array<int>")
    ).drop(*flag_cols.values())
    bit_string = array_join(col("flags").cast("array<string>"), "")
    # Casting every flag to a string is expensive, so use a constant all-zero signature for non-holidays.
    signature = when(array_contains("flags", 1), bit_string).otherwise(
        "0" * len(flag_cols)
    )
    return daily.withColumns(
        {"signature": signature, "holiday_count": size(array_remove("flags", 0))}
    ).drop("flags")


def _run_stream_to_completion(
    job: Callable[[StreamRun], LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(
        StreamRun(spark, data_dir, new_workspace_path(spark, job.__name__))
    ).wait()


def stream_daily_optins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct members per site and opt-in date from a stream with at-least-once delivery."""
    return _run_stream_to_completion(streams.keep_daily_optins, spark, data_dir)


def stream_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic totals from a stream, using the latest record for each site and hour."""
    return _run_stream_to_completion(streams.keep_daily_traffic, spark, data_dir)


def stream_closed_traffic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily page views with two days of allowed lateness, counting late rows separately."""
    return _run_stream_to_completion(streams.keep_closed_traffic_days, spark, data_dir)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue totals and means from a stream of weekly rows and late adjustments."""
    return _run_stream_to_completion(streams.keep_monthly_revenue, spark, data_dir)


def stream_optins_traffic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily opt-in counts with daily traffic from the opt-in and traffic streams."""
    return _run_stream_to_completion(streams.keep_optins_with_traffic, spark, data_dir)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page views from 2020 onward with residuals against each site's saved forecast."""
    return _run_stream_to_completion(streams.keep_forecast_errors, spark, data_dir)


def stream_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream per user; late events may extend or merge existing sessions."""
    return streams.user_sessions(
        _run_stream_to_completion(streams.keep_user_activity, spark, data_dir)
    )
