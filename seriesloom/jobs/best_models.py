"""Select, persist and apply the best of five candidate models for each site's daily opt-ins.

Writes ``log_optins`` (the series as ``ln(1 + optins)``), ``candidate_errors`` and ``best_models`` to
the output directory. All are plain Parquet, and an interrupted run resumes from the first missing output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1

from seriesloom.functions.periods import PeriodLike
from seriesloom.operators.selection import ModelContest
from seriesloom.plans.prepare import FORECAST_HORIZON, SITE_KEYS, log_optins_by_day
from seriesloom.sources.exports import fingerprint_files, read_export
from seriesloom.sources.folders import join_path, store, write_once

MODEL_SELECTOR = ModelContest("log_optins", "optin_time", SITE_KEYS)


def select_optin_models(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write each candidate's holdout error per site, and each site's best model refit on its full history."""
    fingerprint = fingerprint_files(spark, data_dir, "optins")
    optins_df = read_export(spark, data_dir, "optins", [*SITE_KEYS, "optin_time"])
    series_df = store(
        log_optins_by_day(optins_df),
        join_path(output_dir, "log_optins"),
        origin=fingerprint,
    )
    errors_df = store(
        MODEL_SELECTOR.errors(series_df),
        join_path(output_dir, "candidate_errors"),
        origin=fingerprint,
    )
    write_once(
        MODEL_SELECTOR.fit_winners(series_df, errors_df),
        join_path(output_dir, "best_models"),
        origin=fingerprint,
    )


def forecast_optins(
    spark: SparkSession, output_dir: str, length: int | PeriodLike = FORECAST_HORIZON
) -> DataFrame:
    """Forecast each site's opt-ins with its saved best model. Predictions are unrounded and may be negative."""
    forecast_df = MODEL_SELECTOR.forecast(
        spark.read.parquet(join_path(output_dir, "best_models")), length
    )
    forecast_date = col("optin_time").alias("forecast_date")
    prediction = expm1("prediction").alias("prediction")
    return forecast_df.select(
        *SITE_KEYS, forecast_date, "model", "holdout_rmse", prediction
    )
