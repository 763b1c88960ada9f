"""Build the prepared series, diagnostics and forecast from the three exports."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from seriesloom.functions.clock import TIME_TYPES
from seriesloom.operators.columns import bind_rows
from seriesloom.operators.partitioning import repartition_by_keys, estimate_task_count
from seriesloom.operators.resample import summarise_by_time
from seriesloom.plans import prepare
from seriesloom.plans.prepare import MEASURES, SITE_KEYS
from seriesloom.sources.exports import fingerprint_files, read_export
from seriesloom.sources.folders import join_path, store

# Counting reads only three narrow columns per member row, so each task can handle more input than usual.
_COUNT_WEIGHT = 0.5


def build_series(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write ten output tables, each to its own subdirectory of ``output_dir``, and return a summary of them.

    All exports are validated before anything is written. The opt-in and traffic exports are scanned
    once; downstream outputs are derived from the persisted daily tables. Outputs completed by an
    earlier run are reused; the build fails if the exports have changed since then.
    """
    optins = read_export(
        spark, data_dir, "optins", [*SITE_KEYS, "member_rating", "optin_time"]
    )
    traffic = read_export(
        spark, data_dir, "traffic_hourly", [*SITE_KEYS, "date_hour", *MEASURES]
    )
    revenue = read_export(spark, data_dir, "revenue_weekly")
    fingerprint = fingerprint_files(
        spark, data_dir, "optins", "traffic_hourly", "revenue_weekly"
    )
    outputs: dict[str, DataFrame] = {}

    def count_optins_by_rating() -> DataFrame:
        # Shuffle first: few members share a site, rating and day, so map-side aggregation would
        # hold about one group for every two rows.
        repartitioned = repartition_by_keys(
            optins, optins.columns, estimate_task_count(optins, _COUNT_WEIGHT)
        )
        return prepare.count_optins(repartitioned, keys=[*SITE_KEYS, "member_rating"])

    def aggregate_optins(period: str) -> DataFrame:
        by_site = repartition_by_keys(outputs["daily_optins_by_rating"], SITE_KEYS)
        return summarise_by_time(
            by_site, period, {"optins": F.sum("optins")}, keys=SITE_KEYS
        )

    def get_daily_traffic() -> DataFrame:
        traffic_date = col("date_hour").cast("date").alias("traffic_date")
        return outputs["daily_traffic"].select(*SITE_KEYS, traffic_date, *MEASURES)

    def write_output(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return store(build(), join_path(output_dir, name), origin=fingerprint)

    # Outputs within a stage depend only on earlier stages, so they are written concurrently.
    stages = [
        {
            "daily_optins_by_rating": count_optins_by_rating,
            "daily_traffic": lambda: prepare.traffic_date_to_date_hour(
                prepare.traffic_by_day(traffic)
            ),
            "monthly_revenue": lambda: prepare.revenue_by_month(revenue),
            "weekly_revenue_to_daily": lambda: prepare.revenue_by_day(revenue),
        },
        {
            "daily_optins_padded": lambda: prepare.pad_optins(aggregate_optins("day")),
            "weekly_optins": lambda: aggregate_optins("week"),
            "optins_traffic_joined": lambda: prepare.join_traffic(
                aggregate_optins("day"), get_daily_traffic()
            ),
            "actual_vs_forecast": lambda: prepare.history_and_forecast(
                get_daily_traffic()
            ),
        },
        {
            "joined_log_features": lambda: prepare.log_features(
                outputs["optins_traffic_joined"]
            )
        },
        {
            "lag_diagnostics": lambda: prepare.compute_lag_diagnostics(
                outputs["joined_log_features"]
            )
        },
    ]
    with ThreadPoolExecutor() as pool:
        for stage in stages:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(spark)(write_output), name, build
                )
                for name, build in stage.items()
            }
            outputs |= {name: future.result() for name, future in futures.items()}
    return _summarize_results(spark, outputs)


def _summarize_results(spark: SparkSession, results: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, site count and date range of each output, including empty ones."""

    def select_site_days(name: str, df: DataFrame) -> DataFrame:
        time_cols = (
            col(field.name) for field in df.schema if field.dataType in TIME_TYPES
        )
        day = next(time_cols, lit(None)).cast("date").alias("day")
        return df.select(
            lit(name).alias("output_name"), *SITE_KEYS, day, lit(1).alias("row")
        )

    output_names = spark.range(1).select(
        explode(lit(list(results))).alias("output_name")
    )
    return (
        bind_rows(
            output_names, *(select_site_days(name, df) for name, df in results.items())
        )
        .groupBy("output_name")
        .agg(
            count("row").alias("row_count"),
            count_distinct(*SITE_KEYS).alias("site_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
