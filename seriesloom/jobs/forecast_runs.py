"""Monthly job that ingests the traffic received since the last run, refits the models and archives the forecast.

In the output directory, ``days`` holds the daily series, and ``arrivals``, ``models`` and ``forecasts`` are
partitioned by ``run_date``; all are plain Parquet. A run sees only rows received before its run date, so start
it only after all of those have landed. Late-arriving data never changes a completed run.

The feeds are read once into ``arrivals``, however many runs are due. Each run then re-aggregates only the
months affected by its own arrivals and replaces those partitions of the series.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, isnotnull, trunc

from seriesloom.functions.periods import DateLike, DateSpan, offset_date
from seriesloom.jobs.revisions import (
    HOUR_KEY,
    REVISION_ORDER,
    SCHEMAS,
    open_table,
    aggregate_daily_totals,
    parse_hourly_feed,
)
from seriesloom.operators.columns import bind_rows
from seriesloom.operators.filters import filter_by_time
from seriesloom.operators.repeats import get_latest_per_key
from seriesloom.plans.prepare import FORECAST_HORIZON, PAGE_VIEW_MODEL, SITE_KEYS
from seriesloom.sources.exports import read_export
from seriesloom.sources.folders import join_path, list_folder, write_once
from seriesloom.sources.partitions import MONTH, swap_in

_ARRIVALS_SCHEMA = f"{SCHEMAS['revised_hours']}, run_date date, {MONTH} date"
_ARCHIVE_SCHEMA = "site_id bigint, forecast_date date, train_days bigint, prediction double, run_date date"


def run_forecast(
    spark: SparkSession, data_dir: str, output_dir: str, run_date: DateLike
) -> None:
    """Run the forecast for ``run_date`` unless it is already archived, and complete any interrupted runs."""
    runner = _ForecastRunner(spark, data_dir, output_dir)
    run_date = DateSpan.of(run_date).first.date().isoformat()
    ingested_dates = runner.dates_in("arrivals")
    if run_date not in ingested_dates:
        if ingested_dates and run_date < ingested_dates[-1]:
            raise ValueError(
                f"all that was received before {ingested_dates[-1]} is taken in, so {run_date} is too late"
            )
        arrivals = (
            runner.new_arrivals(before=run_date)
            .drop("run_date")
            .hint("rebalance", MONTH)
        )
        write_once(arrivals, runner.folder("arrivals", run_date), [MONTH])
    runner.finish()


def run_due_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str, until: DateLike | None = None
) -> DataFrame:
    """Backfill the missing runs, one after each month with arrivals, and return the forecast archive.

    Runs dated after ``until`` (default: today) are deferred because their month is incomplete.
    """
    runner = _ForecastRunner(spark, data_dir, output_dir)
    staging_dir = join_path(output_dir, "work", uuid.uuid4().hex)
    arrivals = runner.new_arrivals(
        before=DateSpan.of(until or date.today()).last.date().replace(day=1)
    )
    write_once(
        arrivals.hint("rebalance", "run_date", MONTH), staging_dir, ["run_date", MONTH]
    )
    # Partitions are moved in run date order, so any left behind by an interruption are picked up on retry.
    swap_in(spark, staging_dir, join_path(output_dir, "arrivals"))
    runner.finish()
    return read_forecasts(spark, output_dir)


def read_forecasts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the archived forecasts of all runs."""
    archive_dir = join_path(output_dir, "forecasts")
    df = spark.read.schema(_ARCHIVE_SCHEMA).parquet(
        *([archive_dir] if list_folder(spark, archive_dir) else [])
    )
    return df.select("run_date", *df.drop("run_date").columns)


class _ForecastRunner:
    """Executes the steps of a run. Each step writes a ``run_date`` partition and is skipped if it already exists."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir

    def folder(self, table: str, run_date: str) -> str:
        return join_path(self.output_dir, table, f"run_date={run_date}")

    def dates_in(self, table: str) -> list[str]:
        return self._values_in(join_path(self.output_dir, table))

    def new_arrivals(self, before: DateLike) -> DataFrame:
        """Return hourly rows received since the last run, with ``run_date`` set to the first of the next month."""
        last_run_date = max(self.dates_in("arrivals"), default=None)
        end_date = offset_date(before, "day", times=-1)
        next_month_start = add_months(
            trunc(col("received_at").cast("date"), "month"), 1
        )

        def read_feed(table: str, *extra_cols: str) -> DataFrame:
            feed = filter_by_time(
                read_export(self.spark, self.data_dir, table), last_run_date, end_date
            )
            return parse_hourly_feed(
                feed.withColumn("run_date", next_month_start), "run_date", *extra_cols
            )

        hourly_df = bind_rows(
            read_feed("traffic_hourly"), read_feed("traffic_revisions", *REVISION_ORDER)
        )
        return hourly_df.withColumn(MONTH, trunc("traffic_date", "month"))

    def finish(self) -> None:
        """Complete all pending runs. Partition swaps and model fits must be sequential; the rest runs concurrently."""
        daily_table = open_table(self.spark, self.output_dir, "days")
        with ThreadPoolExecutor(4) as pool:

            def submit_pending(
                step: Callable[[str], None], output_table: str
            ) -> dict[str, Future]:
                pending = sorted(
                    set(self.dates_in("arrivals")) - set(self.dates_in(output_table))
                )
                return {
                    run: pool.submit(inheritable_thread_target(self.spark)(step), run)
                    for run in pending
                }

            for run_date, aggregate_future in submit_pending(
                self._sum_months, output_table="models"
            ).items():
                aggregate_future.result()
                swap_in(self.spark, self.folder("work", run_date), daily_table.folder)
                write_once(
                    PAGE_VIEW_MODEL.fit(daily_table.read()),
                    self.folder("models", run_date),
                )
            for archive_future in submit_pending(
                self._archive, output_table="forecasts"
            ).values():
                archive_future.result()

    def _sum_months(self, run_date: str) -> None:
        """Stage daily totals for the months affected by a run, using all rows ingested as of its run date."""
        months = self._values_in(self.folder("arrivals", run_date))
        arrivals = self.spark.read.schema(_ARRIVALS_SCHEMA).parquet(
            join_path(self.output_dir, "arrivals")
        )
        as_of_df = arrivals.filter(
            (col("run_date") <= run_date) & col(MONTH).cast("string").isin(months)
        )
        is_revision = isnotnull("revision_id")
        latest_revisions = get_latest_per_key(
            as_of_df.filter(is_revision), HOUR_KEY, REVISION_ORDER
        )
        daily_df = aggregate_daily_totals(
            as_of_df.filter(~is_revision), latest_revisions
        ).withColumn(MONTH, trunc("traffic_date", "month"))
        write_once(daily_df, self.folder("work", run_date), [MONTH])

    def _archive(self, run_date: str) -> None:
        models = self.spark.read.parquet(self.folder("models", run_date))
        forecast = PAGE_VIEW_MODEL.forecast(
            models, FORECAST_HORIZON, keep=["train_rows"]
        )
        renamed_df = forecast.toDF(
            *SITE_KEYS, "forecast_date", "train_days", "prediction"
        )
        write_once(renamed_df, self.folder("forecasts", run_date))

    def _values_in(self, path: str) -> list[str]:
        return [name.partition("=")[2] for name in list_folder(self.spark, path)]
