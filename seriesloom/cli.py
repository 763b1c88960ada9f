"""Run the jobs, streams and named queries from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from seriesloom.jobs import (
    best_models,
    build,
    forecast_runs,
    holiday_features,
    loads,
    members,
    model_frame,
    panel,
    revisions,
    site_models,
    traffic_model,
)
from seriesloom.plans.catalog import named_queries
from seriesloom.plans.prepare import HOLDOUT_START
from seriesloom.session import build_session
from seriesloom.sources.folders import join_path
from seriesloom.streaming import jobs as streams
from seriesloom.streaming.runner import StreamRun

JOBS = {
    "build": build.build_series,
    "load-optins": loads.load_optins,
    "load-traffic": loads.load_traffic,
    "merge-members": members.merge_members,
    "refresh-optins": members.refresh_optins,
    "revise-traffic": revisions.revise_traffic,
    "publish-panel": panel.publish_panel,
    "rebuild-month": panel.rebuild_month,
    "forecast-run": forecast_runs.run_forecast,
    "forecast-runs": forecast_runs.run_due_forecasts,
    "train-traffic-model": traffic_model.train_traffic_model,
    "train-site-models": site_models.train_site_models,
    "select-optin-models": best_models.select_optin_models,
    "publish-model-frame": model_frame.publish_frame,
    "publish-holiday-signature": holiday_features.publish_holiday_signature,
}

STREAMS = {
    "daily-optins": streams.keep_daily_optins,
    "daily-traffic": streams.keep_daily_traffic,
    "closed-traffic-days": streams.keep_closed_traffic_days,
    "monthly-revenue": streams.keep_monthly_revenue,
    "optins-with-traffic": streams.keep_optins_with_traffic,
    "forecast-errors": streams.keep_forecast_errors,
    "user-activity": streams.keep_user_activity,
}


def run_query(spark: SparkSession, data_dir: str, output_dir: str, name: str) -> None:
    """Write the result of a named query to the new Parquet directory ``<output_dir>/<name>``."""
    named_queries()[name](spark, data_dir).write.parquet(join_path(output_dir, name))


def run_stream(
    spark: SparkSession, data_dir: str, output_dir: str, name: str, every: str | None
) -> None:
    """Run a streaming job until all available files are processed, or indefinitely with ``--every``."""
    STREAMS[name](StreamRun(spark, data_dir, output_dir, interval=every)).wait()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("run", None)
    if command is None:
        for name, query in named_queries().items():
            print(f"{name}: {_get_help_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seriesloom").setLevel(logging.INFO)
    try:
        command(build_session(), **options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"seriesloom: {error}") from error
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        raise SystemExit(f"seriesloom: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seriesloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_help_summary(handler), description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        subparser.add_argument(
            "data_dir", help="folder with one <table>.parquet per input table"
        )
        subparser.add_argument("output_dir", help="folder for the results")
        return subparser

    job_parsers = {name: add_command(name, job) for name, job in JOBS.items()}
    job_parsers["rebuild-month"].add_argument(
        "month", help="the month to rebuild, as yyyy-MM"
    )
    job_parsers["forecast-run"].add_argument(
        "run_date", help="the day of the run, as yyyy-MM-dd"
    )
    job_parsers["train-traffic-model"].add_argument(
        "--formula", default=traffic_model.FORMULA, help="default: %(default)s"
    )
    job_parsers["train-traffic-model"].add_argument(
        "--before", default=HOLDOUT_START, help="the first day not to train on"
    )
    job_parsers["train-site-models"].add_argument(
        "--formula", default=site_models.FORMULA, help="default: %(default)s"
    )
    add_command("query", run_query, list(named_queries()))
    add_command("stream", run_stream, list(STREAMS)).add_argument(
        "--every", help="for example '1 minute'"
    )
    return parser


def _get_help_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace(":func:", "").replace("`", "")
