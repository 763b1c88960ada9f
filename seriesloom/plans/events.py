"""Queries over raw events, as a single globally ordered series and as per-user sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesloom.functions.aggregates import nan_to_null
from seriesloom.functions.clock import epoch_micros
from seriesloom.operators.columns import drop_missing
from seriesloom.operators.index import index_rows
from seriesloom.operators.joins import join_latest
from seriesloom.operators.running import moving_stats, running_stats
from seriesloom.operators.sessions import summarise_by_session
from seriesloom.sources.exports import read_table

SESSION_TIMEOUT = "30 minutes"


def events_global_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's global row number, ordered by timestamp and ID, and the time since the previous event."""
    indexed = index_rows(
        read_table(spark, data_dir, "events").select("event_id", "ts"),
        ties=["event_id"],
    )
    return indexed.select("position", "event_id", "ts", "gap_micros")


def _read_event_values(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return read_table(spark, data_dir, "events").select(
        "event_id", *keys, "ts", nan_to_null("value").alias("value")
    )


def events_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cumulative event count and the sum, mean, min and max of ``value`` as of each event's timestamp."""
    return running_stats(_read_event_values(spark, data_dir), "value")


def events_moving_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trailing one-hour event count and the sum, mean, min and max of ``value``, per event type."""
    return moving_stats(
        _read_event_values(spark, data_dir, "event_type"),
        "value",
        "1 hour",
        keys=["event_type"],
    )


def events_since_last_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each event to the latest error from any user, to analyse user behaviour after incidents."""
    events = read_table(spark, data_dir, "events").select(
        "event_id", "event_type", "ts"
    )
    errors = events.filter(col("event_type") == "error").selectExpr(
        "event_id AS error_id", "ts AS error_ts"
    )
    event_micros, error_micros = (
        epoch_micros(name, events.schema["ts"].dataType) for name in ("ts", "error_ts")
    )
    return join_latest(events, errors).withColumn(
        "since_error_micros", event_micros - error_micros
    )


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events on gaps over 30 minutes, returning each session's event count and value sum."""
    events = drop_missing(read_table(spark, data_dir, "events"), "user_id")
    sessions = summarise_by_session(
        events, SESSION_TIMEOUT, {"value_sum": "value"}, keys=["user_id"], time_col="ts"
    )
    return sessions.withColumnRenamed("row_count", "event_count")
