"""Opt-in counts and traffic lift for promotions with manually entered date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from seriesloom.functions.parsing import (
    add_period_text,
    parse_span_start,
    parse_span_end,
)
from seriesloom.operators.columns import mutate_across, pivot_longer
from seriesloom.operators.ranges import flag_in_ranges, total_in_ranges
from seriesloom.plans.prepare import (
    MEASURES,
    SITE_KEYS,
    parse_traffic_dates,
    sum_by_traffic_date,
)
from seriesloom.sources.exports import read_table


def parse_promotion_bounds(promotions: DataFrame) -> DataFrame:
    """Parse each promotion's inclusive ``first_day`` and ``last_day``; ``readable`` flags success.

    Bounds are given as partial dates. If the end is missing, it is derived from the ``run_for``
    duration, counted from the first day. An unspecified bound is open-ended and returned as null.
    """
    has_end = col("end_text").isNotNull()
    last_day = when(has_end, parse_span_end("end_text")).otherwise(
        add_period_text("first_day", "run_for")
    )
    is_start_valid = isnull("start_text") | isnotnull("first_day")
    is_end_valid = isnull(coalesce("end_text", "run_for")) | isnotnull("last_day")
    has_valid_bounds = (is_start_valid & is_end_valid).alias("readable")
    return (
        promotions.withColumn("first_day", parse_span_start("start_text"))
        .withColumn("last_day", last_day)
        .select("promo_id", *SITE_KEYS, has_valid_bounds, "first_day", "last_day")
    )


def promotion_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion's date range and its site's opt-in count within that range.

    The dates and count are null if the promotion's bounds cannot be parsed.
    """
    bounds_df = parse_promotion_bounds(read_table(spark, data_dir, "promotions"))
    optins_df = read_table(spark, data_dir, "optins")
    totals_df = total_in_ranges(
        bounds_df,
        optins_df,
        lit(1),
        keys=SITE_KEYS,
        time_col="optin_time",
        total_col="optins",
    )
    result_cols = ["first_day", "last_day", "optins"]
    return mutate_across(
        totals_df, result_cols, lambda column: when(col("readable"), column)
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per site and traffic measure as the ratio of promoted to non-promoted daily means."""
    bounds_df = parse_promotion_bounds(
        read_table(spark, data_dir, "promotions")
    ).filter("readable")
    daily_df = sum_by_traffic_date(
        parse_traffic_dates(read_table(spark, data_dir, "traffic_hourly"))
    )
    flagged_df = flag_in_ranges(
        daily_df, bounds_df, keys=SITE_KEYS, flag_col="promoted"
    )
    promoted_value = when(col("promoted"), col("value"))
    baseline_value = when(~col("promoted"), col("value"))
    return (
        pivot_longer(flagged_df, MEASURES, names_to="measure")
        .groupBy(*SITE_KEYS, "measure")
        .agg(
            count(promoted_value).alias("promoted_days"),
            count(baseline_value).alias("other_days"),
            avg(promoted_value).alias("promoted_mean"),
            avg(baseline_value).alias("other_mean"),
        )
        .withColumn("lift", try_divide("promoted_mean", "other_mean"))
    )
