"""Queries for date spines, future dates, business days and holiday features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, trunc, try_divide, when

from seriesloom.functions.aggregates import row_count
from seriesloom.functions.clock import weekday_number
from seriesloom.functions.periods import PeriodLike
from seriesloom.operators import grids, holidays, workdays
from seriesloom.operators.columns import bind_rows
from seriesloom.operators.filters import filter_by_time
from seriesloom.operators.index import describe_index, extend_index, pad_at_own_step
from seriesloom.plans.optins import daily_optins_padded
from seriesloom.plans.prepare import (
    CALENDAR_YEARS,
    SITE_KEYS,
    count_optins,
    with_calendar_code,
)
from seriesloom.sources.exports import read_table

KPI_SERIES_KEYS = (*SITE_KEYS, "metric")
FIRST_YEAR, LAST_YEAR = map(str, CALENDAR_YEARS)


def _read_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites").select(*SITE_KEYS)


def spine_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine of the first 100 days of 2011 for each site."""
    return grids.make_grid(
        _read_site_ids(spark, data_dir), FIRST_YEAR, length=100, time_col="grid_date"
    )


def spine_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine of 100 month starts from January 2011 for each site."""
    sites = _read_site_ids(spark, data_dir)
    return grids.make_grid(
        sites, FIRST_YEAR, by="month", length=100, time_col="grid_date"
    )


def spine_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand partial dates into date spines for each site: daily for January 2011 and quarterly for 2011."""
    sites = _read_site_ids(spark, data_dir)

    def build_spine(period: str, step: str) -> DataFrame:
        labelled = sites.withColumns({"period": lit(period), "step": lit(step)})
        return grids.make_grid(labelled, period, by=step, time_col="grid_date").drop(
            "position"
        )

    return bind_rows(build_spine("2011-01", "day"), build_spine("2011", "quarter"))


def series_from_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode undated arrays of monthly amounts into time series starting in January 2011."""
    undated = read_table(spark, data_dir, "undated_series")
    return grids.series_from_values(
        undated,
        "amounts",
        FIRST_YEAR,
        by="month",
        time_col="month_start",
        value_col="amount",
    )


def index_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each KPI series' date range, inferred frequency, duplicate dates and irregular gaps."""
    return describe_index(
        read_table(spark, data_dir, "kpi_readings"), keys=KPI_SERIES_KEYS
    ).select(
        *KPI_SERIES_KEYS,
        "row_count",
        col("stamp_count").alias("date_count"),
        col("first_stamp").alias("first_date"),
        col("last_stamp").alias("last_date"),
        "step_unit",
        col("step_size").cast("int"),
        "odd_gaps",
    )


def kpi_readings_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each KPI series at its inferred frequency, adding a null row flagged ``inserted`` per missing date."""
    return pad_at_own_step(
        read_table(spark, data_dir, "kpi_readings"), keys=KPI_SERIES_KEYS
    )


def _next_reading_dates(
    spark: SparkSession, data_dir: str, length: int | PeriodLike
) -> DataFrame:
    future = extend_index(
        read_table(spark, data_dir, "kpi_readings"), length, keys=KPI_SERIES_KEYS
    )
    return future.withColumnRenamed("observed_on", "future_date")


def extend_index_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one month of future dates for each KPI series at its inferred frequency."""
    return _next_reading_dates(spark, data_dir, "1 month")


def extend_index_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the next four dates for each KPI series at its inferred frequency."""
    return _next_reading_dates(spark, data_dir, 4)


def extend_index_by_workdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the next four dates for each business-day KPI series, skipping its site's holidays."""
    series = workdays.workday_series(
        read_table(spark, data_dir, "kpi_readings"), keys=KPI_SERIES_KEYS
    )
    series_ends = with_calendar_code(series, read_table(spark, data_dir, "sites"))
    calendars = read_table(spark, data_dir, "holiday_calendars")
    future = workdays.extend_by_workdays(
        series_ends, calendars, 4, after="last_stamp", into="future_date"
    )
    return future.select(*KPI_SERIES_KEYS, "step_no", "future_date", "skipped_holidays")


def shift_by_workdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset opt-in dates by business days and count business days to unsubscribe, using each site's calendar."""
    members = with_calendar_code(
        read_table(spark, data_dir, "optins"), read_table(spark, data_dir, "sites")
    )
    optin_time = col("optin_time")
    unsub_time = col("unsub_time")
    columns = {
        "plus_workday": workdays.add_workdays(optin_time, 1),
        "plus_thirty_workdays": workdays.add_workdays(optin_time, 30),
        "minus_workday": workdays.add_workdays(optin_time, -1),
        "workdays_to_unsub": when(
            unsub_time >= optin_time, workdays.workdays_between(optin_time, unsub_time)
        ),
    }
    shifted = workdays.mutate_by_workdays(
        members, read_table(spark, data_dir, "holiday_calendars"), columns
    )
    return shifted.select("member_id", *SITE_KEYS, optin_time, *columns)


def holidays_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NYSE holidays from 2011 to 2021 with each day's opt-in count across all sites."""
    optins = read_table(spark, data_dir, "optins")
    in_range = filter_by_time(optins, FIRST_YEAR, LAST_YEAR, time_col="optin_time")
    daily = count_optins(in_range, keys=()).withColumnRenamed(
        "optin_time", "holiday_date"
    )
    calendar = holidays.holiday_calendar(spark, FIRST_YEAR, LAST_YEAR, calendar="NYSE")
    return calendar.join(daily, "holiday_date", "left").fillna(0, "optins")


def holidays_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI readings observed on an exchange holiday in 2011."""
    readings = filter_by_time(
        read_table(spark, data_dir, "kpi_readings"), FIRST_YEAR, FIRST_YEAR
    )
    return holidays.flag_holidays(readings).filter("is_holiday = 1").drop("is_holiday")


def holiday_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return padded daily opt-ins with a 0/1 indicator for each NYSE holiday from 2011 to 2021."""
    daily = daily_optins_padded(spark, data_dir)
    return holidays.flag_holidays(daily, years=CALENDAR_YEARS, each_holiday=True).drop(
        "juneteenth"
    )


def holiday_signature_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return padded daily opt-ins with 0/1 indicators for five exchanges, eight countries and each holiday."""
    return holidays.holiday_signature(daily_optins_padded(spark, data_dir))


def site_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return padded daily opt-ins tagged with the holidays of each site's configured calendar."""
    daily = with_calendar_code(
        daily_optins_padded(spark, data_dir), read_table(spark, data_dir, "sites")
    )
    tagged = holidays.tag_custom_holidays(
        daily, read_table(spark, data_dir, "holiday_calendars")
    )
    return tagged.drop("calendar_code")


def holiday_optin_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of opt-ins to a non-holiday baseline for each site and holiday in its calendar.

    The baseline is the mean of non-holidays with the same weekday and quarter, so neither trend nor
    weekly seasonality is mistaken for a holiday effect. Use the lift to select holiday features
    for a forecast. Holidays without a baseline are excluded.
    """
    baseline_window = Window.partitionBy(
        *SITE_KEYS, trunc("optin_time", "quarter"), weekday_number("optin_time")
    )
    baseline = avg(when(col("is_holiday") == 0, col("optins"))).over(baseline_window)
    return (
        site_holiday_features(spark, data_dir)
        .withColumn("usual", baseline)
        .filter("is_holiday = 1 AND usual IS NOT NULL")
        .groupBy(*SITE_KEYS, "holiday_names")
        .agg(
            row_count().alias("days"),
            F.sum("optins").alias("optins"),
            F.sum("usual").alias("usual_optins"),
        )
        .withColumn("lift", try_divide("optins", "usual_optins"))
    )
