"""Working-day arithmetic: Monday to Friday, excluding the holidays in each row's calendar.

Working days are numbered consecutively. Rank maps a date to the number of the last working day on or before it,
and select maps a number back to its date, so a shift of any length is a single addition between the two. Weekends
are handled in closed form. For holidays, each calendar has two lookup arrays over its date range: the cumulative
holiday count at each weekday, and the number of holidays before each working day. Every operation takes constant
time, and a single join attaches both arrays to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    date_sub,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    transform,
    weekday,
)

from seriesloom.functions.clock import ColumnLike, as_column, epoch_days, floor_div
from seriesloom.operators.columns import find_time_column
from seriesloom.operators.grids import explode_range
from seriesloom.operators.index import describe_index
from seriesloom.operators.joins import null_safe_join

# The epoch day of Monday 1969-12-29, which has weekday rank 1.
_FIRST_MONDAY = -3

# The calendar index is never broadcast if its arrays exceed this many entries in total (about 64 MB).
_MAX_BROADCAST_ENTRIES = 1 << 24


def mutate_by_workdays(
    df: DataFrame, calendars_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace ``columns``, which may use :func:`add_workdays`, :func:`workdays_between` and :func:`is_workday`.

    ``calendars_df`` has ``calendar_code`` and ``holiday_date``, and is joined to each row by an exact match on
    ``calendar_code``. With a null or unknown code, only weekends are non-working days. Duplicate holidays, null
    dates and holidays that fall on a weekend are ignored.
    """
    index_df = _build_calendar_index(calendars_df)
    joined_df = df.join(index_df, col("calendar_code") == col("_calendar"), "left")
    return joined_df.withColumns(columns).drop(*index_df.columns)


def add_workdays(day: ColumnLike, count: int | Column) -> Column:
    """Return the ``count``-th working day after ``day``, or before it if negative; for 0, the last on or before it."""
    backward_offset = (lit(count) < 0).cast("int")
    return _workday_to_date(
        _workday_rank(epoch_days(day) - backward_offset) + backward_offset + count
    )


def workdays_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the working days after ``start`` up to and including ``end``; negative if ``end`` is earlier."""
    return (_workday_rank(epoch_days(end)) - _workday_rank(epoch_days(start))).cast(
        "int"
    )


def is_workday(day: ColumnLike) -> Column:
    """Return whether ``day`` is neither on a weekend nor a holiday."""
    return workdays_between(date_sub(as_column(day).cast("date"), 1), day) == 1


def workday_series(
    df: DataFrame, *, keys: Sequence[str] = (), time_col: str | None = None
) -> DataFrame:
    """Return the ``describe_index`` rows for daily series that have no weekend observations."""
    time_col, _ = find_time_column(df, time_col)
    daily_df = describe_index(df, keys=keys, time_col=time_col).filter(
        "step_unit = 'day' AND step_size = 1"
    )
    return null_safe_join(
        daily_df,
        df.filter(weekday(time_col) >= 5).select(*keys).distinct(),
        keys,
        "left_anti",
    )


def extend_by_workdays(
    df: DataFrame, calendars_df: DataFrame, length: int, *, after: str, into: str
) -> DataFrame:
    """Explode each row into the next ``length`` working days after column ``after``, stored in column ``into``.

    ``step_no`` numbers the days from 1, and ``skipped_holidays`` is the cumulative number of holidays skipped.
    """
    steps_df = explode_range(
        df.filter(isnotnull(after)), lit(1), lit(length), "step_no"
    )
    extended_df = mutate_by_workdays(
        steps_df, calendars_df, {into: add_workdays(after, col("step_no"))}
    )
    elapsed_weekdays = _weekday_rank(epoch_days(into)) - _weekday_rank(
        epoch_days(after)
    )
    return extended_df.withColumn(
        "skipped_holidays", (elapsed_weekdays - col("step_no")).cast("int")
    )


def _weekday_rank(epoch_day: Column) -> Column:
    """Return the sequence number of the last weekday (Monday to Friday) on or before ``epoch_day``."""
    days = epoch_day - _FIRST_MONDAY
    return floor_div(days, 7) * 5 + least(pmod(days, lit(7)) + 1, lit(5))


def _workday_rank(epoch_day: Column) -> Column:
    weekday_rank = _weekday_rank(epoch_day)
    return weekday_rank - _lookup_holiday_count("_passed", weekday_rank)


def _workday_to_date(workday_rank: Column) -> Column:
    weekday_offset = (
        workday_rank + _lookup_holiday_count("_preceding", workday_rank) - 1
    )
    return date_from_unix_date(
        (weekday_offset + 2 * floor_div(weekday_offset, 5) + _FIRST_MONDAY).cast("int")
    )


def _lookup_holiday_count(counts_col: str, rank: Column) -> Column:
    """Look up the cumulative holiday count at ``rank``: 0 before the calendar's range, and the total after it."""
    index = least(rank - col("_first_holiday"), size(counts_col) - 1)
    return coalesce(get(counts_col, index.cast("int")), lit(0))


def _build_calendar_index(calendars_df: DataFrame) -> DataFrame:
    """Build one row per ``_calendar``. Spark underestimates the array sizes, so measure them before any broadcast."""
    grouped = calendars_df.filter(weekday("holiday_date") < 5).groupBy("calendar_code")
    holidays_df = grouped.agg(
        sort_array(collect_set(_weekday_rank(epoch_days("holiday_date")))).alias(
            "holidays"
        )
    )
    # A holiday's weekday rank minus the number of earlier holidays is the rank of the next working day.
    next_workdays_df = holidays_df.withColumn(
        "next_workdays", transform("holidays", lambda rank, i: rank - i)
    )
    index_df = next_workdays_df.select(
        col("calendar_code").alias("_calendar"),
        get("holidays", 0).alias("_first_holiday"),
        _cumulative_counts("holidays").alias("_passed"),
        _cumulative_counts("next_workdays").alias("_preceding"),
    )
    (num_entries,) = holidays_df.agg(
        2 * F.sum(array_max("holidays") - array_min("holidays") + 1)
    ).first()
    return (
        index_df
        if (num_entries or 0) <= _MAX_BROADCAST_ENTRIES
        else index_df.hint("merge")
    )


def _cumulative_counts(array_col: str) -> Column:
    """For each integer from the first to the last element of the sorted ``array_col``, count the elements <= it."""

    def repeat_count(value: Column, index: Column) -> Column:
        return array_repeat(
            index + 1, coalesce(get(array_col, index + 1) - value, lit(1)).cast("int")
        )

    return flatten(transform(array_col, repeat_count))
