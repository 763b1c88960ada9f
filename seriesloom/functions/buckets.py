"""Assign dates and timestamps to calendar buckets.

Multi-unit buckets reset at the next larger unit, so they align across series: hours are counted
from midnight, days from the 1st and months from January. Weeks are counted from the first
``week_start`` on or after Sunday 1970-01-04, and periods longer than a year from year 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    dayofmonth,
    extract,
    last_day,
    least,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType

from seriesloom.functions import clock
from seriesloom.functions.clock import (
    DATE,
    SECONDS_PER_DAY,
    WEEKDAYS,
    TIMESTAMP_LTZ,
    ColumnLike,
)
from seriesloom.functions.periods import Period, PeriodLike

LABELS = ("floor", "ceiling", "round")

_MAX_DAYS_PER_MONTH = 31


def time_bucket(
    stamp: ColumnLike,
    by: PeriodLike,
    dtype: DataType,
    *,
    label: str = "floor",
    week_start: str = "Sun",
) -> Column:
    """Round a date or timestamp to a bucket boundary, preserving its data type.

    ``"floor"`` returns the start of the bucket. ``"ceiling"`` returns the start of the next one,
    except that a timestamp exactly on a boundary is unchanged; a date covers a whole day, so it
    always rounds up. ``"round"`` returns the nearer of the two boundaries, rounding up on a tie.
    """
    if label not in LABELS:
        raise ValueError(f"label must be one of {LABELS}, not {label!r}")
    if week_start not in WEEKDAYS:
        raise ValueError(f"week_start must be one of {WEEKDAYS}, not {week_start!r}")
    stamp = clock.as_column(stamp)
    period = Period.step(by)
    if period.base_unit == "second":
        return _fixed_duration_bucket(stamp, period.size, dtype, label)

    start_date, next_start_date = _calendar_bucket_bounds(
        stamp.cast("date"), period, week_start
    )
    start = start_date.cast(dtype)
    next_start = next_start_date.cast(dtype)
    if label == "floor":
        return start
    if label == "ceiling":
        return (
            next_start
            if dtype == DATE
            else when(stamp == start, start).otherwise(next_start)
        )
    return when(stamp - start < next_start - stamp, start).otherwise(next_start)


def _calendar_bucket_bounds(
    day: Column, period: Period, week_start: str
) -> tuple[Column, Column]:
    """Return the start dates of the bucket containing ``day`` and of the next bucket."""
    size = period.size
    if period.unit == "week":
        days_since_anchor = clock.epoch_days(day) - (
            clock.FIRST_SUNDAY + WEEKDAYS.index(week_start)
        )
        start = date_sub(day, pmod(days_since_anchor, lit(size)))
        return start, date_add(start, size)
    if period.unit == "day":
        if size == 1:
            return day, date_add(day, 1)
        if size > _MAX_DAYS_PER_MONTH:
            raise ValueError(
                "buckets of days restart each month; use weeks or months instead"
            )
        start = date_sub(day, (dayofmonth(day) - 1) % size)
        return start, least(date_add(start, size), date_add(last_day(day), 1))
    if period.count == 1:
        start = trunc(day, period.unit)
        return start, add_months(start, size)
    if size >= 12:
        start = add_months(trunc(day, "month"), -(clock.month_number(day) % size))
        return start, add_months(start, size)
    start = add_months(trunc(day, "month"), -((month(day) - 1) % size))
    return start, least(add_months(start, size), add_months(trunc(day, "year"), 12))


def _fixed_duration_bucket(
    stamp: Column, size: int, dtype: DataType, label: str
) -> Column:
    """Round to buckets of ``size`` seconds, using integer arithmetic because timestamp arithmetic is slow."""
    if dtype == DATE:
        raise ValueError("a date column cannot take buckets shorter than a day")
    if size > SECONDS_PER_DAY:
        raise ValueError("buckets of hours restart each day; use days instead")
    wall_clock_seconds = clock.epoch_seconds(stamp)
    seconds_since_midnight = pmod(wall_clock_seconds, lit(SECONDS_PER_DAY))
    elapsed = seconds_since_midnight % size
    offset = -elapsed
    if label != "floor":
        remaining = least(size - elapsed, SECONDS_PER_DAY - seconds_since_midnight)
        fraction = extract(lit("second"), stamp) % 1
        if label == "ceiling":
            rounds_down = (elapsed == 0) & (fraction == 0)
        else:
            rounds_down = (elapsed + 1 < remaining) | (
                (elapsed < remaining) & (fraction < 0.5)
            )
        offset = when(rounds_down, offset).otherwise(remaining)
    if dtype == TIMESTAMP_LTZ and 3600 % size == 0:
        # Apply the offset in UTC so the two occurrences of the repeated hour at the end of DST stay distinct.
        return timestamp_seconds(unix_seconds(stamp) + offset)
    return clock.from_epoch_seconds(wall_clock_seconds + offset).cast(dtype)
