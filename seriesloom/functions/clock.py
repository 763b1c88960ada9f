"""Date and time arithmetic for DATE, TIMESTAMP_NTZ and TIMESTAMP_LTZ columns.

DATE and TIMESTAMP_NTZ values are never converted through the session time zone, so their results
do not depend on it. TIMESTAMP_LTZ values use wall-clock time in the session time zone for days and
months, and elapsed time for shorter units.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    convert_timezone,
    date_sub,
    datediff,
    dayname,
    dayofweek,
    expr,
    hour,
    last_day,
    lit,
    make_date,
    make_interval,
    month,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
    year,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from seriesloom.functions import restarts
from seriesloom.functions.periods import Period, PeriodLike, offset_date

DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP_LTZ = TimestampType()
TIME_TYPES = (DATE, TIMESTAMP_NTZ, TIMESTAMP_LTZ)

WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
SECONDS_PER_DAY = 86_400
HOURS_PER_WEEK = 168

# Sunday 1970-01-04, in days since the Unix epoch.
FIRST_SUNDAY = 3

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name so that it resolves even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_days(stamp: ColumnLike) -> Column:
    """Return whole calendar days since 1970-01-01."""
    return unix_date(as_column(stamp).cast("date"))


def epoch_seconds(stamp: ColumnLike, dtype: DataType = TIMESTAMP_NTZ) -> Column:
    """Return whole seconds since 1970-01-01 00:00, converting to UTC only if ``dtype`` is TIMESTAMP_LTZ."""
    if dtype == TIMESTAMP_LTZ:
        return unix_seconds(stamp)
    ts_ntz = as_column(stamp).cast("timestamp_ntz")
    seconds = unix_timestamp(ts_ntz)
    # Truncating fractional seconds rounds up before 1970, so subtract one to get the floor.
    return seconds - ((seconds <= 0) & (from_epoch_seconds(seconds) > ts_ntz)).cast(
        "int"
    )


def epoch_micros(stamp: ColumnLike, dtype: DataType) -> Column:
    """Return microseconds since 1970-01-01 00:00, converting to UTC only if ``dtype`` is TIMESTAMP_LTZ."""
    if dtype == TIMESTAMP_LTZ:
        return unix_micros(stamp)
    elapsed = as_column(stamp).cast(TIMESTAMP_NTZ) - expr("TIMESTAMP_NTZ '1970-01-01'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a TIMESTAMP_NTZ."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + seconds.cast("interval second")


def epoch_number(stamp: ColumnLike, dtype: DataType) -> Column:
    """Return epoch days for a date, or epoch seconds for a timestamp."""
    return (
        epoch_days(stamp).cast("long") if dtype == DATE else epoch_seconds(stamp, dtype)
    )


def month_number(stamp: ColumnLike) -> Column:
    """Return the number of months since January of year 0."""
    return year(stamp) * 12 + month(stamp) - 1


def first_of_month(month_index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return make_date(floor_div(month_index, 12), month_index % 12 + 1, lit(1))


def second_of_day(stamp: ColumnLike) -> Column:
    """Return whole seconds since midnight in wall-clock time."""
    return pmod(epoch_seconds(stamp), lit(SECONDS_PER_DAY))


def weekday_number(stamp: ColumnLike) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(stamp)


def weekday_label(stamp: ColumnLike) -> Column:
    """Return the English day name, ``"Sun"`` to ``"Sat"``, regardless of the system locale."""
    return dayname(stamp)


def hour_of_week(stamp: ColumnLike) -> Column:
    """Return the hour of the week, from 0 (Sunday 00:00) to 167 (Saturday 23:00)."""
    return (weekday_number(stamp) - 1) * 24 + hour(stamp)


def is_month_end(stamp: ColumnLike) -> Column:
    """Check whether a date or timestamp falls on the last day of its month."""
    return as_column(stamp).cast("date") == last_day(stamp)


def add_period(stamp: ColumnLike, period: PeriodLike) -> Column:
    """Add a period to a date or timestamp. January 31 plus one month is the last day of February.

    The data type is preserved, except that a date shifted by hours, minutes or seconds becomes a TIMESTAMP_NTZ.
    """
    return _shift_by_period(as_column(stamp), Period.of(period), 1)


def subtract_period(stamp: ColumnLike, period: PeriodLike) -> Column:
    """Subtract a period, with the same semantics as :func:`add_period`."""
    return _shift_by_period(as_column(stamp), Period.of(period), -1)


def _shift_by_period(stamp: Column, period: Period, sign: int) -> Column:
    if period.base_unit != "second":
        return stamp + expr(f"INTERVAL '{sign * period.size}' {period.base_unit}")
    # Coalescing with a typed null widens DATE to TIMESTAMP_NTZ and leaves both timestamp types unchanged.
    return coalesce(stamp, lit(None).cast(TIMESTAMP_NTZ)) + make_interval(
        secs=lit(sign * period.size)
    )


def local_date(utc_timestamp: ColumnLike, time_zone: ColumnLike) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to the local date in the zone given by the ``time_zone`` column."""
    return convert_timezone(lit("UTC"), as_column(time_zone), utc_timestamp).cast(DATE)


def utc_day_start(day: ColumnLike, time_zone: ColumnLike) -> Column:
    """Return the start of ``day`` in the zone given by the ``time_zone`` column, as a TIMESTAMP_NTZ in UTC."""
    return convert_timezone(
        as_column(time_zone), lit("UTC"), as_column(day).cast(TIMESTAMP_NTZ)
    )


def floor_time_literal(dt: datetime, dtype: DataType) -> Column:
    """Return a literal for the latest ``dtype`` value at or before ``dt``."""
    return lit(dt.isoformat(" ")).cast(dtype)


def ceil_time_literal(dt: datetime, dtype: DataType) -> Column:
    """Return a literal for the earliest ``dtype`` value at or after ``dt``."""
    if dtype == DATE and dt.time() != time.min:
        dt += timedelta(days=1)
    return floor_time_literal(dt, dtype)


def _dispatch_on_unit(
    unit: Column | str, dtype: DataType, build_expr: Callable[[str], Column]
) -> Column:
    """Build an expression for a base unit that is either a constant or read from a column."""
    if isinstance(unit, str):
        if unit == "second" and dtype == DATE:
            raise ValueError("a date column cannot take a step shorter than a day")
        return build_expr(unit)
    case_expr = when(unit == "month", build_expr("month")).when(
        unit == "day", build_expr("day")
    )
    return (
        case_expr
        if dtype == DATE
        else case_expr.when(unit == "second", build_expr("second"))
    )


def units_between(
    start: Column, end: Column, unit: Column | str, dtype: DataType
) -> Column:
    """Count the month, day or second boundaries between ``start`` (exclusive) and ``end`` (inclusive)."""
    converters = {
        "month": month_number,
        "day": epoch_days,
        "second": lambda ts: epoch_seconds(ts, dtype),
    }
    return _dispatch_on_unit(
        unit, dtype, lambda name: converters[name](end) - converters[name](start)
    )


@dataclass(frozen=True, eq=False)
class TimeGrid:
    """A grid of dates or timestamps ``origin + index * step``, where a step is ``size`` base units.

    Each point is computed directly from the origin, because repeatedly adding months would drift to
    the 28th. When ``month_ends`` is true, monthly steps snap to the last day of each month. When
    ``on_buckets`` is true, the points are instead the starts of consecutive buckets of that size, as
    defined by :func:`seriesloom.functions.buckets.time_bucket`, and the origin must be a bucket start.
    """

    origin: Column
    size: Column | int
    unit: Column | str
    dtype: DataType
    month_ends: Column | None = None
    on_buckets: Column | None = None

    @classmethod
    def every(
        cls,
        period: Period,
        origin: Column,
        dtype: DataType,
        month_ends: Column | None = None,
    ) -> TimeGrid:
        """Create a grid with the same step for every row."""
        return cls(origin, period.size, period.base_unit, dtype, month_ends)

    @classmethod
    def since_epoch(cls, period: Period, dtype: DataType) -> TimeGrid:
        """Create a grid of bucket starts anchored near the Unix epoch, so indices are consistent across series."""
        origin = datetime(1970, 1, 1) + timedelta(
            days=FIRST_SUNDAY if period.unit == "week" else 0
        )
        if period.base_unit == "month" and period.size > 12:
            origin = offset_date(origin, "month", times=-(1970 * 12 % period.size))
        grid = cls.every(period, ceil_time_literal(origin, dtype), dtype)
        return (
            replace(grid, on_buckets=lit(True))
            if restarts.has_uneven_buckets(period)
            else grid
        )

    def at(self, index: Column) -> Column:
        """Return the grid point at ``index``; index 0 is the origin."""
        offset = index.cast("long") * self.size
        uniform_point = _dispatch_on_unit(
            self.unit, self.dtype, lambda unit: self._advance(offset, unit)
        )
        if self.on_buckets is None:
            return uniform_point
        return when(
            self.on_buckets, self._bucket_start(self._bucket_of(self.origin) + index)
        ).otherwise(uniform_point)

    def index_of(self, stamp: Column) -> Column:
        """Return the index of ``stamp`` if it is on the grid, otherwise that of an adjacent grid point."""
        offset = units_between(self.origin, stamp, self.unit, self.dtype).cast("long")
        is_unit_step = isinstance(self.size, int) and self.size == 1
        uniform_index = offset if is_unit_step else floor_div(offset, self.size)
        if self.on_buckets is None:
            return uniform_index
        return when(
            self.on_buckets, self._bucket_of(stamp) - self._bucket_of(self.origin)
        ).otherwise(uniform_index)

    def index_at_or_before(self, stamp: Column) -> Column:
        """Return the index of the latest grid point at or before ``stamp``."""
        approx_index = self.index_of(stamp)
        return (
            approx_index
            if self._counts_dates
            else approx_index - (self.at(approx_index) > stamp).cast("int")
        )

    def index_before(self, stamp: Column) -> Column:
        """Return the index of the latest grid point strictly before ``stamp``."""
        if self._counts_dates:
            return self.index_of(date_sub(stamp, 1))
        approx_index = self.index_of(stamp)
        return approx_index - (self.at(approx_index) >= stamp).cast("int")

    @property
    def _counts_dates(self) -> bool:
        """Whether this is a DATE grid measured in days, so that counting units is already exact."""
        return self.dtype == DATE and isinstance(self.unit, str) and self.unit == "day"

    def _bucket_of(self, stamp: Column) -> Column:
        if self.unit == "day":
            return restarts.day_to_bucket(stamp.cast("date"), self.size)
        unit_count = (
            month_number(stamp) if self.unit == "month" else epoch_seconds(stamp)
        )
        return restarts.count_to_bucket(unit_count, self.size, self.unit)

    def _bucket_start(self, bucket_index: Column) -> Column:
        if self.unit == "day":
            return restarts.bucket_to_start_day(bucket_index, self.size).cast(
                self.dtype
            )
        unit_count = restarts.bucket_to_start_count(bucket_index, self.size, self.unit)
        return (
            first_of_month(unit_count)
            if self.unit == "month"
            else from_epoch_seconds(unit_count)
        ).cast(self.dtype)

    def _advance(self, offset: Column, unit: str) -> Column:
        if unit == "second" and self.dtype == TIMESTAMP_LTZ:
            return timestamp_micros(unix_micros(self.origin) + offset * 1_000_000)
        shifted = self.origin + offset.cast(f"interval {unit}")
        if unit != "month" or self.month_ends is None:
            return shifted
        days_to_month_end = datediff(last_day(shifted), shifted).cast("interval day")
        return when(self.month_ends, shifted + days_to_month_end).otherwise(shifted)
