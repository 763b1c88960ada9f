"""Assign consecutive indices to time buckets that reset at each boundary of the parent unit.

Ten-day buckets reset on the 1st, five-hour buckets at midnight and five-month buckets in January,
so the last bucket in each parent unit can be shorter and bucket starts are unevenly spaced.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    dayofmonth,
    element_at,
    get,
    lit,
    make_date,
    pmod,
)

from seriesloom.functions.periods import Period

# Parent unit size in base units: second-based buckets reset daily, month-based buckets yearly.
_PARENT_UNIT_SIZE = {"second": 86_400, "month": 12}


def has_uneven_buckets(period: Period) -> bool:
    """Return whether resetting at the parent unit makes some buckets shorter than others."""
    if period.unit == "day":
        return 1 < period.size <= 31
    parent_size = _PARENT_UNIT_SIZE.get(period.base_unit, 0)
    return period.size < parent_size and parent_size % period.size != 0


def count_to_bucket(count: Column, size: int, unit: str) -> Column:
    """Return the bucket index for a running count of seconds or months."""
    parent_size = _PARENT_UNIT_SIZE[unit]
    offset = pmod(count, lit(parent_size))
    return _int_div(count - offset, parent_size) * math.ceil(
        parent_size / size
    ) + _int_div(offset, size)


def bucket_to_start_count(bucket: Column, size: int, unit: str) -> Column:
    """Return the count of seconds or months at which a bucket starts."""
    parent_size = _PARENT_UNIT_SIZE[unit]
    buckets_per_parent = math.ceil(_PARENT_UNIT_SIZE[unit] / size)
    offset = pmod(bucket, lit(buckets_per_parent))
    return _int_div(bucket - offset, buckets_per_parent) * parent_size + offset * size


def day_to_bucket(day: Column, size: int) -> Column:
    """Return the index of the ``size``-day bucket containing a date. Years start in March, so leap days come last."""
    starts, buckets_per_year = _day_bucket_starts(size)
    year = F.year(add_months(day, -2))
    leap_days = (
        _int_div(year, 4) - _int_div(year, 100) + _int_div(year, 400)
        if len(starts) > buckets_per_year
        else 0
    )
    month_offsets = [
        [start.month for start in starts].index(month) for month in range(1, 13)
    ]
    index_in_year = element_at(lit(month_offsets), F.month(day)) + _int_div(
        dayofmonth(day) - 1, size
    )
    return year * buckets_per_year + leap_days + index_in_year


def bucket_to_start_day(bucket: Column, size: int) -> Column:
    """Return the start date for a bucket index from :func:`day_to_bucket`."""
    starts, buckets_per_year = _day_bucket_starts(size)
    year = _int_div(bucket, buckets_per_year)
    index_in_year = bucket % buckets_per_year
    if len(starts) > buckets_per_year:
        # Count in quarter buckets so that centuries, and the years within each, have a constant length.
        century_length = 400 * buckets_per_year + 97
        year_length = 4 * buckets_per_year + 1
        century_offset = ((4 * bucket + 3) % century_length).bitwiseOR(3)
        year = 100 * _int_div(4 * bucket + 3, century_length) + _int_div(
            century_offset, year_length
        )
        index_in_year = _int_div(century_offset % year_length, 4)
    days_since_march = lit([(start - starts[0]).days for start in starts])
    return date_add(
        make_date(year, lit(3), lit(1)),
        get(days_since_march, index_in_year.cast("int")),
    )


def _day_bucket_starts(size: int) -> tuple[list[date], int]:
    """Return the bucket start dates of a March-based leap year and the bucket count of a non-leap year."""
    days = (date(2003, 3, 1) + timedelta(days=offset) for offset in range(366))
    starts = [day for day in days if (day.day - 1) % size == 0]
    return starts, len(starts) - (starts[-1] == date(2004, 2, 29))


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
