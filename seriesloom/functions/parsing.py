"""Parse hours, partial dates and periods from string columns. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    dayofmonth,
    last_day,
    lit,
    lower,
    make_date,
    make_timestamp_ntz,
    octet_length,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from seriesloom.functions.clock import ColumnLike, as_column
from seriesloom.functions.periods import UNITS

_CALENDAR_UNITS = {unit: base for unit, base in UNITS.items() if base[1] != "second"}
_PARTIAL_DATE = r"^(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"
_PERIOD = rf"(?i)^[0-9]{{1,3}} ({'|'.join(_CALENDAR_UNITS)})s?\z"


def parse_hour_code(text: ColumnLike) -> Column:
    """Extract the ASCII digits as a ``yyyyMMddHH`` number, or null unless there are exactly ten.

    A ten-byte string that casts to a ten-digit number contains only digits, so this common format
    skips the regex. Failed casts are slow, so date-only strings are excluded from the fast path.
    """
    text = as_column(text)
    use_fast_path = (octet_length(text) == 10) & ~(
        text.contains("-") | text.contains("/")
    )
    fast_path_code = when(use_fast_path, text.try_cast("long"))
    digits = regexp_replace(text, "[^0-9]", "")
    return when(fast_path_code >= 10**9, fast_path_code).when(
        octet_length(digits) == 10, digits.cast("long")
    )


def hour_from_code(code: ColumnLike) -> Column:
    """Convert a :func:`parse_hour_code` result to a ``timestamp_ntz``, or null if the code is invalid."""
    is_valid, fields = _split_hour_code(as_column(code))
    return when(is_valid, make_timestamp_ntz(*fields, lit(0), lit(0)))


def day_from_code(code: ColumnLike) -> Column:
    """Convert a :func:`parse_hour_code` result to a date, or null if its date or hour is invalid."""
    is_valid, fields = _split_hour_code(as_column(code))
    return when(is_valid, make_date(*fields[:3]))


def _split_hour_code(code: Column) -> tuple[Column, list[Column]]:
    """Return a validity flag and the code's year, month, day and hour."""
    year = (code / 10**6).cast("int")
    month = (code / 10**4).cast("int") % 100
    day = (code / 100).cast("int") % 100
    hour = (code % 100).cast("int")
    in_range = (year > 0) & month.between(1, 12) & (day > 0) & (hour < 24)
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    return when(in_range, (day <= 28) | (day <= days_in_month)), [
        year,
        month,
        day,
        hour,
    ]


def parse_span_start(text: ColumnLike) -> Column:
    """Return the first day of a partial date formatted as ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``."""
    text = trim(text)
    return when(text.rlike(_PARTIAL_DATE), text.try_cast("date"))


def parse_span_end(text: ColumnLike) -> Column:
    """Return the last day of a partial date. See :func:`parse_span_start` for the accepted formats."""
    start = parse_span_start(text)
    length = F.length(trim(text))
    return (
        when(length == len("yyyy"), last_day(add_months(start, 11)))
        .when(length == len("yyyy-MM"), last_day(start))
        .otherwise(start)
    )


def add_period_text(day: ColumnLike, text: ColumnLike) -> Column:
    """Add a period such as ``"6 Weeks"`` to a date: up to three digits, a space, and a unit of a day or longer."""
    text = trim(text)
    count = substring_index(text, " ", 1).cast("int")
    unit = lower(substring_index(text, " ", -1))
    add_funcs = {"day": date_add, "month": add_months}
    unit_cases = [
        when(unit.startswith(name), add_funcs[base_unit](day, count * size))
        for name, (size, base_unit) in _CALENDAR_UNITS.items()
    ]
    return when(text.rlike(_PERIOD), coalesce(*unit_cases))
