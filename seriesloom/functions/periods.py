"""Parse period arguments such as ``"6 weeks"`` and partial date arguments such as ``"2019-12"``."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

# Every unit is a whole number of seconds, calendar days or calendar months.
UNITS = {
    "second": (1, "second"),
    "minute": (60, "second"),
    "hour": (3600, "second"),
    "day": (1, "day"),
    "week": (7, "day"),
    "month": (1, "month"),
    "quarter": (3, "month"),
    "year": (12, "month"),
}

_PERIOD = re.compile(rf"(?:(\d+)\s*)?({'|'.join(UNITS)})s?", re.ASCII)
_PARTIAL_DATE = re.compile(
    r"(\d{4})(?:-(\d\d)(?:-(\d\d)(?:[ T](\d\d)(?::(\d\d)(?::(\d\d))?)?)?)?)?", re.ASCII
)


@dataclass(frozen=True)
class Period:
    """A time interval expressed as a count and a calendar unit."""

    count: int
    unit: str

    @classmethod
    def of(cls, value: PeriodLike) -> Period:
        """Parse a string such as ``"day"``, ``"1 week"`` or ``"3 months"``. A ``Period`` is returned unchanged."""
        if isinstance(value, Period):
            return value
        match = _PERIOD.fullmatch(value.strip().lower())
        if not match:
            raise ValueError(
                f"{value!r} is not a period; write, for example, 'day' or '6 weeks'"
            )
        return cls(int(match[1] or 1), match[2])

    @classmethod
    def step(cls, value: PeriodLike) -> Period:
        """Parse the step of a time grid. Like :meth:`of`, but the count must be positive."""
        period = cls.of(value)
        if period.count < 1:
            raise ValueError(
                f"a step must be at least one {period.unit}, not {value!r}"
            )
        return period

    @property
    def base_unit(self) -> str:
        """The base unit: ``"second"``, ``"day"`` or ``"month"``."""
        return UNITS[self.unit][1]

    @property
    def size(self) -> int:
        """The length in base units."""
        return self.count * UNITS[self.unit][0]

    @property
    def micros(self) -> int:
        """The duration in microseconds, assuming 24-hour days."""
        if self.base_unit == "month":
            raise ValueError("months differ in length; give the time in days or less")
        return timedelta(**{f"{self.base_unit}s": self.size}) // timedelta(
            microseconds=1
        )


@dataclass(frozen=True)
class DateSpan:
    """The inclusive time range covered by a partial date, with microsecond precision."""

    first: datetime
    last: datetime

    @classmethod
    def of(cls, value: DateLike) -> DateSpan:
        """Parse a date at any precision from year to second. A ``datetime`` spans a single instant."""
        if isinstance(value, datetime):
            return cls(value, value)
        if isinstance(value, date):
            return cls(
                datetime.combine(value, time.min), datetime.combine(value, time.max)
            )
        match = _PARTIAL_DATE.fullmatch(value.strip())
        if not match:
            raise ValueError(
                f"{value!r} is not a date; write '2019', '2019-12' or '2019-12-01'"
            )
        parts = [int(part) for part in match.groups() if part]
        first = datetime(*parts, *(1, 1, 1)[len(parts) :])
        days_in_month = calendar.monthrange(
            first.year, first.month if parts[1:] else 12
        )[1]
        max_parts = (first.year, 12, days_in_month, 23, 59, 59, 999_999)
        return cls(first, datetime(*parts, *max_parts[len(parts) :]))


PeriodLike = str | Period
DateLike = str | date | datetime


def offset_date(value: DateLike, period: PeriodLike, times: int = 1) -> date | datetime:
    """Shift a date by ``times`` periods, for use as a range bound. Negative ``times`` shift backward.

    Whole-day inputs return a ``date`` unless the period's unit is shorter than a day. If the target
    month is too short, the day is clamped to the end of that month.
    """
    span = DateSpan.of(value)
    period = Period.of(period)
    offset = period.size * times
    if period.base_unit == "second":
        return span.first + timedelta(seconds=offset)
    if period.base_unit == "day":
        shifted = span.first + timedelta(days=offset)
    else:
        year, month = divmod(span.first.year * 12 + span.first.month - 1 + offset, 12)
        day = min(span.first.day, calendar.monthrange(year, month + 1)[1])
        shifted = span.first.replace(year=year, month=month + 1, day=day)
    spans_whole_days = span.first.time() == time.min and span.last.time() == time.max
    return shifted.date() if spans_whole_days else shifted
