"""Exchange and country holiday calendars, defined as rules that apply to any year.

A rule is a SQL predicate on the helper columns from :func:`date_part_columns`, so checking a date
needs no lookup table, join or year range. Country calendars also include one-off public holidays from
1989 to 2023. One-off exchange closures are not included; pass those as a table to
:func:`seriesloom.operators.holidays.tag_custom_holidays`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    make_date,
    next_day,
)

from seriesloom.functions.clock import ColumnLike

SUN, MON, TUE, WED, THU, FRI, SAT = range(1, 8)


def easter_sunday(year: Column) -> Column:
    """Compute the date of Western Easter using Gauss's algorithm as formulated by Lichtenberg (1997)."""
    century = floor(year / 100)
    metonic_year = year % 19
    lunar_correction = (
        15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    )
    full_moon_seed = (19 * metonic_year + lunar_correction) % 30
    days_to_full_moon = full_moon_seed - floor(
        (full_moon_seed + floor(metonic_year / 11)) / 29
    )
    equinox = make_date(year, lit(3), lit(21))
    return next_day(date_add(equinox, days_to_full_moon.cast("int")), "Sun")


def date_part_columns(stamp: ColumnLike) -> dict[str, Column]:
    """Return the helper columns that rules reference. Null dates get a sentinel value that matches no rule."""
    parts = {
        "_year": F.year(stamp),
        "_month_day": F.month(stamp) * 100 + dayofmonth(stamp),
        "_weekday": dayofweek(stamp),
        "_from_easter": datediff(stamp, easter_sunday(F.year(stamp))),
    }
    return {name: coalesce(part, lit(-999)) for name, part in parts.items()}


def any_of(rules: Iterable[str]) -> str:
    """Combine ``rules`` with OR."""
    return "(" + " OR ".join(rules) + ")"


def restrict_to_years(rule: str, since: int = 1, until: int = 9999) -> str:
    """Restrict a rule to an inclusive range of years."""
    return f"({rule} AND _year BETWEEN {since} AND {until})"


def _encode_month_day(month: int, day: int, offset_days: int = 0) -> int:
    shifted = date(2001, month, day) + timedelta(days=offset_days)
    return shifted.month * 100 + shifted.day


def _fixed_date_rule(month: int, day: int) -> str:
    return f"_month_day = {_encode_month_day(month, day)}"


def _observed_date_rule(
    month: int, day: int, saturday: int | None = None, sunday: int | None = None
) -> str:
    """Match a fixed date, shifted on weekends by ``saturday`` or ``sunday`` days, or skipped if that is None."""
    rules = [f"{_fixed_date_rule(month, day)} AND _weekday BETWEEN {MON} AND {FRI}"]
    for weekday, offset_days in ((SAT, saturday), (SUN, sunday)):
        if offset_days is not None:
            observed_weekday = (weekday - 1 + offset_days) % 7 + 1
            rules.append(
                f"_month_day = {_encode_month_day(month, day, offset_days)} AND _weekday = {observed_weekday}"
            )
    return any_of(rules)


def _weekday_on_or_after_rule(weekday: int, month: int, day: int) -> str:
    """Match the first occurrence of ``weekday`` on or after the given date."""
    week_range = (
        f"{_encode_month_day(month, day)} AND {_encode_month_day(month, day, 6)}"
    )
    return f"(_weekday = {weekday} AND _month_day BETWEEN {week_range})"


def _nth_weekday_rule(nth: int, weekday: int, month: int) -> str:
    return _weekday_on_or_after_rule(weekday, month, 7 * nth - 6)


def _easter_offset_rule(offset_days: int) -> str:
    return f"_from_easter = {offset_days}"


def _equinox_rule(month: int, day_in_1980: float) -> str:
    """Match the equinox date in Japan using the standard approximation, valid from 1980 to 2099."""
    day_expr = f"floor({day_in_1980}D + 0.242194D * (_year - 1980)) - floor((_year - 1980) / 4)"
    return f"_month_day = {month * 100} + {day_expr}"


def _switch_rule_at_year(year: int, old_rule: str, new_rule: str) -> str:
    return f"IF(_year < {year}, {old_rule}, {new_rule})"


def _override_rule_dates(rule: str, *overrides: tuple[int, int, int]) -> str:
    """Override a rule in specific years with the given ``(year, month, day)`` dates."""
    cases = " ".join(
        f"WHEN {year} THEN {_fixed_date_rule(month, day)}"
        for year, month, day in overrides
    )
    return f"CASE _year {cases} ELSE {rule} END"


# Religious and public holidays on their actual dates, before any weekend adjustment. Names without
# a country prefix are shared by many countries.
HOLIDAYS = {
    "new_year": _fixed_date_rule(1, 1),
    "epiphany": _fixed_date_rule(1, 6),
    "ash_wednesday": _easter_offset_rule(-46),
    "palm_sunday": _easter_offset_rule(-7),
    "good_friday": _easter_offset_rule(-2),
    "easter_sunday": _easter_offset_rule(0),
    "easter_monday": _easter_offset_rule(1),
    "may_day": _fixed_date_rule(5, 1),
    "ascension": _easter_offset_rule(39),
    "pentecost": _easter_offset_rule(49),
    "pentecost_monday": _easter_offset_rule(50),
    "corpus_christi": _easter_offset_rule(60),
    "assumption": _fixed_date_rule(8, 15),
    "all_saints": _fixed_date_rule(11, 1),
    "first_advent": _weekday_on_or_after_rule(SUN, 11, 27),
    "christmas_eve": _fixed_date_rule(12, 24),
    "christmas": _fixed_date_rule(12, 25),
    "boxing_day": _fixed_date_rule(12, 26),
    "new_years_eve": _fixed_date_rule(12, 31),
    "us_mlk": restrict_to_years(_nth_weekday_rule(3, MON, 1), since=1986),
    "us_presidents": _nth_weekday_rule(3, MON, 2),
    "us_memorial": _weekday_on_or_after_rule(MON, 5, 25),
    "us_juneteenth": restrict_to_years(_fixed_date_rule(6, 19), since=2021),
    "us_independence": _fixed_date_rule(7, 4),
    "us_labor": _nth_weekday_rule(1, MON, 9),
    "us_columbus": _nth_weekday_rule(2, MON, 10),
    "us_veterans": _fixed_date_rule(11, 11),
    "us_thanksgiving": _nth_weekday_rule(4, THU, 11),
    "ca_victoria": _weekday_on_or_after_rule(MON, 5, 18),
    "ca_canada_day": _fixed_date_rule(7, 1),
    "ca_civic": _nth_weekday_rule(1, MON, 8),
    "ca_labour": _nth_weekday_rule(1, MON, 9),
    "ca_thanksgiving": _nth_weekday_rule(2, MON, 10),
    "ca_remembrance": _fixed_date_rule(11, 11),
    "gb_early_may": _override_rule_dates(
        _nth_weekday_rule(1, MON, 5), (1995, 5, 8), (2020, 5, 8)
    ),
    "gb_spring": _override_rule_dates(
        _weekday_on_or_after_rule(MON, 5, 25), (2002, 6, 4), (2012, 6, 4), (2022, 6, 2)
    ),
    "gb_summer": _weekday_on_or_after_rule(MON, 8, 25),
    "fr_victory": _fixed_date_rule(5, 8),
    "fr_bastille": _fixed_date_rule(7, 14),
    "fr_armistice": _fixed_date_rule(11, 11),
    "de_unity": restrict_to_years(_fixed_date_rule(10, 3), since=1990),
    "it_liberation": _fixed_date_rule(4, 25),
    "it_republic": _fixed_date_rule(6, 2),
    "it_immaculate_conception": _fixed_date_rule(12, 8),
    "ch_berchtold": _fixed_date_rule(1, 2),
    "ch_national": _fixed_date_rule(8, 1),
    "jp_coming_of_age": _switch_rule_at_year(
        2000, _fixed_date_rule(1, 15), _nth_weekday_rule(2, MON, 1)
    ),
    "jp_foundation": _fixed_date_rule(2, 11),
    "jp_emperors_birthday": _switch_rule_at_year(
        2020,
        restrict_to_years(_fixed_date_rule(12, 23), 1989, 2018),
        _fixed_date_rule(2, 23),
    ),
    "jp_vernal_equinox": _equinox_rule(3, 20.8431),
    "jp_showa": _fixed_date_rule(4, 29),
    "jp_constitution": _fixed_date_rule(5, 3),
    "jp_greenery": _fixed_date_rule(5, 4),
    "jp_children": _fixed_date_rule(5, 5),
    "jp_marine": _override_rule_dates(
        _switch_rule_at_year(
            2003,
            restrict_to_years(_fixed_date_rule(7, 20), since=1996),
            _nth_weekday_rule(3, MON, 7),
        ),
        (2020, 7, 23),
        (2021, 7, 22),
    ),
    "jp_mountain": _override_rule_dates(
        restrict_to_years(_fixed_date_rule(8, 11), since=2016),
        (2020, 8, 10),
        (2021, 8, 8),
    ),
    "jp_respect_for_the_aged": _switch_rule_at_year(
        2003, _fixed_date_rule(9, 15), _nth_weekday_rule(3, MON, 9)
    ),
    "jp_autumnal_equinox": _equinox_rule(9, 23.2488),
    "jp_sports": _override_rule_dates(
        _switch_rule_at_year(
            2000, _fixed_date_rule(10, 10), _nth_weekday_rule(2, MON, 10)
        ),
        (2020, 7, 24),
        (2021, 7, 23),
    ),
    "jp_culture": _fixed_date_rule(11, 3),
    "jp_labour_thanksgiving": _fixed_date_rule(11, 23),
}

# Common holidays that each country observes in addition to those with its own prefix.
_COMMON_HOLIDAYS_BY_COUNTRY = {
    "us": "new_year christmas",
    "ca": "new_year good_friday christmas boxing_day",
    "gb": "new_year good_friday easter_monday christmas boxing_day",
    "fr": "new_year easter_monday may_day ascension pentecost_monday assumption all_saints "
    "christmas",
    "de": "new_year good_friday easter_monday may_day ascension pentecost_monday christmas "
    "boxing_day",
    "it": "new_year epiphany easter_sunday easter_monday may_day assumption all_saints christmas "
    "boxing_day",
    "ch": "new_year good_friday easter_monday ascension pentecost_monday christmas boxing_day",
    "jp": "new_year",
}


def _substitute_day_rule(month: int, day: int, saturday: int, sunday: int) -> str:
    """Match the substitute weekday for a fixed-date holiday that falls on a weekend."""
    return f"({_observed_date_rule(month, day, saturday, sunday)} AND NOT {_fixed_date_rule(month, day)})"


def _shift_rule(days: int, rule: str) -> str:
    """Shift a rule forward by ``days`` days. Only valid within the same month and week."""
    return rule.replace("_month_day", f"(_month_day - {days})").replace(
        "_weekday", f"(_weekday - {days})"
    )


def _get_country_holidays(country: str) -> dict[str, str]:
    common_holidays = _COMMON_HOLIDAYS_BY_COUNTRY[country].split()
    return {
        name: rule
        for name, rule in HOLIDAYS.items()
        if name in common_holidays or name.startswith(f"{country}_")
    }


# Substitute and bridge holidays derived from each country's regular holidays.
_CHRISTMAS_SUBSTITUTE_RULES = [
    _substitute_day_rule(12, 25, 2, 2),
    _substitute_day_rule(12, 26, 2, 2),
]
_SUBSTITUTE_HOLIDAYS = {
    "us": {
        "substitute": any_of(
            [
                *(
                    _substitute_day_rule(month, day, -1, 1)
                    for month, day in ((1, 1), (7, 4), (11, 11), (12, 25))
                ),
                restrict_to_years(_substitute_day_rule(6, 19, -1, 1), since=2021),
            ]
        )
    },
    "ca": {
        "substitute": any_of(
            [
                _substitute_day_rule(1, 1, 2, 1),
                _substitute_day_rule(7, 1, 2, 1),
                _substitute_day_rule(11, 11, 2, 1),
                *_CHRISTMAS_SUBSTITUTE_RULES,
            ]
        )
    },
    "gb": {
        "substitute": any_of(
            [_substitute_day_rule(1, 1, 2, 1), *_CHRISTMAS_SUBSTITUTE_RULES]
        )
    },
    "jp": {
        # A Sunday holiday is observed on the next non-holiday, which for May 3 to 5 is May 6.
        "substitute": any_of(
            [
                f"_weekday = {MON} AND _month_day NOT IN (504, 505) AND "
                + _shift_rule(1, any_of(_get_country_holidays("jp").values())),
                restrict_to_years(
                    f"{_fixed_date_rule(5, 6)} AND _weekday IN ({TUE}, {WED})",
                    since=2007,
                ),
            ]
        ),
        # A single day between two holidays is also a holiday.
        "between_holidays": f"({_shift_rule(1, HOLIDAYS['jp_respect_for_the_aged'])} "
        f"AND {_shift_rule(-1, HOLIDAYS['jp_autumnal_equinox'])})",
    },
}

# One-off national holidays, including any bridge holidays they created.
_ONE_OFF_DATES = {
    "de": "2017-10-31",
    "gb": "1999-12-31 2002-06-03 2011-04-29 2012-06-05 2022-06-03 2022-09-19 2023-05-08",
    "it": "2011-03-17",
    "jp": "1989-02-24 1990-11-12 1993-06-09 2019-04-30 2019-05-01 2019-05-02 2019-10-22",
}


def _get_one_off_holidays(country: str) -> dict[str, str]:
    holidays = map(date.fromisoformat, _ONE_OFF_DATES.get(country, "").split())
    rules = [
        restrict_to_years(
            _fixed_date_rule(holiday.month, holiday.day), holiday.year, holiday.year
        )
        for holiday in holidays
    ]
    return {"one_off": any_of(rules)} if rules else {}


COUNTRIES = {
    country: _get_country_holidays(country)
    | _SUBSTITUTE_HOLIDAYS.get(country, {})
    | _get_one_off_holidays(country)
    for country in _COMMON_HOLIDAYS_BY_COUNTRY
}

# Market holidays for each exchange on their observed dates, after weekend adjustment.
EXCHANGES = {
    "nyse": {
        "new_year": _observed_date_rule(1, 1, sunday=1),
        "mlk": restrict_to_years(_nth_weekday_rule(3, MON, 1), since=1998),
        "presidents": HOLIDAYS["us_presidents"],
        "good_friday": HOLIDAYS["good_friday"],
        "memorial": HOLIDAYS["us_memorial"],
        "juneteenth": restrict_to_years(
            _observed_date_rule(6, 19, saturday=-1, sunday=1), since=2022
        ),
        "independence": _observed_date_rule(7, 4, saturday=-1, sunday=1),
        "labor": HOLIDAYS["us_labor"],
        "thanksgiving": HOLIDAYS["us_thanksgiving"],
        "christmas": _observed_date_rule(12, 25, saturday=-1, sunday=1),
    },
    "london": {
        "new_year": _observed_date_rule(1, 1, saturday=2, sunday=1),
        "good_friday": HOLIDAYS["good_friday"],
        "easter_monday": HOLIDAYS["easter_monday"],
        "early_may": HOLIDAYS["gb_early_may"],
        "spring": HOLIDAYS["gb_spring"],
        "summer": HOLIDAYS["gb_summer"],
        "christmas": _observed_date_rule(12, 25, saturday=2, sunday=2),
        "boxing_day": _observed_date_rule(12, 26, saturday=2, sunday=2),
    },
    "tsx": {
        "new_year": _observed_date_rule(1, 1, saturday=2, sunday=1),
        "family": restrict_to_years(_nth_weekday_rule(3, MON, 2), since=2008),
        "good_friday": HOLIDAYS["good_friday"],
        "victoria": HOLIDAYS["ca_victoria"],
        "canada_day": _observed_date_rule(7, 1, saturday=2, sunday=1),
        "civic": HOLIDAYS["ca_civic"],
        "labour": HOLIDAYS["ca_labour"],
        "thanksgiving": HOLIDAYS["ca_thanksgiving"],
        "christmas": _observed_date_rule(12, 25, saturday=2, sunday=2),
        "boxing_day": _observed_date_rule(12, 26, saturday=2, sunday=2),
    },
    "zurich": {
        "new_year": _observed_date_rule(1, 1),
        "berchtold": _observed_date_rule(1, 2),
        "good_friday": HOLIDAYS["good_friday"],
        "easter_monday": HOLIDAYS["easter_monday"],
        "may_day": _observed_date_rule(5, 1),
        "ascension": HOLIDAYS["ascension"],
        "pentecost_monday": HOLIDAYS["pentecost_monday"],
        "national": _observed_date_rule(8, 1),
        "christmas_eve": _observed_date_rule(12, 24),
        "christmas": _observed_date_rule(12, 25),
        "boxing_day": _observed_date_rule(12, 26),
        "new_years_eve": _observed_date_rule(12, 31),
    },
    "nerc": {
        "new_year": _observed_date_rule(1, 1, saturday=0, sunday=1),
        "memorial": HOLIDAYS["us_memorial"],
        "independence": _observed_date_rule(7, 4, saturday=0, sunday=1),
        "labor": HOLIDAYS["us_labor"],
        "thanksgiving": HOLIDAYS["us_thanksgiving"],
        "christmas": _observed_date_rule(12, 25, saturday=0, sunday=1),
    },
}


def get_calendar_rules(calendar: str) -> dict[str, str]:
    """Return the holiday rules for an exchange or country, keyed by holiday name."""
    calendars = {**EXCHANGES, **COUNTRIES}
    if calendar.lower() not in calendars:
        raise ValueError(
            f"unknown calendar {calendar!r}; choose from {list(calendars)}"
        )
    return calendars[calendar.lower()]
