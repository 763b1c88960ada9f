"""Generate holiday calendars and holiday features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from seriesloom.functions.calendars import (
    COUNTRIES,
    EXCHANGES,
    HOLIDAYS,
    any_of,
    get_calendar_rules,
    date_part_columns,
    restrict_to_years,
)
from seriesloom.functions.periods import DateLike, DateSpan
from seriesloom.operators.columns import find_time_column
from seriesloom.operators.grids import make_grid
from seriesloom.operators.joins import null_safe_join

DEFAULT_CALENDAR = "NYSE"


def holiday_calendar(
    spark: SparkSession,
    start: DateLike,
    end: DateLike | None = None,
    *,
    calendar: str = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the ``holiday_date`` and ``holiday_name`` of each holiday from ``start`` to ``end``.

    If ``end`` is omitted, the range is the whole period given by ``start``, such as the year ``"2011"``.
    """
    start_date = DateSpan.of(start).first.date()
    end_date = DateSpan.of(start if end is None else end).last.date()
    dates_df = make_grid(
        spark.range(1, numPartitions=1), start_date, end_date, time_col="holiday_date"
    )
    name_exprs = [
        when(expr(rule), name) for name, rule in get_calendar_rules(calendar).items()
    ]
    return (
        dates_df.withColumns(date_part_columns("holiday_date"))
        .select("holiday_date", explode(array(*name_exprs)).alias("holiday_name"))
        .filter(col("holiday_name").isNotNull())
    )


def flag_holidays(
    rows: DataFrame,
    *,
    calendar: str = DEFAULT_CALENDAR,
    time_col: str | None = None,
    years: tuple[int, int] | None = None,
    each_holiday: bool = False,
) -> DataFrame:
    """Add ``is_holiday``: 1 on the calendar's holidays and 0 otherwise, including for null timestamps.

    ``years`` restricts the calendar to an inclusive range of years. ``each_holiday`` also adds one 0/1
    column per holiday, named after the holiday.
    """
    rules = get_calendar_rules(calendar)
    if years:
        rules = {name: restrict_to_years(rule, *years) for name, rule in rules.items()}
    flag_rules = {
        "is_holiday": any_of(rules.values()),
        **(rules if each_holiday else {}),
    }
    return _with_flags(rows, time_col, flag_rules)


def holiday_signature(rows: DataFrame, *, time_col: str | None = None) -> DataFrame:
    """Add a 0/1 column for every known holiday, exchange and country.

    ``exchange_<name>`` is 1 when that market is closed, and ``country_<code>`` is 1 on the country's public
    holidays and their observed dates. The remaining columns flag the holiday they are named after.
    The rules are evaluated once per distinct date and joined back to the input.
    """
    flag_rules = {
        **{
            f"exchange_{name}": any_of(rules.values())
            for name, rules in EXCHANGES.items()
        },
        **{
            f"country_{code}": any_of(rules.values())
            for code, rules in COUNTRIES.items()
        },
        **HOLIDAYS,
    }
    time_col, _ = find_time_column(rows, time_col)
    with_day_df = rows.drop(*flag_rules).withColumn("_day", col(time_col).cast("date"))
    return null_safe_join(
        with_day_df,
        _with_flags(with_day_df.select("_day").distinct(), "_day", flag_rules),
        ["_day"],
    ).drop("_day")


def _with_flags(
    rows: DataFrame, time_col: str | None, rules: Mapping[str, str]
) -> DataFrame:
    time_col, _ = find_time_column(rows, time_col)
    date_parts = date_part_columns(time_col)
    flag_exprs = [f"IF({rule}, 1, 0) AS {name}" for name, rule in rules.items()]
    return (
        rows.drop(*rules)
        .withColumns(date_parts)
        .selectExpr("*", *flag_exprs)
        .drop(*date_parts)
    )


def tag_custom_holidays(
    rows: DataFrame, calendars_df: DataFrame, *, time_col: str | None = None
) -> DataFrame:
    """Tag each row with holidays from the user-supplied calendar matching its ``calendar_code``.

    ``calendars_df`` must have ``calendar_code``, ``holiday_date`` and ``holiday_name``. Adds ``is_holiday``
    and ``holiday_names``, which holds the date's distinct holiday names, sorted and joined with ``|``.
    Codes must match exactly, and a null code never matches. The join never duplicates rows.
    """
    time_col, _ = find_time_column(rows, time_col)
    holiday_names = sort_array(collect_set("holiday_name"))
    holidays_df = (
        calendars_df.dropna(subset=["calendar_code", "holiday_date"])
        .groupBy("calendar_code", col("holiday_date").alias("_day"))
        .agg(
            lit(1).alias("is_holiday"),
            when(size(holiday_names) > 0, array_join(holiday_names, "|")).alias(
                "holiday_names"
            ),
        )
    )
    with_day_df = rows.withColumn("_day", col(time_col).cast("date"))
    return (
        null_safe_join(with_day_df, holidays_df, ["calendar_code", "_day"])
        .fillna(0, "is_holiday")
        .drop("_day")
    )
