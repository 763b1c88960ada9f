"""Select, transform and reshape columns. All column resolution uses only the schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DataType

from seriesloom.functions import parsing
from seriesloom.functions.aggregates import is_present
from seriesloom.functions.clock import TIME_TYPES, quoted

Selector = Callable[[Sequence[str]], list[str]]
Columns = str | Sequence[str] | Selector


def column_range(first: str, last: str) -> Selector:
    """Select the contiguous columns from ``first`` to ``last``, inclusive."""

    def select(names: Sequence[str]) -> list[str]:
        _require_columns(names, [first, last])
        start = names.index(first)
        stop = names.index(last)
        step = 1 if start <= stop else -1
        return [names[index] for index in range(start, stop + step, step)]

    return select


def containing(substring: str) -> Selector:
    """Select the columns whose name contains ``substring``, ignoring case."""
    return lambda names: [name for name in names if substring.lower() in name.lower()]


def resolve_columns(df: DataFrame, columns: Columns) -> list[str]:
    """Resolve a column name, a list of names or a selector to a list of column names."""
    if callable(columns):
        return columns(df.columns)
    names = [columns] if isinstance(columns, str) else list(columns)
    _require_columns(df.columns, names)
    return names


def _require_columns(available: Sequence[str], required: Sequence[str]) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"no column named {missing} among {list(available)}")


def find_time_column(df: DataFrame, name: str | None = None) -> tuple[str, DataType]:
    """Return the name and type of the given time column, defaulting to the first date or timestamp column."""
    for field in df.schema:
        if field.dataType in TIME_TYPES and name in (None, field.name):
            return field.name, field.dataType
    name_hint = "" if name is None else f" named {name!r}"
    raise ValueError(
        f"no date or timestamp column{name_hint} in {df.schema.simpleString()}"
    )


def across(
    df: DataFrame, columns: Columns, func: Callable[[Column], Column]
) -> dict[str, Column]:
    """Map each selected column's name to ``func`` of that column, for use in a projection or aggregation."""
    return {name: func(col(quoted(name))) for name in resolve_columns(df, columns)}


def select_columns(df: DataFrame, *selections: Columns) -> DataFrame:
    """Select the given columns in selection order, ignoring duplicates."""
    names = [
        name for selection in selections for name in resolve_columns(df, selection)
    ]
    return df.select(*map(quoted, dict.fromkeys(names)))


def mutate_across(
    df: DataFrame, columns: Columns, func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each selected column with the result of applying ``func`` to it."""
    return df.withColumns(across(df, columns, func))


def drop_missing(df: DataFrame, columns: Columns | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the selected columns (all columns by default)."""
    names = df.columns if columns is None else resolve_columns(df, columns)
    return df.filter(
        reduce(and_, (is_present(df.schema[name]) for name in names), lit(True))
    )


def pivot_longer(
    df: DataFrame, columns: Columns, *, names_to: str = "name", values_to: str = "value"
) -> DataFrame:
    """Unpivot the selected columns into name/value rows, repeating the other columns and keeping nulls."""
    value_cols = resolve_columns(df, columns)
    id_cols = [name for name in df.columns if name not in value_cols]
    return df.unpivot(
        list(map(quoted, id_cols)), list(map(quoted, value_cols)), names_to, values_to
    )


def bind_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def series_lines(
    df: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Return the points of a line chart with one line per key, sorted by key and time."""
    time_col, _ = find_time_column(df, time_col)
    return df.select(*keys, time_col, value_col).orderBy(*keys, time_col)


def parse_hours(df: DataFrame, text_col: str, into: str) -> DataFrame:
    """Parse year-month-day-hour strings into timestamps without a time zone, ignoring separators.

    A string is valid if its ASCII digits form exactly one valid ``yyyyMMddHH`` value; otherwise the
    result is null.
    """
    return _parse_hour_column(df, text_col, into, parsing.hour_from_code)


def parse_days(df: DataFrame, text_col: str, into: str) -> DataFrame:
    """Parse the same strings as :func:`parse_hours` into dates, which is cheaper when hours are not needed."""
    return _parse_hour_column(df, text_col, into, parsing.day_from_code)


def _parse_hour_column(
    df: DataFrame, text_col: str, into: str, decode: Callable[[str], Column]
) -> DataFrame:
    # The optimizer inlines a projected column's expression into downstream filters and joins.
    # Generator output is never inlined, so using explode ensures each string is parsed only once.
    parsed = explode(array(decode("_hour_code")))
    encoded_df = df.withColumn("_hour_code", parsing.parse_hour_code(text_col))
    return encoded_df.withColumn(into, parsed).drop("_hour_code")
