"""Generate a binary feature for each holiday in user-supplied calendars.

The output columns depend on the data, so the holiday-to-column mapping is built in a separate step. It can
be saved with a model and reused, which guarantees the same schema for training and scoring.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    lit,
)

from seriesloom.functions.clock import quoted
from seriesloom.operators.columns import find_time_column
from seriesloom.operators.joins import null_safe_join

_PREFIX = "holiday_"
_MAX_SLUG_LENGTH = 48


def custom_holiday_columns(
    calendars_df: DataFrame, *, taken: Iterable[str] = (), max_columns: int = 2000
) -> dict[str | None, str]:
    """Map each distinct ``holiday_name`` to a column name, sorted by code point with null first.

    Holiday names are compared exactly, and holidays with a null date are included. Column names contain only
    lower-case ASCII letters, digits and underscores, and get a numeric suffix if they collide with each other
    or with a name in ``taken``. Raises ``ValueError`` if there are more than ``max_columns`` holidays, since
    the resulting table would be too wide.
    """
    sorted_df = (
        calendars_df.select("holiday_name")
        .distinct()
        .orderBy(asc_nulls_first("holiday_name"))
    )
    holiday_names = [name for (name,) in sorted_df.take(max_columns + 1)]
    if len(holiday_names) > max_columns:
        raise ValueError(
            f"the calendars name more than {max_columns} holidays; use tag_custom_holidays instead"
        )
    columns = {}
    used_names = {name.lower() for name in taken}
    for name in holiday_names:
        base_name = _PREFIX + _slugify(name)
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        columns[name] = next(
            candidate for candidate in candidates if candidate not in used_names
        )
        used_names.add(columns[name])
    return columns


def custom_holiday_signature(
    df: DataFrame,
    calendars_df: DataFrame,
    columns: Mapping[str | None, str] | None = None,
    *,
    time_col: str | None = None,
) -> DataFrame:
    """Add a 0/1 column per holiday, set to 1 if it falls on the row's date for the row's ``calendar_code``.

    ``calendars_df`` must have ``calendar_code``, ``holiday_date`` and ``holiday_name``. ``columns`` defaults
    to :func:`custom_holiday_columns`; holidays missing from it are ignored. Codes must match exactly. Rows
    with a null timestamp, or a null or unknown code, get 0 in every flag. The join never duplicates rows.
    """
    time_col, _ = find_time_column(df, time_col)
    columns = (
        custom_holiday_columns(calendars_df, taken=df.columns)
        if columns is None
        else columns
    )
    if not columns:
        return df
    holiday_names = lit(list(columns)).cast("array<string>")
    null_name_position = [*columns, None].index(None) + 1
    position = coalesce(
        array_position(holiday_names, col("holiday_name")), lit(null_name_position)
    )
    positions = range(1, len(columns) + 1)
    pivoted_df = (
        calendars_df.dropna(subset=["calendar_code", "holiday_date"])
        .select(
            "calendar_code", col("holiday_date").alias("_day"), position.alias("place")
        )
        .groupBy("calendar_code", "_day")
        .pivot("place", list(positions))
        .agg(F.max(lit(1)))
    )
    # Pack the flags into an array so non-holiday rows carry a single null through the join, not one per flag.
    packed_df = pivoted_df.select(
        "calendar_code", "_day", array(*map(str, positions)).alias("_flags")
    )
    with_day_df = df.drop(*columns.values()).withColumn(
        "_day", col(time_col).cast("date")
    )
    flags = (
        f"coalesce(_flags[{i}], 0) AS {quoted(column)}"
        for i, column in enumerate(columns.values())
    )
    return (
        null_safe_join(with_day_df, packed_df, ["calendar_code", "_day"])
        .selectExpr("*", *flags)
        .drop("_day", "_flags")
    )


def _slugify(name: str | None) -> str:
    """Convert a name to a lower-case ASCII slug, stripping accents."""
    ascii_name = (
        unicodedata.normalize("NFKD", name or "")
        .encode("ascii", "ignore")
        .decode()
        .lower()
    )
    return "_".join(re.findall("[a-z0-9]+", ascii_name))[:_MAX_SLUG_LENGTH] or "unnamed"
