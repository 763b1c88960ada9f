"""Filter rows by time range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, greatest, least, lit, when

from seriesloom.functions.clock import ceil_time_literal, floor_time_literal
from seriesloom.functions.periods import DateLike, DateSpan
from seriesloom.operators.columns import find_time_column


def filter_by_time(
    df: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    *,
    time_col: str | None = None,
) -> DataFrame:
    """Keep rows with a non-null time from ``start`` to ``end``, inclusive; either bound may be omitted.

    A partial date covers its whole span, so ``"2019-12"`` as both bounds keeps all of December. The
    column is compared directly with literals, which enables Parquet predicate pushdown and partition pruning.
    """
    time_col, dtype = find_time_column(df, time_col)
    timestamp = col(time_col)
    predicate = timestamp.isNotNull()
    if start is not None:
        predicate &= timestamp >= ceil_time_literal(DateSpan.of(start).first, dtype)
    if end is not None:
        predicate &= timestamp <= floor_time_literal(DateSpan.of(end).last, dtype)
    return df.filter(predicate)


def clamp_days_outside_range(
    df: DataFrame,
    day_col: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Clamp out-of-range dates to the day before ``start`` or the day after ``end``.

    A filter cannot be applied before padding, because out-of-range rows determine how far a series
    extends into the range. Clamping preserves that information: aggregating, padding and then filtering
    gives the same result, while each series shuffles at most two days outside the range.
    """
    day = clamped = col(day_col)
    if start is not None:
        clamped = greatest(clamped, date_sub(lit(DateSpan.of(start).first.date()), 1))
    if end is not None:
        clamped = least(clamped, date_add(lit(DateSpan.of(end).last.date()), 1))
    return df.withColumn(day_col, when(day.isNotNull(), clamped))
