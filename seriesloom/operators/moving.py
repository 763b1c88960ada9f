"""Rolling statistics over a window of calendar days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    covar_pop,
    get,
    shiftright,
    size,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

from seriesloom.functions.aggregates import nan_to_null
from seriesloom.functions.clock import ColumnLike, epoch_days


@dataclass(frozen=True)
class MovingWindow:
    """A trailing window of ``days`` calendar days, including the current row's date, partitioned by ``keys``.

    Each method returns a column expression to select from the series. Missing dates are not filled, missing
    values are ignored, and rows with a null timestamp share one window. ``lag`` shifts the window back by
    that many days.
    """

    time_col: str
    days: int
    keys: Sequence[str] = ()
    lag: int = 0

    def __post_init__(self):
        if self.days < 1:
            raise ValueError("a window needs at least one day")

    @property
    def frame(self) -> WindowSpec:
        """The window specification, for use with any Spark aggregate."""
        window = Window.partitionBy(*self.keys).orderBy(epoch_days(self.time_col))
        return window.rangeBetween(1 - self.days - self.lag, -self.lag)

    def row_count(self) -> Column:
        """Return the number of rows in the window."""
        return count("*").over(self.frame)

    def mean(self, value: ColumnLike, *, complete: bool = False) -> Column:
        """Return the rolling mean. With ``complete``, it is null unless the window has at least ``days`` values."""
        mean = avg(nan_to_null(value)).over(self.frame)
        return (
            when(count(nan_to_null(value)).over(self.frame) >= self.days, mean)
            if complete
            else mean
        )

    def median(self, value: ColumnLike) -> Column:
        """Return the exact rolling median, averaging the two middle values when the count is even."""
        sorted_values = sort_array(
            collect_list(nan_to_null(value).cast("double")).over(self.frame)
        )
        lower, upper = (
            get(sorted_values, shiftright(size(sorted_values) - offset, 1))
            for offset in (1, 0)
        )
        return (lower + upper) / 2

    def correlation(self, col1: ColumnLike, col2: ColumnLike) -> Column:
        """Return the rolling Pearson correlation over rows with both values, or null if either is constant."""
        x, y = nan_to_null(col1), nan_to_null(col2)
        x, y, frame = when(y.isNotNull(), x), when(x.isNotNull(), y), self.frame
        stddev_product = stddev_pop(x).over(frame) * stddev_pop(y).over(frame)
        return try_divide(covar_pop(x, y).over(frame), stddev_product)
