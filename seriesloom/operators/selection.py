"""Evaluate several simple models on a holdout period of each series, and forecast with the best one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    regr_sxx,
    regr_sxy,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from seriesloom.functions.aggregates import nan_to_null
from seriesloom.functions.clock import TimeGrid, epoch_days, weekday_number
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.operators.columns import drop_missing, find_time_column
from seriesloom.operators.index import explode_future_steps
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.resample import alias_columns

# Every candidate is one trend line per weekday. Each entry maps the weekday and overall series statistics to
# that line's level at the weekday's mean day, and its slope. Simpler models come first and are preferred in ties.
CANDIDATE_MODELS: dict[
    str, Callable[[Column, Column], tuple[Column, Column | float]]
] = {
    "mean": lambda weekday, overall: (overall["mean"], 0.0),
    "weekday": lambda weekday, overall: (weekday["mean"], 0.0),
    "trend_weekday": lambda weekday, overall: (weekday["mean"], overall["slope"]),
    "weekday_trends": lambda weekday, overall: (weekday["mean"], weekday["slope"]),
    "last_week": lambda weekday, overall: (weekday["latest"], 0.0),
}


@dataclass(frozen=True)
class ModelContest:
    """Selects one of the ``CANDIDATE_MODELS`` per daily series, by error on its last ``holdout_days``.

    All candidates are derived from the same per-weekday aggregates, so fitting five costs no more than fitting
    one. The first candidate within ``tolerance`` of the lowest error is selected. A series with fewer than
    ``min_train_rows`` training values is not evaluated and defaults to the first candidate. Each step returns
    a plain DataFrame.
    """

    value: str
    time_col: str
    keys: Sequence[str] = ()
    holdout_days: int = 56
    min_train_rows: int = 14
    tolerance: float = 1e-6

    def errors(self, df: DataFrame) -> DataFrame:
        """Return ``train_rows`` and the root mean squared error, ``holdout_rmse``, per series and ``model``.

        The error is null if the series has too few training rows or the model cannot predict every holdout value.
        """
        day = epoch_days(self.time_col)
        value = nan_to_null(self.value)
        is_holdout = (
            day > F.max(day).over(Window.partitionBy(*self.keys)) - self.holdout_days
        )
        split_cols = {
            self.value: when(~is_holdout, value),
            "_actual": when(is_holdout, value),
        }
        split_df = drop_missing(df, self.time_col).withColumns(split_cols)
        holdout_df = null_safe_join(
            self.fit(split_df), split_df.filter(isnotnull("_actual")), self.keys
        )
        error = col("_actual") - self._prediction()
        is_valid = (col("train_rows") >= self.min_train_rows) & (
            count(error) == count("_actual")
        )
        rmse = when(is_valid, sqrt(avg(error**2)))
        return holdout_df.groupBy(*self.keys, "model", "train_rows").agg(
            rmse.alias("holdout_rmse")
        )

    def fit_winners(self, df: DataFrame, errors_df: DataFrame) -> DataFrame:
        """Run :meth:`fit` on each series' full history and return the selected model with its ``holdout_rmse``."""
        rmse = col("holdout_rmse")
        min_rmse = F.min(rmse).over(Window.partitionBy(*self.keys))
        eligible_df = errors_df.withColumn(
            "_is_close", min_rmse.isNull() | (rmse <= min_rmse + self.tolerance)
        ).filter("_is_close")
        simplest_model = min_by(
            struct("model", rmse),
            array_position(lit(list(CANDIDATE_MODELS)), col("model")),
        )
        selected_df = (
            eligible_df.groupBy(*self.keys)
            .agg(simplest_model.alias("_winner"))
            .select(*self.keys, "_winner.*")
        )
        return null_safe_join(self.fit(df), selected_df, [*self.keys, "model"], "inner")

    def fit(self, df: DataFrame) -> DataFrame:
        """Return ``history_end``, ``train_rows`` and the Sunday-to-Saturday ``lines`` per series and ``model``."""
        value = nan_to_null(self.value).cast("double")
        day = when(value.isNotNull(), epoch_days(self.time_col))
        dated_df = drop_missing(df, self.time_col)
        weekday_stats_df = dated_df.groupBy(
            *self.keys, weekday_number(self.time_col).alias("_number")
        ).agg(
            F.max(self.time_col).alias("_end"),
            count(value).alias("_rows"),
            regr_sxx(value, day).alias("_sxx"),
            regr_sxy(value, day).alias("_sxy"),
            _named_struct(
                day=avg(day), mean=avg(value), latest=max_by(value, day)
            ).alias("_figures"),
        )
        weekday_stats = col("_figures").withField("slope", try_divide("_sxy", "_sxx"))
        overall_mean = try_divide(
            F.sum(col("_rows") * weekday_stats["mean"]), F.sum("_rows")
        )
        series_stats_df = weekday_stats_df.groupBy(*self.keys).agg(
            F.max("_end").alias("history_end"),
            F.sum("_rows").alias("train_rows"),
            map_from_entries(collect_list(struct("_number", weekday_stats))).alias(
                "_weekdays"
            ),
            _named_struct(
                mean=overall_mean, slope=try_divide(F.sum("_sxy"), F.sum("_sxx"))
            ).alias("_whole"),
        )
        models = array(
            *(
                _named_struct(model=lit(name), lines=_weekday_trend_lines(name))
                for name in CANDIDATE_MODELS
            )
        )
        return series_stats_df.select(
            *self.keys, "history_end", "train_rows", inline(models)
        )

    def forecast(self, models_df: DataFrame, length: int | PeriodLike) -> DataFrame:
        """Return one row per model and day after ``history_end``, adding ``prediction`` and dropping ``lines``."""
        _, dtype = find_time_column(models_df, "history_end")
        future_df = explode_future_steps(
            models_df,
            TimeGrid.every(Period(1, "day"), col("history_end"), dtype),
            length,
            self.time_col,
        )
        return future_df.withColumn("prediction", self._prediction()).drop(
            "lines", "step_no"
        )

    def _prediction(self) -> Column:
        line = get("lines", weekday_number(self.time_col) - 1)
        return line["level"] + line["slope"] * (epoch_days(self.time_col) - line["day"])


def _named_struct(**fields: Column) -> Column:
    return struct(*alias_columns(fields))


def _weekday_trend_lines(model_name: str) -> Column:
    def build_line(day_of_week: Column) -> Column:
        weekday_stats = try_element_at("_weekdays", day_of_week)
        level, slope = CANDIDATE_MODELS[model_name](weekday_stats, col("_whole"))
        return _named_struct(
            day=coalesce(weekday_stats["day"], lit(0.0)), level=level, slope=lit(slope)
        )

    return transform(sequence(lit(1), lit(7)), build_line)
