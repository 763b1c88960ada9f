"""Forecast with a linear trend and seasonality, fitting one model per series."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lead,
    least,
    lit,
    map_from_entries,
    pmod,
    size,
    sqrt,
    struct,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

from seriesloom.functions import clock
from seriesloom.functions.aggregates import zero_if_missing
from seriesloom.functions.clock import DATE, SECONDS_PER_DAY, TimeGrid
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.functions.restarts import has_uneven_buckets
from seriesloom.operators.columns import drop_missing, find_time_column
from seriesloom.operators.grids import explode_range
from seriesloom.operators.index import explode_future_steps
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.least_squares import SINGULARITY_TOLERANCE, LeastSquares
from seriesloom.operators.resample import alias_columns

_TARGET, _TIME = 0, 1


@dataclass(frozen=True)
class SeasonalTrend:
    """Least-squares regression of ``value`` on time, per-season intercepts and optional ``regressors``.

    ``season`` maps a timestamp to its season, by default the weekday. Fitting takes two aggregations and
    returns a plain DataFrame with one row per series, which can be saved and used for scoring later:

    - ``history_end``: the series' last timestamp, even if its value is missing.
    - ``train_rows`` and ``anchor_day``: the number of training rows, and the day number of the latest one.
    - ``slope``: the change per day; null if no season has values at two distinct times.
    - ``effects``: one coefficient per regressor. If they are not all identifiable, it is null
      and the model falls back to the fit without regressors.
    - ``seasons``: the ``train_rows``, ``mean_day`` and ``level`` at ``anchor_day`` of each observed season.
    - ``day_scatter``: the sum of squared deviations of the training days from their season's mean day.
    """

    value: str
    time_col: str
    keys: Sequence[str] = ()
    season: Callable[[str], Column] = clock.weekday_number
    regressors: Sequence[str] = ()

    def fit(self, df: DataFrame) -> DataFrame:
        """Fit one model per series. Rows with a missing timestamp, value or regressor are excluded from training."""
        seasons_df = (
            self._variables(df)
            .groupBy(*self.keys, "_season")
            .agg(
                *alias_columns(self._solver.moments()),
                F.max(self.time_col).alias("history_end"),
                F.max(self._solver.variable(_TIME)).alias("anchor_day"),
            )
        )
        return self._models(seasons_df, self.keys)

    def fit_on_grid(self, df: DataFrame, by: PeriodLike, cycle: int) -> DataFrame:
        """Fit the same models as :meth:`fit` on the sums per ``by`` step, treating empty steps as 0.

        The seasons must repeat every ``cycle`` steps, with each step in the cycle a distinct season. Zeros do
        not affect sums and the moments of evenly spaced times have a closed form, so the padded series is
        never materialized: raw rows are aggregated directly into ``cycle`` pairs of sums per key.
        """
        step = Period.step(by)
        if self.regressors or step.base_unit == "month" or has_uneven_buckets(step):
            raise ValueError(
                "fitting on a grid needs steps of equal length and no regressors"
            )
        _, dtype = find_time_column(df, self.time_col)
        grid = TimeGrid.since_epoch(step, dtype)
        seasons_df = self._sums_per_season(df, grid, cycle)

        first_step = col("_step")
        last_step = col("_last")
        count = col("_rows")
        days_per_step = step.size / (
            SECONDS_PER_DAY if step.base_unit == "second" else 1
        )
        first_day = self._day_number(seasons_df)
        midpoint_offset = (count - 1) * (cycle / 2)
        total = get("_sums", 0)
        weighted_total = get("_sums", 1)
        moments = self._solver.known_moments(
            means=[total / count, first_day + midpoint_offset * days_per_step],
            scatter={
                (_TARGET, _TIME): (
                    weighted_total - total * (first_step + midpoint_offset)
                )
                * days_per_step,
                (_TIME, _TIME): (count**3 - count)
                * ((cycle * days_per_step) ** 2 / 12),
            },
        )
        end_cols = {
            "history_end": grid.at(last_step),
            "anchor_day": first_day + (last_step - first_step) * days_per_step,
        }
        moments_df = seasons_df.withColumns(
            {**moments, **end_cols, "_season": self.season(self.time_col)}
        )
        return self._models(moments_df, self.keys)

    def coefficients(self, models_df: DataFrame) -> DataFrame:
        """Return one row per series and fitted ``season``, with ``train_rows``, ``slope`` and ``level``."""
        seasons_df = models_df.select(
            *self.keys, "slope", explode("seasons").alias("season", "_fit")
        )
        return seasons_df.select(
            *self.keys, "season", "_fit.train_rows", "slope", "_fit.level"
        )

    def predict(self, df: DataFrame, models_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null if the row's model, slope or season is missing."""
        return null_safe_join(df, models_df, self.keys).select(
            *df.columns, *self._scores(df, models_df)
        )

    def forecast(
        self,
        models_df: DataFrame,
        length: int | PeriodLike,
        *,
        by: PeriodLike = "day",
        add_regressors: Callable[[DataFrame], DataFrame] | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Forecast each series past its history in steps of ``by``, for a ``length`` given as a count or a period.

        If the model has regressors, ``add_regressors`` must add them to the future rows, and they are
        returned with the model's ``effects``. ``keep`` lists additional model columns to return.
        """
        _, dtype = find_time_column(models_df, "history_end")
        grid = TimeGrid.every(Period.step(by), col("history_end"), dtype)
        future_df = explode_future_steps(models_df, grid, length, self.time_col)
        output_cols = [*self.keys, self.time_col, *keep]
        if self.regressors:
            if add_regressors is None:
                raise ValueError(
                    f"future values of {list(self.regressors)} need add_regressors"
                )
            future_df = add_regressors(future_df)
            output_cols += [*self.regressors, "effects"]
        return future_df.select(*output_cols, *self._scores(future_df, models_df))

    def with_residual_variance(
        self, models_df: DataFrame, train_df: DataFrame
    ) -> DataFrame:
        """Add each model's unbiased ``residual_variance`` on its training data.

        Predictions from the returned models include a ``standard_error``. The variance is computed
        directly from the residuals, because the sum-of-squares shortcut suffers from catastrophic
        cancellation on a near-perfect fit.
        """
        if self.regressors:
            raise ValueError(
                "standard errors are available only for models without regressors"
            )
        joined_df = null_safe_join(self._variables(train_df), models_df, self.keys)
        residual = self._solver.variable(_TARGET) - self._prediction(train_df)
        rss_df = joined_df.groupBy(*self.keys).agg(F.sum(residual**2).alias("_squares"))
        degrees_of_freedom = col("train_rows") - size("seasons") - 1
        variance = when(
            degrees_of_freedom > 0, col("_squares") / degrees_of_freedom
        ).alias("residual_variance")
        return null_safe_join(models_df, rss_df, self.keys).select(
            *models_df.columns, variance
        )

    def backtest(self, df: DataFrame, horizon_months: int) -> DataFrame:
        """Refit each series at every month start and evaluate on the following ``horizon_months`` months.

        Returns one row per series and ``cutoff``, with the ``train_rows`` before it, the ``test_rows`` that
        could be predicted, and their ``mae`` and ``rmse``. Running moments yield all of a series'
        models in one pass, and each row is scored only for the cutoffs whose horizon contains it.
        """
        month = col("_month")
        valid_df = self._variables(df).filter("_complete")
        valid_df = valid_df.withColumn("_month", clock.month_number(self.time_col))
        test_df = explode_range(
            valid_df, month - (horizon_months - 1), month, "_cutoff"
        )
        error = self._solver.variable(_TARGET) - self._prediction(df)
        cutoff = clock.first_of_month(col("_cutoff")).alias("cutoff")
        return (
            null_safe_join(
                self._models_before_each_month(valid_df),
                test_df,
                [*self.keys, "_cutoff"],
            )
            .withColumn("_error", error)
            .groupBy(*self.keys, cutoff, "train_rows")
            .agg(
                F.count("_error").alias("test_rows"),
                avg(F.abs("_error")).alias("mae"),
                sqrt(avg(col("_error") ** 2)).alias("rmse"),
            )
        )

    @property
    def _solver(self) -> LeastSquares:
        return LeastSquares(1 + len(self.regressors))

    def _day_number(self, df: DataFrame) -> Column:
        _, dtype = find_time_column(df, self.time_col)
        epoch_time = clock.epoch_number(self.time_col, dtype)
        return epoch_time if dtype == DATE else epoch_time / SECONDS_PER_DAY

    def _variables(self, df: DataFrame) -> DataFrame:
        prepared_df = drop_missing(df, self.time_col).withColumns(
            {"_season": self.season(self.time_col), "_day": self._day_number(df)}
        )
        names = (self.value, "_day", *self.regressors)
        return self._solver.with_variables(prepared_df, [col(name) for name in names])

    def _sums_per_season(self, df: DataFrame, grid: TimeGrid, cycle: int) -> DataFrame:
        """Return one row per key and season in the series' range, including seasons with no input rows.

        Each row has the season's first ``_step`` and its timestamp, the series' ``_last`` step, the
        season's step count as ``_rows``, and the ``_sums`` of value and of value times step.
        """
        step_index = col("_step")
        value = zero_if_missing(self.value)
        phase = pmod(step_index, lit(cycle))
        indexed_df = drop_missing(df, self.time_col).withColumn(
            "_step", grid.index_of(col(self.time_col))
        )
        phases_df = indexed_df.groupBy(*self.keys, phase.alias("_phase")).agg(
            F.min(step_index).alias("_first"),
            F.max(step_index).alias("_last"),
            array(F.sum(value), F.sum(value * step_index)).alias("_sums"),
        )
        series_df = phases_df.groupBy(*self.keys).agg(
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            map_from_entries(collect_list(struct("_phase", "_sums"))).alias("_sums"),
        )
        first_step = col("_first")
        last_step = col("_last")
        return explode_range(
            series_df, first_step, least(last_step, first_step + (cycle - 1)), "_step"
        ).withColumns(
            {
                self.time_col: grid.at(step_index),
                "_rows": clock.floor_div(last_step - step_index, cycle) + 1,
                "_sums": coalesce(try_element_at("_sums", phase), lit([0.0, 0.0])),
            }
        )

    def _models_before_each_month(self, valid_df: DataFrame) -> DataFrame:
        """Fit one model per key and ``_cutoff`` month from each season's latest running moments before the cutoff."""
        month = col("_month")
        season_window = Window.partitionBy(*self.keys, "_season").orderBy(self.time_col)
        expanding_window = season_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        bounded_df = valid_df.withColumn(
            "_final_month", F.max(month).over(Window.partitionBy(*self.keys))
        )
        running_moments_df = bounded_df.withColumns(
            {
                **self._solver.moments(expanding_window),
                "history_end": col(self.time_col),
                "anchor_day": self._solver.variable(_TIME),
                "_current_until": coalesce(
                    lead(month).over(season_window), "_final_month"
                ),
            }
        )
        seasons_df = explode_range(
            running_moments_df, month + 1, col("_current_until"), "_cutoff"
        )
        return self._models(seasons_df, [*self.keys, "_cutoff"])

    def _models(self, seasons_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Combine the per-season moments into one model row per key."""
        solver = self._solver
        means = array(*(solver.mean(i) for i in (_TARGET, *solver.predictors))).alias(
            "means"
        )
        season_entry = when(col("_rows") > 0, struct("_season", struct("_rows", means)))
        pooled_df = seasons_df.groupBy(*keys).agg(
            *alias_columns(solver.pooled_scatter()),
            F.max("history_end").alias("history_end"),
            F.sum("_rows").alias("train_rows"),
            F.max("anchor_day").alias("anchor_day"),
            map_from_entries(collect_list(season_entry)).alias("seasons"),
        )

        slope = try_divide(solver.scatter(_TARGET, _TIME), solver.scatter(_TIME, _TIME))
        effects = lit(None).cast("array<double>")
        if self.regressors:
            pooled_df = solver.solve(pooled_df)
            is_full_rank = col("_determinant") > SINGULARITY_TOLERANCE
            slope = when(is_full_rank, solver.slope(_TIME)).otherwise(slope)
            effects = when(
                is_full_rank, array(*(solver.slope(i) for i in solver.predictors[1:]))
            )

        def summarize_season(_: Column, moments: Column) -> Column:
            mean = moments["means"]
            level = mean[_TARGET] + col("slope") * (col("anchor_day") - mean[_TIME])
            level -= self._regressor_part([mean[i] for i in solver.predictors[1:]])
            fields = {
                "train_rows": moments["_rows"],
                "mean_day": mean[_TIME],
                "level": level,
            }
            return struct(*alias_columns(fields))

        return pooled_df.withColumns({"slope": slope, "effects": effects}).select(
            *keys,
            *("history_end", "train_rows", "anchor_day", "slope", "effects"),
            transform_values("seasons", summarize_season).alias("seasons"),
            solver.scatter(_TIME, _TIME).alias("day_scatter"),
        )

    def _regressor_part(self, values: Sequence[Column]) -> Column | int:
        return sum(
            coalesce(get("effects", i), lit(0.0)) * x for i, x in enumerate(values)
        )

    def _own_season(self) -> Column:
        return try_element_at("seasons", self.season(self.time_col))

    def _scores(self, df: DataFrame, models_df: DataFrame) -> list[Column]:
        scores = {"prediction": self._prediction(df)}
        if "residual_variance" in models_df.columns:
            scores["standard_error"] = self._standard_error(df)
        return alias_columns(scores)

    def _prediction(self, df: DataFrame) -> Column:
        trend = col("slope") * (self._day_number(df) - col("anchor_day"))
        regressor_effect = self._regressor_part([col(name) for name in self.regressors])
        return self._own_season()["level"] + trend + regressor_effect

    def _standard_error(self, df: DataFrame) -> Column:
        season = self._own_season()
        deviation = self._day_number(df) - season["mean_day"]
        leverage = 1 / season["train_rows"] + try_divide(deviation**2, "day_scatter")
        return sqrt(col("residual_variance") * (1 + leverage))
