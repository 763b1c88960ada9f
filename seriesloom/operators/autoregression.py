"""Correct a forecast using the model's recent residuals, for series whose errors are autocorrelated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from seriesloom.functions.clock import TimeGrid
from seriesloom.functions.periods import Period, PeriodLike
from seriesloom.kernels.autoregression import fit_autoregression, run_forward
from seriesloom.operators.columns import find_time_column
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.per_series import apply_per_series

_MODEL_FIELDS = {
    "ar_end": LongType(),
    "ar_order": IntegerType(),
    "ar_variance": DoubleType(),
    "ar_coefficients": ArrayType(DoubleType()),
    "ar_latest": ArrayType(DoubleType()),
}


@dataclass(frozen=True)
class Autoregression:
    """An autoregressive model of a zero-mean ``value``, such as a residual, with lags in steps of ``by``.

    Missing values are treated as 0. For each series, the order up to ``max_order`` that minimizes AIC
    (Akaike, 1974) is selected, with ties going to the lowest order. A series whose mean square is below
    ``min_variance`` gets order 0. Fitting returns a plain DataFrame with one row per series that has a value:

    - ``ar_end``: the last timestamp with a value.
    - ``ar_order`` and ``ar_variance``: the selected order and the one-step-ahead error variance.
    - ``ar_coefficients`` and ``ar_latest``: the coefficient and value of each lag, starting at lag 1.
    """

    value: str
    time_col: str
    keys: Sequence[str] = ()
    by: PeriodLike = "day"
    max_order: int = 14
    min_variance: float = 1e-6

    def __post_init__(self):
        if self.max_order < 1 or self.min_variance <= 0:
            raise ValueError("max_order and min_variance must be positive")

    def fit(self, series: DataFrame) -> DataFrame:
        """Fit one model per series."""
        grid = self._grid(series)
        kernel = partial(
            fit_autoregression, max_order=self.max_order, min_variance=self.min_variance
        )
        input_cols = [grid.index_of(col(self.time_col)), col(self.value)]
        models = apply_per_series(
            series, self.keys, input_cols, kernel, _MODEL_FIELDS, keep_rows=False
        )
        return models.withColumn("ar_end", grid.at(col("ar_end")))

    def predict(
        self, series: DataFrame, models: DataFrame, *, into: str = "correction"
    ) -> DataFrame:
        """Add ``ar_order`` and a column named by ``into`` with the recursive forecast for each row's timestamp.

        Observed values in ``series`` are never used. The forecast is null without a model, and at or before ``ar_end``.
        """
        grid = self._grid(series)
        steps_ahead = grid.index_of(col(self.time_col)) - grid.index_of(col("ar_end"))
        input_cols = [steps_ahead, col("ar_coefficients"), col("ar_latest")]
        joined_df = null_safe_join(series, models, self.keys)
        forecast_df = apply_per_series(
            joined_df,
            self.keys,
            input_cols,
            run_forward,
            {into: DoubleType()},
            keep_rows=True,
        )
        return forecast_df.drop(*(name for name in _MODEL_FIELDS if name != "ar_order"))

    def _grid(self, series: DataFrame) -> TimeGrid:
        return TimeGrid.since_epoch(
            Period.step(self.by), find_time_column(series, self.time_col)[1]
        )
