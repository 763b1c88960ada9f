"""Per-key linear regression of a target column on one or more predictors.

A model table has one row per key, with ``intercept`` and a ``coef_<predictor>`` per predictor. It
is an ordinary DataFrame, so it can be stored and read back like any other. Rows with a missing
target or predictor are excluded from the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, try_divide, when

from seriesloom.operators.columns import Columns, resolve_columns
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.least_squares import SINGULARITY_TOLERANCE, LeastSquares
from seriesloom.operators.resample import alias_columns

_COEFFICIENT_PREFIX = "coef_"


def fit_regression(
    df: DataFrame,
    target: str,
    predictors: Columns,
    *,
    keys: Sequence[str] = (),
    min_determinant: float = 1e-6,
) -> DataFrame:
    """Fit a separate model per key, including its ``row_count`` and ``r_squared``.

    A model is null unless it has more rows than coefficients and its predictors are not collinear:
    the determinant of their correlation matrix must be at least ``min_determinant``. ``r_squared``
    is also null for a constant target.
    """
    predictors = resolve_columns(df, predictors)
    ols = LeastSquares(len(predictors))
    solved_df = ols.solve(_moments_per_key(ols, df, target, predictors, keys))
    slopes = [ols.slope(i) for i in ols.predictors]
    explained_ss = sum(ols.slope(i) * ols.scatter(0, i) for i in ols.predictors)
    model_cols = _coefficient_columns(ols, predictors, slopes)
    model_cols["r_squared"] = try_divide(explained_ss, ols.scatter(0, 0))
    is_valid = (col("_rows") > len(predictors) + 1) & (
        col("_determinant") >= min_determinant
    )
    masked_cols = {name: when(is_valid, column) for name, column in model_cols.items()}
    return solved_df.select(
        *keys, col("_rows").alias("row_count"), *alias_columns(masked_cols)
    )


def fit_pooled_regression(
    df: DataFrame, target: str, predictors: Columns, *, keys: Sequence[str]
) -> DataFrame:
    """Fit a fixed-effects model with an intercept per key and slopes shared by all keys.

    Variables are centred on their per-key means, so the size of the normal equations depends only on
    the number of predictors, not the number of keys. The model is null if the slopes are not unique.
    """
    predictors = resolve_columns(df, predictors)
    ols = LeastSquares(len(predictors))
    moments_df = _moments_per_key(ols, df, target, predictors, keys)
    slopes = array(*(ols.slope(i) for i in ols.predictors))
    slopes_df = ols.solve(moments_df.agg(*alias_columns(ols.pooled_scatter()))).select(
        when(col("_determinant") > SINGULARITY_TOLERANCE, slopes)
    )
    shared_slopes = [get("_slopes", i) for i in range(len(predictors))]
    return moments_df.withColumn("_slopes", slopes_df.scalar()).select(
        *keys, *alias_columns(_coefficient_columns(ols, predictors, shared_slopes))
    )


def predict_regression(
    df: DataFrame, models_df: DataFrame, *, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``prediction`` column using the model for each row's key, or null if the key has no model."""
    coef_cols = [
        name for name in models_df.columns if name.startswith(_COEFFICIENT_PREFIX)
    ]
    terms = (
        col(name) * col(name.removeprefix(_COEFFICIENT_PREFIX)) for name in coef_cols
    )
    joined_df = null_safe_join(
        df, models_df.select(*keys, "intercept", *coef_cols), keys
    )
    return joined_df.select(
        *df.columns, sum(terms, col("intercept")).alias("prediction")
    )


def _moments_per_key(
    ols: LeastSquares,
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    variables_df = ols.with_variables(df, [col(name) for name in (target, *predictors)])
    return variables_df.groupBy(*keys).agg(*alias_columns(ols.moments()))


def _coefficient_columns(
    ols: LeastSquares, predictors: Sequence[str], slopes: Sequence[Column]
) -> dict[str, Column]:
    intercept = ols.mean(0) - sum(
        slope * ols.mean(i) for i, slope in zip(ols.predictors, slopes)
    )
    return {"intercept": intercept} | {
        _COEFFICIENT_PREFIX + name: b for name, b in zip(predictors, slopes)
    }
