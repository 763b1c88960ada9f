"""Formula-based linear models, fitted to a whole table or per series.

See :mod:`seriesloom.operators.design` for the formula syntax. Fitting scans the input twice: once for the
categorical levels and once for the Gram matrix. The cost per row is quadratic in the number of terms, regardless
of the number of levels. The sums are partially aggregated before the shuffle, so skewed series are not a problem.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.ml.feature import RFormulaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, lit, struct, when
from pyspark.sql.types import StructType

from seriesloom.kernels.normal_equations import (
    NUM_ESTIMABILITY_CHECKS,
    solve,
    solve_series,
    build_symmetric_matrix,
)
from seriesloom.operators.design import (
    DesignMatrix,
    double_array_literal,
    encode,
    weighted_sum,
    with_prediction,
    alias_keys,
)
from seriesloom.operators.joins import null_safe_join
from seriesloom.operators.per_series import apply_per_series
from seriesloom.sources.folders import (
    join_path,
    create_once,
    is_complete,
    materialize,
    read_text,
    write_text_atomic,
)

_FIT_SCHEMA = (
    "train_rows bigint, rank bigint, residual_sd double, r_squared double, "
    "intercept double, estimates array<double>, checks array<double>"
)

# Estimability checks below this magnitude are treated as 0 to allow for rounding error.
_ESTIMABILITY_TOLERANCE = 1e-6


class Coefficient(NamedTuple):
    """The estimate for one feature, and the number of training rows in which that feature was nonzero."""

    feature: str
    estimate: float | None
    train_rows: int


@dataclass(frozen=True)
class FormulaModel:
    """An ordinary least-squares fit, with its numeric predictors (``numbers``) and categorical ``levels``.

    Every level has its own coefficient, so the features are collinear. All solutions give the same
    fitted values; this is the minimum-norm solution for the scaled features. ``rank`` is the number of
    linearly independent columns in the design matrix.
    """

    formula: str
    numbers: Sequence[str] = ()
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    intercept: float = 0.0
    coefficients: Sequence[Coefficient] = ()
    train_rows: int = 0
    rank: int = 0
    residual_sd: float | None = None
    encoder: RFormulaModel | None = field(default=None, compare=False, repr=False)

    @classmethod
    def fit(
        cls, df: DataFrame, formula: str, *, max_features: int = 2048
    ) -> FormulaModel:
        """Fit the model on rows in which no formula variable is null, NaN or infinite.

        ``max_features`` limits the size of the system solved on the driver; larger models raise an error. For
        per-series effects use :func:`~seriesloom.operators.regression.fit_pooled_regression`, which has no limit.
        """
        design = DesignMatrix.of(df, formula, max_features)
        if design is None:
            return cls(formula)
        i, j, totals, nonzero_counts = (
            column.to_numpy() for column in design.sums_of_products().toArrow().columns
        )
        fit = solve(
            build_symmetric_matrix(i, j, totals, len(design.shifts)),
            design.shifts,
            design.has_intercept,
        )
        counts = dict(zip(i[i == j], nonzero_counts[i == j].tolist()))
        return cls(
            formula,
            numbers=design.numbers,
            levels=design.levels,
            intercept=fit.intercept,
            coefficients=[
                Coefficient(
                    name,
                    float(estimate) if counts.get(index) else None,
                    counts.get(index, 0),
                )
                for index, (name, estimate) in enumerate(
                    zip(design.features, fit.estimates)
                )
            ],
            train_rows=fit.train_rows,
            rank=fit.rank,
            residual_sd=None if math.isnan(fit.residual_sd) else fit.residual_sd,
            encoder=design.encoder,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column without a shuffle.

        The prediction is null if a predictor is missing, if a level or an interaction's combination of levels
        was not seen in training, or if the model had no training rows.
        """
        if self.encoder is None:
            return df.withColumn("prediction", lit(None).cast("double"))
        estimates = double_array_literal(
            coefficient.estimate for coefficient in self.coefficients
        )
        encoded_df = encode(df, self.encoder, self.numbers, self.levels)
        return with_prediction(encoded_df, weighted_sum(estimates, lit(self.intercept)))

    def save(self, spark: SparkSession, folder: str, *, origin: str = "") -> None:
        """Save the model to a new folder, with the semantics of :func:`~seriesloom.sources.folders.create_once`."""
        create_once(
            spark,
            folder,
            partial(_write_model_metadata, spark, **vars(self)),
            origin=origin,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FormulaModel:
        """Load a model written by :meth:`save`."""
        fields = _read_model_metadata(spark, folder)
        if not fields["train_rows"]:
            return cls(fields["formula"])
        return cls(
            **fields
            | {
                "coefficients": [
                    Coefficient(*coefficient) for coefficient in fields["coefficients"]
                ]
            }
        )


@dataclass(frozen=True, eq=False)
class SeriesModels:
    """Per-series ordinary least-squares fits of the same formula, solved on the executors.

    ``fits`` has one row per series with training data: its keys, ``train_rows``, ``rank``, ``residual_sd``,
    ``r_squared``, ``intercept`` and the ``estimates`` of the ``features``, chosen as in :class:`FormulaModel`.
    ``residual_sd`` is null if there are no residual degrees of freedom, and ``r_squared`` if the target is constant.
    """

    formula: str
    keys: Sequence[str]
    fits: DataFrame
    numbers: Sequence[str] = ()
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    features: Sequence[str] = ()
    encoder: RFormulaModel | None = field(default=None, repr=False)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        formula: str,
        *,
        keys: Sequence[str],
        max_features: int = 512,
    ) -> SeriesModels:
        """Fit one model per series on rows in which no formula variable is null, NaN or infinite.

        Categorical levels are collected across all series, and ``max_features`` limits the size of each system
        that a task solves. The fits are materialized in the session's shared folder.
        """
        if not keys:
            raise ValueError(
                "give the keys of the series, or fit a FormulaModel to the whole table"
            )
        design = DesignMatrix.of(df, formula, max_features, keys)
        key_aliases = alias_keys(keys)
        output_types = {
            column.name: column.dataType for column in StructType.fromDDL(_FIT_SCHEMA)
        }
        if design is None:
            template_df = df.select(
                *key_aliases.values(),
                *(lit(None).cast(dtype) for dtype in output_types.values()),
            )
            return cls(
                formula, list(keys), template_df.limit(0).toDF(*keys, *output_types)
            )
        kernel = partial(
            solve_series, shifts=design.shifts, has_intercept=design.has_intercept
        )
        sums_df = design.sums_of_products(*key_aliases)
        input_cols = [col(name) for name in ("i", "j", "total")]
        fits_df = apply_per_series(
            sums_df,
            list(key_aliases),
            input_cols,
            kernel,
            output_types,
            keep_rows=False,
        )
        materialized_df = materialize(fits_df.toDF(*keys, *output_types), "series-fits")
        return cls(
            formula,
            list(keys),
            materialized_df,
            design.numbers,
            design.levels,
            design.features,
            design.encoder,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, scoring each row with the model for its series.

        The prediction is null if a predictor is missing, if the series has no model, or if it is not estimable:
        for a level the series never had, or a new value of a predictor that was constant in training.
        """
        if self.encoder is None:
            return df.withColumn("prediction", lit(None).cast("double"))
        key_aliases = alias_keys(self.keys)
        width = len(self.features) + 1
        fit_struct = struct("intercept", "estimates", "checks").alias("_fit")
        fits_df = self.fits.select(
            *(key.alias(name) for name, key in key_aliases.items()), fit_struct
        )
        joined_df = null_safe_join(
            encode(df, self.encoder, self.numbers, self.levels, self.keys),
            fits_df,
            list(key_aliases),
        )
        checks = array(
            *(
                F.slice("_fit.checks", 1 + index * width, width)
                for index in range(NUM_ESTIMABILITY_CHECKS)
            )
        )
        is_estimable = forall(
            checks,
            lambda check: F.abs(weighted_sum(check, check[width - 1]))
            < _ESTIMABILITY_TOLERANCE,
        )
        prediction = weighted_sum(col("_fit.estimates"), col("_fit.intercept"))
        return with_prediction(joined_df, when(is_estimable, prediction))

    def save(self, spark: SparkSession, folder: str, *, origin: str = "") -> None:
        """Save the models to a new folder, with the semantics of :func:`~seriesloom.sources.folders.create_once`."""

        def write(staging_folder: str, *, fits: DataFrame, **fields) -> None:
            fits.write.parquet(join_path(staging_folder, "fits"))
            _write_model_metadata(spark, staging_folder, **fields)

        create_once(spark, folder, partial(write, **vars(self)), origin=origin)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SeriesModels:
        """Load models written by :meth:`save`."""
        return cls(
            **_read_model_metadata(spark, folder),
            fits=spark.read.parquet(join_path(folder, "fits")),
        )


def _write_model_metadata(
    spark: SparkSession, folder: str, *, encoder: RFormulaModel | None, **fields
) -> None:
    if encoder is not None:
        encoder.write().session(spark).save(join_path(folder, "encoder"))
    write_text_atomic(
        spark, join_path(folder, "model.json"), json.dumps(fields, indent=1)
    )


def _read_model_metadata(spark: SparkSession, folder: str) -> dict:
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"no model is stored in {folder}")
    fields = json.loads(read_text(spark, join_path(folder, "model.json")))
    if fields["numbers"] or fields["levels"]:
        fields["encoder"] = (
            RFormulaModel.read().session(spark).load(join_path(folder, "encoder"))
        )
    return fields
