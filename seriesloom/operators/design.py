"""Build the design matrix of a linear model from a formula such as ``"views ~ hour_start + weekday:hour"``.

MLlib's ``RFormula`` parses the formula and encodes each row as a sparse vector. ``+`` adds a term, ``-`` removes
one, ``a:b`` is an interaction, ``a * b`` is both terms and their interaction, ``.`` stands for all other
non-key columns, and ``- 1`` drops the intercept. Numeric columns are used as is and time columns as their
``epoch_number``. Any other column is categorical, with one coefficient per level; cast a numeric column to
string to treat it as categorical.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import RFormula, RFormulaModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    forall,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType

from seriesloom.functions.clock import TIME_TYPES, epoch_number, quoted
from seriesloom.operators.columns import resolve_columns


@dataclass(frozen=True)
class DesignMatrix:
    """Training rows encoded as feature ``vectors``, with the fitted ``encoder`` and the names of its ``features``.

    ``shifts`` holds the offsets subtracted from the features, the constant 1 and the target before summing.
    """

    vectors: DataFrame
    target: str
    numbers: Sequence[str]
    levels: Mapping[str, Sequence[str]]
    encoder: RFormulaModel
    features: Sequence[str]
    shifts: np.ndarray
    has_intercept: bool

    @classmethod
    def of(
        cls, df: DataFrame, formula: str, max_features: int, keys: Sequence[str] = ()
    ) -> DesignMatrix | None:
        """Build the matrix from rows with no null, NaN or infinite variable, or return None if there are none."""
        target, predictors = _get_formula_columns(formula, df, keys)
        names = [target, *predictors]
        variables = {name: _prepare_variable(df, name) for name in names} | alias_keys(
            keys
        )
        train_df = df.select(
            *(column.alias(name) for name, column in variables.items())
        ).dropna(subset=names)
        if dict(train_df.dtypes)[target] != "double":
            raise ValueError(
                f"{target} is not a number, so it cannot stand before the ~"
            )
        levels, offsets = _collect_levels_and_offsets(
            train_df.select(names), max_features
        )
        if not offsets:
            return None

        encoder = _fit_encoder(df.sparkSession, formula, names, levels)
        encoded_df = encoder.transform(train_df)
        features = _feature_names(encoded_df)
        if len(features) > max_features:
            raise ValueError(
                f"the formula makes {len(features)} features, but max_features is {max_features}"
            )
        has_intercept = "hasIntercept=true" in str(encoder)
        shifts = (
            np.array(
                [*(offsets.get(name, 0.0) for name in features), 0.0, offsets[target]]
            )
            * has_intercept
        )
        numeric_cols = [name for name in predictors if name not in levels]
        return cls(
            encoded_df,
            target,
            numeric_cols,
            levels,
            encoder,
            features,
            shifts,
            has_intercept,
        )

    def sums_of_products(self, *group_cols: str) -> DataFrame:
        """Aggregate the upper triangle (``i <= j``) of each group's Gram matrix.

        ``total`` is the sum of the shifted products, and ``rows`` counts those in which entry ``i`` is nonzero.
        """
        indices, values = _vector_entries()
        pairs_df = self.vectors.select(
            *group_cols,
            concat(indices, lit([len(self.features), len(self.features) + 1])).alias(
                "places"
            ),
            concat(values, array(lit(1.0), self.target)).alias("values"),
        )
        for axis in "ij":
            entries_df = pairs_df.select(
                "*", posexplode("values").alias(axis, f"x_{axis}")
            )
            pairs_df = entries_df.withColumn(axis, get("places", col(axis)))
        x_i, x_j = (
            col(f"x_{axis}") - get(double_array_literal(self.shifts), col(axis))
            for axis in "ij"
        )
        aggregates = F.sum(x_i * x_j).alias("total"), count_if(col("x_i") != 0).alias(
            "rows"
        )
        return pairs_df.filter("i <= j").groupBy(*group_cols, "i", "j").agg(*aggregates)


def alias_keys(keys: Sequence[str]) -> dict[str, Column]:
    """Return the key columns under internal aliases that cannot collide with formula variables."""
    return {f"_key_{index}": col(quoted(key)) for index, key in enumerate(keys)}


def encode(
    df: DataFrame,
    encoder: RFormulaModel,
    numeric_cols: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each input row as a ``_row`` struct with its feature vector and aliased keys.

    ``_is_known`` is true if all numeric predictors are finite and all categorical levels were seen in training.
    """
    numeric, categorical = (
        {name: _prepare_variable(df, name) for name in names}
        for names in (numeric_cols, levels)
    )
    checks = [column.isNotNull() for column in numeric.values()]
    checks += [column.isin(levels[name]) for name, column in categorical.items()]
    variables_df = df.select(
        F.struct("*").alias("_row"),
        forall(array(*checks), lambda passed: passed).alias("_is_known"),
        *(coalesce(column, lit(0.0)).alias(name) for name, column in numeric.items()),
        *(
            column.alias(name)
            for name, column in (categorical | alias_keys(keys)).items()
        ),
    )
    return encoder.transform(variables_df)


def weighted_sum(weights: Column, intercept: Column) -> Column:
    """Return ``intercept`` plus the dot product of features and weights; null if a nonzero feature's weight is null."""
    terms = zip_with(
        *_vector_entries(),
        lambda index, x: when(x != 0, x * get(weights, index)).otherwise(0.0),
    )
    return aggregate(terms, intercept, lambda acc, x: acc + x)


def with_prediction(encoded_df: DataFrame, prediction: Column) -> DataFrame:
    """Restore the rows passed to :func:`encode` and add a ``prediction``, which is null unless ``_is_known``."""
    scored_row = col("_row").withField("prediction", when(col("_is_known"), prediction))
    return encoded_df.select(scored_row.alias("_row")).select("_row.*")


def _get_formula_columns(
    formula: str, df: DataFrame, keys: Sequence[str]
) -> tuple[str, list[str]]:
    """Return the target column and the predictor columns referenced by the formula."""
    target, _, terms = (part.strip() for part in formula.partition("~"))
    explicit_cols = resolve_columns(df, re.findall(r"[A-Za-z]\w*", terms))
    wildcard_cols = (
        [name for name in df.columns if name not in keys] if "." in terms else []
    )
    predictors = [
        name
        for name in df.columns
        if name != target and name in (*explicit_cols, *wildcard_cols)
    ]
    if not predictors:
        raise ValueError(
            f"{formula!r} has no predictor; write, for example, 'y ~ x + a:b'"
        )
    return resolve_columns(df, target)[0], predictors


def _prepare_variable(df: DataFrame, name: str) -> Column:
    """Convert a column to a finite double or a categorical level, bracketed so that MLlib accepts empty strings."""
    column = col(quoted(name))
    dtype = df.schema[name].dataType
    if dtype in TIME_TYPES:
        return epoch_number(column, dtype).cast("double")
    if isinstance(dtype, NumericType):
        return when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return concat(lit("["), column.cast("string"), lit("]"))


def _collect_levels_and_offsets(
    train_df: DataFrame, max_levels: int
) -> tuple[dict[str, list[str]], dict[str, float]]:
    """Collect the levels of each categorical column and the offset of each numeric column.

    The offset is the point in the column's range closest to 0. Subtracting it avoids catastrophic cancellation
    when summing large values such as epoch seconds, while zeros can still be omitted from sparse vectors.
    """
    structs = [
        F.struct(
            lit(name), *((lit(None), name) if dtype == "double" else (name, lit(None)))
        )
        for name, dtype in train_df.dtypes
    ]
    entries = array(
        *(
            struct.cast("struct<name: string, level: string, number: double>")
            for struct in structs
        )
    )
    offset = greatest(F.min("number"), least(F.max("number"), lit(0.0)))
    max_rows = max_levels + len(structs)
    summary_df = train_df.select(inline(entries)).groupBy("name", "level").agg(offset)
    summary_rows = summary_df.orderBy("name", "level").take(max_rows + 1)
    if len(summary_rows) > max_rows:
        raise ValueError(
            f"the categories have more levels than max_features, which is {max_levels}"
        )
    levels = {}
    for name, level, _ in summary_rows:
        if level is not None:
            levels.setdefault(name, []).append(level)
    return levels, {
        name: offset for name, level, offset in summary_rows if level is None
    }


def _fit_encoder(
    spark: SparkSession, formula: str, names: list[str], levels: Mapping[str, list[str]]
) -> RFormulaModel:
    """Fit ``RFormula`` on a small table of the levels to avoid rescanning the input for each categorical column."""
    num_rows = max(map(len, levels.values()), default=1)
    levels_table = pa.table(
        {name: list(islice(cycle(levels.get(name, [0.0])), num_rows)) for name in names}
    )
    options = {"handleInvalid": "keep", "stringIndexerOrderType": "alphabetAsc"}
    estimator = RFormula(
        formula=formula, featuresCol="_features", labelCol="_label", **options
    )
    return estimator.fit(spark.createDataFrame(levels_table).coalesce(1))


def _feature_names(encoded_df: DataFrame) -> list[str]:
    attrs_by_type = encoded_df.schema["_features"].metadata["ml_attr"].get("attrs", {})
    names = {
        feature["idx"]: feature["name"]
        for features in attrs_by_type.values()
        for feature in features
    }
    return [names[index] for index in sorted(names)]


def _vector_entries() -> tuple[Column, Column]:
    """Return the indices and values stored in a row's feature vector, whether it is sparse or dense."""
    vector = unwrap_udt("_features")
    return (
        coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1)),
        vector["values"],
    )


def double_array_literal(values: Iterable[float | None]) -> Column:
    """Build an ``array<double>`` literal from a single JSON string, avoiding one call per element."""
    return from_json(lit(json.dumps(list(values))), "array<double>")
