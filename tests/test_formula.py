"""Tests for formula models, compared against NumPy least squares on a manually built design matrix."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

import seriesloom as sl
from seriesloom.plans.stored import formula_traffic_model
from seriesloom.plans.traffic_sql import HOURLY_TRAFFIC_PADDED
from tests.awkward import write_table


def one_hot_encode(*categories):
    return pd.get_dummies(pd.Series(zip(*categories))).to_numpy(float)


def test_fit_handles_constant_features_and_empty_input(spark, tmp_path):
    df = spark.createDataFrame([("only", 7, 3.0)], "a string, x int, y double")
    assert sl.FormulaModel.fit(df, "y ~ a + x").predict(
        df
    ).first().prediction == pytest.approx(3)
    sl.FormulaModel.fit(df.limit(0), "y ~ a + x").save(spark, str(tmp_path / "empty"))
    assert (
        sl.FormulaModel.load(spark, str(tmp_path / "empty"))
        .predict(df)
        .first()
        .prediction
        is None
    )
    with pytest.raises(FileNotFoundError):
        sl.FormulaModel.load(spark, str(tmp_path))
