import math
import statistics

import numpy as np
import pytest

import seriesloom as sl
from seriesloom.plans.traffic import approx_quarter_medians


@pytest.mark.parametrize(
    "value", ["exp(randn(1) * 5)", "1e12 + rand(2)", "floor(rand(3) * 4)", "id % 2"]
)
def test_medians_are_exact_for_groups_much_larger_than_quantile_sketch(spark, value):
    df = spark.range(300_001, numPartitions=7).selectExpr(
        "IF(id < 200000, -1, IF(id < 290001, -2, id % 997)) AS k",
        "DATE '2020-01-01' AS on",
        f"double({value}) AS x",
    )
    table = df.toArrow()
    keys = table["k"].to_numpy()
    values = table["x"].to_numpy()
    stats_df = sl.describe_by_time(df, "x", "month", keys=["k"])
    assert dict(stats_df.select("k", "x_median").collect()) == {
        k: np.median(values[keys == k]) for k in set(keys)
    }


def assert_approx_median(median, values):
    values = np.array(values)
    assert max((values < median).mean(), (values > median).mean()) <= 0.51
