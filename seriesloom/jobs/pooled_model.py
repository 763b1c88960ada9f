"""Train, save and apply a pooled regression of opt-ins on traffic across all sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from seriesloom.functions.periods import DateLike, offset_date
from seriesloom.operators.filters import filter_by_time
from seriesloom.operators.regression import fit_pooled_regression, predict_regression
from seriesloom.plans.prepare import MEASURES, SITE_KEYS
from seriesloom.sources.folders import join_path, write_once


def train_optins_model(features: DataFrame, output_dir: str, before: DateLike) -> None:
    """Train on the days ``before`` a date and save to ``<output_dir>/optins_model``, unless already saved.

    Each site has its own intercept, while the traffic coefficients are shared, so small sites borrow
    strength from large ones. Raises an error if the directory contains a model trained on different rows.
    """
    train_df = filter_by_time(features, end=offset_date(before, "day", times=-1))
    model = fit_pooled_regression(train_df, "optins", MEASURES, keys=SITE_KEYS)
    row_count, checksum = train_df.agg(
        count("*"), F.hex(bit_xor(xxhash64(*train_df.columns)))
    ).first()
    write_once(
        model,
        join_path(output_dir, "optins_model"),
        origin=f"{row_count} training rows with signature {checksum}",
    )


def score_optins(features: DataFrame, output_dir: str) -> DataFrame:
    """Return daily ``optins`` with the saved model's ``prediction``, which is null for unknown sites."""
    model = features.sparkSession.read.parquet(join_path(output_dir, "optins_model"))
    scored = predict_regression(features, model, keys=SITE_KEYS)
    return scored.select(*SITE_KEYS, "optin_time", "optins", "prediction")
