"""Compute retention and churn for monthly cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lead,
    lit,
    row_number,
    when,
)

from seriesloom.functions.clock import first_of_month, month_number
from seriesloom.operators.columns import drop_missing
from seriesloom.operators.grids import explode_range


def cohort_retention(
    members: DataFrame, joined_col: str, left_col: str, *, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``cohort_size``, ``leavers``, ``retained`` and ``retention`` per key, ``cohort_month`` and ``age_months``.

    Each input row is one member; rows with a missing ``joined_col`` are dropped. A null ``left_col`` means the
    member has not churned, and a leave date before the join date counts as age 0. Ages are gap-filled up to the
    last month in which any member of the key joined or left. Members are pre-aggregated by cohort and churn age
    before the shuffle.
    """
    cohort, age = col("_cohort"), col("_age")
    churn_age = when(
        isnotnull(left_col),
        greatest(month_number(left_col) - month_number(joined_col), lit(0)),
    )
    group_cols = [month_number(joined_col).alias("_cohort"), churn_age.alias("_age")]
    member_counts = (
        drop_missing(members, joined_col).groupBy(*keys, *group_cols).count()
    )

    # Each row covers the ages up to the next row's age. Members who have not churned have a null age and sort first.
    cohort_window = Window.partitionBy(*keys, "_cohort")
    age_window = cohort_window.orderBy(age.asc_nulls_first())
    max_age = (
        F.max(cohort + coalesce(age, lit(0))).over(Window.partitionBy(*keys)) - cohort
    )
    age_ranges = member_counts.withColumns(
        {
            "cohort_size": F.sum("count").over(cohort_window),
            "_gone": F.sum(when(age.isNotNull(), col("count"))).over(age_window),
            "_first_age": when(row_number().over(age_window) > 1, age).otherwise(0),
            "_last_age": coalesce(lead(age).over(age_window) - 1, max_age),
        }
    )
    retained = col("cohort_size") - when(
        col("age_months") >= age, col("_gone")
    ).otherwise(0)
    return explode_range(
        age_ranges, col("_first_age"), col("_last_age"), "age_months"
    ).select(
        *keys,
        first_of_month(cohort).alias("cohort_month"),
        "age_months",
        "cohort_size",
        when(col("age_months") == age, col("count")).otherwise(0).alias("leavers"),
        retained.alias("retained"),
        (retained / col("cohort_size")).alias("retention"),
    )
