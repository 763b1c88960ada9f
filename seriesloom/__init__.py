"""Prepare, diagnose and forecast many time series at once on Spark."""

from seriesloom.functions.aggregates import mean, median, nan_to_null, row_count, total
from seriesloom.functions.buckets import time_bucket
from seriesloom.functions.clock import (
    add_period,
    epoch_number,
    hour_of_week,
    local_date,
    subtract_period,
    utc_day_start,
    weekday_label,
    weekday_number,
)
from seriesloom.functions.periods import offset_date
from seriesloom.operators.autoregression import Autoregression
from seriesloom.operators.cohorts import cohort_retention
from seriesloom.operators.columns import (
    across,
    bind_rows,
    column_range,
    containing,
    drop_missing,
    mutate_across,
    parse_days,
    parse_hours,
    pivot_longer,
    select_columns,
    series_lines,
)
from seriesloom.operators.filters import filter_by_time
from seriesloom.operators.forecast import SeasonalTrend
from seriesloom.operators.formula import FormulaModel, SeriesModels
from seriesloom.operators.grids import make_grid, series_from_values
from seriesloom.operators.holiday_flags import (
    custom_holiday_columns,
    custom_holiday_signature,
)
from seriesloom.operators.holidays import (
    flag_holidays,
    holiday_calendar,
    holiday_signature,
    tag_custom_holidays,
)
from seriesloom.operators.index import (
    describe_index,
    extend_index,
    future_frame,
    index_rows,
    pad_at_own_step,
    time_index,
)
from seriesloom.operators.joins import align_by_time, join_by_time, join_latest
from seriesloom.operators.lags import (
    autocorrelation_on_grid,
    cross_correlations,
    lag_correlations,
    strongest_lags,
)
from seriesloom.operators.moving import MovingWindow
from seriesloom.operators.outliers import (
    find_spikes,
    robust_weekday_trend,
    summarise_after_peak,
)
from seriesloom.operators.padding import (
    pad_by_time,
    pad_rows_by_time,
    spread_over_period,
    summarise_and_pad,
    time_gaps,
)
from seriesloom.operators.period_stats import (
    approx_median_by_time,
    attach_by_time,
    describe_by_time,
    mutate_by_time,
)
from seriesloom.operators.periodogram import periodogram
from seriesloom.operators.profile import (
    missing_profile,
    standardize,
    standardize_series,
)
from seriesloom.operators.ranges import flag_in_ranges, total_in_ranges
from seriesloom.operators.regression import (
    fit_pooled_regression,
    fit_regression,
    predict_regression,
)
from seriesloom.operators.resample import summarise_by_buckets, summarise_by_time
from seriesloom.operators.running import fill_forward, moving_stats, running_stats
from seriesloom.operators.selection import ModelContest
from seriesloom.operators.sessions import summarise_by_session
from seriesloom.operators.similarity import most_correlated
from seriesloom.operators.smoothing import decompose_by_weekday, smooth, smooth_on_grid
from seriesloom.operators.workdays import (
    add_workdays,
    extend_by_workdays,
    is_workday,
    mutate_by_workdays,
    workday_series,
    workdays_between,
)

__all__ = [
    "Autoregression",
    "FormulaModel",
    "ModelContest",
    "MovingWindow",
    "SeasonalTrend",
    "SeriesModels",
    "across",
    "add_period",
    "add_workdays",
    "align_by_time",
    "approx_median_by_time",
    "attach_by_time",
    "autocorrelation_on_grid",
    "bind_rows",
    "cohort_retention",
    "column_range",
    "containing",
    "cross_correlations",
    "custom_holiday_columns",
    "custom_holiday_signature",
    "decompose_by_weekday",
    "describe_by_time",
    "describe_index",
    "drop_missing",
    "epoch_number",
    "extend_by_workdays",
    "extend_index",
    "fill_forward",
    "filter_by_time",
    "find_spikes",
    "fit_pooled_regression",
    "fit_regression",
    "flag_holidays",
    "flag_in_ranges",
    "future_frame",
    "holiday_calendar",
    "holiday_signature",
    "hour_of_week",
    "index_rows",
    "is_workday",
    "join_by_time",
    "join_latest",
    "lag_correlations",
    "local_date",
    "make_grid",
    "mean",
    "median",
    "missing_profile",
    "most_correlated",
    "moving_stats",
    "mutate_across",
    "mutate_by_time",
    "mutate_by_workdays",
    "nan_to_null",
    "offset_date",
    "pad_at_own_step",
    "pad_by_time",
    "pad_rows_by_time",
    "parse_days",
    "parse_hours",
    "periodogram",
    "pivot_longer",
    "predict_regression",
    "robust_weekday_trend",
    "row_count",
    "running_stats",
    "select_columns",
    "series_from_values",
    "series_lines",
    "smooth",
    "smooth_on_grid",
    "spread_over_period",
    "standardize",
    "standardize_series",
    "strongest_lags",
    "subtract_period",
    "summarise_after_peak",
    "summarise_and_pad",
    "summarise_by_buckets",
    "summarise_by_session",
    "summarise_by_time",
    "tag_custom_holidays",
    "time_bucket",
    "time_gaps",
    "time_index",
    "total",
    "total_in_ranges",
    "utc_day_start",
    "weekday_label",
    "weekday_number",
    "workday_series",
    "workdays_between",
]
