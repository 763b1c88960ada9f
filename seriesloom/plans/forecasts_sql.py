"""DuckDB reference SQL for the closed-form queries in :mod:`seriesloom.plans.forecasts`."""

from seriesloom.plans.calendars_sql import NYSE_HOLIDAYS
from seriesloom.plans.prepare_sql import generate_date_series
from seriesloom.plans.traffic_sql import DAILY_TRAFFIC, zero_filled_hours

_DAY_AND_SEASON = "epoch(date_hour) / 86400 AS t, strftime(date_hour, '%a') AS season"

TRAFFIC_DAYS = f"""
SELECT site_id, date_hour, page_views, {_DAY_AND_SEASON}
FROM ({DAILY_TRAFFIC}) WHERE date_hour IS NOT NULL
"""
_TRAINING_DAYS = f"SELECT * FROM ({TRAFFIC_DAYS}) WHERE page_views IS NOT NULL"


def trend_models(training_sql: str, model_keys: str = "site_id") -> str:
    """Build SQL that fits per-season means and one slope shared by all seasons, grouped by ``model_keys``."""
    return f"""
    SELECT *, sum(sxx) OVER whole AS spread, sum(sxy) OVER whole / nullif(spread, 0) AS slope,
           max(last_t) OVER whole AS anchor
    FROM (SELECT {model_keys}, season, count(*) AS train_days, avg(t) AS mean_t, max(t) AS last_t,
                 avg(page_views) AS mean_y, regr_sxx(page_views, t) AS sxx,
                 regr_sxy(page_views, t) AS sxy
          FROM ({training_sql}) WHERE page_views IS NOT NULL GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {model_keys})
    """


FITTED_VALUE = "(mean_y + slope * (t - mean_t))"
_MODELS = trend_models(TRAFFIC_DAYS)

TRAFFIC_FUTURE_FRAME = f"""
SELECT site_id, unnest(generate_series(
           max(date_hour) + INTERVAL 1 DAY, max(date_hour) + INTERVAL 2 MONTH, INTERVAL 1 DAY))
         AS date_hour
FROM ({TRAFFIC_DAYS}) GROUP BY site_id
"""
_FUTURE_DAYS = f"SELECT *, {_DAY_AND_SEASON} FROM ({TRAFFIC_FUTURE_FRAME})"

TREND_WEEKDAY_FIT = f"""
SELECT site_id, season AS weekday, train_days, slope, mean_y + slope * (anchor - mean_t) AS level
FROM ({_MODELS})
"""

TREND_WEEKDAY_PREDICT = f"""
SELECT site_id, date_hour, {FITTED_VALUE} AS prediction
FROM ({_FUTURE_DAYS}) LEFT JOIN ({_MODELS}) USING (site_id, season)
"""

ACTUAL_VS_FORECAST = f"""
SELECT site_id, date_hour, page_views::DOUBLE AS page_views, 'actual' AS type FROM ({TRAFFIC_DAYS})
UNION ALL SELECT *, 'prediction' FROM ({TREND_WEEKDAY_PREDICT})
"""


def _with_standard_errors(training_sql: str, scoring_sql: str) -> str:
    return f"""
    WITH models AS ({trend_models(training_sql)}),
    variances AS (
        SELECT site_id,
               sum((page_views - {FITTED_VALUE}) ^ 2) / (count(*) - count(DISTINCT season) - 1) AS variance
        FROM ({training_sql}) JOIN models USING (site_id, season)
        GROUP BY site_id HAVING count(*) - count(DISTINCT season) - 1 >= 1)
    SELECT days.*, {FITTED_VALUE} AS prediction,
           sqrt(variance * (1 + 1 / train_days + (t - mean_t) ^ 2 / spread)) AS standard_error
    FROM ({scoring_sql}) days LEFT JOIN models USING (site_id, season) LEFT JOIN variances USING (site_id)
    """


FORECAST_STANDARD_ERRORS = f"""
SELECT site_id, date_hour, prediction, standard_error
FROM ({_with_standard_errors(_TRAINING_DAYS, _FUTURE_DAYS)})
"""

_HOLDOUT_PREDICTIONS = _with_standard_errors(
    f"{_TRAINING_DAYS} AND year(date_hour) < 2020",
    f"{_TRAINING_DAYS} AND year(date_hour) >= 2020",
)

# The constant is the 97.5% quantile of the standard normal distribution.
FORECAST_INTERVAL_COVERAGE = f"""
SELECT site_id, count(*) AS test_days,
       avg((abs(page_views - prediction) <= half_width + 1e-6)::INT) AS coverage,
       avg(2 * half_width) AS mean_width
FROM (SELECT *, 1.959963984540054 * standard_error AS half_width FROM ({_HOLDOUT_PREDICTIONS}))
WHERE half_width IS NOT NULL GROUP BY site_id
"""

DAILY_PAGE_VIEWS_IMPUTED = f"""
WITH days AS (
    SELECT site_id, {generate_date_series("min(date_hour)", "max(date_hour)")} AS date_hour
    FROM ({TRAFFIC_DAYS}) GROUP BY site_id)
SELECT site_id, date_hour::DATE AS traffic_date,
       coalesce(known.page_views, if({FITTED_VALUE} < 0, 0, {FITTED_VALUE})) AS page_views,
       known.page_views IS NULL AND slope IS NOT NULL AS imputed
FROM (SELECT *, {_DAY_AND_SEASON} FROM days)
LEFT JOIN ({DAILY_TRAFFIC}) known USING (site_id, date_hour) LEFT JOIN ({_MODELS}) USING (site_id, season)
"""

_IS_HOLIDAY = f"(date_hour::DATE IN (SELECT holiday_date FROM ({NYSE_HOLIDAYS})))::INT AS is_holiday"

FORECAST_WITH_HOLIDAYS = f"""
WITH seasons AS (
    SELECT site_id, season, avg(page_views) AS mean_y, avg(t) AS mean_t, avg(is_holiday) AS mean_h,
           regr_sxy(t, t) AS tt, regr_sxy(t, is_holiday) AS th, regr_sxy(is_holiday, is_holiday) AS hh,
           regr_sxy(t, page_views) AS ty, regr_sxy(is_holiday, page_views) AS hy
    FROM (SELECT *, {_IS_HOLIDAY} FROM ({_TRAINING_DAYS})) GROUP BY ALL),
effects AS (
    SELECT site_id,
           CASE WHEN tt * hh - th * th > 1e-9 * tt * hh
                THEN (tt * hy - th * ty) / (tt * hh - th * th) END AS holiday_effect,
           (ty - th * coalesce(holiday_effect, 0)) / nullif(tt, 0) AS slope
    FROM (SELECT site_id, sum(COLUMNS(['tt', 'th', 'hh', 'ty', 'hy'])) FROM seasons GROUP BY ALL))
SELECT site_id, date_hour, is_holiday, holiday_effect,
       {FITTED_VALUE} + coalesce(holiday_effect, 0) * (is_holiday - mean_h) AS prediction
FROM (SELECT *, {_IS_HOLIDAY} FROM ({_FUTURE_DAYS}))
LEFT JOIN seasons USING (site_id, season) LEFT JOIN effects USING (site_id)
"""

_BEFORE_CUTOFF = "FROM days JOIN cutoffs USING (site_id) WHERE date_hour < cutoff"

FORECAST_BACKTEST = f"""
WITH days AS ({_TRAINING_DAYS}),
cutoffs AS (
    SELECT site_id, {generate_date_series("last_day(min(date_hour)) + 1", "max(date_hour)", "1 MONTH")} AS cutoff
    FROM days GROUP BY site_id),
models AS ({trend_models(_BEFORE_CUTOFF, "site_id, cutoff")}),
errors AS (
    SELECT site_id, cutoff, page_views - {FITTED_VALUE} AS miss FROM models JOIN days USING (site_id, season)
    WHERE date_hour >= cutoff AND date_hour < cutoff + INTERVAL 2 MONTH)
SELECT site_id, cutoff, train_days, count(miss) AS test_days, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM (SELECT site_id, cutoff, sum(train_days)::BIGINT AS train_days FROM models GROUP BY ALL)
LEFT JOIN errors USING (site_id, cutoff) GROUP BY ALL
"""

_HOUR_AND_SEASON = (
    "epoch(hour_start) / 3600 AS t, strftime(hour_start, '%a %H') AS season"
)

HOURLY_TRAFFIC_FORECAST = f"""
WITH history AS (SELECT *, {_HOUR_AND_SEASON} FROM ({zero_filled_hours()})),
future AS (
    SELECT site_id, unnest(generate_series(
               max(hour_start) + INTERVAL 1 HOUR, max(hour_start) + INTERVAL 2 MONTH, INTERVAL 1 HOUR))
             AS hour_start
    FROM history GROUP BY site_id)
SELECT site_id, hour_start, {FITTED_VALUE} AS prediction
FROM (SELECT *, {_HOUR_AND_SEASON} FROM future)
LEFT JOIN ({trend_models("FROM history")}) USING (site_id, season)
"""
