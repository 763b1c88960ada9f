"""DuckDB SQL for the expected output of the jobs in :mod:`seriesloom.plans.stored`."""

from seriesloom.plans import (
    combined_sql,
    forecasts_sql,
    optins_sql,
    revenue_sql,
    traffic_sql,
)
from seriesloom.plans.combined_sql import TRAFFIC_EFFECT, site_means, traffic_slopes
from seriesloom.plans.events_sql import EVENT_SESSIONS
from seriesloom.plans.forecasts_sql import FITTED_VALUE, TRAFFIC_DAYS, trend_models
from seriesloom.plans.optins_sql import DAILY_OPTINS_PADDED
from seriesloom.plans.prepare_sql import (
    VALID_REVISIONS,
    VALID_TRAFFIC,
    REVENUE,
    NULL_PROPAGATING_MEASURE_SUMS,
    generate_date_series,
    null_propagating_agg,
)
from seriesloom.plans.promotions_sql import is_promoted
from seriesloom.plans.traffic_sql import DAILY_TRAFFIC

_SERIES_OUTPUTS = {
    "daily_optins_padded": (optins_sql.DAILY_OPTINS_PADDED, "optin_time"),
    "weekly_optins": (optins_sql.WEEKLY_OPTINS, "optin_time"),
    "daily_optins_by_rating": (optins_sql.DAILY_OPTINS_BY_RATING, "optin_time"),
    "daily_traffic": (traffic_sql.DAILY_TRAFFIC, "date_hour"),
    "monthly_revenue": (revenue_sql.MONTHLY_REVENUE, "purchased_at"),
    "weekly_revenue_to_daily": (revenue_sql.WEEKLY_REVENUE_TO_DAILY, "purchased_at"),
    "optins_traffic_joined": (combined_sql.OPTINS_TRAFFIC_JOINED, "optin_time"),
    "joined_log_features": (combined_sql.JOINED_LOG_FEATURES, "optin_time"),
    "lag_diagnostics": (combined_sql.LAG_DIAGNOSTICS, "NULL"),
    "actual_vs_forecast": (forecasts_sql.ACTUAL_VS_FORECAST, "date_hour"),
}

BUILD_ALL_SERIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS output_name, count(*) AS row_count, count(DISTINCT site_id) AS site_count,
               min({date_col}::DATE) AS first_day, max({date_col}::DATE) AS last_day FROM ({query})"""
    for name, (query, date_col) in _SERIES_OUTPUTS.items()
)

LOAD_OPTIN_EXPORT = """
SELECT site_id, outcome, count(*) AS row_count
FROM (SELECT site_id, CASE
          WHEN row_number() OVER (PARTITION BY member_id) > 1 THEN 'repeat'
          WHEN optin_time IS NULL THEN 'undated'
          WHEN confirm_time < optin_time OR last_changed < optin_time OR unsub_time < optin_time
              THEN 'out_of_order'
          ELSE 'accepted' END AS outcome
      FROM optins)
GROUP BY ALL
"""

_IS_LATEST_OF_HOUR = """
row_number() OVER (
    PARTITION BY site_id, hour_start
    ORDER BY received_at DESC, page_views DESC NULLS LAST, organic_searches DESC NULLS LAST,
             sessions DESC NULLS LAST) = 1
"""

LOAD_TRAFFIC_EXPORT = f"""
SELECT site_id, hour_start, page_views, organic_searches, sessions, received_at
FROM ({VALID_TRAFFIC}) WHERE page_views >= 0 AND organic_searches >= 0 AND sessions >= 0
QUALIFY {_IS_LATEST_OF_HOUR}
"""

MERGE_OPTIN_CHANGES = """
SELECT DISTINCT * FROM optins WHERE member_id NOT IN (SELECT member_id FROM optin_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, batch_no, changed_at, is_deleted) FROM optin_changes
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT is_deleted
"""

REFRESH_DAILY_OPTINS = optins_sql.padded_counts(f"({MERGE_OPTIN_CHANGES})")


def _daily_totals_with_revisions(
    traffic_query: str, revisions_query: str, series_keys: str
) -> str:
    return f"""
    WITH winners AS (
        SELECT * FROM ({revisions_query})
        QUALIFY row_number() OVER (
            PARTITION BY {series_keys}, hour_start ORDER BY received_at DESC, revision_id DESC) = 1)
    SELECT {series_keys}, hour_start::DATE AS traffic_date, {NULL_PROPAGATING_MEASURE_SUMS},
           count(revision_id)::INT AS revised_hours
    FROM (FROM ({traffic_query}) ANTI JOIN winners USING ({series_keys}, hour_start)
          UNION ALL BY NAME FROM winners)
    GROUP BY ALL
    """


UPSERT_TRAFFIC_REVISIONS = _daily_totals_with_revisions(
    VALID_TRAFFIC, VALID_REVISIONS, "site_id"
)

_AS_OF_RUN_TEMPLATE = "FROM ({}) JOIN runs ON received_at < run_date"
_TREND_SEASON_TEMPLATE = "epoch({0}) / 86400 AS t, dayofweek({0}) AS season"

SCHEDULED_FORECAST_RUNS = f"""
WITH runs AS (
    SELECT last_day(received_at) + 1 AS run_date FROM traffic_hourly
    UNION SELECT last_day(received_at) + 1 FROM traffic_revisions),
days AS (
    SELECT *, {_TREND_SEASON_TEMPLATE.format("traffic_date")}
    FROM ({_daily_totals_with_revisions(_AS_OF_RUN_TEMPLATE.format(VALID_TRAFFIC), _AS_OF_RUN_TEMPLATE.format(VALID_REVISIONS), "run_date, site_id")})),
future AS (
    SELECT *, {_TREND_SEASON_TEMPLATE.format("forecast_date")}
    FROM (SELECT run_date, site_id, count(page_views) AS known_days,
                 {generate_date_series("max(traffic_date) + 1", "max(traffic_date) + INTERVAL 2 MONTH")} AS forecast_date
          FROM days GROUP BY run_date, site_id))
SELECT run_date, site_id, forecast_date, known_days AS train_days, {FITTED_VALUE} AS prediction
FROM future LEFT JOIN ({trend_models("FROM days", "run_date, site_id")}) USING (run_date, site_id, season)
"""

PUBLISH_DAILY_PANEL = f"""
SELECT joined.*, revenue, date_trunc('month', optin_time)::DATE AS month_start
FROM ({combined_sql.OPTINS_TRAFFIC_JOINED}) joined
LEFT JOIN ({revenue_sql.WEEKLY_REVENUE_TO_DAILY}) sales
  ON sales.site_id = joined.site_id AND purchased_at = optin_time
"""

POOLED_OPTINS_MODEL = f"""
WITH features AS ({combined_sql.JOINED_LOG_FEATURES}),
training AS (FROM features WHERE optin_time < DATE '2020-01-01'),
models AS (
    SELECT site_id, optins - {TRAFFIC_EFFECT} AS intercept, COLUMNS('coef_.*')
    FROM ({site_means("FROM training")})
    JOIN ({traffic_slopes("FROM training", "0")}) ON determinant > 1e-12)
SELECT site_id, optin_time, optins, intercept + {TRAFFIC_EFFECT} AS prediction
FROM features LEFT JOIN models USING (site_id) WHERE optin_time >= DATE '2020-01-01'
"""

STREAM_DAILY_OPTINS = """
SELECT site_id, optin_time, count(DISTINCT member_id) AS optins
FROM optins WHERE optin_time IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_TRAFFIC = f"""
SELECT site_id, hour_start::DATE AS traffic_date, count(*)::INT AS hour_count, {NULL_PROPAGATING_MEASURE_SUMS}
FROM (FROM ({VALID_TRAFFIC}) QUALIFY {_IS_LATEST_OF_HOUR}) GROUP BY ALL
"""

STREAM_CLOSED_TRAFFIC_DAYS = f"""
SELECT site_id, hour_start::DATE AS traffic_date,
       coalesce(sum(page_views) FILTER (NOT late), 0)::BIGINT AS page_views,
       count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows
FROM (SELECT *, received_at >= hour_start::DATE + INTERVAL 72 HOUR AS late FROM ({VALID_TRAFFIC}))
GROUP BY ALL
"""

STREAM_MONTHLY_REVENUE = f"""
SELECT site_id, date_trunc('month', purchased_at)::DATE AS month_start, count(*) AS row_count,
       {null_propagating_agg("sum", "sales.revenue")} AS revenue, {null_propagating_agg("avg", "sales.revenue")} AS revenue_mean
FROM ({REVENUE}) sales WHERE purchased_at IS NOT NULL GROUP BY ALL
"""

STREAM_OPTINS_TRAFFIC_JOIN = (
    f"SELECT * FROM ({combined_sql.OPTINS_TRAFFIC_JOINED}) WHERE optins > 0"
)

STREAM_FORECAST_ERRORS = f"""
WITH days AS ({TRAFFIC_DAYS})
SELECT site_id, date_hour::DATE AS traffic_date, page_views, {FITTED_VALUE} AS prediction,
       page_views - prediction AS residual
FROM days LEFT JOIN ({trend_models("FROM days WHERE date_hour < DATE '2020-01-01'")})
     USING (site_id, season)
WHERE date_hour >= DATE '2020-01-01'
"""

_SITE_HOLIDAYS = """
SELECT site_id, holiday_date AS optin_time, list(holiday_name) AS names
FROM sites JOIN holiday_calendars USING (calendar_code) GROUP BY ALL
"""

SITE_HOLIDAY_SIGNATURE = f"""
WITH flags AS (
    SELECT coalesce(list(holiday_name ORDER BY holiday_name NULLS FIRST), []) AS flags
    FROM (SELECT DISTINCT holiday_name FROM holiday_calendars))
SELECT site_id, optin_time, optins,
       array_to_string([if(list_position(names, flag) IS NULL, '0', '1') FOR flag IN flags], '') AS signature,
       length(replace(signature, '0', ''))::INT AS holiday_count
FROM ({DAILY_OPTINS_PADDED}) LEFT JOIN ({_SITE_HOLIDAYS}) USING (site_id, optin_time), flags
"""

_LOG_OPTINS = (
    f"SELECT site_id, optin_time, ln(1 + optins) AS y FROM ({DAILY_OPTINS_PADDED})"
)
_FUTURE_OPTIN_DAYS = f"""
SELECT site_id, {generate_date_series("max(optin_time) + 1", "max(optin_time) + INTERVAL 2 MONTH")} AS optin_time
FROM optins GROUP BY site_id
"""


def _candidate_predictions(training_query: str, scoring_query: str) -> str:
    """Build SQL that scores ``scoring_query`` with each candidate model; ``place`` is the model's tie-break order."""
    time_features = (
        "optin_time - DATE '1970-01-01' AS t, dayofweek(optin_time) AS season"
    )
    return f"""
    WITH seasons AS (
        SELECT site_id, season, count(*) AS n, avg(t) AS mean_t, avg(y) AS mean_y, arg_max(y, t) AS latest,
               regr_sxx(y, t) AS sxx, regr_sxy(y, t) AS sxy
        FROM (SELECT *, {time_features} FROM ({training_query})) GROUP BY ALL),
    wholes AS (
        SELECT site_id, sum(n) AS train_days, sum(n * mean_y) / sum(n) AS mean, sum(sxy) / sum(sxx) AS slope
        FROM seasons GROUP BY site_id)
    SELECT days.*, train_days, unnest(range(5)) AS place,
           unnest(['mean', 'weekday', 'trend_weekday', 'weekday_trends', 'last_week']) AS model,
           unnest([mean, mean_y, mean_y + slope * (t - mean_t), mean_y + sxy / sxx * (t - mean_t), latest]) AS predicted
    FROM (SELECT *, {time_features} FROM ({scoring_query})) days JOIN wholes USING (site_id) LEFT JOIN seasons USING (site_id, season)
    """


BEST_MODEL_FORECAST = f"""
WITH series AS (
    SELECT *, optin_time > max(optin_time) OVER (PARTITION BY site_id) - 56 AS held_out FROM ({_LOG_OPTINS})),
errors AS (
    SELECT site_id, place, sqrt(avg((y - predicted) ^ 2)) AS rmse
    FROM ({_candidate_predictions("FROM series WHERE NOT held_out", "FROM series WHERE held_out")})
    WHERE train_days >= 14 GROUP BY site_id, place),
winners AS (
    SELECT site_id, min(place) AS winner, arg_min(rmse, place) AS holdout_rmse
    FROM (FROM errors QUALIFY rmse <= min(rmse) OVER (PARTITION BY site_id) + 1e-6) GROUP BY site_id)
SELECT site_id, optin_time AS forecast_date, model, holdout_rmse, exp(predicted) - 1 AS prediction
FROM ({_candidate_predictions("FROM series", _FUTURE_OPTIN_DAYS)}) LEFT JOIN winners USING (site_id)
WHERE place = coalesce(winner, 0)
"""

PUBLISH_MODEL_FRAME = f"""
WITH days AS (
    SELECT site_id, optin_time, 'actual' AS type,
           if(min(y) OVER site < max(y) OVER site, (y - avg(y) OVER site) / stddev_samp(y) OVER site, NULL) AS target
    FROM ({_LOG_OPTINS}) WINDOW site AS (PARTITION BY site_id)
    UNION ALL SELECT *, 'future', NULL FROM ({_FUTURE_OPTIN_DAYS})),
delayed AS (SELECT site_id, date_hour::DATE + 63 AS optin_time, page_views FROM ({DAILY_TRAFFIC}))
SELECT days.*, lag(target, 63) OVER in_order AS target_lag,
       if(count(target) OVER earlier = 28, avg(target) OVER earlier, NULL) AS target_lag_mean,
       page_views AS page_views_lag, strftime(optin_time, '%a') AS weekday, (names IS NOT NULL)::INT AS is_holiday,
       {is_promoted("days.site_id", "days.optin_time")}::INT AS is_promoted
FROM days LEFT JOIN delayed USING (site_id, optin_time) LEFT JOIN ({_SITE_HOLIDAYS}) USING (site_id, optin_time)
WINDOW in_order AS (PARTITION BY site_id ORDER BY optin_time),
       earlier AS (PARTITION BY site_id ORDER BY optin_time ROWS BETWEEN 90 PRECEDING AND 63 PRECEDING)
"""

STREAM_EVENT_SESSIONS = EVENT_SESSIONS
