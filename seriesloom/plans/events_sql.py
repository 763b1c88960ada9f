"""DuckDB SQL equivalents of the queries in :mod:`seriesloom.plans.events`."""

EVENTS_GLOBAL_INDEX = """
SELECT row_number() OVER in_order AS position, event_id, ts,
       epoch_us(ts) - lag(epoch_us(ts)) OVER in_order AS gap_micros
FROM events WINDOW in_order AS (ORDER BY ts NULLS LAST, event_id)
"""

_TRAILING_STATS_TEMPLATE = """
SELECT {columns}, value, nullif(count(ts) OVER back, 0) AS row_count,
       if(ts IS NULL, NULL, coalesce(sum(amount) OVER back, 0)) AS value_sum, avg(amount) OVER back AS value_mean,
       min(amount) OVER back AS value_min, max(amount) OVER back AS value_max
FROM (SELECT *, CASE WHEN ts IS NOT NULL THEN value END AS amount
      FROM (SELECT * REPLACE (CASE WHEN NOT isnan(value) THEN value END AS value) FROM events))
WINDOW back AS ({window})
"""

EVENTS_RUNNING_STATS = _TRAILING_STATS_TEMPLATE.format(
    columns="event_id, ts", window="ORDER BY ts NULLS FIRST"
)

EVENTS_MOVING_HOUR = _TRAILING_STATS_TEMPLATE.format(
    columns="event_id, event_type, ts",
    window="PARTITION BY event_type ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING",
)

EVENTS_SINCE_LAST_ERROR = """
SELECT event_id, event_type, ts, error_id, error_ts, epoch_us(ts) - epoch_us(error_ts) AS since_error_micros
FROM events ASOF LEFT JOIN (
    SELECT max(event_id) AS error_id, ts AS error_ts FROM events WHERE event_type = 'error' GROUP BY ts
) ON ts >= error_ts
"""

EVENT_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS value_sum
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked)
GROUP BY user_id, session_no
"""
