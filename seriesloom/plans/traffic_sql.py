"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`seriesloom.plans.traffic`."""

from seriesloom.plans.prepare_sql import (
    VALID_TRAFFIC,
    NULL_PROPAGATING_MEASURE_SUMS,
    TRAFFIC_WITH_HOUR,
    generate_date_series,
    lag_correlation,
    with_pacf,
)

_HOUR_SERIES = (
    "unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))"
)

DAILY_TRAFFIC = f"""
SELECT site_id, hour_start::DATE::TIMESTAMP AS date_hour, {NULL_PROPAGATING_MEASURE_SUMS}
FROM ({TRAFFIC_WITH_HOUR}) GROUP BY 1, 2
"""

HOUR_CALENDAR_FEATURES = f"""
SELECT site_id, date_hour, page_views, hour_start, epoch(hour_start)::BIGINT AS epoch_seconds,
       (hour_start::DATE - DATE '1970-01-01')::INT AS epoch_days,
       strftime(hour_start, '%a') AS weekday, dayofweek(hour_start)::INT + 1 AS weekday_number
FROM ({TRAFFIC_WITH_HOUR})
"""

HOURLY_TRAFFIC_PADDED = f"""
WITH sums AS (SELECT site_id, hour_start, {NULL_PROPAGATING_MEASURE_SUMS} FROM ({VALID_TRAFFIC}) GROUP BY ALL),
hours AS (SELECT site_id, {_HOUR_SERIES} AS hour_start FROM sums GROUP BY site_id)
SELECT *, sums.site_id IS NULL AS inserted FROM hours LEFT JOIN sums USING (site_id, hour_start)
"""

TRAFFIC_GAP_RUNS = f"""
SELECT site_id, previous + INTERVAL 1 HOUR AS gap_start, hour_start - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, hour_start) - 1 AS missing_hours
FROM (SELECT *, lag(hour_start) OVER (PARTITION BY site_id ORDER BY hour_start) AS previous
      FROM ({VALID_TRAFFIC}))
WHERE missing_hours > 0
"""

TRAFFIC_SIX_HOUR_BUCKETS = f"""
SELECT site_id, labelling, bucket_time, count(*) AS row_count,
       coalesce(sum(page_views), 0)::BIGINT AS page_views
FROM (SELECT site_id, page_views,
             time_bucket(INTERVAL 6 HOUR, hour_start) AS "floor",
             time_bucket(INTERVAL 6 HOUR, hour_start + INTERVAL 5 HOUR) AS "ceiling",
             time_bucket(INTERVAL 6 HOUR, hour_start + INTERVAL 3 HOUR) AS "round"
      FROM ({VALID_TRAFFIC}))
UNPIVOT (bucket_time FOR labelling IN ("floor", "ceiling", "round"))
GROUP BY ALL
"""


def zero_filled_hours(site_expr: str = "site_id", measure: str = "page_views") -> str:
    """Build SQL that sums ``measure`` per ``site_expr`` and hour, zero-filling gaps within each site's range."""
    return f"""
    WITH sums AS (
        SELECT {site_expr} AS site_id, hour_start, sum({measure}) AS amount
        FROM ({VALID_TRAFFIC}) GROUP BY 1, 2),
    hours AS (SELECT site_id, {_HOUR_SERIES} AS hour_start FROM sums GROUP BY site_id)
    SELECT site_id, hour_start, coalesce(amount, 0)::BIGINT AS {measure}
    FROM hours LEFT JOIN sums USING (site_id, hour_start)
    """


def _hourly_acf(site_expr: str, max_lag: int) -> str:
    series_sql = f"SELECT *, page_views AS y, page_views AS x FROM ({zero_filled_hours(site_expr)})"
    correlation_sql = lag_correlation(series_sql, "site_id", "hour_start", max_lag)
    return f"SELECT site_id, lag, r AS acf FROM ({correlation_sql})"


HOURLY_AUTOCORRELATION = _hourly_acf("site_id", 168)

NETWORK_HOURLY_LAGS = (
    f"SELECT lag, acf, pacf FROM ({with_pacf(_hourly_acf('0', 1000), 'site_id')})"
)

_NETWORK_CCF_INPUT = " UNION ALL ".join(
    f"""SELECT '{name}' AS predictor, hour_start, page_views AS y, {name} AS x
        FROM ({zero_filled_hours("0")}) JOIN ({zero_filled_hours("0", name)}) USING (hour_start)"""
    for name in ("organic_searches", "sessions")
)

NETWORK_CROSS_CORRELATION = f"""
SELECT predictor, lag, r AS ccf FROM ({lag_correlation(_NETWORK_CCF_INPUT, "predictor", "hour_start", 168)})
"""

EVENTS_HOURLY_SERIES = f"""
WITH hourly AS (
    SELECT event_type, date_trunc('hour', ts) AS hour_start, count(*) AS event_count,
           sum(amount) AS value_sum, avg(amount) AS value_mean, median(amount) AS value_median
    FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS amount FROM events)
    WHERE ts IS NOT NULL GROUP BY ALL),
hours AS (SELECT event_type, {_HOUR_SERIES} AS hour_start FROM hourly GROUP BY event_type)
SELECT hours.*, coalesce(event_count, 0) AS event_count, coalesce(value_sum, 0) AS value_sum,
       value_mean, value_median
FROM hours LEFT JOIN hourly
  ON hours.event_type IS NOT DISTINCT FROM hourly.event_type AND hours.hour_start = hourly.hour_start
"""

TRAFFIC_BY_LOCAL_DAY = f"""
WITH hours AS (
    SELECT *, timezone(zone, timezone('UTC', hour_start))::DATE AS local_date
    FROM (SELECT *, unnest(['America/New_York', 'Australia/Adelaide']) AS zone FROM ({VALID_TRAFFIC}))),
days AS (
    SELECT *, timezone('UTC', timezone(zone, local_date::TIMESTAMP)) AS day_start_utc,
           timezone('UTC', timezone(zone, (local_date + 1)::TIMESTAMP)) AS day_end_utc
    FROM (SELECT site_id, zone, {generate_date_series("min(local_date)", "max(local_date)")} AS local_date
          FROM hours GROUP BY site_id, zone))
SELECT site_id, zone, local_date, day_start_utc, (epoch(day_end_utc - day_start_utc) / 3600)::INT AS day_hours,
       count(DISTINCT hour_start)::INT AS hours_present, coalesce(sum(page_views), 0)::BIGINT AS page_views,
       coalesce(sum(organic_searches), 0)::BIGINT AS organic_searches, coalesce(sum(sessions), 0)::BIGINT AS sessions
FROM days LEFT JOIN hours USING (site_id, zone, local_date) GROUP BY ALL
"""

IRREGULAR_PERIODOGRAM = f"""
WITH observed AS (
    SELECT site_id, date_diff('hour', min(hour_start) OVER site, hour_start) AS t, page_views,
           page_views - avg(page_views) OVER site AS y
    FROM ({HOURLY_TRAFFIC_PADDED}) WHERE page_views IS NOT NULL WINDOW site AS (PARTITION BY site_id)),
sums AS (
    SELECT site_id, p, count(*) AS hour_count, sum(y * y) AS yy, sum(y * c) AS yc, sum(y * s) AS ys,
           sum(c * c) AS cc, sum(c * s) AS cs, sum(s * s) AS ss,
           min(page_views) < max(page_views) AND max(2 * t % p) > 0 AS is_defined
    FROM (SELECT *, cos(2 * pi() * t / p) AS c, sin(2 * pi() * t / p) AS s FROM observed, range(3, 337) periods(p))
    GROUP BY site_id, p)
SELECT site_id, p::INT AS period_hours, hour_count,
       if(is_defined, (yc * yc * ss - 2 * yc * ys * cs + ys * ys * cc) / (cc * ss - cs * cs) / yy, NULL) AS power
FROM sums
"""

_FORWARD_FILLED_MEASURES = ", ".join(
    f"last({name} IGNORE NULLS) OVER recent AS {name}"
    for name in ("page_views", "organic_searches", "sessions")
)

HOURLY_TRAFFIC_FILLED = f"""
SELECT * REPLACE ({_FORWARD_FILLED_MEASURES}) FROM ({HOURLY_TRAFFIC_PADDED})
WINDOW recent AS (PARTITION BY site_id ORDER BY hour_start ROWS 3 PRECEDING)
"""
