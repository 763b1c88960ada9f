"""DuckDB SQL equivalents of the queries in :mod:`seriesloom.plans.combined`."""

from seriesloom.plans.optins_sql import DAILY_OPTINS_PADDED
from seriesloom.plans.prepare_sql import (
    VALID_TRAFFIC,
    REVENUE,
    generate_date_series,
    lag_correlation,
    loess,
    floor_to_sunday,
    with_pacf,
)
from seriesloom.plans.traffic_sql import DAILY_TRAFFIC

_MEASURES = "page_views, organic_searches, sessions"
_FEATURES = f"optins, {_MEASURES}"


def _format_feature_columns(template: str) -> str:
    return ", ".join(
        f"{template.format(name)} AS {name}" for name in _FEATURES.split(", ")
    )


OPTINS_SINCE_REPORTING_START = f"""
WITH counts AS (
    SELECT site_id, optin_time, count(*) AS members FROM optins
    WHERE optin_time IS NOT NULL GROUP BY ALL),
days AS (
    SELECT site_id, {generate_date_series("DATE '2018-06-01'", "max(optin_time)")} AS optin_time
    FROM counts GROUP BY site_id)
SELECT site_id, optin_time, coalesce(members, 0) AS optins
FROM days FULL JOIN counts USING (site_id, optin_time)
"""

OPTINS_TRAFFIC_JOINED = f"""
SELECT site_id, optin_time, {_FEATURES}
FROM ({OPTINS_SINCE_REPORTING_START})
LEFT JOIN (SELECT *, date_hour::DATE AS optin_time FROM ({DAILY_TRAFFIC})) USING (site_id, optin_time)
"""


def missing_value_profile(source_sql: str, keys: str = "") -> str:
    """Build SQL for the null count and rate of each ``source_sql`` column, grouped by comma-separated ``keys``."""
    key_prefix, value_cols = (f"{keys},", f"* EXCLUDE ({keys})") if keys else ("", "*")
    return f"""
    SELECT {key_prefix} feature, counts[1] - counts[2] AS num_missing,
           num_missing / nullif(counts[1], 0) AS pct_missing
    FROM (UNPIVOT (SELECT {key_prefix} [count(*), count(COLUMNS({value_cols}))] AS "\\0" FROM ({source_sql}) GROUP BY ALL)
          ON COLUMNS({value_cols}) INTO NAME feature VALUE counts)
    """


JOINED_MISSING_PROFILE = missing_value_profile(OPTINS_TRAFFIC_JOINED, "site_id")

EXPORT_MISSING_PROFILE = f"""
SELECT 'optins' AS table_name, * FROM ({missing_value_profile("FROM optins")})
UNION ALL SELECT 'traffic_hourly', * FROM ({missing_value_profile("FROM traffic_hourly")})
UNION ALL SELECT 'revenue_weekly', * FROM ({missing_value_profile(REVENUE)})
"""

_COMPLETE_DAYS = f"""
SELECT * FROM ({OPTINS_TRAFFIC_JOINED})
WHERE page_views >= 0 AND organic_searches >= 0 AND sessions >= 0
"""

JOINED_LOG_FEATURES = f"""
SELECT site_id, optin_time, {_format_feature_columns("ln(1 + ln(1 + {0}))")} FROM ({_COMPLETE_DAYS})
"""

Z_SCORE = (
    "CASE WHEN min({0}) OVER whole < max({0}) OVER whole "
    "THEN ({0} - avg({0}) OVER whole) / stddev_samp({0}) OVER whole END"
)

STANDARDIZED_LOG_FEATURES = f"""
SELECT site_id, optin_time, {_format_feature_columns(Z_SCORE)}
FROM (SELECT site_id, optin_time, {_format_feature_columns("ln(1 + {0})")} FROM ({_COMPLETE_DAYS}))
WINDOW whole AS (PARTITION BY site_id)
"""

JOINED_FEATURE_TRENDS = loess(
    f"""SELECT site_id, name, optin_time, value
        FROM ({JOINED_LOG_FEATURES}) UNPIVOT (value FOR name IN ({_FEATURES}))""",
    "site_id, name",
    "optin_time",
    "value",
)

_CORRELATIONS = lag_correlation(
    f"""SELECT * FROM (SELECT *, optins AS y FROM ({JOINED_LOG_FEATURES}))
        UNPIVOT (x FOR predictor IN ({_FEATURES}))""",
    "site_id, predictor",
    "optin_time",
    1000,
)

_PIVOTED_CORRELATIONS = f"""
SELECT site_id, lag, max(r) FILTER (predictor = 'optins') AS acf,
       max(r) FILTER (predictor = 'page_views') AS ccf_page_views,
       max(r) FILTER (predictor = 'organic_searches') AS ccf_organic_searches,
       max(r) FILTER (predictor = 'sessions') AS ccf_sessions
FROM ({_CORRELATIONS}) GROUP BY ALL
"""

LAG_DIAGNOSTICS = f"""
SELECT site_id, lag, acf, pacf, ccf_page_views, ccf_organic_searches, ccf_sessions
FROM ({with_pacf(_PIVOTED_CORRELATIONS, "site_id")})
"""

TRAFFIC_CROSS_CORRELATION = f"""
SELECT site_id, predictor, lag, r AS ccf FROM ({_CORRELATIONS}) WHERE predictor <> 'optins'
"""

STRONGEST_TRAFFIC_LEAD = f"""
SELECT site_id, predictor, min(lag) FILTER (ccf >= best - 1e-9) AS best_lag, max(ccf) AS best_ccf,
       max(ccf) FILTER (lag = 0) AS same_day_ccf, day_count
FROM (SELECT *, max(ccf) OVER (PARTITION BY site_id, predictor) AS best
      FROM ({TRAFFIC_CROSS_CORRELATION}) WHERE ccf IS NOT NULL)
JOIN (SELECT site_id, count(*) AS day_count FROM ({JOINED_LOG_FEATURES}) GROUP BY ALL) USING (site_id)
GROUP BY ALL
"""


def traffic_slopes(features_sql: str, model_key: str) -> str:
    """Build SQL for within-site least-squares slopes of opt-ins on traffic per ``model_key``, by Cramer's rule."""
    deviation = (
        "if(min({0}) OVER site = max({0}) OVER site, 0, {0} - avg({0}) OVER site)"
    )
    return f"""
    WITH deviations(model, y, a, b, c) AS (
        SELECT {model_key}, {_format_feature_columns(deviation)} FROM ({features_sql})
        WINDOW site AS (PARTITION BY site_id)),
    scatter AS (
        SELECT model, sum(a * a) AS aa, sum(a * b) AS ab, sum(a * c) AS ac, sum(b * b) AS bb,
               sum(b * c) AS bc, sum(c * c) AS cc, sum(a * y) AS ay, sum(b * y) AS "by",
               sum(c * y) AS cy, sum(y * y) AS yy
        FROM deviations GROUP BY model),
    solved AS (
        SELECT *, aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS det,
          (ay * (bb * cc - bc * bc) - ab * ("by" * cc - bc * cy) + ac * ("by" * bc - bb * cy)) / det AS sa,
          (aa * ("by" * cc - bc * cy) - ay * (ab * cc - bc * ac) + ac * (ab * cy - "by" * ac)) / det AS sb,
          (aa * (bb * cy - "by" * bc) - ab * (ab * cy - "by" * ac) + ay * (ab * bc - bb * ac)) / det AS sc
        FROM scatter)
    SELECT model, det / nullif(aa * bb * cc, 0) AS determinant,
           sa AS coef_page_views, sb AS coef_organic_searches, sc AS coef_sessions,
           (sa * ay + sb * "by" + sc * cy) / nullif(yy, 0) AS r_squared
    FROM solved
    """


TRAFFIC_EFFECT = (
    "(coef_page_views * page_views + coef_organic_searches * organic_searches"
    " + coef_sessions * sessions)"
)


def site_means(features_sql: str) -> str:
    """Build SQL for each site's day count and feature means."""
    means = _format_feature_columns("avg({0})")
    return f"SELECT site_id, count(*) AS day_count, {means} FROM ({features_sql}) GROUP BY site_id"


OPTINS_TRAFFIC_REGRESSION = f"""
WITH features AS ({JOINED_LOG_FEATURES})
SELECT site_id, day_count, optins - {TRAFFIC_EFFECT} AS intercept,
       coef_page_views, coef_organic_searches, coef_sessions, r_squared
FROM ({site_means("FROM features")})
LEFT JOIN ({traffic_slopes("FROM features", "site_id")})
  ON model = site_id AND day_count >= 5 AND determinant >= 1e-6
"""

WEEKLY_SITE_PANEL = f"""
WITH members AS (
    SELECT site_id, {floor_to_sunday("optin_time")} AS week_start, count(*) AS members FROM optins GROUP BY ALL),
visits AS (
    SELECT site_id, {floor_to_sunday("hour_start")} AS week_start, sum(page_views)::BIGINT AS page_views,
           sum(organic_searches)::BIGINT AS organic_searches, sum(sessions)::BIGINT AS sessions
    FROM ({VALID_TRAFFIC}) GROUP BY ALL),
sales AS (
    SELECT site_id, {floor_to_sunday("purchased_at")} AS week_start, sum(revenue) AS revenue
    FROM ({REVENUE}) GROUP BY ALL),
weeks AS (
    SELECT site_id, {generate_date_series("min(week_start)", "max(week_start)", "7 DAY")} AS week_start
    FROM (FROM members UNION ALL BY NAME FROM visits UNION ALL BY NAME FROM sales) GROUP BY site_id)
SELECT site_id, week_start, coalesce(members, 0) AS optins, {_MEASURES}, revenue
FROM weeks LEFT JOIN members USING (site_id, week_start) LEFT JOIN visits USING (site_id, week_start)
     LEFT JOIN sales USING (site_id, week_start)
"""

MOVING_WINDOW_STATS = f"""
WITH days AS ({JOINED_LOG_FEATURES})
SELECT a.site_id, a.optin_time, count(*) AS day_count, avg(b.optins) AS optins_mean,
       median(b.optins) AS optins_median, avg(b.page_views) AS page_views_mean,
       CASE WHEN min(b.optins) < max(b.optins) AND min(b.page_views) < max(b.page_views)
            THEN corr(b.optins, b.page_views) END AS correlation
FROM days a JOIN days b ON a.site_id = b.site_id AND a.optin_time - b.optin_time BETWEEN 0 AND 27
GROUP BY a.site_id, a.optin_time
"""

OPTINS_WITH_LATEST_KPIS = f"""
WITH usable AS (
    SELECT site_id, metric, observed_on, max(reading) AS reading FROM kpi_readings
    WHERE observed_on IS NOT NULL AND NOT isnan(reading) GROUP BY ALL),
wanted AS (FROM ({DAILY_OPTINS_PADDED}) LEFT JOIN (SELECT DISTINCT site_id, metric FROM usable) USING (site_id))
SELECT a.site_id, optin_time, a.metric, optins, observed_on, reading, (optin_time - observed_on)::INT AS age_days
FROM wanted a ASOF LEFT JOIN usable b ON a.site_id = b.site_id AND a.metric = b.metric AND optin_time >= observed_on
"""
