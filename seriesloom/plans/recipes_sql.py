"""DuckDB SQL equivalents of the queries in :mod:`seriesloom.plans.recipes`."""

from seriesloom.plans.calendars_sql import future_dates, series_frequencies
from seriesloom.plans.combined_sql import (
    OPTINS_SINCE_REPORTING_START,
    OPTINS_TRAFFIC_JOINED,
    Z_SCORE,
    missing_value_profile,
)
from seriesloom.plans.optins_sql import (
    DAILY_OPTINS_PADDED,
    MEMBER_ACTIVITY_DAILY,
    WEEKLY_OPTINS,
    padded_counts,
)
from seriesloom.plans.prepare_sql import (
    REVISIONS_WITH_HOUR,
    NULL_PROPAGATING_MEASURE_SUMS,
    generate_date_series,
    lag_correlation,
    loess,
    null_propagating_agg,
    floor_to_sunday,
    with_pacf,
)
from seriesloom.plans.revenue_sql import month_label_exprs
from seriesloom.plans.traffic_sql import DAILY_TRAFFIC

_READINGS = "SELECT * REPLACE (CASE WHEN NOT isnan(reading) THEN reading END AS reading) FROM kpi_readings"
_DATED_WEEKS = f"SELECT * FROM ({WEEKLY_OPTINS}) WHERE optin_time IS NOT NULL"


def _replace_measures(template: str) -> str:
    measures = ("page_views", "organic_searches", "sessions")
    return f"* REPLACE ({', '.join(f'{template.format(name)} AS {name}' for name in measures)})"


SCAN_TABLE = "SELECT * FROM kpi_readings"

SELECT_COLUMNS = f"SELECT site_id, date_hour, page_views FROM ({DAILY_TRAFFIC})"

SELECT_RANGE = (
    "SELECT member_id, optin_time, confirm_time, last_changed, unsub_time FROM optins"
)

SELECT_CONTAINS = "SELECT change_id, member_id, site_id FROM optin_changes"

MUTATE_COLUMNS = f"""
SELECT * REPLACE (date_hour::DATE AS date_hour), page_views / nullif(sessions, 0) AS pages_per_session
FROM ({DAILY_TRAFFIC})
"""

MUTATE_ACROSS = (
    f"SELECT {_replace_measures('CASE WHEN {0} >= 0 THEN {0} END')} FROM traffic_hourly"
)

ADD_CONSTANT_COLUMN = f"SELECT *, 'actual' AS type FROM ({SELECT_COLUMNS})"

DROP_MISSING = f"SELECT * FROM ({OPTINS_TRAFFIC_JOINED}) WHERE COLUMNS(*) IS NOT NULL"

PIVOT_LONGER = f"""
SELECT * FROM ({DAILY_TRAFFIC})
UNPIVOT INCLUDE NULLS (value FOR name IN (page_views, organic_searches, sessions))
"""

BIND_ROWS = (
    "SELECT * FROM traffic_hourly UNION ALL BY NAME SELECT * FROM traffic_revisions"
)

FILTER_TIME_FROM = "SELECT member_id, site_id, optin_time FROM optins WHERE optin_time >= DATE '2018-11-20'"

FILTER_TIME_PERIOD = (
    "SELECT * FROM traffic_hourly WHERE strftime(received_at, '%Y-%m') = '2019-12'"
)

FILTER_TIME_OFFSET = """
SELECT * FROM revenue_weekly WHERE purchased_at BETWEEN DATE '2019-12-01' AND DATE '2020-01-12'
"""

COUNT_BY_DAY = "SELECT site_id, optin_time, count(*) AS optins FROM optins GROUP BY ALL"

COUNT_BY_WEEK = """
SELECT site_id, date_trunc('week', unsub_time)::DATE AS unsub_time, count(*) AS unsubs
FROM optins WHERE unsub_time IS NOT NULL GROUP BY 1, 2
"""

COUNT_BY_GROUP_DAY = (
    "SELECT signup_source, optin_time, count(*) AS optins FROM optins GROUP BY ALL"
)

SUM_ACROSS_BY_DAY = f"""
SELECT site_id, received_at::DATE::TIMESTAMP AS received_at, {NULL_PROPAGATING_MEASURE_SUMS}
FROM traffic_hourly GROUP BY 1, 2
"""


def _sum_readings_by_month(label: str) -> str:
    return f"""
    SELECT site_id, metric, {month_label_exprs("observed_on")[label]} AS observed_on,
           {null_propagating_agg("sum", "reading")} AS reading
    FROM ({_READINGS}) GROUP BY 1, 2, 3
    """


SUM_BY_MONTH_FLOOR = _sum_readings_by_month("floor")
SUM_BY_MONTH_CEILING = _sum_readings_by_month("ceiling")
SUM_BY_MONTH_ROUND = _sum_readings_by_month("round")
SUM_BY_MONTH_END = _sum_readings_by_month("end")

MISSING_PROFILE = missing_value_profile(_READINGS, "metric")

LEFT_JOIN_TIME = f"""
SELECT counts.*, page_views, organic_searches, sessions
FROM ({COUNT_BY_DAY}) counts LEFT JOIN ({DAILY_TRAFFIC}) visits
  ON counts.site_id = visits.site_id AND optin_time::TIMESTAMP IS NOT DISTINCT FROM date_hour
"""

PAD_FILL = f"""
SELECT site_id, optin_time AS unsub_time, optins AS unsubs
FROM ({padded_counts("(SELECT site_id, unsub_time AS optin_time FROM optins)")})
"""

PAD_FROM_START = OPTINS_SINCE_REPORTING_START

PAD_UPSAMPLE = f"""
SELECT site_id, purchased_at, revenue
FROM (SELECT site_id, {generate_date_series("DATE '2018-06-01'", "max(purchased_at)")} AS purchased_at
      FROM revenue_weekly GROUP BY site_id)
FULL JOIN revenue_weekly USING (site_id, purchased_at)
"""

SPREAD_OVER_WEEK = f"""
SELECT days.*, coalesce(weeks.optins, 0) / 7 AS optins
FROM (SELECT site_id, {generate_date_series("min(optin_time)", "max(optin_time)")} AS optin_time
      FROM ({_DATED_WEEKS}) GROUP BY site_id) days
LEFT JOIN ({_DATED_WEEKS}) weeks
  ON weeks.site_id = days.site_id AND weeks.optin_time = {floor_to_sunday("days.optin_time")}
"""

MONTH_MEAN = f"""
SELECT *, {null_propagating_agg("avg", "CASE WHEN NOT isnan(reading) THEN reading END", "OVER same_month")} AS reading_mean
FROM kpi_readings WINDOW same_month AS (PARTITION BY site_id, metric, date_trunc('month', observed_on))
"""

MULTI_MONTH_MEAN_MEDIAN = f"""
SELECT *, avg(optins) OVER same_quarter AS optins_mean,
       median(optins::DOUBLE) OVER same_quarter AS optins_median
FROM ({WEEKLY_OPTINS}) WINDOW same_quarter AS (PARTITION BY site_id, date_trunc('quarter', optin_time))
"""

STANDARDIZE = f"""
SELECT site_id, optin_time, {Z_SCORE.format("optins")} AS optins
FROM ({DAILY_OPTINS_PADDED}) WINDOW whole AS (PARTITION BY site_id)
"""

LOG1P_TRANSFORM = f"""
SELECT {_replace_measures("CASE WHEN {0} >= 0 THEN ln(1 + {0}) END")} FROM ({DAILY_TRAFFIC})
"""

PARSE_DATE_HOUR = f"""
SELECT * EXCLUDE (hour_start) REPLACE (hour_start AS date_hour) FROM ({REVISIONS_WITH_HOUR})
"""

ADD_PERIOD = """
SELECT change_id, changed_at, changed_at + INTERVAL 36 HOUR AS plus_36_hours,
       changed_at + INTERVAL 1 MONTH AS plus_month
FROM optin_changes
"""

SUBTRACT_PERIOD = """
SELECT *, (observed_on - INTERVAL 3 MONTH)::DATE AS quarter_earlier,
       (observed_on - INTERVAL 1 YEAR)::DATE AS year_earlier
FROM kpi_readings
"""

EPOCH_NUMBER = """
SELECT change_id, floor(epoch(changed_at))::BIGINT AS changed_at, optin_time - DATE '1970-01-01' AS optin_time
FROM optin_changes
"""

WEEKDAY_LABEL = """
SELECT site_id, strftime(optin_time, '%a') AS weekday, dayofweek(optin_time)::INT + 1 AS weekday_number,
       count(*) AS optins
FROM optins GROUP BY ALL
"""

_REVENUE_FREQUENCIES = series_frequencies(
    "(SELECT site_id, '' AS metric, purchased_at AS observed_on FROM revenue_weekly)"
)

FUTURE_FRAME = f"""
SELECT site_id, future_date AS purchased_at FROM ({future_dates(_REVENUE_FREQUENCIES, 62, within_months=2)})
"""

SERIES_LINES = f"""
SELECT site_id, name, date_hour, value FROM ({PIVOT_LONGER}) WHERE date_hour IS NOT NULL ORDER BY ALL
"""

SERIES_SMOOTH = loess(_DATED_WEEKS, "site_id", "optin_time", "optins")

_OPTINS_ACF_INPUT = f"SELECT *, optins AS y, optins AS x FROM ({DAILY_OPTINS_PADDED})"

AUTOCORRELATION = f"""
SELECT site_id, lag, r AS acf FROM ({lag_correlation(_OPTINS_ACF_INPUT, "site_id", "optin_time", 1000)})
"""

PARTIAL_AUTOCORRELATION = (
    f"SELECT site_id, lag, pacf FROM ({with_pacf(AUTOCORRELATION, 'site_id')})"
)

_UNSUBS_CCF_INPUT = f"""
SELECT *, unsubs AS y FROM ({MEMBER_ACTIVITY_DAILY}) UNPIVOT (x FOR predictor IN (optins, confirms))
"""

CROSS_CORRELATION = f"""
SELECT site_id, predictor, lag, r AS ccf
FROM ({lag_correlation(_UNSUBS_CCF_INPUT, "site_id, predictor", "activity_date", 1000)})
"""
