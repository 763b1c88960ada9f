"""DuckDB SQL equivalents of the queries in :mod:`seriesloom.plans.calendars`."""

from seriesloom.plans.optins_sql import DAILY_OPTINS_PADDED
from seriesloom.plans.prepare_sql import generate_date_series

_HUNDRED_POSITIONS = "SELECT site_id, unnest(range(1, 101))::INT AS position FROM sites"
_MONTH_AT_POSITION = "(DATE '2011-01-01' + to_months(position - 1))::DATE"

SPINE_DAILY = f"SELECT *, DATE '2011-01-01' + (position - 1) AS grid_date FROM ({_HUNDRED_POSITIONS})"

SPINE_BY_STEP = (
    f"SELECT *, {_MONTH_AT_POSITION} AS grid_date FROM ({_HUNDRED_POSITIONS})"
)

SPINE_OVER_PERIOD = f"""
SELECT site_id, '2011-01' AS period, 'day' AS step,
       {generate_date_series("DATE '2011-01-01'", "DATE '2011-01-31'")} AS grid_date FROM sites
UNION ALL
SELECT site_id, '2011', 'quarter', {generate_date_series("DATE '2011-01-01'", "DATE '2011-12-31'", "3 MONTH")}
FROM sites
"""

SERIES_FROM_VALUES = f"""
SELECT series_id, site_id, position, {_MONTH_AT_POSITION} AS month_start, amount
FROM (SELECT *, generate_subscripts(amounts, 1)::INT AS position, unnest(amounts) AS amount
      FROM undated_series)
"""


def series_frequencies(readings_table: str) -> str:
    """Build SQL for the date range and inferred frequency of each series in ``readings_table``."""
    return f"""
    WITH series AS (
        SELECT site_id, metric, count(*) AS row_count, count(DISTINCT observed_on) AS date_count,
               min(observed_on) AS first_date, max(observed_on) AS last_date,
               bool_and(observed_on = last_day(observed_on)) AS month_ends,
               month_ends OR count(DISTINCT day(observed_on)) = 1 AS monthly
        FROM {readings_table} GROUP BY site_id, metric),
    neighbours AS (
        SELECT *, lag(observed_on) OVER (PARTITION BY site_id, metric ORDER BY observed_on) AS previous
        FROM (SELECT DISTINCT site_id, metric, observed_on FROM {readings_table}
              WHERE observed_on IS NOT NULL)),
    gaps AS (
        SELECT site_id, metric, if(monthly, 'month', 'day') AS step_unit,
               date_diff(if(monthly, 'month', 'day'), previous, observed_on)::INT AS gap, count(*) AS times
        FROM neighbours JOIN series USING (site_id, metric) WHERE previous IS NOT NULL GROUP BY 1, 2, 3, 4),
    steps AS (
        SELECT site_id, metric, step_unit, first(gap ORDER BY times DESC, gap) AS step_size,
               (sum(times) - max(times))::BIGINT AS odd_gaps
        FROM gaps GROUP BY ALL)
    SELECT * FROM series LEFT JOIN steps USING (site_id, metric)
    """


_SERIES_FREQUENCIES = series_frequencies("kpi_readings")

INDEX_REGULARITY = f"""
SELECT site_id, metric, row_count, date_count, first_date, last_date, step_unit, step_size,
       coalesce(odd_gaps, 0) AS odd_gaps
FROM ({_SERIES_FREQUENCIES})
"""


def _add_months(months: str, origin: str = "last_date") -> str:
    shifted_date = f"({origin} + to_months({months}))::DATE"
    return f"if(month_ends, last_day({shifted_date}), {shifted_date})"


def future_dates(
    frequencies_sql: str, num_steps: int, within_months: int | None = None
) -> str:
    """Build SQL for the next ``num_steps`` dates of each series from :func:`series_frequencies`.

    If ``within_months`` is set, keep only dates within that many months of the series' last date.
    """
    max_date = (
        "future_date" if within_months is None else _add_months(str(within_months))
    )
    return f"""
    SELECT site_id, metric, step_no,
           if(monthly, {_add_months("step_no * step_size")}, last_date + step_no * step_size)
             AS future_date
    FROM (SELECT *, unnest(range(1, {num_steps} + 1))::INT AS step_no FROM ({frequencies_sql}))
    WHERE step_size IS NOT NULL AND future_date <= {max_date}
    """


EXTEND_INDEX_BY_COUNT = future_dates(_SERIES_FREQUENCIES, 4)
EXTEND_INDEX_BY_PERIOD = future_dates(_SERIES_FREQUENCIES, 31, within_months=1)

KPI_READINGS_PADDED = f"""
WITH due AS (
    SELECT site_id, metric,
           if(monthly, {_add_months("step_no * step_size", "first_date")}, first_date + step_no * step_size)
             AS observed_on
    FROM (SELECT *, unnest(range(date_diff(step_unit, first_date, last_date) // step_size + 1))::INT AS step_no
          FROM ({_SERIES_FREQUENCIES}) WHERE step_size IS NOT NULL))
SELECT site_id, metric, observed_on, reading, kpi_readings.site_id IS NULL AS inserted
FROM kpi_readings FULL JOIN due USING (site_id, metric, observed_on)
"""

# The hard-coded dates are Western Easter Sundays from 2011 to 2021.
NYSE_HOLIDAYS = f"""
SELECT * FROM (
    SELECT holiday_date, CASE
        WHEN wd IN (0, 6) THEN NULL
        WHEN md = '01-01' OR md = '01-02' AND wd = 1 THEN 'new_year'
        WHEN md BETWEEN '01-15' AND '01-21' AND wd = 1 THEN 'mlk'
        WHEN md BETWEEN '02-15' AND '02-21' AND wd = 1 THEN 'presidents'
        WHEN (holiday_date + 2)::VARCHAR IN (
            '2011-04-24', '2012-04-08', '2013-03-31', '2014-04-20', '2015-04-05', '2016-03-27',
            '2017-04-16', '2018-04-01', '2019-04-21', '2020-04-12', '2021-04-04') THEN 'good_friday'
        WHEN md BETWEEN '05-25' AND '05-31' AND wd = 1 THEN 'memorial'
        WHEN md = '07-04' OR md = '07-03' AND wd = 5 OR md = '07-05' AND wd = 1 THEN 'independence'
        WHEN md BETWEEN '09-01' AND '09-07' AND wd = 1 THEN 'labor'
        WHEN md BETWEEN '11-22' AND '11-28' AND wd = 4 THEN 'thanksgiving'
        WHEN md = '12-25' OR md = '12-24' AND wd = 5 OR md = '12-26' AND wd = 1 THEN 'christmas'
        END AS holiday_name
    FROM (SELECT *, strftime(holiday_date, '%m-%d') AS md, dayofweek(holiday_date) AS wd
          FROM (SELECT {generate_date_series("DATE '2011-01-01'", "DATE '2021-12-31'")} AS holiday_date)))
WHERE holiday_name IS NOT NULL
"""

HOLIDAYS_IN_RANGE = f"""
SELECT holiday_date, holiday_name, count(member_id) AS optins
FROM ({NYSE_HOLIDAYS}) LEFT JOIN optins ON optin_time = holiday_date GROUP BY ALL
"""

HOLIDAYS_IN_YEAR = f"""
SELECT * FROM kpi_readings
WHERE observed_on IN (SELECT holiday_date FROM ({NYSE_HOLIDAYS}) WHERE year(holiday_date) = 2011)
"""

_HOLIDAY_FLAGS = ", ".join(
    f"(holiday_name IS NOT DISTINCT FROM '{name}')::INT AS {name}"
    for name in (
        "new_year mlk presidents good_friday memorial independence labor thanksgiving christmas"
    ).split()
)

HOLIDAY_SIGNATURE = f"""
SELECT site_id, optin_time, optins, (holiday_name IS NOT NULL)::INT AS is_holiday, {_HOLIDAY_FLAGS}
FROM ({DAILY_OPTINS_PADDED}) LEFT JOIN ({NYSE_HOLIDAYS}) ON optin_time = holiday_date
"""

SITE_HOLIDAY_FEATURES = f"""
SELECT site_id, optin_time, optins, (count(holiday_date) > 0)::INT AS is_holiday,
       string_agg(DISTINCT holiday_name, '|' ORDER BY holiday_name) AS holiday_names
FROM ({DAILY_OPTINS_PADDED}) LEFT JOIN sites USING (site_id)
LEFT JOIN holiday_calendars own ON own.calendar_code = sites.calendar_code AND holiday_date = optin_time
GROUP BY ALL
"""

HOLIDAY_OPTIN_LIFT = f"""
WITH days AS (
    SELECT *, date_trunc('quarter', optin_time) AS season, dayofweek(optin_time) AS weekday
    FROM ({SITE_HOLIDAY_FEATURES})),
ordinary AS (SELECT site_id, season, weekday, avg(optins) AS usual FROM days WHERE is_holiday = 0 GROUP BY ALL)
SELECT site_id, holiday_names, count(*) AS days, sum(days.optins)::BIGINT AS optins,
       sum(usual) AS usual_optins, sum(days.optins) / nullif(sum(usual), 0) AS lift
FROM days JOIN ordinary USING (site_id, season, weekday) WHERE is_holiday = 1 GROUP BY ALL
"""


def _workdays_around(dates_sql: str) -> str:
    """Build SQL for each site's business days over its ``day`` range in ``dates_sql``, plus a year on each side."""
    return f"""
    SELECT site_id, day, row_number() OVER (PARTITION BY site_id ORDER BY day) AS number
    FROM (SELECT site_id, {generate_date_series("min(day) - 366", "max(day) + 366")} AS day FROM ({dates_sql}) GROUP BY site_id)
    ANTI JOIN (SELECT site_id, holiday_date AS day FROM sites JOIN holiday_calendars USING (calendar_code))
         USING (site_id, day)
    WHERE isodow(day) <= 5
    """


EXTEND_INDEX_BY_WORKDAYS = f"""
WITH series AS (
    SELECT site_id, metric, last_date FROM ({_SERIES_FREQUENCIES})
    ANTI JOIN (FROM kpi_readings WHERE isodow(observed_on) > 5) USING (site_id, metric)
    WHERE step_unit = 'day' AND step_size = 1)
SELECT site_id, metric, row_number() OVER (PARTITION BY site_id, metric ORDER BY day)::INT AS step_no,
       day AS future_date,
       (len([n FOR n IN range(day - last_date) IF isodow(day - n::INT) <= 5]) - step_no)::INT AS skipped_holidays
FROM series JOIN ({_workdays_around("SELECT site_id, last_date AS day FROM series")}) USING (site_id)
WHERE day > last_date QUALIFY step_no <= 4
"""

SHIFT_BY_WORKDAYS = f"""
WITH workdays AS ({_workdays_around("SELECT site_id, unnest([optin_time, unsub_time]) AS day FROM optins")}),
around AS (
    SELECT *, lag(day) OVER site AS before, lead(day) OVER site AS next, lead(day, 30) OVER site AS thirtieth
    FROM workdays WINDOW site AS (PARTITION BY site_id ORDER BY day))
SELECT member_id, optins.site_id, optin_time, joined.next AS plus_workday, joined.thirtieth AS plus_thirty_workdays,
       if(joined.day = optin_time, joined.before, joined.day) AS minus_workday,
       if(unsub_time >= optin_time, gone.number - joined.number, NULL)::INT AS workdays_to_unsub
FROM optins
ASOF LEFT JOIN around joined ON optins.site_id = joined.site_id AND optin_time >= joined.day
ASOF LEFT JOIN workdays gone ON optins.site_id = gone.site_id AND unsub_time >= gone.day
"""
