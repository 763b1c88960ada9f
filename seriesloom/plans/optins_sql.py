"""DuckDB reference SQL for the queries in :mod:`seriesloom.plans.optins`."""

from seriesloom.plans.prepare_sql import generate_date_series, loess, floor_to_sunday


def padded_counts(members_table: str) -> str:
    """Build SQL that counts member rows per site and day, zero-filling missing days."""
    return f"""
    WITH counts AS (
        SELECT site_id, optin_time, count(*) AS optins FROM {members_table}
        WHERE optin_time IS NOT NULL GROUP BY ALL),
    days AS (
        SELECT site_id, {generate_date_series("min(optin_time)", "max(optin_time)")} AS optin_time
        FROM counts GROUP BY site_id)
    SELECT site_id, optin_time, coalesce(counts.optins, 0) AS optins
    FROM days LEFT JOIN counts USING (site_id, optin_time)
    """


DAILY_OPTINS_PADDED = padded_counts("optins")

WEEKLY_OPTINS = f"""
SELECT site_id, {floor_to_sunday("optin_time")} AS optin_time, count(*) AS optins FROM optins GROUP BY 1, 2
"""

DAILY_OPTINS_BY_RATING = """
SELECT site_id, member_rating, optin_time, count(*) AS optins FROM optins GROUP BY ALL
"""

OPTINS_ALL_GRAINS = """
SELECT site_id, grain, period_start, count(*) AS optins
FROM (SELECT site_id,
             optin_time - ((day(optin_time) - 1) % 10)::INT AS "10 days",
             time_bucket(INTERVAL 14 DAY, optin_time, DATE '1970-01-04') AS "2 weeks",
             date_trunc('month', optin_time)::DATE AS "month",
             date_trunc('quarter', optin_time)::DATE AS "quarter",
             make_date(year(optin_time), if(month(optin_time) < 7, 1, 7), 1) AS "6 months",
             date_trunc('year', optin_time)::DATE AS "year"
      FROM optins WHERE optin_time IS NOT NULL)
UNPIVOT (period_start FOR grain IN ("10 days", "2 weeks", "month", "quarter", "6 months", "year"))
GROUP BY ALL
"""


def _filtered_daily_trend(condition: str) -> str:
    filtered_sql = f"SELECT * FROM ({DAILY_OPTINS_PADDED}) WHERE optin_time {condition}"
    return loess(filtered_sql, "site_id", "optin_time", "optins")


OPTINS_TREND_AFTER_SPIKE = _filtered_daily_trend(">= DATE '2018-11-20'")
OPTINS_TREND_ONE_MONTH = _filtered_daily_trend(
    "BETWEEN DATE '2019-12-01' AND DATE '2019-12-31'"
)
OPTINS_TREND_SIX_WEEKS = _filtered_daily_trend(
    "BETWEEN DATE '2019-12-01' AND DATE '2020-01-12'"
)

TIME_INDEX = f"""
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY optin_time)::INT AS position,
       optin_time
FROM ({DAILY_OPTINS_PADDED})
"""

OPTIN_SPIKE_DAYS = f"""
WITH RECURSIVE days AS ({DAILY_OPTINS_PADDED}),
passes(site_id, round_no, calm, threshold) AS (
    SELECT site_id, 0, list(optins), 'infinity'::DOUBLE FROM days GROUP BY site_id
    UNION ALL
    SELECT site_id, round_no + 1, [x FOR x IN calm IF x <= cut], cut
    FROM (SELECT *, list_avg(calm) + 4 * greatest(list_stddev_samp(calm), 1) AS cut FROM passes)
    WHERE list_max(calm) > cut),
baselines AS (SELECT site_id, arg_max(list_avg(calm), round_no) AS baseline FROM passes GROUP BY ALL)
SELECT site_id, optin_time, optins, min(round_no) AS round_no, baseline
FROM days JOIN passes USING (site_id) JOIN baselines USING (site_id)
WHERE optins > threshold GROUP BY ALL
"""

OPTINS_AFTER_OWN_PEAK = f"""
WITH days AS ({DAILY_OPTINS_PADDED}),
peaks AS (
    SELECT site_id, first(optin_time ORDER BY optins DESC, optin_time) AS peak_day
    FROM days GROUP BY site_id)
SELECT site_id, peak_day, max(optins) AS peak_optins, median(optins::DOUBLE) AS median_optins,
       count(*) FILTER (optin_time > peak_day) AS days_after,
       avg(optins) FILTER (optin_time > peak_day) AS mean_after
FROM days JOIN peaks USING (site_id) GROUP BY ALL
"""

MEMBER_ACTIVITY_DAILY = f"""
WITH activities AS (
    SELECT site_id, kind, activity_date FROM (SELECT DISTINCT * FROM optins)
    UNPIVOT (activity_date FOR kind IN (optin_time, confirm_time, last_changed, unsub_time))),
days AS (
    SELECT site_id, {generate_date_series("min(activity_date)", "max(activity_date)")} AS activity_date
    FROM activities GROUP BY site_id),
counts AS (
    SELECT site_id, activity_date,
           count(*) FILTER (kind = 'optin_time') AS optins,
           count(*) FILTER (kind = 'confirm_time') AS confirms,
           count(*) FILTER (kind = 'last_changed') AS changes,
           count(*) FILTER (kind = 'unsub_time') AS unsubs
    FROM days LEFT JOIN activities USING (site_id, activity_date) GROUP BY ALL)
SELECT *,
       sum(optins - unsubs) OVER (PARTITION BY site_id ORDER BY activity_date)::BIGINT AS net_members
FROM counts
"""

MEMBER_RATING_VS_MONTH = """
SELECT member_id, site_id, optin_time, member_rating,
       count(*) OVER cohort AS month_optins,
       coalesce(sum(member_rating) OVER cohort, 0)::BIGINT AS rating_sum,
       avg(member_rating) OVER cohort AS rating_mean,
       median(member_rating::DOUBLE) OVER cohort AS rating_median
FROM optins WINDOW cohort AS (PARTITION BY site_id, date_trunc('month', optin_time))
"""

SHIFT_DATES = """
SELECT member_id, optin_time,
       optin_time + 1 AS plus_day, optin_time - 1 AS minus_day, optin_time + 42 AS plus_six_weeks,
       (optin_time + INTERVAL 1 MONTH)::DATE AS plus_month,
       (optin_time - INTERVAL 1 MONTH)::DATE AS minus_month,
       (optin_time + INTERVAL 1 YEAR)::DATE AS plus_year,
       (optin_time - INTERVAL 1 YEAR)::DATE AS minus_year
FROM optins
"""

SUMMARISE_AND_PAD_PERIODS = f"""
WITH days AS (
    SELECT site_id, optin_time AS day, 1 AS optins FROM optins WHERE optin_time IS NOT NULL
    UNION ALL SELECT site_id, {generate_date_series("DATE '2018-06-01'", "max(optin_time)")}, 0 FROM optins GROUP BY site_id)
SELECT site_id, grain, period_date, sum(optins)::BIGINT AS optins, sum(optins) = 0 AS inserted
FROM (SELECT site_id, optins, day - ((day(day) - 1) % 10)::INT AS "10 days", {floor_to_sunday("day")} AS "week",
             time_bucket(INTERVAL 14 DAY, day, DATE '1970-01-04') AS "2 weeks",
             date_trunc('month', day)::DATE AS "month", last_day(day) AS "month end",
             date_trunc('quarter', day)::DATE AS "quarter",
             make_date(year(day), if(month(day) < 7, 1, 7), 1) AS "6 months", date_trunc('year', day)::DATE AS "year"
      FROM days)
UNPIVOT (period_date FOR grain IN ("10 days", "week", "2 weeks", "month", "month end", "quarter", "6 months", "year"))
GROUP BY site_id, grain, period_date HAVING NOT inserted OR period_date >= DATE '2018-06-01'
"""

OPTIN_COHORT_RETENTION = f"""
WITH members AS (
    SELECT DISTINCT member_id, site_id, date_trunc('month', optin_time)::DATE AS cohort_month,
           if(unsub_time < cohort_month, cohort_month, date_trunc('month', unsub_time)::DATE) AS left_in
    FROM optins WHERE optin_time IS NOT NULL),
sites AS (SELECT site_id, max(coalesce(left_in, cohort_month)) AS latest FROM members GROUP BY site_id)
SELECT site_id, cohort_month, date_diff('month', cohort_month, month)::INT AS age_months, count(*) AS cohort_size,
       count(*) FILTER (left_in = month) AS unsubs, count(*) FILTER (left_in IS NULL OR left_in > month) AS retained,
       retained / cohort_size AS retention
FROM (SELECT *, {generate_date_series("cohort_month", "latest", "1 MONTH")} AS month FROM members JOIN sites USING (site_id))
GROUP BY site_id, cohort_month, month
"""
