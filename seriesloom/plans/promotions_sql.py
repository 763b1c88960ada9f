"""DuckDB reference SQL for the queries in :mod:`seriesloom.plans.promotions`."""

from seriesloom.plans.traffic_sql import DAILY_TRAFFIC


def _parse_partial_date(text_expr: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({text_expr}, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}') AND {text_expr} >= '0001'
         THEN try_cast(left({text_expr} || '-01-01', 10) AS DATE) END"""


_PROMOTION_BOUNDS = f"""
WITH typed AS (
    SELECT promo_id, site_id, trim(start_text, ' ') AS opens, trim(end_text, ' ') AS closes, run_for,
           regexp_extract(lower(trim(run_for, ' ')),
                          '^([0-9]{{1,3}}) (day|week|month|quarter|year)s?$', ['n', 'unit']) AS run
    FROM promotions),
parsed AS (
    SELECT *, {_parse_partial_date("opens")} AS first_day,
           CASE WHEN closes IS NULL THEN first_day + try_cast(run.n AS INT) * CASE run.unit
                    WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY
                    WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH
                    WHEN 'year' THEN INTERVAL 1 YEAR END
                ELSE {_parse_partial_date("closes")} + CASE length(closes)
                    WHEN 4 THEN INTERVAL 1 YEAR WHEN 7 THEN INTERVAL 1 MONTH ELSE INTERVAL 1 DAY END
                    - INTERVAL 1 DAY
           END::DATE AS last_day
    FROM typed)
SELECT promo_id, site_id, first_day, last_day FROM parsed
WHERE (opens IS NULL OR first_day IS NOT NULL)
  AND (closes IS NULL AND run_for IS NULL OR last_day IS NOT NULL)
"""


def _within_bounds(date_expr: str) -> str:
    return f"{date_expr} BETWEEN coalesce(first_day, {date_expr}) AND coalesce(last_day, {date_expr})"


def is_promoted(site_expr: str, date_expr: str) -> str:
    """Build a predicate that checks whether the date falls within a valid promotion for the site."""
    return f"EXISTS (FROM ({_PROMOTION_BOUNDS}) bounds WHERE bounds.site_id = {site_expr} AND {_within_bounds(date_expr)})"


PROMOTION_SLICES = f"""
WITH slices AS (
    SELECT promo_id, first_day, last_day, count(optin_time) AS members
    FROM ({_PROMOTION_BOUNDS}) bounds
    LEFT JOIN optins ON optins.site_id = bounds.site_id AND {_within_bounds("optin_time")}
    GROUP BY ALL)
SELECT promo_id, site_id, members IS NOT NULL AS readable, first_day, last_day, members AS optins
FROM promotions LEFT JOIN slices USING (promo_id)
"""

PROMOTION_LIFT = f"""
WITH days AS (
    SELECT *, {is_promoted("daily.site_id", "date_hour::DATE")} AS promoted
    FROM ({DAILY_TRAFFIC}) daily WHERE date_hour IS NOT NULL)
SELECT site_id, measure,
       count(amount) FILTER (promoted) AS promoted_days,
       count(amount) FILTER (NOT promoted) AS other_days,
       avg(amount) FILTER (promoted) AS promoted_mean,
       avg(amount) FILTER (NOT promoted) AS other_mean,
       promoted_mean / nullif(other_mean, 0) AS lift
FROM days UNPIVOT INCLUDE NULLS (amount FOR measure IN (page_views, organic_searches, sessions))
GROUP BY site_id, measure
"""
