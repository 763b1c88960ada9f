"""DuckDB SQL equivalents of the queries in :mod:`seriesloom.plans.revenue`."""

from seriesloom.plans.prepare_sql import (
    VALID_TRAFFIC,
    REVENUE,
    generate_date_series,
    null_propagating_agg,
    floor_to_sunday,
)


def month_label_exprs(date_col: str) -> dict[str, str]:
    """Map each labelling rule to the SQL expression that buckets ``date_col`` by month."""
    month_start = f"date_trunc('month', {date_col})::DATE"
    next_month = f"(last_day({date_col}) + 1)"
    return {
        "floor": month_start,
        "ceiling": next_month,
        "round": f"if({date_col} - {month_start} < {next_month} - {date_col}, {month_start}, {next_month})",
        "end": f"last_day({date_col})",
    }


def _sum_revenue_by_month(label: str) -> str:
    return f"""
    SELECT site_id, {month_label_exprs("purchased_at")[label]} AS purchased_at,
           {null_propagating_agg("sum", "revenue")} AS revenue
    FROM ({REVENUE}) GROUP BY 1, 2
    """


MONTHLY_REVENUE = _sum_revenue_by_month("floor")
MONTHLY_REVENUE_CEILING = _sum_revenue_by_month("ceiling")
MONTHLY_REVENUE_NEAREST = _sum_revenue_by_month("round")
MONTHLY_REVENUE_MONTH_END = _sum_revenue_by_month("end")

_WEEK_TOTALS = f"""
SELECT site_id, {floor_to_sunday("purchased_at")} AS week_start, coalesce(sum(revenue), 0) AS total
FROM ({REVENUE}) WHERE purchased_at IS NOT NULL GROUP BY ALL
"""

WEEKLY_REVENUE_TO_DAILY = f"""
WITH days AS (
    SELECT site_id, {generate_date_series("DATE '2018-06-01'", "max(purchased_at)")} AS purchased_at
    FROM revenue_weekly GROUP BY site_id
    UNION SELECT site_id, purchased_at FROM revenue_weekly WHERE purchased_at IS NOT NULL)
SELECT site_id, purchased_at, coalesce(total, 0) / 7 AS revenue
FROM (SELECT *, {floor_to_sunday("purchased_at")} AS week_start FROM days)
LEFT JOIN ({_WEEK_TOTALS}) USING (site_id, week_start)
"""

REVENUE_VS_MONTH_MEAN = f"""
SELECT * FROM (
    SELECT *, {null_propagating_agg("avg", "revenue", "OVER same_month")} AS revenue_mean FROM ({REVENUE})
    WINDOW same_month AS (PARTITION BY site_id, date_trunc('month', purchased_at)))
UNPIVOT INCLUDE NULLS (value FOR name IN (revenue, revenue_mean))
"""

REVENUE_VS_QUARTER_STATS = f"""
SELECT * FROM (
    SELECT *, {null_propagating_agg("avg", "revenue", "OVER same_quarter")} AS revenue_mean,
           {null_propagating_agg("median", "revenue", "OVER same_quarter")} AS revenue_median
    FROM ({REVENUE})
    WINDOW same_quarter AS (PARTITION BY site_id, date_trunc('quarter', purchased_at)))
UNPIVOT INCLUDE NULLS (value FOR name IN (revenue, revenue_mean, revenue_median))
"""

REVENUE_SPREAD_BY_WEEKDAY = f"""
WITH weekdays AS (
    SELECT site_id, dayofweek(hour_start) AS weekday, sum(sessions) AS on_weekday
    FROM ({VALID_TRAFFIC}) WHERE sessions > 0 GROUP BY ALL),
totals AS (SELECT site_id, sum(on_weekday) AS overall FROM weekdays GROUP BY ALL)
SELECT site_id, week_start + weekday::INT AS purchased_at,
       coalesce(coalesce(on_weekday, 0) / overall, 1 / 7) AS share, share * total AS revenue
FROM (SELECT *, unnest(range(7)) AS weekday FROM ({_WEEK_TOTALS}))
LEFT JOIN weekdays USING (site_id, weekday) LEFT JOIN totals USING (site_id)
"""
