"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

Those modules provide a simple, unoptimised reference implementation of each query as an independent
check on its Spark plan. They expect every input table to be registered as a view of the same name.
"""

# Adds the parsed hour to every traffic row; null if ``date_hour`` is unparseable.
_WITH_HOUR_TEMPLATE = """
SELECT * EXCLUDE (digits),
       CASE WHEN regexp_full_match(digits, '[0-9]{{8}}([01][0-9]|2[0-3])') AND digits >= '0001'
            THEN try_strptime(digits, '%Y%m%d%H') END AS hour_start
FROM (SELECT *, regexp_replace(date_hour, '[^0-9]', '', 'g') AS digits FROM {table})
"""
TRAFFIC_WITH_HOUR = _WITH_HOUR_TEMPLATE.format(table="traffic_hourly")
REVISIONS_WITH_HOUR = _WITH_HOUR_TEMPLATE.format(table="traffic_revisions")
VALID_TRAFFIC = f"SELECT * FROM ({TRAFFIC_WITH_HOUR}) WHERE hour_start IS NOT NULL"
VALID_REVISIONS = f"SELECT * FROM ({REVISIONS_WITH_HOUR}) WHERE hour_start IS NOT NULL"

REVENUE = """
SELECT site_id, purchased_at, CASE WHEN NOT isnan(revenue) THEN revenue END AS revenue
FROM revenue_weekly
"""


def null_propagating_agg(agg_func: str, column: str, over: str = "") -> str:
    """Build an aggregate expression that is null if any input value is null."""
    return f"CASE WHEN count({column}) {over} = count(*) {over} THEN {agg_func}({column}) {over} END"


NULL_PROPAGATING_MEASURE_SUMS = ", ".join(
    f"({null_propagating_agg('sum', name)})::BIGINT AS {name}"
    for name in ("page_views", "organic_searches", "sessions")
)


def floor_to_sunday(time_expr: str) -> str:
    """Build an expression for the Sunday on or before a date or timestamp."""
    return f"({time_expr}::DATE - dayofweek({time_expr})::INT)"


def generate_date_series(start: str, end: str, step: str = "1 DAY") -> str:
    """Build an expression that generates one row per ``step`` from ``start`` to ``end``, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL {step}))::DATE"


def loess(source_sql: str, series_keys: str, date_col: str, value_col: str) -> str:
    """Build SQL that adds a LOESS ``trend`` column to ``source_sql``, using a self-join on ``series_keys``."""
    return f"""
    WITH points AS (SELECT *, ({series_keys}) AS line FROM ({source_sql})),
    pairs AS (
        SELECT a.line, a.{date_col}, (b.{date_col} - a.{date_col})::DOUBLE AS d, b.{value_col}::DOUBLE AS y
        FROM points a JOIN points b USING (line)),
    bandwidths AS (
        SELECT line, {date_col}, list_sort(list(abs(d)))[floor(0.75 * count(*))::INT] AS h
        FROM pairs GROUP BY line, {date_col}),
    sums AS (
        SELECT line, {date_col}, sum(w) AS s0, sum(w * u) AS s1, sum(w * u ^ 2) AS s2,
               sum(w * u ^ 3) AS s3, sum(w * u ^ 4) AS s4,
               sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u ^ 2 * y) AS t2
        FROM (SELECT *, d / h AS u, (1 - abs(d / h) ^ 3) ^ 3 AS w
              FROM pairs JOIN bandwidths USING (line, {date_col}) WHERE abs(d) < h)
        GROUP BY line, {date_col} HAVING count(*) >= 3)
    SELECT points.* EXCLUDE (line),
           (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
           / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)) AS trend
    FROM points LEFT JOIN sums USING (line, {date_col})
    """


def lag_correlation(
    source_sql: str, series_keys: str, order_by: str, max_lag: int
) -> str:
    """Build SQL for the correlation ``r`` between column ``y`` and lagged ``x``, per series and ``lag``."""
    return f"""
    WITH centred AS (
        SELECT {series_keys}, row_number() OVER (PARTITION BY {series_keys} ORDER BY {order_by}) AS i,
               y - avg(y) OVER whole AS dy, x - avg(x) OVER whole AS dx,
               min(y) OVER whole < max(y) OVER whole AND min(x) OVER whole < max(x) OVER whole AS vary
        FROM ({source_sql}) WINDOW whole AS (PARTITION BY {series_keys})),
    scales AS (
        SELECT {series_keys}, CASE WHEN bool_and(vary) THEN sqrt(sum(dy * dy) * sum(dx * dx)) END AS scale
        FROM centred GROUP BY ALL),
    products AS (
        SELECT {series_keys}, (b.i - a.i)::INT AS lag, sum(b.dy * a.dx) AS product
        FROM (SELECT *, i + unnest(range({max_lag} + 1)) AS later FROM centred) a
        JOIN (SELECT *, i AS later FROM centred) b USING ({series_keys}, later) GROUP BY ALL)
    SELECT {series_keys}, lag, product / scale AS r FROM products JOIN scales USING ({series_keys})
    """


def with_pacf(acf_sql: str, series_keys: str) -> str:
    """Build SQL that adds a ``pacf`` column to ``acf_sql``, which must have ``lag`` and ``acf`` per series."""
    return f"""
    WITH RECURSIVE lags AS (SELECT *, ({series_keys}) AS series FROM ({acf_sql})),
    orders(series, lag, r, phi) AS (
        SELECT series, 0, list(acf ORDER BY lag)[2:], []::DOUBLE[]
        FROM lags WHERE acf IS NOT NULL GROUP BY series
        UNION ALL
        SELECT series, lag + 1, r,
               list_append([p - newest * phi[lag + 1 - j] FOR p, j IN phi], newest)
        FROM (SELECT *,
                     (r[lag + 1] - coalesce(list_sum([p * r[lag + 1 - j] FOR p, j IN phi]), 0))
                     / (1 - coalesce(list_sum([p * r[j] FOR p, j IN phi]), 0)) AS newest
              FROM orders WHERE lag < len(r)))
    SELECT lags.* EXCLUDE (series), pacf
    FROM lags LEFT JOIN (SELECT series, lag, coalesce(phi[-1], 1) AS pacf FROM orders)
         USING (series, lag)
    """
