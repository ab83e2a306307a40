"""Reference SQL for the report family, for DuckDB over the ledger tables.

Each constant states, independently of the DataFrame code, what one report
query returns for segment 'Segment A' and run date 2018-09-24 (cutoffs
2018-09-23 and 2017-09-23). The tests run them with DuckDB and compare.
Quotients use exact integer arithmetic on values scaled by 10,000 (every sum
has four decimals), rounded half away from zero.
"""

from __future__ import annotations


def rr(n: str, d: str, scale: int = 4) -> str:
    """SQL for the exact rounded ratio of two decimals of at most ``scale``
    decimal places."""
    unit = 10**scale
    big_n = f"CAST(abs({n}) * {unit} AS HUGEINT)"
    big_d = f"CAST(abs({d}) * {unit} AS HUGEINT)"
    q = f"((2 * {big_n} + {big_d}) // (2 * {big_d}))"
    return (
        f"CAST(CASE WHEN ({d}) IS NULL OR ({n}) IS NULL OR ({d}) = 0 THEN NULL "
        f"WHEN (({n}) < 0) <> (({d}) < 0) THEN -{q} ELSE {q} END AS BIGINT)"
    )


def whole(x: str) -> str:
    """SQL rounding a scale-4 decimal half away from zero."""
    return rr(x, "1")


SEGMENT_A = "SELECT 'Segment A' AS segment"
ALL_SEGMENTS = "SELECT DISTINCT segment FROM dim_customer WHERE segment IS NOT NULL"
EXACT = "d.segment = s.segment"


def _weekly_ctes(
    segment_pred: str = EXACT,
    fact_pred: str = "TRUE",
    divisor: str = "reference",
    segments: str = SEGMENT_A,
) -> str:
    """CTEs ending in ``m``: one row per segment, period and report week, with
    every per-period metric. ``segments`` lists the reports' segments;
    ``segment_pred`` says which dimension rows ``d`` count for segment ``s``."""
    if divisor == "reference":
        div = "least(7, date_diff('day', first_date, run_date))"
    else:
        div = (
            "date_diff('day', greatest(first_date - CAST(dayofweek(first_date) AS INT), start), "
            "least(first_date - CAST(dayofweek(first_date) AS INT) + 6, as_of)) + 1"
        )
    return f"""
segs AS ({segments}),
p AS (
  SELECT * FROM (VALUES
    ('current', 2018, DATE '2018-01-01', DATE '2018-09-23', DATE '2018-09-24'),
    ('prior', 2017, DATE '2017-01-01', DATE '2017-09-23', DATE '2017-09-24')
  ) t(period, year, start, as_of, run_date)
),
sp AS (SELECT segs.segment, p.* FROM segs JOIN p ON TRUE),
q AS (
  SELECT s.segment, p.period, f.date, f.revenue, f.cost, f.datacost
  FROM fact_date_customer_campaign f
  JOIN dim_customer d ON d.customer_id = f.customer_id
  JOIN segs s ON {segment_pred}
  JOIN p ON f.date BETWEEN p.start AND p.as_of
  WHERE {fact_pred}
),
w AS (
  SELECT segment, period, CAST(strftime(date, '%U') AS INT) AS raw_week,
         sum(revenue) AS revenue, sum(cost) AS cost, sum(datacost) AS datacost,
         min(date) AS first_date, count(*) AS row_count
  FROM q GROUP BY ALL
),
wk AS (
  SELECT sp.*, w.raw_week, w.revenue, w.cost, w.datacost, w.first_date, w.row_count, TRUE AS has_data
  FROM w JOIN sp USING (segment, period)
  UNION ALL
  SELECT sp.*, 0, NULL, NULL, NULL, NULL, 0, FALSE FROM sp
  WHERE NOT EXISTS (
    SELECT 1 FROM w WHERE w.segment = sp.segment AND w.period = sp.period AND w.raw_week = 0
  )
),
t AS (
  SELECT *, revenue + cost + datacost AS gross, revenue AS net,
         lpad(CAST(raw_week AS VARCHAR), 2, '0') || '_' || CAST(year AS VARCHAR) AS week,
         {div} AS divisor
  FROM wk
),
m AS (
  SELECT *,
    {whole('gross')} AS gross_revenue,
    {whole('net')} AS net_revenue,
    {rr('100 * net', 'gross')} AS margin_percentage,
    {rr('gross', 'divisor')} AS daily_avg_gross_revenue,
    {rr('net', 'divisor')} AS daily_avg_net_revenue,
    {rr('100 * (gross - lag(gross) OVER wd)', 'lag(gross) OVER wd')}
      AS gross_percentage_period_over_period_growth,
    {rr('100 * (net - lag(net) OVER wd)', 'lag(net) OVER wd')}
      AS net_percentage_period_over_period_growth
  FROM t
  WINDOW wd AS (PARTITION BY segment, period, has_data ORDER BY raw_week)
)"""


WEEKLY_CTES = _weekly_ctes()

WEEKLY_TOTALS_SQL = f"""
WITH {WEEKLY_CTES}
SELECT period, year, raw_week, week,
       CAST(revenue AS DECIMAL(38,4)) AS revenue, CAST(cost AS DECIMAL(38,4)) AS cost,
       CAST(datacost AS DECIMAL(38,4)) AS datacost, CAST(gross AS DECIMAL(38,4)) AS gross,
       CAST(net AS DECIMAL(38,4)) AS net, first_date, CAST(row_count AS BIGINT) AS row_count
FROM m WHERE has_data
"""

WEEK_ZERO_PADDING_SQL = f"""
WITH {WEEKLY_CTES}
SELECT period, raw_week, week, has_data FROM m
"""

WEEK_DAY_SPANS_SQL = f"""
WITH {WEEKLY_CTES}
SELECT period, raw_week, first_date,
       CAST(first_date + CAST(divisor AS INT) AS DATE) AS end_date,
       CAST(divisor AS INT) AS day_count
FROM m WHERE has_data
"""


def _summary(period: str) -> str:
    return f"""
WITH {WEEKLY_CTES}
SELECT raw_week, week, gross_revenue, net_revenue, margin_percentage
FROM m WHERE period = '{period}' ORDER BY raw_week
"""


WEEKLY_SUMMARY_SQL = _summary("current")
WEEKLY_SUMMARY_PRIOR_SQL = _summary("prior")


def _daily(period: str, divisor: str = "reference") -> str:
    return f"""
WITH {_weekly_ctes(divisor=divisor)}
SELECT raw_week, week, daily_avg_gross_revenue, daily_avg_net_revenue
FROM m WHERE period = '{period}' ORDER BY raw_week
"""


DAILY_AVERAGES_SQL = _daily("current")
DAILY_AVERAGES_PRIOR_SQL = _daily("prior")
DAILY_AVERAGES_CALENDAR_SQL = _daily("current", "calendar")


def _wow(period: str) -> str:
    return f"""
WITH {WEEKLY_CTES}
SELECT raw_week, week, CAST(gross AS DECIMAL(38,4)) AS gross_revenue,
       CAST(net AS DECIMAL(38,4)) AS net_revenue,
       gross_percentage_period_over_period_growth, net_percentage_period_over_period_growth
FROM m WHERE period = '{period}' ORDER BY raw_week
"""


WOW_GROWTH_SQL = _wow("current")
WOW_GROWTH_PRIOR_SQL = _wow("prior")


def _yoy(measure: str, scale: str) -> str:
    return f"""
WITH {WEEKLY_CTES},
c AS (SELECT * FROM m WHERE period = 'current'),
r AS (SELECT * FROM m WHERE period = 'prior')
SELECT c.raw_week, c.week, r.week AS prior_week,
       {rr(f'{scale} * (c.{measure} - r.{measure})', f'r.{measure}')}
         AS {measure}_percentage_year_over_year_growth
FROM c JOIN r USING (segment, raw_week)
WHERE (c.has_data AND r.has_data) OR c.raw_week = 0
ORDER BY c.raw_week
"""


YOY_GROSS_GROWTH_SQL = _yoy("gross", "100")
YOY_NET_GROWTH_SQL = _yoy("net", "1")
YOY_NET_GROWTH_PCT_SQL = _yoy("net", "100")


def _sections(ctes: str, net_scale: str = "1") -> str:
    return f"""
WITH {ctes},
c AS (SELECT * FROM m WHERE period = 'current'),
r AS (SELECT * FROM m WHERE period = 'prior'),
cur AS (
  SELECT c.segment, c.raw_week, c.week, c.gross_revenue, c.daily_avg_gross_revenue, c.net_revenue,
         c.daily_avg_net_revenue, c.margin_percentage,
         c.gross_percentage_period_over_period_growth, c.net_percentage_period_over_period_growth,
         {rr('100 * (c.gross - r.gross)', 'r.gross')} AS gross_percentage_year_over_year_growth,
         {rr(f'{net_scale} * (c.net - r.net)', 'r.net')} AS net_percentage_year_over_year_growth
  FROM c LEFT JOIN r USING (segment, raw_week)
)"""


CURRENT_YEAR_SECTION_SQL = f"""{_sections(WEEKLY_CTES)}
SELECT * EXCLUDE (segment) FROM cur ORDER BY raw_week
"""

PRIOR_YEAR_SECTION_SQL = f"""
WITH {WEEKLY_CTES}
SELECT raw_week, week, gross_revenue, daily_avg_gross_revenue, net_revenue, daily_avg_net_revenue,
       margin_percentage, gross_percentage_period_over_period_growth,
       net_percentage_period_over_period_growth
FROM m WHERE period = 'prior' ORDER BY raw_week
"""


def comparison_report_sql(
    segment_pred: str = EXACT,
    fact_pred: str = "TRUE",
    net_scale: str = "1",
    divisor: str = "reference",
    segments: str = SEGMENT_A,
    keep_segment: bool = False,
) -> str:
    """The 19-column report over qualifying rows chosen by the predicates,
    one report per listed segment."""
    lead = "cur.*" if keep_segment else "cur.* EXCLUDE (segment)"
    order = "segment, raw_week" if keep_segment else "raw_week"
    return f"""{_sections(_weekly_ctes(segment_pred, fact_pred, divisor, segments), net_scale)}
SELECT {lead}, r.week AS week_2017, r.gross_revenue AS gross_revenue_2017,
       r.daily_avg_gross_revenue AS daily_avg_gross_revenue_2017,
       r.net_revenue AS net_revenue_2017, r.daily_avg_net_revenue AS daily_avg_net_revenue_2017,
       r.margin_percentage AS margin_percentage_2017,
       r.gross_percentage_period_over_period_growth AS gross_percentage_period_over_period_growth_2017,
       r.net_percentage_period_over_period_growth AS net_percentage_period_over_period_growth_2017
FROM cur LEFT JOIN r USING (segment, raw_week)
ORDER BY {order}
"""


COMPARISON_REPORT_SQL = comparison_report_sql()
COMPARISON_REPORT_CORRECTED_SQL = comparison_report_sql(net_scale="100", divisor="calendar")
# Rows loaded before midnight at the start of the run date.
REPORT_AS_LOADED_SQL = comparison_report_sql(fact_pred="f.loaded_at < TIMESTAMP '2018-09-24 00:00:00'")
# Segment texts compared after trimming white space (no-break space included),
# ignoring case and accents.
SEGMENT_COLLATED_REPORT_SQL = comparison_report_sql(
    segment_pred=(
        "lower(strip_accents(trim(regexp_replace(replace(d.segment, chr(160), ' '), '\\s', ' ', 'g'))))"
        " = lower(s.segment)"
    )
)
ALL_SEGMENTS_REPORT_SQL = comparison_report_sql(segments=ALL_SEGMENTS, keep_segment=True)
ALL_SEGMENTS_WEEKLY_SUMMARY_SQL = f"""
WITH {_weekly_ctes(segments=ALL_SEGMENTS)}
SELECT segment, period, raw_week, week, gross_revenue, net_revenue, margin_percentage FROM m
"""


def requests_report_sql(requests: str, key: str) -> str:
    """The 19-column report of every request in ``requests`` (SQL yielding
    ``key, segment, run_date, net_yoy_scale, day_count``), each with its own
    periods and options; prior-year columns end in ``_prior``."""
    ref = "least(7, date_diff('day', first_date, run_date))"
    cal = (
        "date_diff('day', greatest(first_date - CAST(dayofweek(first_date) AS INT), start), "
        "least(first_date - CAST(dayofweek(first_date) AS INT) + 6, as_of)) + 1"
    )
    prior_cols = ", ".join(
        f"r.{c} AS {c}_prior"
        for c in (
            "week", "gross_revenue", "daily_avg_gross_revenue", "net_revenue", "daily_avg_net_revenue",
            "margin_percentage", "gross_percentage_period_over_period_growth",
            "net_percentage_period_over_period_growth",
        )
    )
    return f"""
WITH req AS ({requests}),
rq AS (
  SELECT {key} AS k, segment, net_yoy_scale, day_count, run_date,
         CAST(run_date - 1 AS DATE) AS as_of,
         CAST((run_date - 1) - INTERVAL 1 YEAR AS DATE) AS prior_as_of
  FROM req
),
p AS (
  SELECT k, segment, net_yoy_scale, day_count, 'current' AS period,
         CAST(year(as_of) AS INT) AS year, make_date(year(as_of), 1, 1) AS start, as_of,
         run_date
  FROM rq
  UNION ALL
  SELECT k, segment, net_yoy_scale, day_count, 'prior', CAST(year(as_of) - 1 AS INT),
         make_date(year(as_of) - 1, 1, 1), prior_as_of, CAST(prior_as_of + 1 AS DATE)
  FROM rq
),
q AS (
  SELECT p.k, p.period, f.date, f.revenue, f.cost, f.datacost
  FROM fact_date_customer_campaign f
  JOIN dim_customer d ON d.customer_id = f.customer_id
  JOIN p ON d.segment = p.segment AND f.date BETWEEN p.start AND p.as_of
),
w AS (
  SELECT k, period, CAST(strftime(date, '%U') AS INT) AS raw_week,
         sum(revenue) AS revenue, sum(cost) AS cost, sum(datacost) AS datacost,
         min(date) AS first_date, count(*) AS row_count
  FROM q GROUP BY ALL
),
wk AS (
  SELECT p.*, w.raw_week, w.revenue, w.cost, w.datacost, w.first_date, w.row_count, TRUE AS has_data
  FROM w JOIN p USING (k, period)
  UNION ALL
  SELECT p.*, 0, NULL, NULL, NULL, NULL, 0, FALSE FROM p
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.k = p.k AND w.period = p.period AND w.raw_week = 0)
),
t AS (
  SELECT *, revenue + cost + datacost AS gross, revenue AS net,
         lpad(CAST(raw_week AS VARCHAR), 2, '0') || '_' || CAST(year AS VARCHAR) AS week,
         CASE WHEN day_count = 'calendar' THEN {cal} ELSE {ref} END AS divisor
  FROM wk
),
m AS (
  SELECT *,
    {whole('gross')} AS gross_revenue,
    {whole('net')} AS net_revenue,
    {rr('100 * net', 'gross')} AS margin_percentage,
    {rr('gross', 'divisor')} AS daily_avg_gross_revenue,
    {rr('net', 'divisor')} AS daily_avg_net_revenue,
    {rr('100 * (gross - lag(gross) OVER wd)', 'lag(gross) OVER wd')}
      AS gross_percentage_period_over_period_growth,
    {rr('100 * (net - lag(net) OVER wd)', 'lag(net) OVER wd')}
      AS net_percentage_period_over_period_growth
  FROM t
  WINDOW wd AS (PARTITION BY k, period, has_data ORDER BY raw_week)
),
c AS (SELECT * FROM m WHERE period = 'current'),
r AS (SELECT * FROM m WHERE period = 'prior')
SELECT c.k AS {key}, c.raw_week, c.week, c.gross_revenue, c.daily_avg_gross_revenue, c.net_revenue,
       c.daily_avg_net_revenue, c.margin_percentage,
       c.gross_percentage_period_over_period_growth, c.net_percentage_period_over_period_growth,
       {rr('100 * (c.gross - r.gross)', 'r.gross')} AS gross_percentage_year_over_year_growth,
       {rr('c.net_yoy_scale * (c.net - r.net)', 'r.net')} AS net_percentage_year_over_year_growth,
       {prior_cols}
FROM c LEFT JOIN r ON r.k = c.k AND r.raw_week = c.raw_week
ORDER BY {key}, raw_week
"""


REPORT_REQUESTS_BATCH_SQL = requests_report_sql(
    "SELECT run_id, segment, run_date, net_yoy_scale, day_count FROM report_runs WHERE segment IS NOT NULL",
    "run_id",
)
DAILY_REPORT_HISTORY_SQL = requests_report_sql(
    "SELECT CAST(d AS DATE) AS run_date, 'Segment A' AS segment, 1 AS net_yoy_scale,"
    " 'reference' AS day_count"
    " FROM unnest(generate_series(DATE '2018-01-01', DATE '2018-12-31', INTERVAL 1 DAY)) t(d)",
    "run_date",
)

SEGMENT_GROSS_SHARE_SQL = f"""
WITH {_weekly_ctes(segments=ALL_SEGMENTS)},
cw AS (SELECT raw_week, week, segment, gross FROM m WHERE period = 'current' AND has_data)
SELECT raw_week, week, segment, CAST(gross AS DECIMAL(38,4)) AS gross,
       CAST(sum(gross) OVER (PARTITION BY raw_week) AS DECIMAL(38,4)) AS total_gross,
       {rr('100 * gross', 'sum(gross) OVER (PARTITION BY raw_week)')} AS share_percentage
FROM cw
"""
# One report of the daily schedule, by itself.
PUBLISHED_REPORT_SQL = f"""SELECT * EXCLUDE (run_date) FROM ({requests_report_sql(
    "SELECT DATE '2018-09-24' AS run_date, 'Segment A' AS segment, 1 AS net_yoy_scale, 'reference' AS day_count", "run_date"
)}) ORDER BY raw_week"""
