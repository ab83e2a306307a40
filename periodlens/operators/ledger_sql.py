"""Reference SQL for the calendar, ledger-check, history and customer queries,
for DuckDB over the ledger tables, with the default parameters (segment
'Segment A', run date 2018-09-24). The tests run them and compare."""

from __future__ import annotations

from periodlens.operators.report_sql import WEEKLY_CTES, rr

_YTD = (
    "(f.date BETWEEN DATE '2018-01-01' AND DATE '2018-09-23' "
    "OR f.date BETWEEN DATE '2017-01-01' AND DATE '2017-09-23')"
)
_PERIOD = "CASE WHEN f.date >= DATE '2018-01-01' THEN 'current' ELSE 'prior' END"
_QUALIFYING = f"""
  FROM fact_date_customer_campaign f
  JOIN dim_customer d ON d.customer_id = f.customer_id
  WHERE d.segment = 'Segment A' AND {_YTD}"""
_WEEK = "CAST(strftime(f.date, '%U') AS INT)"
_EDGE = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"

WEEK_CALENDAR_SQL = """
SELECT date, CAST(year(date) AS INT) AS year, CAST(strftime(date, '%U') AS INT) AS raw_week,
       strftime(date, '%U') || '_' || CAST(year(date) AS VARCHAR) AS week,
       CAST(dayofweek(date) + 1 AS INT) AS day_of_week
FROM (SELECT DISTINCT date FROM fact_date_customer_campaign WHERE date IS NOT NULL)
"""

COMPARISON_PERIODS_SQL = """
SELECT run_id, run_date, CAST(run_date - 1 AS DATE) AS as_of,
       CAST(year(run_date - 1) AS INT) AS year,
       CAST((run_date - 1) - INTERVAL 1 YEAR AS DATE) AS prior_as_of,
       CAST((run_date - 1) - INTERVAL 1 YEAR + INTERVAL 1 DAY AS DATE) AS prior_run_date,
       CAST(year(run_date - 1) - 1 AS INT) AS prior_year,
       strftime(run_date - 1, '%Y-%m-%d') AS as_of_text
FROM report_runs
"""

SEGMENT_YTD_FACTS_SQL = f"""
SELECT {_PERIOD} AS period, f.date, f.customer_id, f.campaign_id, f.revenue, f.cost, f.datacost
{_QUALIFYING}
"""

DAILY_TOTALS_SQL = f"""
SELECT {_PERIOD} AS period, f.date, {_WEEK} AS raw_week,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(f.cost) AS DECIMAL(38,4)) AS cost,
       CAST(sum(f.datacost) AS DECIMAL(38,4)) AS datacost,
       CAST(sum(f.revenue) + sum(f.cost) + sum(f.datacost) AS DECIMAL(38,4)) AS gross,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS net
{_QUALIFYING}
GROUP BY ALL
"""

DIM_DUPLICATE_KEYS_SQL = """
SELECT customer_id, count(*) AS row_count, count(DISTINCT segment) AS segments,
       bool_or(segment IS NULL) AS has_null_segment
FROM dim_customer GROUP BY customer_id HAVING count(*) >= 2
"""

ORPHAN_FACT_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS net
FROM fact_date_customer_campaign f
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
GROUP BY customer_id
"""

FACT_DUPLICATE_ROWS_SQL = """
SELECT date, customer_id, campaign_id, revenue, cost, datacost, loaded_at, count(*) AS copies
FROM fact_date_customer_campaign
GROUP BY date, customer_id, campaign_id, revenue, cost, datacost, loaded_at
HAVING count(*) >= 2
"""

LEDGER_QUALITY_CHECKS_SQL = f"""
WITH f AS (SELECT * FROM fact_date_customer_campaign),
spell AS (
  SELECT segment, lower(regexp_replace(segment, {_EDGE}, '', 'g')) AS k
  FROM dim_customer WHERE segment IS NOT NULL
),
keys AS (
  SELECT customer_id, count(*) AS n,
         count(DISTINCT segment) + max(CASE WHEN segment IS NULL THEN 1 ELSE 0 END) AS vals
  FROM dim_customer GROUP BY customer_id
)
SELECT 'fact' AS table_name, 'null_date' AS "check", CAST(count(*) AS BIGINT) AS violations
  FROM f WHERE date IS NULL
UNION ALL SELECT 'fact', 'null_customer', count(*) FROM f WHERE customer_id IS NULL
UNION ALL SELECT 'fact', 'null_revenue', count(*) FROM f WHERE revenue IS NULL
UNION ALL SELECT 'fact', 'null_cost', count(*) FROM f WHERE cost IS NULL
UNION ALL SELECT 'fact', 'null_datacost', count(*) FROM f WHERE datacost IS NULL
UNION ALL SELECT 'fact', 'unknown_customer', count(*) FROM f
  WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'fact', 'repeated_row',
  (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f))
UNION ALL SELECT 'dim', 'repeated_key', sum(n) - count(*) FROM keys
UNION ALL SELECT 'dim', 'conflicting_segment', count(*) FROM keys WHERE vals > 1
UNION ALL SELECT 'dim', 'null_segment', count(*) FROM dim_customer WHERE segment IS NULL
UNION ALL SELECT 'dim', 'unmatched_spelling', count(*) FROM spell
  WHERE k IN (SELECT k FROM spell GROUP BY k HAVING count(DISTINCT segment) > 1)
"""

REPORT_EXCLUSIONS_SQL = f"""
WITH flags AS (
  SELECT customer_id, bool_or(coalesce(segment = 'Segment A', FALSE)) AS in_segment
  FROM dim_customer GROUP BY customer_id
),
r AS (
  SELECT CASE
      WHEN f.date IS NULL THEN 'null_date'
      WHEN NOT {_YTD} THEN 'outside_period'
      WHEN f.customer_id IS NULL THEN 'null_customer'
      WHEN fl.in_segment IS NULL THEN 'unknown_customer'
      WHEN NOT fl.in_segment THEN 'other_segment'
      ELSE 'included' END AS reason,
    f.revenue
  FROM fact_date_customer_campaign f LEFT JOIN flags fl ON fl.customer_id = f.customer_id
),
reasons AS (
  SELECT * FROM (VALUES ('null_date'), ('outside_period'), ('null_customer'),
    ('unknown_customer'), ('other_segment'), ('included')) t(reason)
)
SELECT reasons.reason, CAST(count(r.reason) AS BIGINT) AS row_count,
       CAST(sum(r.revenue) AS DECIMAL(38,4)) AS net
FROM reasons LEFT JOIN r USING (reason)
GROUP BY reasons.reason
"""

WEEK_COVERAGE_GAPS_SQL = f"""
WITH {WEEKLY_CTES},
weeks AS (
  SELECT period, year,
         CAST(unnest(generate_series(CAST(strftime(start, '%U') AS INT),
                                     CAST(strftime(as_of, '%U') AS INT))) AS INT) AS raw_week
  FROM p
)
SELECT period, raw_week, lpad(CAST(raw_week AS VARCHAR), 2, '0') || '_' || CAST(year AS VARCHAR) AS week
FROM weeks
WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.has_data AND m.period = weeks.period AND m.raw_week = weeks.raw_week
)
"""

SEGMENT_WEEKLY_HISTORY_SQL = f"""
SELECT d.segment, CAST(year(f.date) AS INT) AS year, {_WEEK} AS raw_week,
       strftime(f.date, '%U') || '_' || CAST(year(f.date) AS VARCHAR) AS week,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(f.cost) AS DECIMAL(38,4)) AS cost,
       CAST(sum(f.datacost) AS DECIMAL(38,4)) AS datacost,
       CAST(sum(f.revenue) + sum(f.cost) + sum(f.datacost) AS DECIMAL(38,4)) AS gross,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS net,
       CAST(count(*) AS BIGINT) AS row_count
FROM fact_date_customer_campaign f
JOIN dim_customer d ON d.customer_id = f.customer_id
WHERE f.date IS NOT NULL AND d.segment IS NOT NULL
GROUP BY ALL
"""

CAMPAIGN_YTD_COMPARISON_SQL = f"""
WITH q AS (SELECT {_PERIOD} AS period, f.* {_QUALIFYING}),
c AS (
  SELECT campaign_id,
    sum(revenue) FILTER (WHERE period = 'current') AS rc,
    sum(cost) FILTER (WHERE period = 'current') AS cc,
    sum(datacost) FILTER (WHERE period = 'current') AS dc,
    sum(revenue) FILTER (WHERE period = 'prior') AS rp,
    sum(cost) FILTER (WHERE period = 'prior') AS cp,
    sum(datacost) FILTER (WHERE period = 'prior') AS dp
  FROM q GROUP BY campaign_id
)
SELECT campaign_id,
       CAST(rc + cc + dc AS DECIMAL(38,4)) AS gross_current,
       CAST(rp + cp + dp AS DECIMAL(38,4)) AS gross_prior,
       CAST(rc AS DECIMAL(38,4)) AS net_current,
       CAST(rp AS DECIMAL(38,4)) AS net_prior,
       {rr('100 * ((rc + cc + dc) - (rp + cp + dp))', '(rp + cp + dp)')} AS gross_yoy
FROM c
"""

_CONTRIBUTION = f"""
WITH q AS (
  SELECT {_PERIOD} AS period, f.customer_id,
         coalesce(f.revenue, 0) + coalesce(f.cost, 0) + coalesce(f.datacost, 0) AS g
  {_QUALIFYING}
),
c AS (
  SELECT customer_id,
    CAST(coalesce(sum(g) FILTER (WHERE period = 'current'), 0) AS DECIMAL(38,4)) AS gross_current,
    CAST(coalesce(sum(g) FILTER (WHERE period = 'prior'), 0) AS DECIMAL(38,4)) AS gross_prior
  FROM q GROUP BY customer_id
),
cc AS (
  SELECT *, CAST(gross_current - gross_prior AS DECIMAL(38,4)) AS gross_change FROM c
)"""

YOY_CUSTOMER_CONTRIBUTION_SQL = f"""{_CONTRIBUTION}
SELECT * FROM cc
"""

YOY_TOP_DECLINERS_SQL = f"""{_CONTRIBUTION}
SELECT CAST(row_number() OVER (ORDER BY gross_change, customer_id) AS INT) AS rank,
       customer_id, gross_current, gross_prior, gross_change
FROM cc ORDER BY gross_change, customer_id LIMIT 20
"""

LATE_ROW_RESTATEMENT_SQL = f"""
WITH q AS (
  SELECT {_PERIOD} AS period, {_WEEK} AS raw_week, CAST(year(f.date) AS INT) AS year,
         f.loaded_at < TIMESTAMP '2018-09-24 00:00:00' AS known, f.revenue, f.cost, f.datacost
  {_QUALIFYING}
),
w AS (
  SELECT period, raw_week, year,
    sum(revenue) FILTER (WHERE known) + sum(cost) FILTER (WHERE known)
      + sum(datacost) FILTER (WHERE known) AS gross_known,
    sum(revenue) + sum(cost) + sum(datacost) AS gross_final,
    sum(revenue) FILTER (WHERE known) AS net_known,
    sum(revenue) AS net_final,
    count(*) FILTER (WHERE NOT known) AS late_rows
  FROM q GROUP BY ALL
)
SELECT period, raw_week, lpad(CAST(raw_week AS VARCHAR), 2, '0') || '_' || CAST(year AS VARCHAR) AS week,
       CAST(gross_known AS DECIMAL(38,4)) AS gross_known,
       CAST(gross_final AS DECIMAL(38,4)) AS gross_final,
       CAST(gross_final - coalesce(gross_known, 0) AS DECIMAL(38,4)) AS gross_change,
       CAST(net_known AS DECIMAL(38,4)) AS net_known,
       CAST(net_final AS DECIMAL(38,4)) AS net_final,
       CAST(net_final - coalesce(net_known, 0) AS DECIMAL(38,4)) AS net_change,
       CAST(late_rows AS BIGINT) AS late_rows
FROM w
"""

WEEKLY_GROSS_FORECAST_SQL = f"""
WITH q AS (
  SELECT f.date, {_WEEK} AS raw_week, f.revenue, f.cost, f.datacost
  FROM fact_date_customer_campaign f
  JOIN dim_customer d ON d.customer_id = f.customer_id
  WHERE d.segment = 'Segment A'
),
w AS (
  SELECT raw_week,
    sum(revenue) FILTER (WHERE date BETWEEN DATE '2018-01-01' AND DATE '2018-09-23')
      + sum(cost) FILTER (WHERE date BETWEEN DATE '2018-01-01' AND DATE '2018-09-23')
      + sum(datacost) FILTER (WHERE date BETWEEN DATE '2018-01-01' AND DATE '2018-09-23') AS gc,
    sum(revenue) FILTER (WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-09-23')
      + sum(cost) FILTER (WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-09-23')
      + sum(datacost) FILTER (WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-09-23') AS gp,
    sum(revenue) FILTER (WHERE year(date) = 2017) + sum(cost) FILTER (WHERE year(date) = 2017)
      + sum(datacost) FILTER (WHERE year(date) = 2017) AS pall
  FROM q GROUP BY raw_week
),
tr AS (
  SELECT sum(gc) FILTER (WHERE gc IS NOT NULL AND gp IS NOT NULL) AS num,
         sum(gp) FILTER (WHERE gc IS NOT NULL AND gp IS NOT NULL) AS den
  FROM w
),
ahead AS (
  SELECT CAST(unnest(generate_series(
    CAST(strftime(DATE '2018-09-23', '%U') AS INT) + 1,
    CAST(strftime(DATE '2018-12-31', '%U') AS INT))) AS INT) AS raw_week
)
SELECT a.raw_week, lpad(CAST(a.raw_week AS VARCHAR), 2, '0') || '_2018' AS week,
       CAST(w.pall AS DECIMAL(38,4)) AS prior_gross,
       CASE WHEN tr.den <> 0 THEN CAST(tr.num AS DOUBLE) / CAST(tr.den AS DOUBLE) END AS factor,
       CASE WHEN tr.den <> 0 THEN {rr('CAST(w.pall AS DECIMAL(38,4)) * CAST(tr.num AS DECIMAL(38,4))', 'tr.den', 8)}
            END AS forecast_gross
FROM ahead a JOIN tr ON TRUE LEFT JOIN w ON w.raw_week = a.raw_week
"""


# Every fact row, repeats included, with its declared types.
WHOLE_FACT_SQL = """
SELECT date, customer_id, campaign_id, revenue, cost, datacost, loaded_at
FROM fact_date_customer_campaign
"""

YOY_CUSTOMER_MOVEMENT_SQL = f"""
WITH q AS (
  SELECT {_PERIOD} AS period, f.customer_id,
         coalesce(f.revenue, 0) + coalesce(f.cost, 0) + coalesce(f.datacost, 0) AS g
  {_QUALIFYING}
),
c AS (
  SELECT customer_id,
    coalesce(sum(g) FILTER (WHERE period = 'current'), 0) AS gc,
    coalesce(sum(g) FILTER (WHERE period = 'prior'), 0) AS gp,
    count(*) FILTER (WHERE period = 'current') AS nc,
    count(*) FILTER (WHERE period = 'prior') AS np
  FROM q GROUP BY customer_id
),
m AS (
  SELECT CASE WHEN np = 0 THEN 'new' WHEN nc = 0 THEN 'lost' WHEN gc > gp THEN 'grown'
              WHEN gc < gp THEN 'declined' ELSE 'flat' END AS movement, gc, gp
  FROM c
),
classes AS (SELECT * FROM (VALUES ('new'), ('lost'), ('grown'), ('declined'), ('flat')) t(movement))
SELECT classes.movement, CAST(count(m.movement) AS BIGINT) AS customers,
       CAST(coalesce(sum(m.gc), 0) AS DECIMAL(38,4)) AS gross_current,
       CAST(coalesce(sum(m.gp), 0) AS DECIMAL(38,4)) AS gross_prior,
       CAST(coalesce(sum(m.gc - m.gp), 0) AS DECIMAL(38,4)) AS gross_change
FROM classes LEFT JOIN m USING (movement)
GROUP BY classes.movement
"""

SEGMENT_YTD_SUMMARY_SQL = f"""
WITH q AS (
  SELECT d.segment, {_PERIOD} AS period, f.revenue, f.cost, f.datacost
  FROM fact_date_customer_campaign f
  JOIN dim_customer d ON d.customer_id = f.customer_id
  WHERE d.segment IS NOT NULL AND {_YTD}
),
s AS (
  SELECT segment,
    sum(revenue) FILTER (WHERE period = 'current') + sum(cost) FILTER (WHERE period = 'current')
      + sum(datacost) FILTER (WHERE period = 'current') AS gc,
    sum(revenue) FILTER (WHERE period = 'prior') + sum(cost) FILTER (WHERE period = 'prior')
      + sum(datacost) FILTER (WHERE period = 'prior') AS gp,
    sum(revenue) FILTER (WHERE period = 'current') AS nc,
    sum(revenue) FILTER (WHERE period = 'prior') AS np
  FROM q GROUP BY segment
),
segs AS (SELECT DISTINCT segment FROM dim_customer WHERE segment IS NOT NULL)
SELECT segs.segment,
       CAST(gc AS DECIMAL(38,4)) AS gross_current, CAST(gp AS DECIMAL(38,4)) AS gross_prior,
       {rr('100 * (gc - gp)', 'gp')} AS gross_yoy,
       CAST(nc AS DECIMAL(38,4)) AS net_current, CAST(np AS DECIMAL(38,4)) AS net_prior,
       {rr('100 * (nc - np)', 'np')} AS net_yoy,
       {rr('100 * nc', 'gc')} AS margin_current,
       {rr('100 * np', 'gp')} AS margin_prior
FROM segs LEFT JOIN s USING (segment)
"""

COUNTRY_WEEKLY_SUMMARY_SQL = f"""
WITH q AS (
  SELECT {_PERIOD} AS period, d.country_code, {_WEEK} AS raw_week,
         CASE WHEN f.date >= DATE '2018-01-01' THEN 2018 ELSE 2017 END AS year,
         f.revenue, f.cost, f.datacost
  {_QUALIFYING}
),
w AS (
  SELECT period, country_code, raw_week, year,
         sum(revenue) + sum(cost) + sum(datacost) AS gross, sum(revenue) AS net
  FROM q GROUP BY ALL
)
SELECT period, country_code, raw_week,
       lpad(CAST(raw_week AS VARCHAR), 2, '0') || '_' || CAST(year AS VARCHAR) AS week,
       CAST(gross AS DECIMAL(38,4)) AS gross, CAST(net AS DECIMAL(38,4)) AS net,
       {rr('100 * net', 'gross')} AS margin_percentage
FROM w
"""
