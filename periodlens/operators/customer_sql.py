"""Reference SQL for the customer, outlier and driver queries, for DuckDB over the
ledger tables, with the default parameters (run date 2018-09-24)."""

from __future__ import annotations

from periodlens.operators.report_sql import rr

AMOUNT_OUTLIERS_SQL = """
WITH e AS (
  SELECT f.date, f.customer_id, f.campaign_id, f.loaded_at, u.measure, u.amount
  FROM fact_date_customer_campaign f,
       LATERAL (VALUES ('revenue', f.revenue), ('cost', f.cost), ('datacost', f.datacost)) u(measure, amount)
),
r AS (
  SELECT measure, abs(amount) AS size, row_number() OVER (PARTITION BY measure ORDER BY abs(amount)) AS n,
         count(*) OVER (PARTITION BY measure) AS total
  FROM e WHERE amount <> 0
),
usual AS (SELECT measure, size AS usual_size FROM r WHERE n = (total + 1) // 2)
SELECT date, customer_id, campaign_id, loaded_at, measure, amount, usual_size
FROM e JOIN usual USING (measure)
WHERE abs(amount) > 1000 * usual_size::DECIMAL(38,4)
"""

COHORT_RETENTION_SQL = """
WITH f AS (
  SELECT customer_id, CAST(date_trunc('month', date) AS DATE) AS month, revenue
  FROM fact_date_customer_campaign WHERE date IS NOT NULL AND customer_id IS NOT NULL
),
c AS (SELECT customer_id, min(month) AS cohort_month FROM f WHERE revenue > 0 GROUP BY ALL),
s AS (
  SELECT DISTINCT d.segment, c.customer_id, c.cohort_month
  FROM c JOIN dim_customer d USING (customer_id) WHERE d.segment IS NOT NULL
),
size AS (SELECT segment, cohort_month, count(*) AS cohort_customers FROM s GROUP BY ALL)
SELECT s.segment, s.cohort_month, f.month, any_value(size.cohort_customers) AS cohort_customers,
       count(DISTINCT f.customer_id) FILTER (WHERE f.revenue > 0) AS active_customers,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS net
FROM s JOIN f ON f.customer_id = s.customer_id AND f.month >= s.cohort_month
JOIN size ON size.segment = s.segment AND size.cohort_month = s.cohort_month
GROUP BY s.segment, s.cohort_month, f.month
"""

REVENUE_BY_SEGMENT_AT_SALE_SQL = """
WITH d AS (
  SELECT customer_id, created_at, min(segment) AS segment FROM dim_customer GROUP BY customer_id, created_at
),
f AS (SELECT row_number() OVER () AS n, * FROM fact_date_customer_campaign WHERE date IS NOT NULL),
p AS (
  SELECT f.*, d.segment,
    row_number() OVER (PARTITION BY f.n ORDER BY
      coalesce(CAST(d.created_at AS DATE) <= f.date, TRUE) DESC,
      CASE WHEN coalesce(CAST(d.created_at AS DATE) <= f.date, TRUE)
           THEN -coalesce(epoch_us(d.created_at), -9e18::BIGINT) ELSE epoch_us(d.created_at) END) AS place
  FROM f JOIN d ON d.customer_id = f.customer_id
)
SELECT segment, CAST(year(date) AS INT) AS year, CAST(strftime(date, '%U') AS INT) AS raw_week,
       strftime(date, '%U') || '_' || CAST(year(date) AS VARCHAR) AS week,
       CAST(sum(revenue) + sum(cost) + sum(datacost) AS DECIMAL(38,4)) AS gross,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS net, count(*) AS row_count
FROM p WHERE place = 1 GROUP BY ALL
"""

YOY_DRIVERS_SQL = f"""
WITH q AS (
  SELECT CASE WHEN f.date >= DATE '2018-01-01' THEN 'current' ELSE 'prior' END AS period,
         d.segment, d.country_code, f.campaign_id, f.revenue, f.cost, f.datacost
  FROM fact_date_customer_campaign f JOIN dim_customer d ON d.customer_id = f.customer_id
  WHERE f.date BETWEEN DATE '2018-01-01' AND DATE '2018-09-23'
     OR f.date BETWEEN DATE '2017-01-01' AND DATE '2017-09-23'
),
c AS (
  SELECT concat_ws('+', CASE WHEN grouping(segment) = 0 THEN 'segment' END,
                   CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
                   CASE WHEN grouping(campaign_id) = 0 THEN 'campaign_id' END) AS level,
         segment, country_code, campaign_id,
         sum(revenue) FILTER (WHERE period = 'current') AS nc, sum(revenue) FILTER (WHERE period = 'prior') AS np,
         sum(revenue) FILTER (WHERE period = 'current') + sum(cost) FILTER (WHERE period = 'current')
           + sum(datacost) FILTER (WHERE period = 'current') AS gc,
         sum(revenue) FILTER (WHERE period = 'prior') + sum(cost) FILTER (WHERE period = 'prior')
           + sum(datacost) FILTER (WHERE period = 'prior') AS gp
  FROM q GROUP BY CUBE (segment, country_code, campaign_id)
)
SELECT CASE WHEN level = '' THEN 'total' ELSE level END AS level, segment, country_code, campaign_id,
       CAST(gc AS DECIMAL(38,4)) AS gross_current, CAST(gp AS DECIMAL(38,4)) AS gross_prior,
       CAST(nc AS DECIMAL(38,4)) AS net_current, CAST(np AS DECIMAL(38,4)) AS net_prior,
       {rr('100 * (gc - gp)', 'gp')} AS gross_yoy
FROM c
"""

REVENUE_CONCENTRATION_SQL = """
WITH n AS (
  SELECT d.segment, f.customer_id, CAST(sum(f.revenue) AS DECIMAL(38,4)) AS net
  FROM fact_date_customer_campaign f JOIN dim_customer d ON d.customer_id = f.customer_id
  WHERE f.date BETWEEN DATE '2018-01-01' AND DATE '2018-09-23' AND d.segment IS NOT NULL
  GROUP BY ALL HAVING sum(f.revenue) > 0
)
SELECT segment, row_number() OVER o AS rank, customer_id, net,
       CAST(sum(net) OVER o AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY segment) AS DOUBLE) AS cumulative_share
FROM n WINDOW o AS (PARTITION BY segment ORDER BY net DESC, customer_id)
"""

STOP_ALERTS_SQL = """
WITH f AS (
  SELECT customer_id, date, revenue FROM fact_date_customer_campaign
  WHERE customer_id IS NOT NULL AND date IS NOT NULL
),
p AS (
  SELECT customer_id, date, lead(date) OVER (PARTITION BY customer_id ORDER BY date) AS resumed_date
  FROM (SELECT DISTINCT customer_id, date FROM f WHERE revenue > 0)
),
s AS (
  SELECT * FROM p
  WHERE coalesce(resumed_date > date + 90, TRUE) AND date + 90 <= (SELECT max(date) FROM fact_date_customer_campaign)
)
SELECT s.customer_id, s.date AS last_paid_date, CAST(s.date + 90 AS DATE) AS alert_date, s.resumed_date,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS net_before
FROM s JOIN f ON f.customer_id = s.customer_id AND f.date BETWEEN s.date - 89 AND s.date
GROUP BY ALL
"""

CAMPAIGN_STOP_ALERTS_SQL = STOP_ALERTS_SQL.replace("customer_id", "campaign_id")

SEGMENT_CHANGE_IMPACT_SQL = """
WITH created AS (
    SELECT customer_id, created_at, CAST(created_at AS DATE) AS day, min(segment) AS segment
    FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY ALL
), states AS (
    SELECT customer_id, NULL AS day, segment FROM created
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at NULLS FIRST) = 1
    UNION ALL
    (SELECT customer_id, day, segment FROM created WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY created_at DESC) = 1)
), changes AS (
    SELECT customer_id, day, lag(segment) OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST) AS old_segment, segment
    FROM states QUALIFY day IS NOT NULL AND old_segment IS DISTINCT FROM segment
)
SELECT c.customer_id, c.day AS changed_on, c.old_segment, c.segment AS new_segment,
    CAST(sum(f.revenue) FILTER (f.date < c.day) AS DECIMAL(38, 4)) AS net_before,
    CAST(sum(f.revenue) FILTER (f.date >= c.day) AS DECIMAL(38, 4)) AS net_after
FROM changes c LEFT JOIN fact_date_customer_campaign f
    ON f.customer_id = c.customer_id AND f.date BETWEEN c.day - 90 AND c.day + 89
GROUP BY ALL
"""
