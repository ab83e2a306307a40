"""The weekly summary as one SQL text with named parameters.

For callers who work in SQL: register the fact and dimension as views (or use
catalog tables of the same names) and run :data:`WEEKLY_SUMMARY_QUERY` with
``segment``, ``year_start`` and ``cutoff`` bound by name. Values are bound,
never pasted into the text, so a segment such as ``O'Brien`` or one holding
SQL words is only ever compared as a value. Binding the prior year's first day
and cutoff gives the prior-year summary.

The query picks the segment's customers first, so Spark can send them to the
fact's scan and only their rows are summed, and pads week 0 with a NULL-measure seed row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

WEEKLY_SUMMARY_QUERY = """
WITH customers AS (
  SELECT customer_id FROM dim_customer WHERE segment = :segment
),
rows AS (
  SELECT (dayofyear(f.date) + 7 - dayofweek(f.date)) div 7 AS raw_week,
         f.revenue, f.cost, f.datacost
  FROM fact_date_customer_campaign f
  JOIN customers c ON c.customer_id = f.customer_id
  WHERE f.date BETWEEN :year_start AND :cutoff
  UNION ALL
  SELECT 0, CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS DECIMAL(18,4))
),
weekly AS (
  SELECT CAST(raw_week AS INT) AS raw_week,
         sum(revenue) + sum(cost) + sum(datacost) AS gross,
         sum(revenue) AS net
  FROM rows
  GROUP BY raw_week
)
SELECT raw_week,
       concat(lpad(CAST(raw_week AS STRING), 2, '0'), '_', CAST(year(:cutoff) AS STRING)) AS week,
       CAST(round(gross, 0) AS BIGINT) AS gross_revenue,
       CAST(round(net, 0) AS BIGINT) AS net_revenue,
       CAST(CASE WHEN (net < 0) <> (gross < 0) THEN -1 ELSE 1 END
            * ((abs(100 * net) + abs(100 * net) + abs(gross)) div nullif(abs(gross) + abs(gross), 0))
            AS BIGINT) AS margin_percentage
FROM weekly
ORDER BY raw_week
"""


def weekly_summary_query(
    spark: SparkSession, segment: str, year_start: dt.date, cutoff: dt.date
) -> DataFrame:
    """Run :data:`WEEKLY_SUMMARY_QUERY` over the views ``fact_date_customer_campaign``
    and ``dim_customer`` with the parameters bound by name."""
    return spark.sql(
        WEEKLY_SUMMARY_QUERY,
        args={"segment": segment, "year_start": year_start, "cutoff": cutoff},
    )
