"""Reference SQL for parsing extract lines, for DuckDB over ``fact_landing``."""

from __future__ import annotations

from periodlens.operators.report_sql import COMPARISON_REPORT_SQL

_TRIM = r"regexp_replace(coalesce({c}, ''), '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_TEXTS = ("date_text", "customer_text", "campaign_text", "revenue_text", "cost_text", "datacost_text")


def _amount(t: str) -> str:
    return (
        f"CASE WHEN {t} = '' THEN NULL "
        rf"WHEN regexp_full_match({t}, '-?[0-9]{{1,14}}(\.[0-9]{{1,4}})?') "
        f"THEN TRY_CAST({t} AS DECIMAL(18,4)) END"
    )


_PARSED = f"""
WITH first AS (
  SELECT source_file, line_no, min(received_at) AS received_at,
         {", ".join(f"arg_min({c}, received_at) AS {c}" for c in _TEXTS)}
  FROM fact_landing GROUP BY source_file, line_no
),
t AS (
  SELECT *,
    CASE WHEN date_text IS NULL THEN NULL ELSE {_TRIM.format(c="date_text")} END AS td,
    CASE WHEN customer_text IS NULL THEN NULL ELSE {_TRIM.format(c="customer_text")} END AS tc,
    {_TRIM.format(c="campaign_text")} AS tk,
    {_TRIM.format(c="revenue_text")} AS tr,
    {_TRIM.format(c="cost_text")} AS tco,
    {_TRIM.format(c="datacost_text")} AS tdc
  FROM first
),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(td, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(td, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(tc, '[0-9]+') THEN TRY_CAST(tc AS BIGINT) END AS customer_id,
    CASE WHEN tk = '' THEN NULL WHEN regexp_full_match(tk, '[0-9]+') THEN TRY_CAST(tk AS BIGINT) END
      AS campaign_id,
    {_amount("tr")} AS revenue,
    {_amount("tco")} AS cost,
    {_amount("tdc")} AS datacost
  FROM t
),
r AS (
  SELECT *, CASE
      WHEN date IS NULL THEN 'bad_date'
      WHEN customer_id IS NULL THEN 'bad_customer'
      WHEN tk <> '' AND campaign_id IS NULL THEN 'bad_campaign'
      WHEN tr <> '' AND revenue IS NULL THEN 'bad_revenue'
      WHEN tco <> '' AND cost IS NULL THEN 'bad_cost'
      WHEN tdc <> '' AND datacost IS NULL THEN 'bad_datacost'
    END AS reason
  FROM v
)"""

LANDING_PARSE_VALIDATE_SQL = f"""{_PARSED}
SELECT source_file, line_no, received_at, date, customer_id, campaign_id, revenue, cost, datacost
FROM r WHERE reason IS NULL
"""

LANDING_QUARANTINE_SQL = f"""{_PARSED}
SELECT source_file, line_no, received_at, reason, {", ".join(_TEXTS)}
FROM r WHERE reason IS NOT NULL
"""


def _extract_report_sql(lines: str) -> str:
    """The comparison report over the ledger's rows and the valid ones of ``lines``."""
    parsed = LANDING_PARSE_VALIDATE_SQL.replace("FROM fact_landing", f"FROM {lines}")
    columns = "date, customer_id, revenue, cost, datacost"
    both = f"(SELECT {columns} FROM fact_date_customer_campaign UNION ALL SELECT {columns} FROM ({parsed}))"
    return COMPARISON_REPORT_SQL.replace("FROM fact_date_customer_campaign f", f"FROM {both} f")


EXTRACTS_TO_REPORT_SQL = _extract_report_sql("fact_landing")
# Without the files first received on the latest such day before the run date.
EXTRACT_WITHDRAWAL_SQL = _extract_report_sql("""(
  WITH n AS (
    SELECT source_file, CAST(min(received_at) AS DATE) AS day FROM main.fact_landing
    GROUP BY source_file HAVING min(received_at) < TIMESTAMP '2018-09-24'
  )
  SELECT * FROM main.fact_landing
  WHERE source_file NOT IN (SELECT source_file FROM n WHERE day = (SELECT max(day) FROM n))
)""")
