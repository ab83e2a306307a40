"""periodlens: period-comparison revenue analytics on Spark.

Given a dated revenue ledger (``fact_date_customer_campaign``), a customer
dimension (``dim_customer``), a segment and a run date, the library computes
weekly year-to-date gross and net revenue, margin, daily averages and
week-over-week and year-over-year growth, and sets the current and the prior
year side by side in one report.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own functions, so Catalyst pushes the date ranges and the segment
filter into the scans and the whole plan runs inside the JVM.
"""

from periodlens.functions.periods import ReportPeriod

__all__ = ["ReportPeriod"]
