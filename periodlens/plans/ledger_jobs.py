"""Ready-to-run report queries over a folder of ledger tables.

Each function takes a Spark session and the folder holding
``fact_date_customer_campaign.parquet`` and ``dim_customer.parquet`` (and,
where named, ``fact_landing.parquet`` and ``report_runs.parquet``), and
returns the result for the default parameters: segment 'Segment A' and run
date 2018-09-24. The operators they call take any parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from periodlens.operators import (
    calendar_tables,
    cohorts,
    customers,
    estimates,
    history,
    landing,
    mix,
    outliers,
    payer_sketches,
    quality,
    restatement,
    sale_segments,
    stop_risk,
)
from periodlens.operators import report as R
from periodlens.operators.report import ReportSpec
from periodlens.operators.selection import segment_ytd_facts as _segment_ytd_facts
from periodlens.plans.sql_entry import weekly_summary_query
from periodlens.sources.committed import written_once
from periodlens.sources.date_ranges import split_by_date_ranges
from periodlens.sources.readers import read_landing, read_ledger, read_runs

DEFAULT = ReportSpec()


def weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_totals(read_ledger(spark, root), DEFAULT)


def week_zero_padding(spark: SparkSession, root: str) -> DataFrame:
    return R.week_zero_padding(read_ledger(spark, root), DEFAULT)


def week_day_spans(spark: SparkSession, root: str) -> DataFrame:
    return R.week_day_spans(read_ledger(spark, root), DEFAULT)


def weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_summary(read_ledger(spark, root), DEFAULT, "current")


def weekly_summary_prior(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_summary(read_ledger(spark, root), DEFAULT, "prior")


def daily_averages(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_averages(read_ledger(spark, root), DEFAULT, "current")


def daily_averages_prior(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_averages(read_ledger(spark, root), DEFAULT, "prior")


def daily_averages_calendar(spark: SparkSession, root: str) -> DataFrame:
    spec = ReportSpec(divisor_rule="calendar")
    return R.daily_averages(read_ledger(spark, root), spec, "current")


def wow_growth(spark: SparkSession, root: str) -> DataFrame:
    return R.wow_growth(read_ledger(spark, root), DEFAULT, "current")


def wow_growth_prior(spark: SparkSession, root: str) -> DataFrame:
    return R.wow_growth(read_ledger(spark, root), DEFAULT, "prior")


def yoy_gross_growth(spark: SparkSession, root: str) -> DataFrame:
    return R.yoy_growth(read_ledger(spark, root), DEFAULT, "gross")


def yoy_net_growth(spark: SparkSession, root: str) -> DataFrame:
    return R.yoy_growth(read_ledger(spark, root), DEFAULT, "net")


def yoy_net_growth_pct(spark: SparkSession, root: str) -> DataFrame:
    return R.yoy_growth(read_ledger(spark, root), ReportSpec(net_yoy_scale=100), "net")


def current_year_section(spark: SparkSession, root: str) -> DataFrame:
    return R.current_year_section(read_ledger(spark, root), DEFAULT)


def prior_year_section(spark: SparkSession, root: str) -> DataFrame:
    return R.prior_year_section(read_ledger(spark, root), DEFAULT)


def comparison_report(spark: SparkSession, root: str) -> DataFrame:
    return R.comparison_report(read_ledger(spark, root), DEFAULT)


def comparison_report_corrected(spark: SparkSession, root: str) -> DataFrame:
    spec = ReportSpec(net_yoy_scale=100, divisor_rule="calendar")
    return R.comparison_report(read_ledger(spark, root), spec)


def segment_collated_report(spark: SparkSession, root: str) -> DataFrame:
    return R.comparison_report(read_ledger(spark, root), ReportSpec(collated=True))


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def report_as_loaded(spark: SparkSession, root: str) -> DataFrame:
    """The default report from rows loaded before midnight of its run date."""
    known = ReportSpec(known_before=_midnight(DEFAULT.run_date))
    return R.comparison_report(read_ledger(spark, root), known)


def week_calendar(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.week_calendar(read_ledger(spark, root).fact)


def comparison_periods(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.comparison_periods(read_runs(spark, f"{root}/report_runs.parquet"))


def segment_ytd_facts(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return _segment_ytd_facts(ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return history.daily_totals(ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period)


def dim_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.dim_duplicate_keys(read_ledger(spark, root).dim)


def orphan_fact_customers(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return quality.orphan_fact_customers(ledger.fact, ledger.dim)


def fact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_duplicate_rows(read_ledger(spark, root).fact)


def ledger_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return quality.ledger_quality_checks(ledger.fact, ledger.dim)


def report_exclusions(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return quality.report_exclusions(ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period)


def week_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    weeks = R.weekly_totals(read_ledger(spark, root), DEFAULT)
    return quality.week_coverage_gaps(weeks, DEFAULT.period)


def segment_weekly_history(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return history.segment_weekly_history(ledger.fact, ledger.dim)


def all_segments_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return history.all_segments_weekly_summary(ledger.fact, ledger.dim, DEFAULT)


def all_segments_report(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return history.all_segments_report(ledger.fact, ledger.dim, DEFAULT)


def campaign_ytd_comparison(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return customers.campaign_ytd_comparison(ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period)


def yoy_customer_contribution(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return customers.yoy_customer_contribution(ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period)


def yoy_top_decliners(spark: SparkSession, root: str) -> DataFrame:
    return customers.yoy_top_decliners(yoy_customer_contribution(spark, root), 20)


def late_row_restatement(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return restatement.late_row_restatement(
        ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period, _midnight(DEFAULT.run_date)
    )


def weekly_active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return estimates.weekly_active_customers_approx(ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period)


def weekly_customer_net_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return estimates.weekly_customer_net_quantiles_approx(
        ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period
    )


def weekly_gross_forecast(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return estimates.weekly_gross_forecast(ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period)


def weekly_summary_sql(spark: SparkSession, root: str) -> DataFrame:
    """The weekly summary through the parameterised SQL text, over views of
    the two tables."""
    ledger = read_ledger(spark, root)
    ledger.fact.createOrReplaceTempView("fact_date_customer_campaign")
    ledger.dim.createOrReplaceTempView("dim_customer")
    period = DEFAULT.period
    return weekly_summary_query(spark, DEFAULT.segment, period.start, period.as_of)


def landing_parse_validate(spark: SparkSession, root: str) -> DataFrame:
    return landing.parse_validate(read_landing(spark, f"{root}/fact_landing.parquet"))


def landing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return landing.quarantine(read_landing(spark, f"{root}/fact_landing.parquet"))


def ledger_database_read(spark: SparkSession, root: str) -> DataFrame:
    """The fact read through yearly date ranges (NULL dates in the first),
    here over the Parquet copy under ``root``. Against a database the same
    ranges become parallel JDBC queries
    (:func:`periodlens.sources.date_ranges.read_jdbc_ledger`); on a file
    source each range is its own scan, so few ranges are used."""
    bounds = [dt.date(2017, 1, 1), dt.date(2018, 1, 1), dt.date(2019, 1, 1)]
    return split_by_date_ranges(read_ledger(spark, root).fact, bounds)


def yoy_customer_movement(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return mix.yoy_customer_movement(ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period)


def segment_gross_share(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return mix.segment_gross_share(ledger.fact, ledger.dim, DEFAULT)


def segment_ytd_summary(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return mix.segment_ytd_summary(ledger.fact, ledger.dim, DEFAULT.period)


def country_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return mix.country_weekly_summary(ledger.fact, ledger.dim, DEFAULT.segment, DEFAULT.period)


def yoy_drivers_all_levels(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return customers.yoy_drivers(ledger.fact, ledger.dim, DEFAULT.period)


def customer_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return customers.customer_revenue_concentration(ledger.fact, ledger.dim, DEFAULT.period)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return cohorts.customer_cohort_retention(ledger.fact, ledger.dim)


def ledger_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers.amount_outliers(read_ledger(spark, root).fact)


def revenue_by_segment_at_sale(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return sale_segments.revenue_by_segment_at_sale(ledger.fact, ledger.dim)


def segment_change_impact(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return sale_segments.segment_change_impact(ledger.fact, ledger.dim)


def customers_any_period_approx(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily sketches of every segment, then answer the ranges of all
    report requests from them."""
    ledger = read_ledger(spark, root)
    sketches = written_once(payer_sketches.daily_payer_sketches(ledger.fact, ledger.dim), "payer_sketches")
    ranges = payer_sketches.report_ranges(read_runs(spark, f"{root}/report_runs.parquet"))
    return payer_sketches.payers_in_ranges(sketches, ranges).select("run_id", "period", "from_date", "to_date", "customers")


def customer_stop_risk(spark: SparkSession, root: str) -> DataFrame:
    return stop_risk.customer_stop_risk(read_ledger(spark, root).fact, DEFAULT.period.as_of)
