"""The period-comparison report and its parts.

:class:`ReportSpec` names one report: a segment, a run date and the two
options. Every function here takes a :class:`~periodlens.sources.Ledger` and a
spec and returns a lazy DataFrame. They all derive from one plan,
:func:`report_metrics`, which scans the fact once over both year-to-date
ranges; :func:`comparison_reports` runs the same plan for a whole table of
requests at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodlens.functions.calendar import wall_time
from periodlens.functions.periods import ReportPeriod
from periodlens.operators.metrics import PERIOD_METRICS, side_by_side, week_metrics
from periodlens.operators.selection import segment_matches
from periodlens.operators.weekly import (
    request_periods,
    request_weekly_totals,
    segment_daily_totals,
    single_request,
    with_period_dates,
)
from periodlens.operators.weekly import weekly_totals as weekly_totals_of
from periodlens.sources.readers import Ledger

MONEY_SUM = "decimal(38,4)"

CURRENT_SECTION_COLUMNS = (
    "raw_week",
    "week",
    "gross_revenue",
    "daily_avg_gross_revenue",
    "net_revenue",
    "daily_avg_net_revenue",
    "margin_percentage",
    "gross_percentage_period_over_period_growth",
    "net_percentage_period_over_period_growth",
    "gross_percentage_year_over_year_growth",
    "net_percentage_year_over_year_growth",
)
PRIOR_SECTION_COLUMNS = ("raw_week", *PERIOD_METRICS)


@dataclass(frozen=True)
class ReportSpec:
    """One report: segment, run date and options.

    ``net_yoy_scale`` 1 prints net year-over-year growth as the report's
    standard layout does, a rounded ratio (+30% shows as 0); 100 prints a
    percentage. ``divisor_rule`` 'reference' divides daily averages by
    ``min(7, run date - first date of the week)``, the standard layout's
    divisor; 'calendar' divides by the week's calendar days within the year to
    date. ``collated`` matches segment names regardless of case, accents and
    surrounding white space. ``known_before`` keeps only fact rows loaded
    before that time, to rebuild a report as it could have been run then.
    """

    segment: str = "Segment A"
    run_date: dt.date = dt.date(2018, 9, 24)
    net_yoy_scale: int = 1
    divisor_rule: str = "reference"
    collated: bool = False
    known_before: dt.datetime | None = None

    def __post_init__(self):
        if isinstance(self.run_date, str):
            object.__setattr__(self, "run_date", dt.date.fromisoformat(self.run_date))
        if self.net_yoy_scale not in (1, 100):
            raise ValueError("net_yoy_scale must be 1 or 100")
        if self.divisor_rule not in ("reference", "calendar"):
            raise ValueError("divisor_rule must be 'reference' or 'calendar'")

    @property
    def period(self) -> ReportPeriod:
        return ReportPeriod.of(self.run_date)

    @property
    def prior_suffix(self) -> str:
        return f"_{self.period.prior_year}"


def visible_fact(ledger: Ledger, known_before: dt.datetime | None) -> DataFrame:
    if known_before is None:
        return ledger.fact
    return ledger.fact.where(F.col("loaded_at") < wall_time(known_before))


def report_metrics(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Weekly totals and metrics of both periods of one report, week 0 padded."""
    spark = ledger.fact.sparkSession
    requests = single_request(spark, spec.segment, spec.run_date, spec.net_yoy_scale, spec.divisor_rule)
    matches = segment_matches(ledger.dim, spec.segment, spec.collated)
    weekly = request_weekly_totals(
        visible_fact(ledger, spec.known_before), matches, requests, [], spec.period.date_filter()
    )
    return week_metrics(weekly, [])


def _period(metrics: DataFrame, period: str) -> DataFrame:
    return metrics.where(F.col("period") == period)


def weekly_totals(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Sums per period and week with data: measures, gross, net, first date and
    row count."""
    m = report_metrics(ledger, spec).where("has_data")
    return m.select(
        "period",
        "year",
        "raw_week",
        "week",
        *[F.col(c).cast(MONEY_SUM).alias(c) for c in ("revenue", "cost", "datacost", "gross", "net")],
        "first_date",
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def week_zero_padding(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Each period's report weeks: weeks with data, plus week 0 without."""
    return report_metrics(ledger, spec).select("period", "raw_week", "week", "has_data")


def week_day_spans(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """The standard daily-average divisor of every week with data."""
    m = report_metrics(ledger, spec).where("has_data")
    return m.select(
        "period",
        "raw_week",
        "first_date",
        F.date_add("first_date", F.col("reference_day_count")).alias("end_date"),
        F.col("reference_day_count").cast("int").alias("day_count"),
    )


def weekly_summary(ledger: Ledger, spec: ReportSpec, period: str = "current") -> DataFrame:
    """Rounded weekly gross and net revenue and margin of one period."""
    return (
        _period(report_metrics(ledger, spec), period)
        .select("raw_week", "week", "gross_revenue", "net_revenue", "margin_percentage")
        .orderBy("raw_week")
    )


def daily_averages(ledger: Ledger, spec: ReportSpec, period: str = "current") -> DataFrame:
    """Average daily gross and net revenue per week of one period, with the
    spec's divisor rule."""
    return (
        _period(report_metrics(ledger, spec), period)
        .select("raw_week", "week", "daily_avg_gross_revenue", "daily_avg_net_revenue")
        .orderBy("raw_week")
    )


def wow_growth(ledger: Ledger, spec: ReportSpec, period: str = "current") -> DataFrame:
    """Week-over-week growth of one period, beside the unrounded weekly sums."""
    return (
        _period(report_metrics(ledger, spec), period)
        .select(
            "raw_week",
            "week",
            F.col("gross").cast(MONEY_SUM).alias("gross_revenue"),
            F.col("net").cast(MONEY_SUM).alias("net_revenue"),
            "gross_percentage_period_over_period_growth",
            "net_percentage_period_over_period_growth",
        )
        .orderBy("raw_week")
    )


def _yoy_rows(wide: DataFrame) -> DataFrame:
    """Weeks with data in both periods, plus week 0."""
    return wide.where((F.col("has_data") & F.col("has_data_prior")) | (F.col("raw_week") == 0))


def yoy_growth(ledger: Ledger, spec: ReportSpec, measure: str = "gross") -> DataFrame:
    """Year-over-year growth of weekly gross or net, matching weeks by number."""
    wide = side_by_side(report_metrics(ledger, spec), [])
    column = f"{measure}_percentage_year_over_year_growth"
    return (
        _yoy_rows(wide)
        .select("raw_week", "week", F.col("week_prior").alias("prior_week"), column)
        .orderBy("raw_week")
    )


def current_year_section(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Summary, daily averages, week-over-week and year-over-year growth of the
    current year, one row per current-period week."""
    wide = side_by_side(report_metrics(ledger, spec), [])
    return wide.where("has_current").select(*CURRENT_SECTION_COLUMNS).orderBy("raw_week")


def prior_year_section(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Summary, daily averages and week-over-week growth of the prior year."""
    return _period(report_metrics(ledger, spec), "prior").select(*PRIOR_SECTION_COLUMNS).orderBy(
        "raw_week"
    )


def report_columns(prior_suffix: str) -> list[str]:
    """The 19 report columns in order, prior-year columns suffixed."""
    return [*CURRENT_SECTION_COLUMNS, *[f"{c}{prior_suffix}" for c in PERIOD_METRICS]]


def _report_select(wide: DataFrame, prior_suffix: str) -> list[Column]:
    return [
        *[F.col(c) for c in CURRENT_SECTION_COLUMNS],
        *[F.col(f"{c}_prior").alias(f"{c}{prior_suffix}") for c in PERIOD_METRICS],
    ]


def comparison_report(ledger: Ledger, spec: ReportSpec, prior_suffix: str | None = None) -> DataFrame:
    """The full 19-column report: every current-year week beside the same week
    number of the prior year, in ascending week order."""
    suffix = spec.prior_suffix if prior_suffix is None else prior_suffix
    wide = side_by_side(report_metrics(ledger, spec), [])
    return wide.where("has_current").select(*_report_select(wide, suffix)).orderBy("raw_week")


def comparison_reports(
    fact: DataFrame,
    matches: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    date_filter: Column | None = None,
    prior_suffix: str = "_prior",
) -> DataFrame:
    """Reports for a table of requests in one job.

    ``requests`` has ``keys`` (identifying each report), ``segment``,
    ``run_date``, ``net_yoy_scale`` and ``divisor_rule``; ``matches`` pairs
    customer keys with the segment texts they count under. ``date_filter``,
    when given, must keep every fact row any request reads; it reaches the
    scan. Output: ``keys``, then the 19 report columns.
    """
    return reports_from_daily(segment_daily_totals(fact, matches, date_filter), requests, keys, prior_suffix)


def reports_from_daily(
    daily: DataFrame, requests: DataFrame, keys: Sequence[str], prior_suffix: str = "_prior"
) -> DataFrame:
    """Reports for a table of requests from per-``(segment, date)`` totals
    (``revenue``, ``cost``, ``datacost``, ``row_count``), such as a table kept
    current by a stream."""
    periods = request_periods(with_period_dates(requests), keys)
    weekly = weekly_totals_of(daily, periods, keys)
    wide = side_by_side(week_metrics(weekly, keys), keys)
    return (
        wide.where("has_current")
        .select(*keys, *_report_select(wide, prior_suffix))
        .orderBy(*keys, "raw_week")
    )
