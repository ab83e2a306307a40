"""Totals over many segments or the whole ledger history, and the daily
drill-down beneath a report's weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.functions.calendar import sunday_week, week_label
from periodlens.functions.periods import ReportPeriod
from periodlens.operators.metrics import week_metrics
from periodlens.operators.report import ReportSpec, comparison_reports
from periodlens.operators.selection import all_segment_matches, period_label, segment_matches
from periodlens.operators.weekly import (
    DIVISOR_RULE,
    MEASURES,
    NET_YOY_SCALE,
    request_weekly_totals,
    segment_daily_totals,
)

MONEY_SUM = "decimal(38,4)"
HISTORY_COLUMNS = (
    "segment", "year", "raw_week", "week", "revenue", "cost", "datacost", "gross", "net", "row_count",
)


def with_gross_net(df: DataFrame) -> DataFrame:
    """Measure sums cast to decimal(38,4), with gross (NULL if any sum is NULL)
    and net."""
    return df.withColumns(
        {
            **{m: F.col(m).cast(MONEY_SUM) for m in MEASURES},
            "gross": (F.col("revenue") + F.col("cost") + F.col("datacost")).cast(MONEY_SUM),
            "net": F.col("revenue").cast(MONEY_SUM),
        }
    )


def segment_weekly_history(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Weekly totals of every segment over the whole ledger, no cutoff."""
    weekly = (
        segment_daily_totals(fact, all_segment_matches(dim))
        .groupBy("segment", F.year("date").cast("int").alias("year"), sunday_week("date").alias("raw_week"))
        .agg(*[F.sum(m).alias(m) for m in MEASURES], F.sum("row_count").cast("bigint").alias("row_count"))
    )
    return with_gross_net(weekly).withColumn("week", week_label("raw_week", "year")).select(*HISTORY_COLUMNS)


def daily_totals(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod) -> DataFrame:
    """Per period and date with qualifying rows: measure sums, gross and net."""
    daily = segment_daily_totals(fact, segment_matches(dim, segment), period.date_filter())
    return with_gross_net(daily).select(
        period_label(period).alias("period"),
        "date",
        sunday_week("date").alias("raw_week"),
        "revenue",
        "cost",
        "datacost",
        "gross",
        "net",
    )


def segment_requests(dim: DataFrame, spec: ReportSpec) -> DataFrame:
    """One report request per distinct non-NULL segment text of the dimension."""
    return (
        dim.where(F.col("segment").isNotNull())
        .select("segment")
        .distinct()
        .select(
            "segment",
            F.lit(spec.run_date).alias("run_date"),
            F.lit(spec.net_yoy_scale).cast("int").alias(NET_YOY_SCALE),
            F.lit(spec.divisor_rule).alias(DIVISOR_RULE),
        )
    )


def all_segments_weekly_summary(fact: DataFrame, dim: DataFrame, spec: ReportSpec) -> DataFrame:
    """Weekly gross, net and margin of both periods for every segment, week 0
    padded, in one pass over the fact."""
    weekly = request_weekly_totals(
        fact, all_segment_matches(dim), segment_requests(dim, spec), ["segment"], spec.period.date_filter()
    )
    return week_metrics(weekly, ["segment"]).select(
        "segment", "period", "raw_week", "week", "gross_revenue", "net_revenue", "margin_percentage"
    )


def all_segments_report(fact: DataFrame, dim: DataFrame, spec: ReportSpec) -> DataFrame:
    """The comparison report of every segment at once, segment first."""
    return comparison_reports(
        fact,
        all_segment_matches(dim),
        segment_requests(dim, spec),
        ["segment"],
        spec.period.date_filter(),
        spec.prior_suffix,
    )
