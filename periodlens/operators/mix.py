"""Where a segment's year-to-date change comes from, and how the weekly gross
splits across segments.

:func:`yoy_customer_movement` is a revenue bridge: every customer with
qualifying rows in either period is new (rows only this year), lost (only
last year), grown, declined or flat (rows in both, by the sign of the
change), and each class reports its customers and gross. The classes' changes
add up to the segment's total change.

:func:`segment_gross_share` gives, per week of the current year to date, each
segment's gross and its share of the week's gross over all segments. A
customer listed under two segments counts in both, in the shares and in the
week's total.

:func:`segment_ytd_summary` is the one-line-per-segment view of the year to
date, and :func:`country_weekly_summary` splits one segment's weekly summary
by customer country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodlens.functions.calendar import sunday_week, week_label
from periodlens.functions.periods import ReportPeriod
from periodlens.functions.ratios import rounded_ratio_sql
from periodlens.operators.report import ReportSpec
from periodlens.operators.history import segment_requests
from periodlens.operators.selection import all_segment_matches, join_matches, period_label, segment_matches
from periodlens.operators.weekly import (
    MEASURES,
    matched_totals,
    request_weekly_totals,
    segment_daily_totals,
)

MONEY_SUM = "decimal(38,4)"
MOVEMENTS = ("new", "lost", "grown", "declined", "flat")


def yoy_customer_movement(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod) -> DataFrame:
    """Customers and gross per movement class, all five classes listed."""
    row_gross = (
        F.coalesce(F.col("revenue"), F.lit(0)) + F.coalesce(F.col("cost"), F.lit(0))
        + F.coalesce(F.col("datacost"), F.lit(0))
    )
    matches = segment_matches(dim, segment).select("customer_id")
    rows = join_matches(fact.where(period.date_filter() & F.col("customer_id").isNotNull()), matches, "left_semi")
    pre = rows.groupBy("customer_id", period_label(period).alias("period")).agg(
        F.sum(row_gross).alias("gross"), F.count(F.lit(1)).alias("n")
    )
    per = join_matches(pre, matches).groupBy("customer_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("period") == p, F.col("gross"))), F.lit(0)).alias(f"gross_{p}")
            for p in ("current", "prior")
        ],
        *[F.sum(F.when(F.col("period") == p, F.col("n"))).alias(f"n_{p}") for p in ("current", "prior")],
    )
    change = F.col("gross_current") - F.col("gross_prior")
    movement = (
        F.when(F.col("n_prior").isNull(), "new")
        .when(F.col("n_current").isNull(), "lost")
        .when(change > 0, "grown")
        .when(change < 0, "declined")
        .otherwise("flat")
    )
    counted = per.groupBy(movement.alias("movement")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("gross_current").alias("gross_current"),
        F.sum("gross_prior").alias("gross_prior"),
        F.sum(change).alias("gross_change"),
    )
    classes = fact.sparkSession.createDataFrame([(m,) for m in MOVEMENTS], "movement string")
    return classes.join(counted, "movement", "left").select(
        "movement",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        *[
            F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c)
            for c in ("gross_current", "gross_prior", "gross_change")
        ],
    )


def segment_gross_share(fact: DataFrame, dim: DataFrame, spec: ReportSpec) -> DataFrame:
    """Per current-year week with data and segment: gross, the week's gross
    over all segments, and the segment's share in percent (rounded)."""
    weekly = request_weekly_totals(
        fact, all_segment_matches(dim), segment_requests(dim, spec), ["segment"], spec.period.date_filter()
    ).where((F.col("period") == "current") & F.col("has_data"))
    week = Window.partitionBy("raw_week")
    return weekly.select(
        "raw_week",
        "week",
        "segment",
        F.col("gross").cast(MONEY_SUM).alias("gross"),
        F.sum("gross").over(week).cast(MONEY_SUM).alias("total_gross"),
    ).selectExpr("*", f"{rounded_ratio_sql('100BD * gross', 'total_gross')} AS share_percentage")


def segment_ytd_summary(fact: DataFrame, dim: DataFrame, period: ReportPeriod) -> DataFrame:
    """One row per distinct segment text: year-to-date gross, net and margin
    of both periods and their growth. Gross follows the weekly rules (three
    separate sums; NULL if any has no value); a period without rows is NULL."""
    daily = segment_daily_totals(fact, all_segment_matches(dim), period.date_filter())
    label = period_label(period)
    sums = daily.groupBy("segment").agg(
        *[
            F.sum(F.when(label == p, F.col(m))).alias(f"{m}_{p}")
            for p in ("current", "prior")
            for m in ("revenue", "cost", "datacost")
        ]
    )
    segments = dim.where(F.col("segment").isNotNull()).select("segment").distinct()
    wide = segments.join(sums, "segment", "left").select(
        "segment",
        *[
            (F.col(f"revenue_{p}") + F.col(f"cost_{p}") + F.col(f"datacost_{p}")).cast(MONEY_SUM).alias(f"gross_{p}")
            for p in ("current", "prior")
        ],
        *[F.col(f"revenue_{p}").cast(MONEY_SUM).alias(f"net_{p}") for p in ("current", "prior")],
    )
    return wide.selectExpr(
        "segment",
        "gross_current",
        "gross_prior",
        f"{rounded_ratio_sql('100BD * (gross_current - gross_prior)', 'gross_prior')} AS gross_yoy",
        "net_current",
        "net_prior",
        f"{rounded_ratio_sql('100BD * (net_current - net_prior)', 'net_prior')} AS net_yoy",
        f"{rounded_ratio_sql('100BD * net_current', 'gross_current')} AS margin_current",
        f"{rounded_ratio_sql('100BD * net_prior', 'gross_prior')} AS margin_prior",
    )


def country_weekly_summary(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod) -> DataFrame:
    """Weekly gross, net and margin of one segment per customer country (NULL
    a country of its own), for each period and week with qualifying rows."""
    matches = dim.where((F.col("segment") == F.lit(segment)) & F.col("customer_id").isNotNull()).select(
        "customer_id", "country_code"
    )
    joined = matched_totals(fact.where(period.date_filter()), matches, ["date"])
    label = period_label(period)
    weekly = joined.groupBy(
        label.alias("period"), "country_code", sunday_week("date").alias("raw_week")
    ).agg(*[F.sum(m).alias(m) for m in MEASURES])
    year = F.when(F.col("period") == "current", F.lit(period.year)).otherwise(F.lit(period.prior_year))
    out = weekly.select(
        "period",
        "country_code",
        "raw_week",
        week_label("raw_week", year).alias("week"),
        (F.col("revenue") + F.col("cost") + F.col("datacost")).cast(MONEY_SUM).alias("gross"),
        F.col("revenue").cast(MONEY_SUM).alias("net"),
    )
    return out.selectExpr("*", f"{rounded_ratio_sql('100BD * net', 'gross')} AS margin_percentage")
