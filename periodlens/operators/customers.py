"""Breakdowns of year-to-date change by customer, campaign, segment and country.

A segment's customers are picked first, so no one else's rows are summed or
shuffled. Where rows are then joined with the dimension, they are summed per
customer (and campaign) and period before.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from periodlens.functions.periods import ReportPeriod
from periodlens.functions.ratios import rounded_ratio
from periodlens.operators.selection import all_segment_matches, join_matches, period_label, segment_matches
from periodlens.operators.weekly import MEASURES, matched_totals
from periodlens.sources.committed import written_once

MONEY_SUM = "decimal(38,4)"


def _matched(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod, by, aggs):
    matches = segment_matches(dim, segment).select("customer_id")
    rows = join_matches(fact.where(period.date_filter() & F.col("customer_id").isNotNull()), matches, "left_semi")
    pre = rows.groupBy("customer_id", period_label(period).alias("period"), *by).agg(*aggs)
    return join_matches(pre, matches)


def _compared(rows: GroupedData, *more: Column) -> DataFrame:
    """Gross and net of both periods and gross growth for each group of summed
    ``rows``, after the group's keys and ``more``."""
    both = [(m, p) for p in ("current", "prior") for m in MEASURES]
    per = rows.agg(*(F.sum(F.when(F.col("period") == p, F.col(m))).alias(f"{m}_{p}") for m, p in both), *more)
    keys = [name for name in per.columns if name not in {f"{m}_{p}" for m, p in both}]
    gross = {p: F.col(f"revenue_{p}") + F.col(f"cost_{p}") + F.col(f"datacost_{p}") for p in ("current", "prior")}
    return per.select(
        *keys,
        *(gross[p].cast(MONEY_SUM).alias(f"gross_{p}") for p in gross),
        *(F.col(f"revenue_{p}").cast(MONEY_SUM).alias(f"net_{p}") for p in gross),
    ).withColumn(
        "gross_yoy",
        rounded_ratio(F.lit(Decimal(100)) * (F.col("gross_current") - F.col("gross_prior")), F.col("gross_prior")),
    )


def campaign_ytd_comparison(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod) -> DataFrame:
    """Year-to-date gross and net per campaign (NULL a campaign of its own),
    this year against last, with gross growth."""
    sums = [F.sum(m).alias(m) for m in MEASURES]
    return _compared(_matched(fact, dim, segment, period, ["campaign_id"], sums).groupBy("campaign_id"))


LEVELS = ("segment", "country_code", "campaign_id")


def yoy_drivers(fact: DataFrame, dim: DataFrame, period: ReportPeriod) -> DataFrame:
    """Year-to-date gross and net of both years at every level: in total, by
    segment, country and campaign, and by each combination of them.

    ``level`` names the columns that a row is grouped by, 'total' for none; the
    others are NULL. The rows of the finest level are summed once, and all other
    levels are made from them."""
    rows = fact.where(period.date_filter()).withColumn("period", period_label(period))
    customers = dim.where(F.col("customer_id").isNotNull()).select("customer_id", "segment", "country_code")
    finest = matched_totals(rows, customers, ["campaign_id", "period"])
    grouped = (F.when(F.grouping(name) == 0, F.lit(name)) for name in LEVELS)
    level = F.concat_ws("+", *grouped)
    found = _compared(finest.cube(*LEVELS), level.alias("level"))
    found = found.withColumn("level", F.when(F.col("level") == "", "total").otherwise(F.col("level")))
    return found.select("level", *(name for name in found.columns if name != "level"))


def yoy_customer_contribution(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod) -> DataFrame:
    """Each customer's year-to-date gross in both periods (NULL measures as 0,
    0 for a period without rows) and the change between them."""
    row_gross = (
        F.coalesce(F.col("revenue"), F.lit(0)) + F.coalesce(F.col("cost"), F.lit(0))
        + F.coalesce(F.col("datacost"), F.lit(0))
    )
    joined = _matched(fact, dim, segment, period, [], [F.sum(row_gross).alias("gross")])
    per = joined.groupBy("customer_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("period") == p, F.col("gross"))), F.lit(0)).cast(MONEY_SUM).alias(f"gross_{p}")
            for p in ("current", "prior")
        ]
    )
    return per.withColumn(
        "gross_change", (F.col("gross_current") - F.col("gross_prior")).cast(MONEY_SUM)
    )


def yoy_top_decliners(contribution: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers whose gross fell most, ties by smaller key, ranked
    from 1. A top-k sort: each task keeps its own ``k`` best rows."""
    top = contribution.orderBy("gross_change", "customer_id").limit(k)
    rank = F.row_number().over(Window.orderBy("gross_change", "customer_id")).cast("int")
    return top.select(
        rank.alias("rank"), "customer_id", "gross_current", "gross_prior", "gross_change"
    )


def customer_revenue_concentration(fact: DataFrame, dim: DataFrame, period: ReportPeriod) -> DataFrame:
    """The customers of every segment by falling year-to-date net revenue, ranked
    from 1, with the share of the segment's revenue that they and all before them
    bring. Customers without net revenue above 0 are left out.

    A segment can hold most customers, so none is sorted as a whole. Customers are
    dealt out by range; each task ranks its own, and adds what lies in the ranges
    before: two small numbers per segment and range."""
    current = fact.where(F.col("date").between(F.lit(period.start), F.lit(period.as_of)) & F.col("customer_id").isNotNull())
    nets = current.groupBy("customer_id").agg(F.sum("revenue").cast(MONEY_SUM).alias("net")).where("net > 0")
    # As often as the segment lists the customer, its rows count.
    matches = all_segment_matches(dim).groupBy("segment", "customer_id").agg(F.count("*").alias("times"))
    nets = join_matches(nets, matches).select("segment", "customer_id", (F.col("net") * F.col("times")).cast(MONEY_SUM).alias("net"))
    order = ["segment", F.desc("net"), "customer_id"]
    dealt = written_once(nets.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "concentration")
    ranges = dealt.groupBy("segment", "range").agg(F.count("*").alias("n"), F.sum("net").alias("part"))
    segment = Window.partitionBy("segment")
    before = segment.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "segment",
        "range",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("part").over(before), F.lit(0)).alias("net_before"),
        F.sum("part").over(segment).alias("whole"),
    )
    within = Window.partitionBy("segment", "range").orderBy(F.desc("net"), "customer_id")
    own = dealt.withColumns({"n": F.row_number().over(within), "upto": F.sum("net").over(within)})
    ranked = own.join(F.broadcast(ranges), ["segment", "range"])
    share = (F.col("net_before") + F.col("upto")).cast("double") / F.col("whole").cast("double")
    return ranked.select(
        "segment", (F.col("n_before") + F.col("n")).alias("rank"), "customer_id", "net", share.alias("cumulative_share")
    )
