"""How late-arriving rows restate weeks already reported.

Rows carry ``loaded_at``, the time they reached the ledger. A report built at
knowledge time ``K`` saw only rows loaded before ``K``; rows loaded later
change its weeks afterwards. Totals are kept per day and "known by K" flag, so one
pass gives both versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodlens.functions.calendar import sunday_week, wall_time, week_label
from periodlens.functions.periods import ReportPeriod
from periodlens.operators.selection import period_label, segment_matches
from periodlens.operators.weekly import MEASURES, matched_totals

MONEY_SUM = "decimal(38,4)"


def late_row_restatement(
    fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod, known_before: dt.datetime
) -> DataFrame:
    """Per period and week with qualifying rows: gross and net as known at
    ``known_before`` and in the end, their change, and the late row count."""
    known = F.col("loaded_at") < wall_time(known_before)
    rows = fact.where(period.date_filter()).withColumn("known", known)
    joined = matched_totals(rows, segment_matches(dim, segment), ["date", "known"])
    is_known = F.col("known")

    def total(m, when=None):
        return F.sum(F.col(m) if when is None else F.when(when, F.col(m)))

    weekly = joined.groupBy(period_label(period).alias("period"), sunday_week("date").alias("raw_week")).agg(
        *[total(m).alias(f"{m}_final") for m in MEASURES],
        *[total(m, is_known).alias(f"{m}_known") for m in MEASURES],
        F.sum(F.when(~is_known, F.col("row_count")).otherwise(0)).alias("late_rows"),
    )

    def gross(v):
        return F.col(f"revenue_{v}") + F.col(f"cost_{v}") + F.col(f"datacost_{v}")

    year = F.when(F.col("period") == "current", F.lit(period.year)).otherwise(F.lit(period.prior_year))
    out = weekly.select(
        "period",
        "raw_week",
        week_label("raw_week", year).alias("week"),
        gross("known").cast(MONEY_SUM).alias("gross_known"),
        gross("final").cast(MONEY_SUM).alias("gross_final"),
        F.col("revenue_known").cast(MONEY_SUM).alias("net_known"),
        F.col("revenue_final").cast(MONEY_SUM).alias("net_final"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )
    return out.select(
        "period",
        "raw_week",
        "week",
        "gross_known",
        "gross_final",
        (F.col("gross_final") - F.coalesce("gross_known", F.lit(0))).cast(MONEY_SUM).alias("gross_change"),
        "net_known",
        "net_final",
        (F.col("net_final") - F.coalesce("net_known", F.lit(0))).cast(MONEY_SUM).alias("net_change"),
        "late_rows",
    )


def daily_totals_as_loaded(fact: DataFrame, matches: DataFrame, requests: DataFrame, key: str, date_filter: Column) -> DataFrame:
    """For each of ``requests``, the totals per segment and date of the rows that
    had been loaded by the end of its ``run_date``.

    Rows are first summed by the day they were loaded on, so what each request adds
    up doesn't grow with the ledger's rows."""
    rows = fact.where(date_filter).withColumn("load_day", F.to_date("loaded_at"))
    by_load = matched_totals(rows, matches, ["date", "load_day"])
    runs = requests.select(key, "segment", F.col("run_date").alias("run_day"))
    known = by_load.join(F.broadcast(runs), "segment").where("load_day <= run_day")
    sums = [F.sum(name).alias(name) for name in (*MEASURES, "row_count")]
    return known.groupBy(key, "segment", "date").agg(*sums)
