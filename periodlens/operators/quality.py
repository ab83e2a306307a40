"""Ledger checks: the dirt that silently changes report numbers.

Every check over the fact pre-aggregates per customer (or per distinct row)
before any join, so a customer holding a large share of the rows costs one
row per map task in the shuffle, and the dimension is only ever joined by its
distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.functions.calendar import sunday_week, week_label
from periodlens.functions.periods import ReportPeriod
from periodlens.operators.selection import _EDGE_SPACE, period_label

MONEY_SUM = "decimal(38,4)"
FACT_COLUMNS = ("date", "customer_id", "campaign_id", "revenue", "cost", "datacost", "loaded_at")


def dim_duplicate_keys(dim: DataFrame) -> DataFrame:
    """Customer keys listed more than once, with how many rows and distinct
    segment texts they have and whether any row lacks a segment."""
    return (
        dim.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("segment").alias("segments"),
            F.max(F.col("segment").isNull()).alias("has_null_segment"),
        )
        .where(F.col("row_count") >= 2)
    )


def _per_customer(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("revenue").cast(MONEY_SUM).alias("net"),
        )
    )


def orphan_fact_customers(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact customers missing from the dimension, whose revenue every report
    drops: row count, first and last date and net revenue."""
    keys = dim.select("customer_id").distinct()
    return _per_customer(fact).join(keys, "customer_id", "left_anti")


def fact_duplicate_rows(fact: DataFrame) -> DataFrame:
    """Groups of fact rows identical in all seven columns (NULLs equal), with
    the group size."""
    return (
        fact.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _spelling_key(segment):
    return F.lower(F.regexp_replace(segment, _EDGE_SPACE, ""))


QUALITY_CHECKS = (
    ("fact", "null_date"),
    ("fact", "null_customer"),
    ("fact", "null_revenue"),
    ("fact", "null_cost"),
    ("fact", "null_datacost"),
    ("fact", "unknown_customer"),
    ("fact", "repeated_row"),
    ("dim", "repeated_key"),
    ("dim", "conflicting_segment"),
    ("dim", "null_segment"),
    ("dim", "unmatched_spelling"),
)


def ledger_quality_checks(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Violation counts of all eleven checks, 0 when clean.

    Fact: NULL date, customer and measures; rows naming a customer missing
    from the dimension; repeated rows (rows minus distinct rows). Dimension:
    repeated keys (rows minus distinct keys); keys holding more than one
    segment (NULL counts as one); NULL segments; rows whose segment differs
    from another segment text only in case or surrounding white space.
    """
    # One per-customer aggregate, left-joined to the dimension's distinct keys,
    # gives the NULL counts and the unknown-customer count in one pass.
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"nulls_{c}")
            for c in ("date", "revenue", "cost", "datacost")
        ],
    )
    keys = dim.select("customer_id").distinct().withColumn("known", F.lit(True))
    flagged = per_customer.join(keys, "customer_id", "left")
    unknown_rows = F.when(F.col("customer_id").isNotNull() & F.col("known").isNull(), F.col("n"))
    nulls = flagged.agg(
        F.coalesce(F.sum("nulls_date"), F.lit(0)).alias("null_date"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n"))), F.lit(0)).alias("null_customer"),
        *[F.coalesce(F.sum(f"nulls_{c}"), F.lit(0)).alias(f"null_{c}") for c in ("revenue", "cost", "datacost")],
        F.coalesce(F.sum(unknown_rows), F.lit(0)).alias("unknown_customer"),
    )
    repeated = fact_duplicate_rows(fact).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row")
    )
    per_key = dim.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.countDistinct("segment") + F.max(F.col("segment").isNull()).cast("int")).alias("values"),
    )
    dim_keys = per_key.agg(
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_key"),
        F.count(F.when(F.col("values") > 1, 1)).alias("conflicting_segment"),
    )
    null_segment = dim.agg(F.count(F.when(F.col("segment").isNull(), 1)).alias("null_segment"))
    spellings = (
        dim.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("spelling", _spelling_key(F.col("segment")))
    )
    variants = spellings.groupBy("spelling").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n")
    )
    unmatched = variants.agg(
        F.coalesce(F.sum(F.when(F.col("texts") > 1, F.col("n"))), F.lit(0)).alias("unmatched_spelling")
    )
    parts = [nulls, repeated, dim_keys, null_segment, unmatched]
    rows = None
    for part in parts:
        checks = [(t, c) for t, c in QUALITY_CHECKS if c in part.columns]
        stack = ", ".join(f"'{t}', '{c}', CAST({c} AS BIGINT)" for t, c in checks)
        one = part.selectExpr(f"stack({len(checks)}, {stack}) AS (table_name, check, violations)")
        rows = one if rows is None else rows.unionByName(one)
    return rows


EXCLUSION_REASONS = (
    "null_date",
    "outside_period",
    "null_customer",
    "unknown_customer",
    "other_segment",
    "included",
)


def report_exclusions(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod) -> DataFrame:
    """How many fact rows, and how much net revenue, each exclusion rule
    removes from one report; the first applicable reason wins, all six listed."""
    spark = fact.sparkSession
    in_period = period_label(period).isNotNull()
    groups = fact.groupBy(
        F.col("customer_id"),
        F.col("date").isNull().alias("no_date"),
        F.coalesce(in_period, F.lit(False)).alias("in_period"),
    ).agg(F.count(F.lit(1)).alias("row_count"), F.sum("revenue").alias("net"))
    dim_flags = dim.groupBy("customer_id").agg(
        F.max(F.coalesce(F.col("segment") == F.lit(segment), F.lit(False))).alias("in_segment")
    )
    reason = (
        F.when(F.col("no_date"), "null_date")
        .when(~F.col("in_period"), "outside_period")
        .when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("in_segment").isNull(), "unknown_customer")
        .when(~F.col("in_segment"), "other_segment")
        .otherwise("included")
    )
    counted = (
        groups.join(dim_flags, "customer_id", "left")
        .groupBy(reason.alias("reason"))
        .agg(F.sum("row_count").alias("row_count"), F.sum("net").cast(MONEY_SUM).alias("net"))
    )
    reasons = spark.createDataFrame([(r,) for r in EXCLUSION_REASONS], "reason string")
    return reasons.join(counted, "reason", "left").select(
        "reason",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        "net",
    )


def week_coverage_gaps(weekly: DataFrame, period: ReportPeriod) -> DataFrame:
    """Year-to-date weeks without data, per period: weeks 0 through the
    cutoff's week, skipping week 0 when the year starts on a Sunday.

    ``weekly`` holds the weeks with data as ``(period, raw_week)``.
    """
    spark = weekly.sparkSession
    spans = spark.createDataFrame(
        [
            ("current", period.year, period.start, period.as_of),
            ("prior", period.prior_year, period.prior_start, period.prior_as_of),
        ],
        "period string, year int, start date, as_of date",
    )
    weeks = spans.select(
        "period",
        "year",
        F.explode(F.sequence(sunday_week("start"), sunday_week("as_of"))).alias("raw_week"),
    )
    return weeks.join(weekly.select("period", "raw_week"), ["period", "raw_week"], "left_anti").select(
        "period", "raw_week", week_label("raw_week", "year").alias("week")
    )
