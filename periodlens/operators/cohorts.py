"""What becomes of each month's new customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodlens.operators.selection import all_segment_matches, join_matches

MONEY_SUM = "decimal(38,4)"


def customer_cohort_retention(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per segment, cohort and month: the cohort's customers, how many of them paid
    in the month, and the net revenue of all.

    A cohort are the customers whose first revenue above 0 fell in one month. The
    ledger is first summed per customer and month, so however many rows a customer
    has, later steps see one for each of its months."""
    rows = fact.where(F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    months = rows.groupBy("customer_id", F.trunc("date", "month").alias("month")).agg(
        F.coalesce(F.bool_or(F.col("revenue") > 0), F.lit(False)).alias("paid"), F.sum("revenue").alias("net")
    )
    first_paid = F.min(F.when(F.col("paid"), F.col("month"))).over(Window.partitionBy("customer_id"))
    months = months.withColumn("cohort_month", first_paid).where("month >= cohort_month")
    months = join_matches(months, all_segment_matches(dim).distinct())
    grouped = months.groupBy("segment", "cohort_month", "month").agg(
        F.count("*").alias("customers"), F.count_if("paid").alias("active_customers"), F.sum("net").cast(MONEY_SUM).alias("net")
    )
    # In its first month every customer of a cohort has paid.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers")))
    size = size.over(Window.partitionBy("segment", "cohort_month"))
    return grouped.select("segment", "cohort_month", "month", size.alias("cohort_customers"), "active_customers", "net")
