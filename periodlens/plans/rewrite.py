"""Rewriting the ledger as a table laid out by year and month of date.

Reports read two year-to-date ranges; with the fact partitioned by
``year``/``month`` they read only those months' folders. Rows with a NULL
date go to a partition of their own. Rows are range-partitioned by date (ties
split by customer and load time) before the write, so each task writes a
contiguous slice into few folders, a month never lands in a single task, and
a day holding a large share of rows is still split.

Each rewrite is a new committed snapshot; readers see the latest, so
rerunning replaces the table and a failed rewrite leaves the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.functions.periods import ReportPeriod
from periodlens.plans.report_job import fresh_output_root
from periodlens.sources.committed import CommitLog, unique_name
from periodlens.sources.readers import conform_fact, read_ledger
from periodlens.sources.schemas import FACT_SCHEMA

PARTITIONS = ("year", "month")


def rewrite_partitioned(fact: DataFrame, root: str) -> dict:
    """Write ``fact`` partitioned by year and month as a new snapshot of the
    table at ``root``."""
    laid_out = conform_fact(fact).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    ).repartitionByRange("date", "customer_id", "loaded_at")
    version = unique_name("s")
    laid_out.write.mode("errorifexists").partitionBy(*PARTITIONS).parquet(f"{root}/{version}")
    return CommitLog(fact.sparkSession, f"{root}/_commits").append({"data": version})


def read_partitioned(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The latest snapshot's fact rows with the declared seven columns; with
    ``period``, only the partitions of its two year-to-date ranges are read."""
    rec = CommitLog(spark, f"{root}/_commits").last()
    if rec is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    table = spark.read.parquet(f"{root}/{rec['data']}")
    if period is not None:
        table = table.where(partition_filter(period))
    return conform_fact(table)


def partition_filter(period: ReportPeriod) -> Column:
    """Partitions holding the two year-to-date ranges of ``period``."""
    y, m = F.col("year"), F.col("month")
    return ((y == period.year) & (m <= period.as_of.month)) | (
        (y == period.prior_year) & (m <= period.prior_as_of.month)
    )


def ledger_partitioned_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the fact under ``root`` into the shared folder and read it back."""
    out = fresh_output_root(spark, "ledger_by_month")
    rewrite_partitioned(read_ledger(spark, root).fact, out)
    return read_partitioned(spark, out)
