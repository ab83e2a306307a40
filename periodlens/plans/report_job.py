"""The nightly report job and the report exports.

A scheduler calls :func:`run_report_job` once a day with the segment and the
run date. It reads the ledger with declared column types (failing with a
clear message when a required column is missing), builds the comparison
report and publishes it as ``report_<cutoff>``; running again for the same
cutoff replaces it. A cutoff without qualifying rows still publishes the
padded week-0 row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from periodlens.operators.report import ReportSpec, comparison_report
from periodlens.sources.committed import shared_folder, unique_name
from periodlens.sources.readers import Ledger, read_ledger
from periodlens.sources.sinks import publish, read_published, report_name


def run_report_job(
    ledger: Ledger, spec: ReportSpec, out_root: str, fmt: str = "parquet"
) -> DataFrame:
    """Build and publish one report; return the published rows read back."""
    report = comparison_report(ledger, spec)
    name = report_name(spec.period.as_of_text, fmt)
    publish(report, out_root, name, fmt)
    published = read_published(ledger.fact.sparkSession, out_root, name, report.schema)
    return published.orderBy("raw_week")


def fresh_output_root(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` inside the cluster's shared
    folder (``spark.checkpoint.dir``)."""
    return f"{shared_folder(spark)}/periodlens/{job}/{unique_name('run')}"


def weekly_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The default nightly report over the ledger under ``root``."""
    return run_report_job(read_ledger(spark, root), ReportSpec(), fresh_output_root(spark, "reports"))


def report_export_csv(spark: SparkSession, root: str) -> DataFrame:
    return run_report_job(
        read_ledger(spark, root), ReportSpec(), fresh_output_root(spark, "exports"), "csv"
    )


def report_export_parquet(spark: SparkSession, root: str) -> DataFrame:
    return run_report_job(
        read_ledger(spark, root), ReportSpec(), fresh_output_root(spark, "exports"), "parquet"
    )
