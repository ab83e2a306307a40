"""From raw extract files to a published report, and back.

:func:`report_on_extracts` validates newly delivered lines, loads them beside the
ledger's own rows and reports on one segment. :func:`withdraw_extracts` takes back
files that were delivered by mistake and corrects the report. Either is one step:
new lines, quarantine, deliveries and report are written to new folders, and a
single record makes all of them current. A run that stops before it leaves ledger,
quarantine and report as they were; a run that has nothing to change commits nothing.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.functions.calendar import wall_time
from periodlens.operators.report import ReportSpec, comparison_report
from periodlens.plans.incremental import LandingStore
from periodlens.plans.report_job import fresh_output_root
from periodlens.sources.committed import unique_name, until_committed
from periodlens.sources.readers import Ledger, read_landing, read_ledger
from periodlens.sources.sinks import report_name


def with_loaded_lines(ledger: Ledger, lines: DataFrame) -> Ledger:
    """``ledger`` and a fact row for each loaded line, equal rows included."""
    rows = lines.withColumnRenamed("received_at", "loaded_at").select(ledger.fact.columns)
    return Ledger(ledger.fact.unionByName(rows), ledger.dim)


def request_text(spec: ReportSpec) -> str:
    return json.dumps(dataclasses.asdict(spec), default=str, sort_keys=True)


def current_report(store: LandingStore, spec: ReportSpec, records: list[dict] | None = None) -> DataFrame | None:
    """The report published last for ``spec``, None if there is none."""
    for record in reversed(store.log.records() if records is None else records):
        report = record.get("report")
        if report and report["request"] == request_text(spec):
            return store.spark.read.parquet(f"{store.root}/reports/{report['data']}/{report['name']}").orderBy("raw_week")
    return None


def change_and_report(
    store: LandingStore, ledger: Ledger, spec: ReportSpec, change: Callable[[list[dict]], dict | None]
) -> DataFrame:
    """Commit what ``change`` makes of the store's state, together with the report
    on the result. ``change`` returns the record of what it wrote, None if there is
    nothing to change."""

    def step() -> None:
        records = store.log.records()
        record = change(records) or {}
        report = comparison_report(with_loaded_lines(ledger, store.ledger([*records, record] if record else records)), spec)
        published = current_report(store, spec, records)
        # Both have a row per week of one year.
        if not record and published is not None and published.collect() == report.collect():
            return
        name, version = report_name(spec.period.as_of_text, "parquet"), unique_name("r")
        report.coalesce(1).write.mode("errorifexists").parquet(f"{store.root}/reports/{version}/{name}")
        record = {**record, "report": {"request": request_text(spec), "name": name, "data": version}}
        store.log.append_after(records[-1] if records else None, record)

    until_committed(step)
    return current_report(store, spec)


def report_on_extracts(ledger: Ledger, landing: DataFrame, spec: ReportSpec, root: str) -> DataFrame:
    """Load the deliveries of ``landing`` that the store at ``root`` doesn't have yet
    and publish the report; return it as published."""
    store = LandingStore(landing.sparkSession, root)
    return change_and_report(store, ledger, spec, lambda records: store.write_batch(landing, records))


def withdraw_extracts(ledger: Ledger, files: DataFrame, spec: ReportSpec, root: str) -> DataFrame:
    """Take every line of ``files`` (a column ``source_file``) out of the store at
    ``root``, whichever delivery brought it, and publish the corrected report.

    The deliveries stay recorded as done, so a later run doesn't load them again;
    a new delivery of a withdrawn file is loaded like any other."""
    store = LandingStore(files.sparkSession, root)
    files = files.select("source_file").distinct()

    def withdraw(records: list[dict]) -> dict | None:
        lines = store.ledger(records).select("source_file").unionByName(store.quarantine(records).select("source_file"))
        if lines.join(files, "source_file", "left_semi").isEmpty():
            return None
        name = unique_name("w")
        files.write.mode("errorifexists").parquet(f"{root}/withdrawn/{name}")
        return {"withdrawn": name}

    return change_and_report(store, ledger, spec, withdraw)


def latest_new_files(landing: DataFrame, before: dt.date) -> DataFrame:
    """The files first received on the latest day before ``before`` on which any
    file was received for the first time."""
    first = landing.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    first = first.where(F.col("received_at") < wall_time(dt.datetime.combine(before, dt.time())))
    latest = first.agg(F.max(F.to_date("received_at"))).head()[0]
    return first.where(F.to_date("received_at") == F.lit(latest)).select("source_file")


def extracts_to_report(spark: SparkSession, root: str) -> DataFrame:
    """Load all extract lines and report on the default segment and run date."""
    landing = read_landing(spark, f"{root}/fact_landing.parquet")
    return report_on_extracts(read_ledger(spark, root), landing, ReportSpec(), fresh_output_root(spark, "extracts"))


def extract_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """Load all extract lines, then take back the files that were new on the last
    day before the run date on which any were."""
    ledger, landing = read_ledger(spark, root), read_landing(spark, f"{root}/fact_landing.parquet")
    spec, out_root = ReportSpec(), fresh_output_root(spark, "extracts")
    report_on_extracts(ledger, landing, spec, out_root)
    return withdraw_extracts(ledger, latest_new_files(landing, spec.run_date), spec, out_root)
