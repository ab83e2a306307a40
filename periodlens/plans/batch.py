"""Many reports in one job: request tables and daily schedules.

Requests are built in chunks. Each chunk is one distributed job over one scan
of the fact (restricted to the union of the chunk's date ranges) that writes
every report of the chunk, one folder per report, into a new version folder,
followed by one commit record listing the finished requests. A stop loses at
most the chunk in flight: nothing of it is visible, and the next run skips
the requests already committed and rebuilds only the rest.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from periodlens.functions.periods import ReportPeriod
from periodlens.operators.report import ReportSpec, comparison_reports, reports_from_daily
from periodlens.operators.restatement import daily_totals_as_loaded
from periodlens.operators.selection import requested_segment_matches
from periodlens.operators.weekly import DIVISOR_RULE, NET_YOY_SCALE
from periodlens.plans.report_job import fresh_output_root
from periodlens.sources.committed import CommitLog, unique_name, until_committed
from periodlens.sources.readers import Ledger, read_ledger, read_runs
from periodlens.sources.sinks import publish

DEFAULT_CHUNK = 64
REQUEST = "request"


def merged_ranges(periods: Sequence[ReportPeriod]) -> list[tuple[dt.date, dt.date]]:
    """The union of all requests' year-to-date ranges as disjoint ranges."""
    spans = sorted(
        r for p in periods for r in ((p.start, p.as_of), (p.prior_start, p.prior_as_of))
    )
    merged: list[tuple[dt.date, dt.date]] = []
    for lo, hi in spans:
        if merged and lo <= merged[-1][1] + dt.timedelta(days=1):
            merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
        else:
            merged.append((lo, hi))
    return merged


def ranges_filter(ranges: Sequence[tuple[dt.date, dt.date]], date: str = "date") -> Column:
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | F.col(date).between(F.lit(lo), F.lit(hi))
    return cond


def build_reports(
    ledger: Ledger,
    requests: DataFrame,
    key: str,
    report_name: Column,
    out_root: str,
    chunk_size: int = DEFAULT_CHUNK,
    as_loaded: bool = False,
) -> DataFrame:
    """Build, write and commit the report of every request not yet committed
    under ``out_root``; return the reports of all requests, ``key`` first and
    prior-year columns suffixed ``_prior``. A request is known by all it asks
    for: the same key with another segment or option is a new one.

    ``requests`` has ``key``, ``segment``, ``run_date``, ``net_yoy_scale`` and
    ``divisor_rule``; ``report_name`` names each request's report folder. With
    ``as_loaded``, a report holds only rows that had been loaded by the end of its
    run date, as if it had been built then.
    """
    spark = ledger.fact.sparkSession
    log = CommitLog(spark, f"{out_root}/_commits")
    requests = named_requests(requests, key, report_name)
    wanted = requests.select(key, "run_date", REQUEST, "report").orderBy(key).collect()
    matches = requested_segment_matches(ledger.dim, requests)

    def build_next() -> dict | None:
        """Build and commit the next chunk of requests that nobody has yet."""
        records = log.records()
        done = current_versions(records)
        chunk = [row for row in wanted if row[REQUEST] not in done][:chunk_size]
        if not chunk:
            return None
        sub = requests.where(F.col(key).isin([row[key] for row in chunk]))
        date_filter = ranges_filter(merged_ranges([ReportPeriod.of(row["run_date"]) for row in chunk]))
        if as_loaded:
            daily = daily_totals_as_loaded(ledger.fact, matches, sub, key, date_filter)
            reports = reports_from_daily(daily, sub, [key])
        else:
            reports = comparison_reports(ledger.fact, matches, sub, [key], date_filter)
        return log.append_after(records[-1] if records else None, write_reports(reports, sub, key, chunk, out_root))

    while until_committed(build_next):
        pass
    if not wanted:
        return comparison_reports(ledger.fact, matches, requests, [key])
    return read_reports(spark, out_root, key, [row[REQUEST] for row in wanted], log.records())


def named_requests(requests: DataFrame, key: str, report_name: Column) -> DataFrame:
    """``requests`` with all that each asks for as one text, and its report's name."""
    asked = F.to_json(F.struct(key, "segment", "run_date", NET_YOY_SCALE, DIVISOR_RULE))
    return requests.withColumns({REQUEST: asked, "report": report_name})


def write_reports(reports: DataFrame, requests: DataFrame, key: str, rows: Sequence[Row], out_root: str) -> dict:
    """Write the reports of ``rows`` of ``requests`` to a new version folder, each as
    a folder of its own; return the record that publishes them."""
    # One task per report folder, so each report is a single file. The number of tasks
    # is given, as adaptive execution would have one task write all of these small files.
    tasks = min(len(rows), reports.sparkSession.sparkContext.defaultParallelism)
    named = reports.join(requests.select(key, REQUEST, "report"), key).repartition(tasks, "report")
    version = unique_name("c")
    named.write.mode("errorifexists").partitionBy("report").parquet(f"{out_root}/{version}")
    return {"data": version, "key": key, "requests": [r[REQUEST] for r in rows], "reports": [r["report"] for r in rows]}


def read_reports(spark: SparkSession, out_root: str, key: str, wanted: Sequence[str], records: list[dict]) -> DataFrame:
    """The latest reports of all ``wanted`` requests, which must have been published."""
    versions: dict[str, list[str]] = {}
    current = current_versions(records)
    for text in wanted:
        versions.setdefault(current[text]["data"], []).append(text)
    parts = [spark.read.parquet(f"{out_root}/{v}").where(F.col(REQUEST).isin(texts)) for v, texts in versions.items()]
    written = parts[0]
    for part in parts[1:]:
        written = written.unionByName(part)
    return written.drop("report", REQUEST).orderBy(key, "raw_week")


def current_versions(records: list[dict]) -> dict[str, dict]:
    """For every request built so far, the record of its latest report."""
    return {text: rec for rec in records for text in rec["requests"]}


class ReportNotFound(LookupError):
    """No published report has the wanted name and request."""


class AmbiguousReport(LookupError):
    """Several published reports of different requests have the wanted name."""


def open_report(spark: SparkSession, out_root: str, name: str, **request: object) -> DataFrame:
    """The report called ``name`` (as ``report_2018-09-23``) under ``out_root``, as
    it was published last.

    Where reports of several requests share a name, ``request`` tells them apart by
    what was asked for: ``run_id``, ``segment``, ``run_date`` or an option. Raises
    :class:`ReportNotFound` if none fits and :class:`AmbiguousReport` if several do.
    """
    wanted = {field: str(value) for field, value in request.items()}
    found = {}
    for rec in CommitLog(spark, f"{out_root}/_commits").records():
        for text, report in zip(rec["requests"], rec["reports"], strict=True):
            asked = {field: str(value) for field, value in json.loads(text).items()}
            if name in (report, plain_name(report, asked)) and wanted.items() <= asked.items():
                found[text] = rec, report
    if not found:
        raise ReportNotFound(f"{out_root} has no report {name}" + (f" for {wanted}" if wanted else ""))
    if len(found) > 1:
        raise AmbiguousReport(f"{name} could be any of {', '.join(sorted(found))}")
    ((text, (rec, report)),) = found.items()
    rows = spark.read.parquet(f"{out_root}/{rec['data']}/report={report}").where(F.col(REQUEST) == text)
    return rows.drop(REQUEST, rec["key"]).orderBy("raw_week")


def plain_name(report: str, asked: dict[str, str]) -> str:
    """The name of a batch's report without its run_id, as ``report_<cutoff>``."""
    return report.replace(f"_{asked['run_id']}_", "_", 1) if "run_id" in asked else report


def run_requests(runs: DataFrame) -> DataFrame:
    """Report requests from a ``report_runs`` table: segment text taken
    exactly, ``net_yoy_scale`` 1 or 100, ``day_count`` 'reference' or
    'calendar'."""
    return runs.where(F.col("segment").isNotNull()).select(
        "run_id",
        "segment",
        "run_date",
        F.col("net_yoy_scale").cast("int").alias(NET_YOY_SCALE),
        F.col("day_count").alias(DIVISOR_RULE),
    )


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Requests that cannot be built, with the reason."""
    return runs.where(F.col("segment").isNull()).select(
        "run_id", "run_date", "segment", F.lit("null_segment").alias("reason")
    )


def build_requested_reports(
    ledger: Ledger, runs: DataFrame, out_root: str, chunk_size: int = DEFAULT_CHUNK
) -> DataFrame:
    """Every requested report, one folder per request named
    ``report_<run_id>_<cutoff>``; requests without a segment are published as
    ``rejected_requests``."""
    publish(rejected_runs(runs), out_root, "rejected_requests")
    name = F.concat(
        F.lit("report_"), F.col("run_id").cast("string"), F.lit("_"),
        F.date_format(F.date_sub("run_date", 1), "yyyy-MM-dd"),
    )
    out = build_reports(ledger, run_requests(runs), "run_id", name, f"{out_root}/requests", chunk_size)
    return out


def history_requests(
    spark: SparkSession, spec: ReportSpec, first_run: dt.date, last_run: dt.date
) -> DataFrame:
    """One request per run date from ``first_run`` to ``last_run``, both
    included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first_run), F.lit(last_run))).alias("run_date")
    ).select(
        "run_date",
        F.lit(spec.segment).alias("segment"),
        F.lit(spec.net_yoy_scale).cast("int").alias(NET_YOY_SCALE),
        F.lit(spec.divisor_rule).alias(DIVISOR_RULE),
    )


SCHEDULED = "scheduled_run"


def schedule(spark: SparkSession, spec: ReportSpec, first_run: dt.date, last_run: dt.date) -> tuple[DataFrame, Column]:
    """The requests of a daily schedule, and the names of their reports."""
    requests = history_requests(spark, spec, first_run, last_run).withColumn(SCHEDULED, F.col("run_date"))
    return requests, F.concat(F.lit("report_"), F.date_format(F.date_sub("run_date", 1), "yyyy-MM-dd"))


def build_report_history(
    ledger: Ledger,
    spec: ReportSpec,
    first_run: dt.date,
    last_run: dt.date,
    out_root: str,
    chunk_size: int = 366,
    as_loaded: bool = False,
) -> DataFrame:
    """The report for every run date in a range, as a daily schedule would
    have published it (``report_<cutoff>`` per run date), resuming at the first
    run date not yet written. With ``as_loaded``, each holds only what had been
    loaded by the end of its day."""
    requests, name = schedule(ledger.fact.sparkSession, spec, first_run, last_run)
    out = build_reports(ledger, requests, SCHEDULED, name, out_root, chunk_size, as_loaded)
    return out.withColumnRenamed(SCHEDULED, "run_date")


def report_requests_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every request of ``report_runs`` under ``root``."""
    runs = read_runs(spark, f"{root}/report_runs.parquet")
    return build_requested_reports(read_ledger(spark, root), runs, fresh_output_root(spark, "batch"))


def daily_report_history(spark: SparkSession, root: str) -> DataFrame:
    """Segment A's reports for every run date of 2018."""
    return build_report_history(
        read_ledger(spark, root),
        ReportSpec(),
        dt.date(2018, 1, 1),
        dt.date(2018, 12, 31),
        fresh_output_root(spark, "history"),
    )


def published_report_open(spark: SparkSession, root: str) -> DataFrame:
    """Publish a year of Segment A's daily reports, then open that of 23 September
    2018 by its name."""
    out_root = fresh_output_root(spark, "history")
    build_report_history(read_ledger(spark, root), ReportSpec(), dt.date(2018, 1, 1), dt.date(2018, 12, 31), out_root)
    return open_report(spark, out_root, "report_2018-09-23")
