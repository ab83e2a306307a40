"""Publishing daily reports again after late ledger rows have changed them.

Every published report of a schedule is compared with the one that the whole ledger
gives today. Those that differ are published again under their names, all in one
commit, together with a list of every changed figure; the others stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.functions.periods import ReportPeriod
from periodlens.operators.report import ReportSpec, comparison_reports
from periodlens.operators.selection import requested_segment_matches
from periodlens.plans.batch import (
    REQUEST,
    SCHEDULED,
    current_versions,
    merged_ranges,
    named_requests,
    ranges_filter,
    read_reports,
    schedule,
    write_reports,
)
from periodlens.sources.committed import CommitLog, until_committed, written_once
from periodlens.sources.readers import Ledger

CHANGES = "run_date date, raw_week int, figure string, published_value long, current_value long"


def changed_figures(published: DataFrame, current: DataFrame) -> DataFrame:
    """Every figure of two sets of reports that differs; a missing week is NULL."""
    names = [name for name, kind in current.dtypes if kind == "bigint"]

    def figures(reports: DataFrame, value: str) -> DataFrame:
        entries = F.array(*(F.struct(F.lit(name).alias("figure"), F.col(name).alias(value)) for name in names))
        return reports.select(F.col(SCHEDULED).alias("run_date"), "raw_week", F.inline(entries))

    both = figures(published, "published_value").join(
        figures(current, "current_value"), ["run_date", "raw_week", "figure"], "full"
    )
    return both.where(~F.col("published_value").eqNullSafe(F.col("current_value")))


def republish_restated(ledger: Ledger, spec: ReportSpec, first_run: dt.date, last_run: dt.date, out_root: str) -> DataFrame:
    """Publish the changed reports of a schedule again and return what changed in
    them, nothing if none did. Run dates without a published report are left out."""
    spark = ledger.fact.sparkSession
    log = CommitLog(spark, f"{out_root}/_commits")
    requests, name = schedule(spark, spec, first_run, last_run)
    requests = named_requests(requests, SCHEDULED, name)
    asked = requests.select(SCHEDULED, "run_date", REQUEST, "report").orderBy(SCHEDULED).collect()

    def step() -> dict | None:
        records = log.records()
        known = current_versions(records)
        rows = [row for row in asked if row[REQUEST] in known]
        if not rows:
            return None
        ours = requests.where(F.col(SCHEDULED).isin([row[SCHEDULED] for row in rows]))
        dates = ranges_filter(merged_ranges([ReportPeriod.of(row["run_date"]) for row in rows]))
        matches = requested_segment_matches(ledger.dim, ours)
        current = written_once(comparison_reports(ledger.fact, matches, ours, [SCHEDULED], dates), "restated")
        published = read_reports(spark, out_root, SCHEDULED, [row[REQUEST] for row in rows], records)
        changes = written_once(changed_figures(published, current), "restated")
        changed = {row[0] for row in changes.select("run_date").distinct().collect()}
        if not changed:
            return None
        again = [row for row in rows if row[SCHEDULED] in changed]
        record = write_reports(current.where(F.col(SCHEDULED).isin(sorted(changed))), ours, SCHEDULED, again, out_root)
        changes.write.mode("errorifexists").parquet(f"{out_root}/changes/{record['data']}")
        return log.append_after(records[-1], record)

    record = until_committed(step)
    if record is None:
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(f"{out_root}/changes/{record['data']}")
