"""Reports as published on their day, and again after late rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from periodlens.operators.report import ReportSpec, comparison_report
from periodlens.plans import batch as B
from periodlens.plans.restated_reports import republish_restated
from periodlens.sources import read_ledger
from periodlens.sources.committed import CommitLog

FIRST, LAST = dt.date(2018, 3, 1), dt.date(2018, 3, 12)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_reports_are_published_again(spark, data_dir, scratch, folder):
    ledger = read_ledger(spark, os.path.join(data_dir, folder))
    first = B.build_report_history(ledger, ReportSpec(), FIRST, LAST, scratch, as_loaded=True)
    published = [r.asDict() for r in first.collect()]
    for day in (FIRST, LAST):
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        expected = rows(comparison_report(ledger, ReportSpec(run_date=day, known_before=midnight)))
        assert [tuple(r.values())[1:] for r in published if r["run_date"] == day] == expected

    changes = republish_restated(ledger, ReportSpec(), FIRST, LAST, scratch).collect()
    assert changes and len({r[:3] for r in changes}) == len(changes)
    table = {(r["run_date"], r["raw_week"]): r for r in published}
    columns = first.columns
    for run_date, week, figure, old, new in changes:
        row = table.setdefault((run_date, week), dict.fromkeys(columns) | {"run_date": run_date, "raw_week": week})
        assert row[figure] == old != new
        row[figure] = new
    now = B.build_report_history(ledger, ReportSpec(), FIRST, LAST, scratch)
    numbers = [name for name, kind in now.dtypes if kind == "bigint"]
    assert [[r[n] for n in numbers] for r in now.collect()] == [[table[key][n] for n in numbers] for key in sorted(table)]
    for day in (FIRST, LAST):
        assert rows(B.open_report(spark, scratch, f"report_{day - dt.timedelta(days=1)}")) == rows(comparison_report(ledger, ReportSpec(run_date=day)))

    commits = len(CommitLog(spark, f"{scratch}/_commits").records())
    assert republish_restated(ledger, ReportSpec(), FIRST, LAST, scratch).collect() == []
    assert len(CommitLog(spark, f"{scratch}/_commits").records()) == commits == 2


def test_without_late_rows_nothing_changes(spark, data_dir, scratch):
    ledger = read_ledger(spark, os.path.join(data_dir, "sf0.001"))
    prompt = ledger.fact.withColumn("loaded_at", F.col("date").cast("timestamp_ntz")).where("loaded_at is not null")
    ledger = type(ledger)(prompt, ledger.dim)
    assert republish_restated(ledger, ReportSpec(), FIRST, LAST, scratch).collect() == []
    B.build_report_history(ledger, ReportSpec(), FIRST, LAST, scratch, as_loaded=True)
    assert republish_restated(ledger, ReportSpec(), FIRST, LAST, scratch).collect() == []
