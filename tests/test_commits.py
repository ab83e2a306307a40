"""Commits of racing writers, and time limits in sessions of any time zone."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from ledgers import make_ledger

from periodlens.functions.periods import ReportPeriod
from periodlens.operators.report import ReportSpec, comparison_report
from periodlens.operators.restatement import late_row_restatement
from periodlens.plans.incremental import HISTORY_SCHEMA, upsert_weekly
from periodlens.sources import committed
from periodlens.sources.committed import CommitConflict, CommitLog, SnapshotTable


def test_only_one_successor(spark, scratch):
    log = CommitLog(spark, f"{scratch}/log")
    first = log.append({"by": "a"})
    log.append_after(first, {"by": "b"})
    with pytest.raises(CommitConflict):
        log.append_after(first, {"by": "c"})
    assert [r["by"] for r in log.records()] == ["a", "b"]


def test_a_stalled_writer_commits_nothing(spark, scratch, monkeypatch):
    """One writer pauses between writing its record and committing it, however
    long; the next one isn't held up, and the first is told when it goes on."""
    log = CommitLog(spark, f"{scratch}/log")
    first = log.append({"by": "a"})
    link = committed.os.link

    def stall(source, target):
        monkeypatch.setattr(committed.os, "link", link)
        assert log.append_after(first, {"by": "b"})["seq"] == 2
        link(source, target)

    monkeypatch.setattr(committed.os, "link", stall)
    with pytest.raises(CommitConflict):
        log.append_after(first, {"by": "c"})
    assert [r["by"] for r in log.records()] == ["a", "b"]


def test_racing_writers_lose_nothing(spark, scratch):
    log = CommitLog(spark, f"{scratch}/log")
    with ThreadPoolExecutor(4) as writers:
        list(writers.map(lambda n: log.append({"n": n}), range(12)))
    records = log.records()
    assert sorted(r["n"] for r in records) == list(range(12))
    assert [r["seq"] for r in records] == list(range(1, 13))


def test_pages_repeat_all_records(spark, scratch, monkeypatch):
    """With a page every three commits, racing writers still lose nothing, and a
    page that was never written is made up for by the next one."""
    monkeypatch.setattr(committed, "PAGE", 3)
    log = CommitLog(spark, f"{scratch}/log")
    with ThreadPoolExecutor(4) as writers:
        list(writers.map(lambda n: log.append({"n": n}), range(7)))
    assert sorted(log._read(log.pages)) == [1, 2, 3, 4, 5, 6]
    monkeypatch.setattr(committed, "PAGE", 100)
    for n in range(7, 11):
        log.append({"n": n})
    monkeypatch.setattr(committed, "PAGE", 3)
    log.append({"n": 11})
    assert sorted(log._read(log.pages)) == list(range(1, 13))
    assert sorted(log._read(log.folder, after=10)) == [11, 12]
    assert sorted(r["n"] for r in log.records()) == list(range(12))


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo", "UTC"])
def test_time_limits_do_not_depend_on_the_zone(spark, scratch, zone):
    """Rows of the small ledger are loaded at midnight, 1 January 2019."""
    ledger = make_ledger(spark, [("2018-01-08", 1, 5, 5, 5)], [(1, "Segment A")])
    limits = [dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 1)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        nets = []
        for limit in limits:
            report = comparison_report(ledger, ReportSpec(run_date=dt.date(2018, 2, 1), known_before=limit))
            nets.append(report.where("raw_week = 1").count())
        period = ReportPeriod.of(dt.date(2018, 2, 1))
        late = [late_row_restatement(ledger.fact, ledger.dim, "Segment A", period, k).head().late_rows for k in limits]
        upsert_weekly(ledger.fact, ledger.dim, scratch, limits[0] - dt.timedelta(seconds=1))
        stored = [SnapshotTable(spark, scratch, HISTORY_SCHEMA).read().count()]
        upsert_weekly(ledger.fact, ledger.dim, scratch, limits[0])
        stored.append(SnapshotTable(spark, scratch, HISTORY_SCHEMA).read().count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (nets, late, stored) == ([0, 1], [1, 0], [0, 1])
