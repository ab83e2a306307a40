"""The nightly job, exports, request batches and daily schedules."""

import datetime as dt
import os

import pytest
from ledgers import shuffles_by_customer
from pyspark.sql import functions as F

from periodlens.operators.report import ReportSpec, comparison_report
from periodlens.operators.selection import requested_segment_matches
from periodlens.operators.weekly import segment_daily_totals, single_request
from periodlens.plans import batch as B
from periodlens.plans.report_job import run_report_job
from periodlens.sources import MissingColumnsError, Ledger, read_ledger, read_runs
from periodlens.sources.committed import CommitLog
from periodlens.sources.sinks import published_path, published_version, read_published


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return read_ledger(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_published_report_round_trip_and_replace(spark, ledger, scratch, fmt):
    spec = ReportSpec()
    expected = rows(comparison_report(ledger, spec))
    first = run_report_job(ledger, spec, scratch, fmt)
    assert rows(first) == expected
    name = "report_2018-09-23" + (".csv" if fmt == "csv" else "")
    v1 = published_version(spark, scratch, name)
    second = run_report_job(ledger, spec, scratch, fmt)
    assert rows(second) == expected
    v2 = published_version(spark, scratch, name)
    assert v2["seq"] == v1["seq"] + 1 and v2["data"] != v1["data"]
    assert rows(read_published(spark, scratch, name, first.schema).orderBy("raw_week")) == expected
    path = published_path(spark, scratch, name)
    assert path.endswith(f"/{name}")
    assert spark.read.format(fmt).option("header", "true").load(path).count() == len(expected)


def test_csv_has_header_and_empty_nulls(spark, ledger, scratch):
    run_report_job(ledger, ReportSpec(), scratch, "csv")
    path = published_path(spark, scratch, "report_2018-09-23.csv")
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines[0].split(",") == comparison_report(ledger, ReportSpec()).columns
    assert lines[1].startswith("0,00_2018,") and ",,," in lines[1]


def test_missing_column_fails_clearly(spark, ledger):
    with pytest.raises(MissingColumnsError, match="datacost"):
        Ledger.from_frames(ledger.fact.drop("datacost"), ledger.dim)


def test_cutoff_without_rows_publishes_week_zero(spark, ledger, scratch):
    out = rows(run_report_job(ledger, ReportSpec(run_date=dt.date(2030, 1, 8)), scratch))
    assert len(out) == 1 and out[0][0] == 0 and out[0][1] == "00_2030"


def test_request_batch_matches_single_reports(spark, data_dir, ledger, scratch):
    runs = read_runs(spark, os.path.join(data_dir, "sf0.001", "report_runs.parquet"))
    out = B.build_requested_reports(ledger, runs, scratch)
    by_run = {}
    for r in out.collect():
        by_run.setdefault(r["run_id"], []).append(tuple(r)[1:])
    requests = {r["run_id"]: r for r in runs.collect()}
    assert set(by_run) == {k for k, r in requests.items() if r["segment"] is not None}
    for run_id in (20180000006, 20180000032, 20180000211, 20180000136, 20180000174):
        r = requests[run_id]
        spec = ReportSpec(
            r["segment"], r["run_date"], r["net_yoy_scale"], r["day_count"]
        )
        assert by_run[run_id] == rows(comparison_report(ledger, spec)), run_id
    assert len(by_run[20180000211]) == 1  # unknown segment: only week 0
    rejected = read_published(spark, scratch, "rejected_requests", B.rejected_runs(runs).schema)
    assert [r["run_id"] for r in rejected.collect()] == [20180000233]


def test_history_resumes_without_rebuilding(spark, ledger, scratch):
    spec = ReportSpec()
    first, last = dt.date(2018, 1, 1), dt.date(2018, 1, 20)
    # A first run that stopped after the first nine run dates.
    B.build_report_history(ledger, spec, first, dt.date(2018, 1, 9), scratch, chunk_size=4)
    log = CommitLog(spark, f"{scratch}/_commits")
    before = log.records()
    out = B.build_report_history(ledger, spec, first, last, scratch, chunk_size=4)
    after = log.records()
    assert after[: len(before)] == before
    rebuilt = [k for rec in after[len(before):] for k in rec["reports"]]
    assert rebuilt[0] == "report_2018-01-09" and len(rebuilt) == 11
    got = {}
    for r in out.collect():
        got.setdefault(r["run_date"], []).append(tuple(r)[1:])
    assert sorted(got) == [first + dt.timedelta(days=i) for i in range(20)]
    for day in (first, dt.date(2018, 1, 2), dt.date(2018, 1, 15), last):
        assert got[day] == rows(comparison_report(ledger, ReportSpec(run_date=day))), day


def test_another_segment_in_the_same_folder_gets_its_own_reports(spark, ledger, scratch):
    day = dt.date(2018, 1, 15)
    for segment in ("Segment A", "Segment B", "Segment A"):
        spec = ReportSpec(segment=segment, run_date=day)
        out = B.build_report_history(ledger, spec, day, day, scratch)
        assert [tuple(r)[1:] for r in out.collect()] == rows(comparison_report(ledger, spec))
    assert len(CommitLog(spark, f"{scratch}/_commits").records()) == 2
    for segment in ("Segment A", "Segment B"):
        report = B.open_report(spark, scratch, "report_2018-01-14", segment=segment)
        assert rows(report) == rows(comparison_report(ledger, ReportSpec(segment=segment, run_date=day)))
    with pytest.raises(B.AmbiguousReport, match="Segment B"):
        B.open_report(spark, scratch, "report_2018-01-14")
    with pytest.raises(B.ReportNotFound, match="report_1999-01-01"):
        B.open_report(spark, scratch, "report_1999-01-01")


def test_reports_of_a_batch_are_opened_by_name_and_run_id(spark, data_dir, ledger, scratch):
    runs = read_runs(spark, os.path.join(data_dir, "sf0.001", "report_runs.parquet"))
    B.build_requested_reports(ledger, runs, scratch)
    asked = [r for r in runs.collect() if r.segment is not None]
    first = asked[0]
    name = f"report_{first.run_date - dt.timedelta(days=1)}"
    report = B.open_report(spark, f"{scratch}/requests", name, run_id=first.run_id)
    spec = ReportSpec(first.segment, first.run_date, first.net_yoy_scale, first.day_count)
    assert rows(report) == rows(comparison_report(ledger, spec))
    with pytest.raises(B.ReportNotFound):
        B.open_report(spark, f"{scratch}/requests", name, run_id=-1)


def test_runs_that_start_together_build_each_report_once(spark, ledger, scratch):
    from concurrent.futures import ThreadPoolExecutor

    day = dt.date(2018, 1, 15)
    with ThreadPoolExecutor(2) as jobs:
        results = [jobs.submit(B.build_report_history, ledger, ReportSpec(run_date=day), day, day, scratch) for _ in range(2)]
        outs = [[tuple(r)[1:] for r in job.result().collect()] for job in results]
    assert outs == [rows(comparison_report(ledger, ReportSpec(run_date=day)))] * 2
    assert len(CommitLog(spark, f"{scratch}/_commits").records()) == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_and_history_match_reference_sql(spark, data_dir, scratch, folder):
    from oracle import assert_same

    from periodlens.operators.report_sql import DAILY_REPORT_HISTORY_SQL, REPORT_REQUESTS_BATCH_SQL

    root = os.path.join(data_dir, folder)
    led = read_ledger(spark, root)
    runs = read_runs(spark, os.path.join(root, "report_runs.parquet"))
    assert_same(B.build_requested_reports(led, runs, f"{scratch}/b"), REPORT_REQUESTS_BATCH_SQL, root)
    history = B.build_report_history(led, ReportSpec(), dt.date(2018, 1, 1), dt.date(2018, 12, 31), f"{scratch}/h")
    assert_same(history, DAILY_REPORT_HISTORY_SQL, root)


def test_requested_reports_shuffle_the_ledger_once(spark, small_ledger, no_broadcasts):
    asked = [single_request(spark, segment, "2018-01-22").withColumn("run_id", F.lit(i)) for i, segment in enumerate(("Segment A", "Segment B"))]
    requests = asked[0].unionByName(asked[1])
    matches = requested_segment_matches(small_ledger.dim, requests)
    daily = segment_daily_totals(small_ledger.fact, matches)
    assert shuffles_by_customer(daily) == 2  # the ledger and the dimension
    assert daily.agg({"row_count": "sum"}).head()[0] == 12
