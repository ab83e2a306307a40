"""Extract files to a published report: reruns, stops and withdrawals. The lines
are those of the odd tables, with every kind of fault."""

import datetime as dt
import os

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from periodlens.operators import landing as LD
from periodlens.operators.landing_sql import EXTRACT_WITHDRAWAL_SQL, EXTRACTS_TO_REPORT_SQL
from periodlens.operators.report import ReportSpec, comparison_report
from periodlens.plans import extract_report as ER
from periodlens.plans.incremental import LandingStore, load_landing
from periodlens.sources import read_landing, read_ledger
from periodlens.sources.committed import CommitLog

SPEC = ReportSpec()


def rows(df):
    return [tuple(r) for r in df.collect()]


def state(store):
    return [sorted(rows(part), key=repr) for part in (store.ledger(), store.quarantine())]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    return read_ledger(spark, root), read_landing(spark, f"{root}/fact_landing.parquet")


def expected(ledger, landing):
    """The report over the ledger's rows and every valid line."""
    return rows(comparison_report(ER.with_loaded_lines(ledger, LD.parse_validate(landing)), SPEC))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(ER.extracts_to_report, EXTRACTS_TO_REPORT_SQL), (ER.extract_withdrawal, EXTRACT_WITHDRAWAL_SQL)],
    ids=["loaded", "withdrawn"],
)
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), sql, root)


def test_runs_over_the_same_files_change_nothing(spark, tables, scratch):
    ledger, landing = tables
    early = landing.where(F.col("received_at") < F.lit(dt.datetime(2018, 9, 15)).cast("timestamp_ntz"))
    assert rows(ER.report_on_extracts(ledger, early, SPEC, scratch)) == expected(ledger, early)
    whole = rows(ER.report_on_extracts(ledger, landing, SPEC, scratch))
    assert whole == expected(ledger, landing) != expected(ledger, early)
    store = LandingStore(spark, scratch)
    assert state(store) == [sorted(rows(part(landing)), key=repr) for part in (LD.parse_validate, LD.quarantine)]
    commits = len(store.log.records())
    assert rows(ER.report_on_extracts(ledger, landing, SPEC, scratch)) == whole
    assert len(store.log.records()) == commits == 2


def test_without_valid_lines_the_report_is_that_of_the_ledger(spark, tables, scratch):
    ledger, landing = tables
    bad = landing.withColumn("date_text", F.lit("soon"))
    assert rows(ER.report_on_extracts(ledger, bad, SPEC, scratch)) == rows(comparison_report(ledger, SPEC))


def test_a_stopped_run_leaves_the_old_state(spark, tables, scratch, monkeypatch):
    ledger, landing = tables
    some = landing.where("source_file < 'm' or line_no < 100")
    before = rows(ER.report_on_extracts(ledger, some, SPEC, scratch))
    store = LandingStore(spark, scratch)
    held = state(store)

    def stop(self, last, record):
        raise InterruptedError

    files = landing.select("source_file").distinct()
    monkeypatch.setattr(CommitLog, "append_after", stop)
    for change in (
        lambda: ER.report_on_extracts(ledger, landing.withColumn("received_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz")), SPEC, scratch),
        lambda: ER.withdraw_extracts(ledger, files, SPEC, scratch),
    ):
        with pytest.raises(InterruptedError):
            change()
        assert state(store) == held and rows(ER.current_report(store, SPEC)) == before


def test_withdrawn_files_were_never_there(spark, tables, scratch):
    ledger, landing = tables
    ER.report_on_extracts(ledger, landing, SPEC, scratch)
    files = ER.latest_new_files(landing, SPEC.run_date)
    assert files.count() > 0
    others = landing.join(files, "source_file", "left_anti").select(landing.columns)
    left = rows(ER.withdraw_extracts(ledger, files, SPEC, scratch))
    store = LandingStore(spark, scratch)
    assert left == expected(ledger, others)
    held = [sorted(rows(part(others)), key=repr) for part in (LD.parse_validate, LD.quarantine)]
    assert state(store) == held
    commits = len(store.log.records())
    ER.withdraw_extracts(ledger, files, SPEC, scratch)
    load_landing(landing, scratch)  # the old deliveries are done
    assert state(store) == held and len(store.log.records()) == commits

    again = landing.join(files, "source_file", "left_semi").select(landing.columns)
    again = again.withColumn("received_at", F.lit(dt.datetime(2019, 5, 1)).cast("timestamp_ntz")).distinct()
    report = rows(ER.report_on_extracts(ledger, again, SPEC, scratch))
    assert report == expected(ledger, others.unionByName(again))
    assert store.ledger().count() == LD.parse_validate(landing).count()
