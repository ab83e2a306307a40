"""Incremental loads: any batching, reruns and stopped runs give the same
final tables."""

import datetime as dt
import os

import pytest
from ledgers import shuffles_by_customer
from pyspark.sql import functions as F

from periodlens.operators import landing as LD
from periodlens.operators.history import segment_weekly_history
from periodlens.plans import incremental as INC
from periodlens.sources import read_landing, read_ledger
from periodlens.sources.committed import CommitLog, SnapshotTable


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    return read_landing(spark, os.path.join(data_dir, "odd", "fact_landing.parquet"))


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return read_ledger(spark, os.path.join(data_dir, "sf0.001"))


class Stop(Exception):
    pass


def test_landing_load_in_batches_with_rerun_and_stop(spark, landing, scratch, monkeypatch):
    cuts = [dt.datetime(2018, 9, 1), dt.datetime(2018, 11, 1)]
    INC.load_landing(landing, scratch, cuts[0])
    INC.load_landing(landing, scratch, cuts[0])  # rerun of the same batch: nothing new
    store = INC.LandingStore(spark, scratch)
    commits = len(store.log.records())
    assert commits == 1

    real_append = CommitLog.append_after

    def stop_before_commit(self, last, record):
        raise Stop()

    monkeypatch.setattr(CommitLog, "append_after", stop_before_commit)
    with pytest.raises(Stop):
        INC.load_landing(landing, scratch, cuts[1])
    monkeypatch.setattr(CommitLog, "append_after", real_append)
    assert len(store.log.records()) == commits  # the stopped run left no trace

    INC.load_landing(landing, scratch, cuts[1])
    INC.load_landing(landing, scratch)
    INC.load_landing(landing, scratch)
    assert multiset(store.ledger()) == multiset(LD.parse_validate(landing))
    assert multiset(store.quarantine()) == multiset(LD.quarantine(landing))
    keys = store.ledger().groupBy("source_file", "line_no").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_a_part_of_a_delivery_does_not_stand_for_all_of_it(spark, landing, scratch):
    """A stream takes some lines of each delivery; a scheduled run finds the rest."""
    store = INC.LandingStore(spark, scratch)
    store.load(landing.where("line_no % 2 = 0"), whole_deliveries=False)
    assert store.ledger().count() < LD.parse_validate(landing).count()
    INC.load_landing(landing, scratch)
    assert multiset(store.ledger()) == multiset(LD.parse_validate(landing))
    assert INC.load_landing(landing, scratch) is None


def test_a_small_load_writes_few_files(spark, scratch):
    # Extract lines made up for the test, the last one without a customer.
    lines = spark.range(2, 402).repartition(3).selectExpr(
        "'extracts/a.csv' AS source_file", "id AS line_no", "TIMESTAMP_NTZ '2018-07-02 03:00:00' AS received_at",
        "'2018-07-01' AS date_text", "IF(id = 401, '', ' 7 ') AS customer_text", "'' AS campaign_text",
        "'1.5' AS revenue_text", "'2' AS cost_text", "CAST(NULL AS STRING) AS datacost_text",
    )
    store = INC.LandingStore(spark, scratch)
    store.load(lines)
    assert store.ledger().count() == 399 and store.quarantine().count() == 1
    assert len(store.ledger().inputFiles()) == len(store.quarantine().inputFiles()) == 1
    assert store.load(lines) is None


def test_weekly_upsert_runs_reruns_and_stops(spark, ledger, scratch, monkeypatch):
    runs = [dt.datetime(2016, 7, 1), dt.datetime(2017, 3, 1), dt.datetime(2018, 1, 1)]
    for t in runs:
        INC.upsert_weekly(ledger.fact, ledger.dim, scratch, t)
    table = SnapshotTable(spark, scratch, INC.HISTORY_SCHEMA)
    before = table.latest()
    assert INC.upsert_weekly(ledger.fact, ledger.dim, scratch, runs[-1]) == before

    def stop(self, last, record):
        raise Stop()

    monkeypatch.setattr(CommitLog, "append_after", stop)
    with pytest.raises(Stop):
        INC.upsert_weekly(ledger.fact, ledger.dim, scratch, dt.datetime(2030, 1, 1))
    monkeypatch.undo()
    assert table.latest() == before

    INC.upsert_weekly(ledger.fact, ledger.dim, scratch, dt.datetime(2030, 1, 1))
    assert table.latest()["high_water_mark"] == "2030-01-01T00:00:00"
    assert multiset(table.read()) == multiset(segment_weekly_history(ledger.fact, ledger.dim))


def test_new_rows_are_shuffled_once_into_a_large_dimension(small_ledger, no_broadcasts):
    weeks = segment_weekly_history(small_ledger.fact, small_ledger.dim)
    merged = INC.merge_weekly(weeks, segment_weekly_history(small_ledger.fact.where("loaded_at > '2018-01-01'"), small_ledger.dim))
    assert shuffles_by_customer(weeks) == 2 and shuffles_by_customer(merged) == 4
    assert merged.agg({"row_count": "sum"}).head()[0] == 24
