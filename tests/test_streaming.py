"""Streaming jobs: the final tables equal the batch results, across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from periodlens.operators import landing as LD
from periodlens.operators.history import segment_weekly_history
from periodlens.operators.report import ReportSpec, comparison_report
from periodlens.plans.incremental import LandingStore
from periodlens.sources import read_landing, read_ledger
from periodlens.sources.committed import CommitLog
from periodlens.streaming.landing_ingest import read_landing_stream, start_landing_ingest
from periodlens.streaming.report_refresh import published_report, start_report_refresh
from periodlens.streaming.stop_alerts import StopAlerts, start_stop_alerts
from periodlens.streaming.weekly_totals import read_fact_stream, start_weekly_totals, stored_weekly_totals


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stage(df, time_col, folder, cuts):
    """Append the rows between consecutive cut times as one file each."""
    for lo, hi in zip(cuts, cuts[1:]):
        df.where((F.col(time_col) >= lo) & (F.col(time_col) < hi)).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return read_ledger(spark, os.path.join(data_dir, "sf0.001"))


def time_cuts(df, col, n):
    span = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    step = (span["hi"] - span["lo"]) / n
    return [span["lo"] + step * i for i in range(n)] + [span["hi"] + step]


def test_weekly_totals_stream_with_restart(spark, ledger, scratch):
    cuts = time_cuts(ledger.fact, "loaded_at", 4)
    incoming = f"{scratch}/incoming"
    stage(ledger.fact, "loaded_at", incoming, cuts[:3])
    args = (ledger.dim, f"{scratch}/table", f"{scratch}/checkpoint")
    start_weekly_totals(read_fact_stream(spark, incoming), *args).awaitTermination()
    stage(ledger.fact, "loaded_at", incoming, cuts[2:])
    # Restart from the same checkpoint: only the new files are read.
    start_weekly_totals(read_fact_stream(spark, incoming), *args).awaitTermination()
    got = stored_weekly_totals(spark, f"{scratch}/table")
    assert multiset(got) == multiset(segment_weekly_history(ledger.fact, ledger.dim))


def test_report_refresh_stream(spark, ledger, scratch):
    spec = ReportSpec()
    cuts = time_cuts(ledger.fact, "loaded_at", 3)
    incoming = f"{scratch}/incoming"
    stage(ledger.fact, "loaded_at", incoming, cuts)
    start_report_refresh(
        read_fact_stream(spark, incoming), ledger.dim, spec, f"{scratch}/state", f"{scratch}/out"
    ).awaitTermination()
    expected = comparison_report(ledger, spec)
    got = published_report(spark, spec, f"{scratch}/out", expected.schema)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]


def test_landing_stream_ingest_with_restart(spark, data_dir, scratch):
    landing = read_landing(spark, os.path.join(data_dir, "odd", "fact_landing.parquet"))
    cuts = time_cuts(landing, "received_at", 4)
    incoming = f"{scratch}/incoming"
    stage(landing, "received_at", incoming, cuts[:2])
    args = (f"{scratch}/store", f"{scratch}/checkpoint")
    start_landing_ingest(read_landing_stream(spark, incoming), *args).awaitTermination()
    stage(landing, "received_at", incoming, cuts[1:])
    start_landing_ingest(read_landing_stream(spark, incoming), *args).awaitTermination()
    store = LandingStore(spark, f"{scratch}/store")
    assert multiset(store.ledger()) == multiset(LD.parse_validate(landing))
    assert multiset(store.quarantine()) == multiset(LD.quarantine(landing))


def test_replays_feeds_and_new_checkpoints_count_once(spark, ledger, scratch):
    early, late = ledger.fact.where("loaded_at < '2017-06-01'"), ledger.fact.where("loaded_at >= '2017-06-01'")
    early.write.parquet(f"{scratch}/one")
    late.write.parquet(f"{scratch}/two")
    for feed, checkpoint in (("one", "a"), ("two", "b"), ("one", "c"), ("two", "b")):
        stream = read_fact_stream(spark, f"{scratch}/{feed}")
        start_weekly_totals(stream, ledger.dim, f"{scratch}/table", f"{scratch}/{checkpoint}").awaitTermination()
    got = stored_weekly_totals(spark, f"{scratch}/table")
    assert multiset(got) == multiset(segment_weekly_history(ledger.fact, ledger.dim))


def test_two_landing_feeds_and_a_new_checkpoint_lose_no_line(spark, data_dir, scratch):
    landing = read_landing(spark, os.path.join(data_dir, "sf0.001", "fact_landing.parquet"))
    landing.where("line_no % 2 = 0").write.parquet(f"{scratch}/one")
    landing.where("line_no % 2 = 1").write.parquet(f"{scratch}/two")
    for feed, checkpoint in (("one", "a"), ("two", "b"), ("one", "c")):
        stream = read_landing_stream(spark, f"{scratch}/{feed}")
        start_landing_ingest(stream, f"{scratch}/store", f"{scratch}/{checkpoint}").awaitTermination()
    assert multiset(LandingStore(spark, f"{scratch}/store").ledger()) == multiset(LD.parse_validate(landing))


def test_a_backlog_of_files_refreshes_the_report_once(spark, small_ledger, scratch):
    small_ledger.fact.repartition(5).write.parquet(f"{scratch}/in")
    spec = ReportSpec(run_date="2018-01-22")
    stream = read_fact_stream(spark, f"{scratch}/in", files_per_batch=None)
    start_report_refresh(stream, small_ledger.dim, spec, f"{scratch}/state", f"{scratch}/out").awaitTermination()
    expected = comparison_report(small_ledger, spec)
    assert published_report(spark, spec, f"{scratch}/out", expected.schema).collect() == expected.collect()
    assert len(CommitLog(spark, f"{scratch}/state/daily/_commits").records()) == 1


def test_a_backlog_of_extracts_is_one_load(spark, data_dir, scratch):
    landing = read_landing(spark, os.path.join(data_dir, "sf0.001", "fact_landing.parquet"))
    landing.repartition(5).write.parquet(f"{scratch}/in")
    stream = read_landing_stream(spark, f"{scratch}/in", files_per_batch=None)
    start_landing_ingest(stream, f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
    store = LandingStore(spark, f"{scratch}/store")
    assert len(store.log.records()) == 1
    assert multiset(store.ledger()) == multiset(LD.parse_validate(landing))


def test_a_backlog_of_files_is_merged_once(spark, small_ledger, scratch):
    small_ledger.fact.repartition(5).write.parquet(f"{scratch}/in")
    stream = read_fact_stream(spark, f"{scratch}/in", files_per_batch=None)
    start_weekly_totals(stream, small_ledger.dim, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    assert len(CommitLog(spark, f"{scratch}/table/_commits").records()) == 1
    assert multiset(stored_weekly_totals(spark, f"{scratch}/table")) == multiset(segment_weekly_history(small_ledger.fact, small_ledger.dim))


def test_streams_read_only_the_columns_they_sum(spark, small_ledger, scratch):
    # Campaigns are made up as texts here, which can't be read as numbers.
    small_ledger.fact.withColumn("campaign_id", F.lit("spring")).write.parquet(f"{scratch}/in")
    stream, dim = read_fact_stream(spark, f"{scratch}/in", files_per_batch=None), small_ledger.dim
    start_weekly_totals(stream, dim, f"{scratch}/table", f"{scratch}/weekly").awaitTermination()
    start_report_refresh(stream, dim, ReportSpec(), f"{scratch}/state", f"{scratch}/out").awaitTermination()
    start_stop_alerts(stream, StopAlerts(spark, f"{scratch}/alerts"), f"{scratch}/stops").awaitTermination()
    assert multiset(stored_weekly_totals(spark, f"{scratch}/table")) == multiset(segment_weekly_history(small_ledger.fact, dim))
