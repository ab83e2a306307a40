"""Laws the report obeys on the test tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from ledgers import shuffles_by_customer
from pyspark.sql import functions as F

from periodlens.operators import report as R
from periodlens.sources import Ledger, read_ledger

SPEC = R.ReportSpec()


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return read_ledger(spark, os.path.join(data_dir, "odd"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_repartitioning_changes_nothing(ledger):
    expected = rows(R.comparison_report(ledger, SPEC))
    shuffled = Ledger(ledger.fact.repartition(13, "loaded_at"), ledger.dim.repartition(3))
    assert rows(R.comparison_report(shuffled, SPEC)) == expected


def test_other_segments_and_later_dates_change_nothing(ledger):
    expected = rows(R.comparison_report(ledger, SPEC))
    keep = F.col("segment") == "Segment A"
    noise = ledger.fact.where(
        (F.col("date") > F.lit(dt.date(2018, 9, 23)))
        | F.col("date").between(F.lit(dt.date(2017, 9, 24)), F.lit(dt.date(2017, 12, 31)))
    )
    fewer = Ledger(ledger.fact.exceptAll(noise), ledger.dim.where(keep))
    assert rows(R.comparison_report(fewer, SPEC)) == expected


def test_weekly_net_adds_up_and_week_zero_once(ledger):
    weeks = R.weekly_totals(ledger, SPEC).groupBy("period").agg(F.sum("net").alias("net"))
    got = {r["period"]: r["net"] for r in weeks.collect()}
    matches = ledger.dim.where(F.col("segment") == "Segment A").select("customer_id")
    facts = ledger.fact.join(matches, "customer_id")
    for period, lo, hi in (("current", "2018-01-01", "2018-09-23"), ("prior", "2017-01-01", "2017-09-23")):
        total = facts.where(F.col("date").between(lo, hi)).agg(F.sum("revenue")).first()[0]
        assert Decimal(got[period]) == Decimal(total)
    padding = R.week_zero_padding(ledger, SPEC)
    assert padding.where("raw_week = 0").groupBy("period").count().where("count <> 1").count() == 0
    assert padding.where("raw_week = 0").count() == 2


def test_one_gap_removes_only_that_row(ledger):
    base = {r["raw_week"]: r for r in R.comparison_report(ledger, SPEC).collect()}
    week_10 = F.col("date").between(F.lit(dt.date(2018, 3, 11)), F.lit(dt.date(2018, 3, 17)))
    gapped = Ledger(ledger.fact.where(~week_10 | F.col("date").isNull()), ledger.dim)
    out = {r["raw_week"]: r for r in R.comparison_report(gapped, SPEC).collect()}
    assert set(base) - set(out) == {10}
    prev, cur = base[9]["gross_revenue"], base[11]["gross_revenue"]
    assert out[11]["week"] == "11_2018"
    assert out[11]["net_revenue"] == base[11]["net_revenue"]
    assert prev is not None and cur is not None


def test_shuffle_join_path_matches_reference_sql(spark, data_dir):
    from oracle import assert_same

    from periodlens.operators.report_sql import ALL_SEGMENTS_REPORT_SQL, COMPARISON_REPORT_SQL
    from periodlens.operators.history import all_segments_report

    root = os.path.join(data_dir, "odd")
    ledger = read_ledger(spark, root)
    spark.conf.set("periodlens.broadcastMatchRows", "0")
    try:
        assert_same(R.comparison_report(ledger, SPEC), COMPARISON_REPORT_SQL, root)
        assert_same(all_segments_report(ledger.fact, ledger.dim, SPEC), ALL_SEGMENTS_REPORT_SQL, root)
    finally:
        spark.conf.unset("periodlens.broadcastMatchRows")


def test_shuffle_join_moves_each_ledger_row_once(small_ledger, no_broadcasts):
    from periodlens.operators.history import segment_weekly_history

    weekly = segment_weekly_history(small_ledger.fact, small_ledger.dim)
    assert shuffles_by_customer(weekly) == 2  # the ledger and the dimension
    rows = {(row.segment, row.week): row.row_count for row in weekly.collect()}
    assert (rows["Segment A", "00_2018"], rows["Segment B", "01_2018"], sum(rows.values())) == (2, 1, 12)
