"""The customer bridge and the segment mix against reference SQL, and the
bridge's law: the classes' changes add up to the segment's total change."""

import os

import pytest
from ledgers import make_ledger
from oracle import assert_same
from pyspark.sql import functions as F

from periodlens.operators.ledger_sql import (
    COUNTRY_WEEKLY_SUMMARY_SQL,
    SEGMENT_YTD_SUMMARY_SQL,
    YOY_CUSTOMER_MOVEMENT_SQL,
)
from periodlens.operators.quality import ledger_quality_checks
from periodlens.operators.report_sql import SEGMENT_GROSS_SHARE_SQL
from periodlens.operators.selection import segment_matches
from periodlens.plans import ledger_jobs as J


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (J.yoy_customer_movement, YOY_CUSTOMER_MOVEMENT_SQL),
        (J.segment_gross_share, SEGMENT_GROSS_SHARE_SQL),
        (J.segment_ytd_summary, SEGMENT_YTD_SUMMARY_SQL),
        (J.country_weekly_summary, COUNTRY_WEEKLY_SUMMARY_SQL),
    ],
    ids=["movement", "share", "segment_summary", "country_weekly"],
)
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), sql, root)


def test_bridge_adds_up(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    total = J.yoy_customer_contribution(spark, root).agg(F.sum("gross_change")).first()[0]
    bridged = J.yoy_customer_movement(spark, root).agg(F.sum("gross_change")).first()[0]
    assert bridged == total


def test_invisible_characters_make_another_segment(spark):
    names = ["Segment A", " segment a\u00a0", "Segment\u200b A", "S\u00e9gment A", "Segment A\u0007", "Segment AB"]
    dim = spark.createDataFrame(list(enumerate(names)), "customer_id long, segment string")
    found = segment_matches(dim, "Segment A", collated=True).collect()
    assert sorted(r.customer_id for r in found) == [0, 1, 3]


def test_quality_checks_of_empty_tables(spark):
    ledger = make_ledger(spark, [], [])
    assert all(r[-1] == 0 for r in ledger_quality_checks(ledger.fact, ledger.dim).collect())
