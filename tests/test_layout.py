"""The partitioned rewrite and the date-range split keep every row once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from periodlens.operators.report import ReportSpec, comparison_report
from periodlens.plans.rewrite import read_partitioned, rewrite_partitioned
from periodlens.sources import Ledger, read_ledger
from periodlens.sources.date_ranges import date_range_predicates, monthly_bounds, split_by_date_ranges


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return read_ledger(spark, os.path.join(data_dir, "odd"))


def test_rewrite_round_trip_and_replace(spark, odd, scratch):
    rewrite_partitioned(odd.fact, scratch)
    back = read_partitioned(spark, scratch)
    assert back.dtypes == odd.fact.dtypes
    assert multiset(back) == multiset(odd.fact)
    rewrite_partitioned(odd.fact, scratch)
    assert read_partitioned(spark, scratch).count() == odd.fact.count()
    folders = os.listdir(os.path.join(scratch, read_commit(spark, scratch)))
    assert "year=__HIVE_DEFAULT_PARTITION__" in folders


def read_commit(spark, root):
    from periodlens.sources.committed import CommitLog

    return CommitLog(spark, f"{root}/_commits").last()["data"]


def test_partition_pruned_report_matches(spark, odd, scratch):
    rewrite_partitioned(odd.fact, scratch)
    spec = ReportSpec()
    pruned = read_partitioned(spark, scratch, spec.period)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    got = comparison_report(Ledger(pruned, odd.dim), spec).collect()
    assert got == comparison_report(odd, spec).collect()


@pytest.mark.parametrize("n", [1, 3, 37])
def test_date_ranges_keep_every_row_once(spark, odd, n):
    bounds = monthly_bounds(dt.date(2016, 1, 1), dt.date(2019, 1, 1))[:: max(1, 36 // n)]
    assert multiset(split_by_date_ranges(odd.fact, bounds)) == multiset(odd.fact)


def test_date_range_with_limits_drops_null_dates(spark, odd):
    lo, hi = dt.date(2017, 3, 1), dt.date(2017, 6, 30)
    got = split_by_date_ranges(odd.fact, [dt.date(2017, 4, 1), dt.date(2017, 5, 1)], lo, hi)
    want = odd.fact.where(F.col("date").between(lo, hi))
    assert multiset(got) == multiset(want)
    assert all("IS NULL" not in p for p in date_range_predicates([dt.date(2017, 4, 1)], low=lo, high=hi))
