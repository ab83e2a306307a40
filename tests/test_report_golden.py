"""The comparison report on the hand-sized ledger and its one-change variants.

Expected values were worked out by hand from the report's rules.
"""

import datetime as dt

import pytest
from ledgers import SMALL_DIM, SMALL_FACT, make_ledger

from periodlens.operators import report as R
from periodlens.operators.report import ReportSpec

SPEC = ReportSpec("Segment A", dt.date(2018, 1, 22))

EXPECTED = [
    (0, "00_2018", 210, 30, 140, 20, 67, None, None, None, None,
     "00_2017", None, None, None, None, None, None, None),
    (1, "01_2018", 400, 57, 250, 36, 63, 90, 79, 100, 2,
     "01_2017", 200, 29, 100, 14, 50, None, None),
    (2, "02_2018", 350, 50, 219, 31, 63, -13, -13, 600, None,
     "02_2017", 50, 7, 0, 0, 0, -75, -100),
    (3, "03_2018", 61, 61, 31, 31, 50, -83, -86, -86, -1,
     "03_2017", 420, 60, 210, 30, 50, 740, None),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_comparison_report_small_ledger(small_ledger):
    df = R.comparison_report(small_ledger, SPEC)
    assert df.columns == R.report_columns("_2017")
    assert rows(df) == EXPECTED


def test_report_schema_types(small_ledger):
    df = R.comparison_report(small_ledger, SPEC)
    types = dict(df.dtypes)
    assert types["raw_week"] == "int"
    assert types["week"] == "string" and types["week_2017"] == "string"
    assert all(t == "bigint" for c, t in df.dtypes if c not in ("raw_week", "week", "week_2017"))


def variant(spark, change):
    fact = [list(r) for r in SMALL_FACT]
    dim = list(SMALL_DIM)
    fact, dim = change(fact, dim)
    return make_ledger(spark, [tuple(r) for r in fact], dim)


def by_week(df):
    return {r["raw_week"]: r.asDict() for r in df.collect()}


def test_gap_variant(spark):
    ledger = variant(spark, lambda f, d: ([r for r in f if r[0] != "2018-01-14"], d))
    out = by_week(R.comparison_report(ledger, SPEC))
    assert sorted(out) == [0, 1, 3]
    assert out[3]["gross_percentage_period_over_period_growth"] == -85
    assert out[3]["net_percentage_period_over_period_growth"] == -88


def test_all_null_measure_variant(spark):
    def change(f, d):
        for r in f:
            if r[0] == "2018-01-14":
                r[3] = None
        return f, d

    out = by_week(R.comparison_report(variant(spark, change), SPEC))
    assert out[2]["gross_revenue"] is None
    assert out[2]["margin_percentage"] is None
    assert out[2]["daily_avg_gross_revenue"] is None
    assert out[2]["gross_percentage_year_over_year_growth"] is None
    assert out[3]["gross_percentage_period_over_period_growth"] is None
    assert out[2]["net_revenue"] == 219


def test_duplicate_customer_variant(spark):
    out = by_week(R.comparison_report(variant(spark, lambda f, d: (f, d + [(2, "Segment A")])), SPEC))
    assert out[0]["gross_revenue"] == 300
    assert out[2]["gross_revenue"] == 700
    assert out[3]["gross_revenue_2017"] == 700


def test_late_anchor_variant(spark):
    def change(f, d):
        for r in f:
            if r[0] == "2018-01-14":
                r[0] = "2018-01-18"
        return f, d

    out = by_week(R.comparison_report(variant(spark, change), SPEC))
    assert out[2]["daily_avg_gross_revenue"] == 88
    assert out[2]["daily_avg_net_revenue"] == 55


def test_empty_prior_year_variant(spark):
    ledger = variant(spark, lambda f, d: ([r for r in f if not r[0].startswith("2017")], d))
    out = R.comparison_report(ledger, SPEC).collect()
    assert len(out) == 4
    for r in out:
        assert r["gross_percentage_year_over_year_growth"] is None
        assert r["net_percentage_year_over_year_growth"] is None
        prior = [r[c] for c in R.report_columns("_2017")[11:]]
        if r["raw_week"] == 0:
            assert prior[0] == "00_2017" and all(v is None for v in prior[1:])
        else:
            assert all(v is None for v in prior)


def test_negative_base_variant(spark):
    def change(f, d):
        for r in f:
            if r[0] == "2018-01-14":
                r[2] = -100
        return f, d

    out = by_week(R.comparison_report(variant(spark, change), SPEC))
    assert out[2]["margin_percentage"] == -320
    assert out[3]["net_percentage_period_over_period_growth"] == -131


@pytest.mark.parametrize("scale,expected", [(1, [None, 2, None, -1]), (100, [None, 150, None, -85])])
def test_net_yoy_scale(small_ledger, scale, expected):
    spec = ReportSpec("Segment A", dt.date(2018, 1, 22), net_yoy_scale=scale)
    got = [r[0] for r in R.yoy_growth(small_ledger, spec, "net").select(
        "net_percentage_year_over_year_growth").collect()]
    assert got == expected


def test_calendar_divisor(small_ledger):
    spec = ReportSpec("Segment A", dt.date(2018, 1, 22), divisor_rule="calendar")
    got = {r["raw_week"]: r["daily_avg_gross_revenue"] for r in R.daily_averages(small_ledger, spec).collect()}
    # week 0 of 2018 has six days; the cutoff Sunday leaves one day in week 3
    assert got == {0: 35, 1: 57, 2: 50, 3: 61}
