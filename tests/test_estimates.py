"""Approximate weekly statistics against exact answers computed by DuckDB."""

import datetime as dt
import math
import os
from fractions import Fraction

import pytest
from ledgers import make_ledger
from oracle import duckdb_result

from periodlens.functions.periods import ReportPeriod
from periodlens.operators.estimates import weekly_customer_net_quantiles_approx, weekly_gross_forecast
from periodlens.plans import ledger_jobs as J

QUALIFYING = """
  FROM fact_date_customer_campaign f
  JOIN dim_customer d ON d.customer_id = f.customer_id
  WHERE d.segment = 'Segment A'
    AND (f.date BETWEEN DATE '2018-01-01' AND DATE '2018-09-23'
         OR f.date BETWEEN DATE '2017-01-01' AND DATE '2017-09-23')
"""
PERIOD = "CASE WHEN f.date >= DATE '2018-01-01' THEN 'current' ELSE 'prior' END"
WEEK = "CAST(strftime(f.date, '%U') AS INT)"

EXACT_ACTIVE = f"""
SELECT {PERIOD} AS period, {WEEK} AS raw_week,
       count(DISTINCT CASE WHEN f.revenue > 0 THEN f.customer_id END) AS customers
{QUALIFYING}
GROUP BY ALL
"""

EXACT_NETS = f"""
SELECT {PERIOD} AS period, {WEEK} AS raw_week, f.customer_id, sum(f.revenue) AS net
{QUALIFYING}
GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_active_customers_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    _, exact = duckdb_result(EXACT_ACTIVE, root)
    exact = {(p, w): n for p, w, n in exact}
    got = {(r["period"], r["raw_week"]): r["customers"] for r in J.weekly_active_customers_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n == 0:
            assert got[k] == 0
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_net_quantiles_within_one_percent_rank(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    _, rows = duckdb_result(EXACT_NETS, root)
    nets = {}
    for p, w, _, net in rows:
        nets.setdefault((p, w), []).extend([] if net is None else [net])
    got = {(r["period"], r["raw_week"]): r for r in J.weekly_customer_net_quantiles_approx(spark, root).collect()}
    assert set(got) == set(nets)
    for k, values in nets.items():
        values.sort()
        n = len(values)
        r = got[k]
        assert r["n"] == n
        if n == 0:
            assert r["p50"] is r["p90"] is r["p99"] is None
            continue
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (k, col, v)
            assert min(abs(i - target) for i in ranks) <= slack, (k, col)


def test_week_without_any_net(spark):
    ledger = make_ledger(spark, [("2018-01-08", 1, None, 5, 5), ("2018-01-15", 1, 7, 5, 5)], [(1, "Segment A")])
    period = ReportPeriod.of(dt.date(2018, 2, 1))
    out = weekly_customer_net_quantiles_approx(ledger.fact, ledger.dim, "Segment A", period)
    assert sorted((r.raw_week, r.n, r.p50) for r in out.collect()) == [(1, 0, None), (2, 1, 7)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_forecast_of_large_sums(spark, ansi):
    big = 99_999_999_999_999
    rows = [("2018-01-08", 1, big, 0, 0)] * 20 + [("2017-01-03", 1, big, 0, 0)] * 30
    rows += [("2017-12-03", 1, big, 0, 0)] * 25 + [("2017-12-03", 1, 1, 0, 0)]
    ledger = make_ledger(spark, rows, [(1, "Segment A")])
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        out = weekly_gross_forecast(ledger.fact, ledger.dim, "Segment A", ReportPeriod.of(dt.date(2018, 2, 1)))
        got = {r.raw_week: r.forecast_gross for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    exact = Fraction(25 * big + 1) * 20 / 30
    assert got.pop(49) == math.floor(exact + Fraction(1, 2))
    assert set(got.values()) == {None}
