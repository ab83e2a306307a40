"""Customer, outlier and driver queries against reference SQL, and cases made up
for the test."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from ledgers import make_ledger
from oracle import assert_same
from pyspark.sql import functions as F

from periodlens.operators import customer_sql as SQL
from periodlens.operators import payer_sketches as PS
from periodlens.operators.outliers import amount_outliers, usual_sizes
from periodlens.operators.sale_segments import revenue_by_segment_at_sale, segment_change_impact
from periodlens.plans import ledger_jobs as J
from periodlens.sources.schemas import DIM_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (J.ledger_amount_outliers, SQL.AMOUNT_OUTLIERS_SQL),
        (J.customer_cohort_retention, SQL.COHORT_RETENTION_SQL),
        (J.revenue_by_segment_at_sale, SQL.REVENUE_BY_SEGMENT_AT_SALE_SQL),
        (J.segment_change_impact, SQL.SEGMENT_CHANGE_IMPACT_SQL),
        (J.yoy_drivers_all_levels, SQL.YOY_DRIVERS_SQL),
        (J.customer_revenue_concentration, SQL.REVENUE_CONCENTRATION_SQL),
    ],
    ids=["outliers", "cohorts", "segment_at_sale", "segment_changes", "drivers", "concentration"],
)
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), sql, root)


def test_usual_size_is_the_lower_median(spark):
    amounts = [None, 0, -3, 3, "0.0001", "99999999999999.9999", 5]
    fact = make_ledger(spark, [("2018-01-01", 1, a, 0, 7) for a in amounts], []).fact
    assert usual_sizes(fact) == {"revenue": Decimal(3), "datacost": Decimal(7)}
    assert usual_sizes(fact.limit(0)) == {}
    assert [(r.measure, r.amount) for r in amount_outliers(fact, 10).collect()] == [("revenue", Decimal("99999999999999.9999"))]
    assert amount_outliers(fact.limit(0)).collect() == []


def test_segment_of_the_day(spark):
    at = dt.datetime
    dim = [
        (1, "late", at(2018, 3, 5, 9)), (1, "later that day", at(2018, 3, 5, 10)), (1, "b tie", at(2018, 6, 1)),
        (1, "a tie", at(2018, 6, 1)), (1, None, at(2018, 6, 1)), (2, "first", None), (2, "second", at(2018, 3, 5)), (3, None, None),
        (5, "same", at(2018, 1, 1)), (5, "same", at(2018, 2, 1)), (5, None, at(2018, 3, 1)),
    ]
    dim = spark.createDataFrame([(c, None, s, None, t) for c, s, t in dim * 2], DIM_SCHEMA)
    days = ["2018-01-01", "2018-03-04", "2018-03-05", "2018-05-31", "2018-06-01", "2018-12-01"]
    fact = make_ledger(spark, [(day, c, 1, 1, 1) for day in days for c in (1, 2, 3, 4, None)], []).fact
    found = revenue_by_segment_at_sale(fact, dim).groupBy("segment").agg(F.sum("row_count"))
    assert dict(map(tuple, found.collect())) == {"late": 2, "later that day": 2, "a tie": 2, "first": 2, "second": 4, None: 6}

    changes = {(r.customer_id, str(r.changed_on)): tuple(r)[2:] for r in segment_change_impact(fact, dim).collect()}
    assert changes == {
        (1, "2018-03-05"): ("late", "later that day", 2, 3),
        (1, "2018-06-01"): ("later that day", "a tie", 3, 1),
        (2, "2018-03-05"): ("first", "second", 2, 3),
        (5, "2018-03-01"): ("same", None, None, None),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimated_customers_are_within_five_percent(spark, data_dir, folder):
    import duckdb

    root = os.path.join(data_dir, folder)
    rows = J.customers_any_period_approx(spark, root).collect()
    exact = duckdb.sql(f"""
      WITH f AS (SELECT DISTINCT d.segment, f.date, f.customer_id
                 FROM '{root}/fact_date_customer_campaign.parquet' f JOIN '{root}/dim_customer.parquet' d USING (customer_id)
                 WHERE f.revenue > 0)
      SELECT r.run_id, p.period, p.a, p.b, count(DISTINCT f.customer_id)
      FROM '{root}/report_runs.parquet' r,
        LATERAL (VALUES ('current', CAST(date_trunc('year', r.run_date - 1) AS DATE), CAST(r.run_date - 1 AS DATE)),
                        ('prior', CAST(date_trunc('year', r.run_date - 1) - INTERVAL 1 YEAR AS DATE),
                                  CAST((r.run_date - 1) - INTERVAL 1 YEAR AS DATE))) p(period, a, b)
      LEFT JOIN f ON f.segment = r.segment AND f.date BETWEEN p.a AND p.b
      WHERE r.segment IS NOT NULL GROUP BY ALL""").fetchall()
    exact = {row[:2]: row[2:] for row in exact}
    assert len(rows) == len(exact) > 0
    for row in rows:
        a, b, customers = exact[row.run_id, row.period]
        assert (row.from_date, row.to_date) == (a, b)
        assert abs(row.customers - customers) <= 0.05 * customers


def test_any_range_is_answered_from_the_sketches(spark):
    rows = [(f"2018-01-{1 + i % 20:02}", i % 700, i % 3, 0, 0) for i in range(5000)]
    ledger = make_ledger(spark, rows, [(i, "A") for i in range(600)] * 2)
    sketches = PS.daily_payer_sketches(ledger.fact, ledger.dim)
    asked = [("A", dt.date(2018, 1, 3), dt.date(2018, 1, 9)), ("A", dt.date(2017, 1, 1), dt.date(2017, 2, 1)), ("B", dt.date(2018, 1, 1), dt.date(2019, 1, 1))]
    found = PS.payers_in_ranges(sketches, spark.createDataFrame(asked, "segment string, from_date date, to_date date"))
    paid = {c for day, c, revenue, *_ in rows if revenue and c < 600 and "2018-01-03" <= day <= "2018-01-09"}
    estimates = {row.segment + str(row.from_date.year): row.customers for row in found.collect()}
    assert estimates == {"A2018": pytest.approx(len(paid), rel=0.05), "A2017": 0, "B2018": 0}
