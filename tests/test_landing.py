"""Parsing raw extract lines: against reference SQL and on made-up lines."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from oracle import assert_same

from periodlens.operators import landing as LD
from periodlens.operators.landing_sql import LANDING_PARSE_VALIDATE_SQL, LANDING_QUARANTINE_SQL
from periodlens.plans import ledger_jobs as J
from periodlens.sources.schemas import LANDING_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(J.landing_parse_validate, LANDING_PARSE_VALIDATE_SQL), (J.landing_quarantine, LANDING_QUARANTINE_SQL)],
    ids=["parse_validate", "quarantine"],
)
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    assert_same(job(spark, os.path.join(data_dir, folder)), sql, os.path.join(data_dir, folder))


T0 = dt.datetime(2018, 8, 1, 2, 0)
T1 = dt.datetime(2018, 9, 1, 2, 0)

# Made-up extract lines, one fault (or none) each.
LINES = [
    ("a.csv", 2, T0, " 2018-08-01 ", " 0042 ", "", "1.5", " -2 ", "0.1234", None),
    ("a.csv", 2, T1, " 2018-08-01 ", " 0042 ", "", "1.5", " -2 ", "0.1234", None),
    ("a.csv", 3, T0, "2018-02-30", "1", "", "", "", "", "bad_date"),
    ("a.csv", 4, T0, "2018/08/01", "1", "", "", "", "", "bad_date"),
    ("a.csv", 5, T0, "2018-08-01", "C-1", "", "", "", "", "bad_customer"),
    ("a.csv", 6, T0, "2018-08-01", "9223372036854775808", "", "", "", "", "bad_customer"),
    ("a.csv", 7, T0, "2018-08-01", "1", "1.0", "", "", "", "bad_campaign"),
    ("a.csv", 8, T0, "2018-08-01", "1", "", "1,000.5", "", "", "bad_revenue"),
    ("a.csv", 9, T0, "2018-08-01", "1", "", "1.5", "1e3", "", "bad_cost"),
    ("a.csv", 10, T0, "2018-08-01", "1", "", "1.5", "2", "0.12345", "bad_datacost"),
    ("a.csv", 11, T0, "2018-08-01", "1", "", "123456789012345", "", "", "bad_revenue"),
    ("a.csv", 12, T0, "2018-08-01", "1", "7", "12345678901234.5678", "n/a", "", "bad_cost"),
    ("a.csv", 13, T0, " 2018-08-01 ", "1", "", "", "", "", None),
]


def test_made_up_lines(spark):
    df = spark.createDataFrame([r[:-1] for r in LINES], LANDING_SCHEMA)
    valid = {(r["source_file"], r["line_no"]): r for r in LD.parse_validate(df).collect()}
    bad = {(r["source_file"], r["line_no"]): r["reason"] for r in LD.quarantine(df).collect()}
    expected_bad = {(r[0], r[1]): r[-1] for r in LINES if r[-1]}
    assert bad == expected_bad
    assert set(valid) == {("a.csv", 2), ("a.csv", 13)}
    two = valid[("a.csv", 2)]
    assert two["received_at"] == T0
    assert two["customer_id"] == 42 and two["campaign_id"] is None
    assert two["revenue"] == Decimal("1.5") and two["cost"] == Decimal("-2")
    assert two["datacost"] == Decimal("0.1234")
