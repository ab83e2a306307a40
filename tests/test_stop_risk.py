"""Stop risks against what the ledger shows afterwards."""

import datetime as dt
import os

import pytest
from ledgers import make_ledger
from pyspark.sql import functions as F

from periodlens.operators.stop_risk import customer_stop_risk
from periodlens.sources import read_ledger

CUTOFF = dt.date(2018, 9, 23)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_who_stop_have_the_higher_risk(spark, data_dir, folder):
    fact = read_ledger(spark, os.path.join(data_dir, folder)).fact
    risks = dict(map(tuple, customer_stop_risk(fact, CUTOFF).collect()))
    paid = fact.where("revenue > 0 and customer_id is not null").select("customer_id", F.datediff("date", F.lit(CUTOFF)).alias("day")).distinct().collect()
    assert set(risks) == {r.customer_id for r in paid if r.day is not None and -90 < r.day <= 0}
    stayed = {r.customer_id for r in paid if r.day is not None and 0 < r.day <= 90}
    ranked = sorted((risk, key not in stayed) for key, risk in risks.items())
    stopped = sum(gone for _, gone in ranked)
    pairs = below = 0
    for _, gone in ranked:
        below += not gone
        pairs += below if gone else 0
    assert pairs / (stopped * (len(ranked) - stopped)) >= 0.82
    assert abs(sum(risks.values()) / len(risks) - stopped / len(risks)) < 0.1

    known = customer_stop_risk(fact.where(F.col("date") <= F.lit(CUTOFF)), CUTOFF)
    assert dict(map(tuple, known.collect())) == pytest.approx(risks, abs=1e-6)


def risks(spark, rows):
    fact = make_ledger(spark, [(str(day), c, revenue, 0, 0) for day, c, revenue in rows], []).fact
    return {row.customer_id: row.risk for row in customer_stop_risk(fact, CUTOFF).collect()}


def test_little_or_no_past(spark):
    """Ledgers made up for the test."""
    assert risks(spark, []) == {}
    assert risks(spark, [(CUTOFF, 1, 5), (CUTOFF, 2, 0), (CUTOFF, None, 5)]) == {1: 0.5}
    weekly = [(CUTOFF - dt.timedelta(days=7 * i), c, 5) for i in range(60) for c in (1, 2)]
    assert all(risk < 0.1 for risk in risks(spark, weekly).values())


def test_the_ledger_is_not_read_again_for_the_risks(spark, scratch):
    rows = [(str(CUTOFF - dt.timedelta(days=7 * i)), c, 5, 0, 0) for i in range(60) for c in (1, 2)]
    make_ledger(spark, rows, []).fact.write.parquet(f"{scratch}/fact")
    risks = customer_stop_risk(spark.read.parquet(f"{scratch}/fact"), CUTOFF)
    assert risks.count() == 2
    assert not [file for file in risks.inputFiles() if scratch in file]
