"""Physical plans: one scan per input, date ranges and segment pushed to the
scan, only needed columns read, no Python in the plan."""

import os

import pytest

from periodlens.operators import report as R
from periodlens.operators.history import all_segments_report
from periodlens.sources import read_ledger


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return read_ledger(spark, os.path.join(data_dir, "sf0.01"))


@pytest.mark.parametrize(
    "build",
    [
        lambda L: R.comparison_report(L, R.ReportSpec()),
        lambda L: R.comparison_report(L, R.ReportSpec(net_yoy_scale=100, divisor_rule="calendar")),
        lambda L: all_segments_report(L.fact, L.dim, R.ReportSpec()),
    ],
    ids=["report", "corrected", "all_segments"],
)
def test_report_plan(ledger, build):
    df = build(ledger)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    final_tree = formatted.split("== Initial Plan ==")[0]
    scan_ids = [
        line.split("Scan parquet")[1].strip(" ()")
        for line in final_tree.splitlines()
        if "Scan parquet" in line
    ]
    details = {block.split(")")[0].strip("("): block for block in formatted.split("\n\n") if block.startswith("(")}
    fact_scans = [details[i] for i in scan_ids if "fact_date_customer_campaign.parquet" in details.get(i, "")]
    assert len(fact_scans) == 1, scan_ids
    fact_scan = fact_scans[0]
    assert "GreaterThanOrEqual(date,2018-01-01)" in fact_scan
    assert "LessThanOrEqual(date,2017-09-23)" in fact_scan
    assert "loaded_at" not in fact_scan.split("ReadSchema:")[1]
    assert "campaign_id" not in fact_scan.split("ReadSchema:")[1]
    for word in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert word not in text


def test_segment_pushed_to_dimension_scan(ledger):
    df = R.comparison_report(ledger, R.ReportSpec())
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    dim_scan = [s for s in formatted.split("\n\n") if "dim_customer.parquet" in s and "Scan parquet" in s]
    assert len(dim_scan) == 1
    assert "EqualTo(segment,Segment A)" in dim_scan[0]
