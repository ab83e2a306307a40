"""Sources: other file formats give the same report, and the SQL entry point
binds its parameters as plain values."""

import datetime as dt
import os

import pytest
from ledgers import make_ledger

from periodlens.operators import report as R
from periodlens.plans.sql_entry import weekly_summary_query
from periodlens.sources import Ledger, read_ledger


@pytest.mark.parametrize("fmt", ["csv", "orc", "json"])
def test_other_formats_give_the_same_report(spark, data_dir, scratch, fmt):
    ledger = read_ledger(spark, os.path.join(data_dir, "sf0.001"))
    fact_path, dim_path = f"{scratch}/fact.{fmt}", f"{scratch}/dim.{fmt}"
    for df, path in ((ledger.fact, fact_path), (ledger.dim, dim_path)):
        # CSV writing trims surrounding spaces unless told not to.
        (
            df.write.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .format(fmt)
            .save(path)
        )
    copy = Ledger.read(spark, fact_path, dim_path, fmt)
    assert copy.fact.dtypes == ledger.fact.dtypes
    spec = R.ReportSpec()
    assert R.comparison_report(copy, spec).collect() == R.comparison_report(ledger, spec).collect()


def test_sql_entry_binds_values(spark):
    # Segment names made up for the test, two of them shaped like SQL.
    names = ["O'Brien", "x' OR '1'='1", "Segment A"]
    ledger = make_ledger(
        spark,
        [("2018-01-08", 1, 10, 1, 1), ("2018-01-08", 2, 20, 2, 2), ("2018-01-08", 3, 40, 4, 4)],
        [(1, names[0]), (2, names[1]), (3, names[2])],
    )
    ledger.fact.createOrReplaceTempView("fact_date_customer_campaign")
    ledger.dim.createOrReplaceTempView("dim_customer")
    for name, net in zip(names, (10, 20, 40)):
        out = weekly_summary_query(spark, name, dt.date(2018, 1, 1), dt.date(2018, 1, 21)).collect()
        assert [(r["raw_week"], r["net_revenue"]) for r in out] == [(0, None), (1, net)]
        via_df = R.weekly_summary(ledger, R.ReportSpec(name, dt.date(2018, 1, 22))).collect()
        assert [tuple(r) for r in out] == [tuple(r) for r in via_df]
