"""Random small ledgers, made up by Hypothesis, against the reference SQL."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from oracle import assert_same

from periodlens.operators import report as R
from periodlens.operators.report_sql import COMPARISON_REPORT_CORRECTED_SQL, COMPARISON_REPORT_SQL
from periodlens.sources import read_ledger
from periodlens.sources.schemas import DIM_SCHEMA, FACT_SCHEMA

days = st.one_of(
    st.dates(dt.date(2017, 1, 1), dt.date(2017, 10, 31)),
    st.dates(dt.date(2018, 1, 1), dt.date(2018, 10, 31)),
    st.none(),
)
money = st.one_of(
    st.none(),
    st.just(Decimal("0")),
    st.decimals(min_value=-500, max_value=5000, places=4, allow_nan=False, allow_infinity=False),
)
fact_rows = st.lists(
    st.tuples(days, st.integers(1, 7), money, money, money), min_size=0, max_size=60
)
dim_rows = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["Segment A", "Segment B", "segment a", None])),
    min_size=1,
    max_size=10,
)


def write_ledger(spark, folder, facts, dims):
    loaded = dt.datetime(2018, 9, 1)
    fact = spark.createDataFrame([(d, c, None, r, co, dc, loaded) for d, c, r, co, dc in facts], FACT_SCHEMA)
    dim = spark.createDataFrame([(c, None, s, None, None) for c, s in dims], DIM_SCHEMA)
    fact.coalesce(1).write.parquet(os.path.join(folder, "fact_date_customer_campaign.parquet"))
    dim.coalesce(1).write.parquet(os.path.join(folder, "dim_customer.parquet"))


@settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
)
@given(facts=fact_rows, dims=dim_rows, corrected=st.booleans())
def test_random_ledger_report_matches_sql(spark, facts, dims, corrected):
    folder = tempfile.mkdtemp(prefix="periodlens-random-")
    write_ledger(spark, folder, facts, dims)
    ledger = read_ledger(spark, folder)
    if corrected:
        spec, sql = R.ReportSpec(net_yoy_scale=100, divisor_rule="calendar"), COMPARISON_REPORT_CORRECTED_SQL
    else:
        spec, sql = R.ReportSpec(), COMPARISON_REPORT_SQL
    assert_same(R.comparison_report(ledger, spec), sql, folder, ordered_by=["raw_week"])
