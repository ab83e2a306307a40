"""Calendar, ledger-check, history and customer queries against their
reference SQL."""

import os

import pytest
from oracle import assert_same

from periodlens.operators import ledger_sql as L
from periodlens.operators import report_sql as S
from periodlens.plans import ledger_jobs as J

CASES = [
    (J.week_calendar, L.WEEK_CALENDAR_SQL, None),
    (J.comparison_periods, L.COMPARISON_PERIODS_SQL, None),
    (J.segment_ytd_facts, L.SEGMENT_YTD_FACTS_SQL, None),
    (J.daily_totals, L.DAILY_TOTALS_SQL, None),
    (J.dim_duplicate_keys, L.DIM_DUPLICATE_KEYS_SQL, None),
    (J.orphan_fact_customers, L.ORPHAN_FACT_CUSTOMERS_SQL, None),
    (J.fact_duplicate_rows, L.FACT_DUPLICATE_ROWS_SQL, None),
    (J.ledger_quality_checks, L.LEDGER_QUALITY_CHECKS_SQL, None),
    (J.report_exclusions, L.REPORT_EXCLUSIONS_SQL, None),
    (J.week_coverage_gaps, L.WEEK_COVERAGE_GAPS_SQL, None),
    (J.segment_weekly_history, L.SEGMENT_WEEKLY_HISTORY_SQL, None),
    (J.all_segments_weekly_summary, S.ALL_SEGMENTS_WEEKLY_SUMMARY_SQL, None),
    (J.all_segments_report, S.ALL_SEGMENTS_REPORT_SQL, ["segment", "raw_week"]),
    (J.campaign_ytd_comparison, L.CAMPAIGN_YTD_COMPARISON_SQL, None),
    (J.yoy_customer_contribution, L.YOY_CUSTOMER_CONTRIBUTION_SQL, None),
    (J.yoy_top_decliners, L.YOY_TOP_DECLINERS_SQL, ["rank"]),
    (J.late_row_restatement, L.LATE_ROW_RESTATEMENT_SQL, None),
    (J.weekly_gross_forecast, L.WEEKLY_GROSS_FORECAST_SQL, None),
    (J.weekly_summary_sql, S.WEEKLY_SUMMARY_SQL, ["raw_week"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql, order):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    assert_same(job(spark, root), sql, root, ordered_by=order)
