"""The report queries against their reference SQL, on the ledger tables."""

import os

import pytest
from oracle import assert_same

from periodlens.operators import report_sql as S
from periodlens.plans import ledger_jobs as J

CASES = [
    (J.weekly_totals, S.WEEKLY_TOTALS_SQL, None),
    (J.week_zero_padding, S.WEEK_ZERO_PADDING_SQL, None),
    (J.week_day_spans, S.WEEK_DAY_SPANS_SQL, None),
    (J.weekly_summary, S.WEEKLY_SUMMARY_SQL, ["raw_week"]),
    (J.weekly_summary_prior, S.WEEKLY_SUMMARY_PRIOR_SQL, ["raw_week"]),
    (J.daily_averages, S.DAILY_AVERAGES_SQL, ["raw_week"]),
    (J.daily_averages_prior, S.DAILY_AVERAGES_PRIOR_SQL, ["raw_week"]),
    (J.daily_averages_calendar, S.DAILY_AVERAGES_CALENDAR_SQL, ["raw_week"]),
    (J.wow_growth, S.WOW_GROWTH_SQL, ["raw_week"]),
    (J.wow_growth_prior, S.WOW_GROWTH_PRIOR_SQL, ["raw_week"]),
    (J.yoy_gross_growth, S.YOY_GROSS_GROWTH_SQL, ["raw_week"]),
    (J.yoy_net_growth, S.YOY_NET_GROWTH_SQL, ["raw_week"]),
    (J.yoy_net_growth_pct, S.YOY_NET_GROWTH_PCT_SQL, ["raw_week"]),
    (J.current_year_section, S.CURRENT_YEAR_SECTION_SQL, ["raw_week"]),
    (J.prior_year_section, S.PRIOR_YEAR_SECTION_SQL, ["raw_week"]),
    (J.comparison_report, S.COMPARISON_REPORT_SQL, ["raw_week"]),
    (J.comparison_report_corrected, S.COMPARISON_REPORT_CORRECTED_SQL, ["raw_week"]),
    (J.report_as_loaded, S.REPORT_AS_LOADED_SQL, ["raw_week"]),
    (J.segment_collated_report, S.SEGMENT_COLLATED_REPORT_SQL, ["raw_week"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql, order):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    assert_same(job(spark, root), sql, root, ordered_by=order)
