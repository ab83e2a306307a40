"""Report metrics on weekly totals.

All metrics come from the unrounded weekly sums and are rounded once, with
:func:`periodlens.functions.rounded_ratio`:

* margin: ``100 * net / gross``;
* daily averages: weekly total over a day divisor. The reference divisor is
  ``min(7, run_date - first_date)``: the days from the week's first date with
  data to seven days later, capped at the period's run date. The calendar
  divisor is the number of days of the Sunday-to-Saturday week between
  1 January and the cutoff;
* week-over-week growth: ``100 * (x - p) / p`` against the nearest earlier week
  with data of the same period. Missing weeks are skipped, the padded week 0
  is not a week with data, and growth never crosses into the other year;
* year-over-year growth: ``100 * (c - p) / p`` for gross, and
  ``scale * (c - p) / p`` for net, where scale 1 gives the standard
  layout's ratio and 100 a percentage.

Windows are partitioned by request and period, so each holds at most 54 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.functions.ratios import rounded_ratio_sql
from periodlens.operators.weekly import DIVISOR_RULE, NET_YOY_SCALE, _unique

# Per-period metric columns, in report order.
PERIOD_METRICS = (
    "week",
    "gross_revenue",
    "daily_avg_gross_revenue",
    "net_revenue",
    "daily_avg_net_revenue",
    "margin_percentage",
    "gross_percentage_period_over_period_growth",
    "net_percentage_period_over_period_growth",
)
YOY_METRICS = ("gross_percentage_year_over_year_growth", "net_percentage_year_over_year_growth")


REFERENCE_DAY_COUNT = "least(7, datediff(run_date, first_date))"
_SUNDAY = "date_sub(first_date, dayofweek(first_date) - 1)"
CALENDAR_DAY_COUNT = (
    f"datediff(least(date_add({_SUNDAY}, 6), as_of), greatest({_SUNDAY}, start)) + 1"
)


def growth_sql(current: str, previous: str, scale: str = "100BD") -> str:
    """SQL for ``scale * (current - previous) / previous``, rounded."""
    return rounded_ratio_sql(f"{scale} * ({current} - {previous})", previous)


def week_metrics(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add every per-period metric to a weekly totals frame."""
    # The only week without data is a padded week 0, which sorts first, so
    # the previous row within the period is the previous week with data.
    part = ", ".join(f"`{c}`" for c in _unique([*keys, "period"]))
    data_rows = f"OVER (PARTITION BY {part} ORDER BY raw_week)"
    staged = weekly.selectExpr(
        "*",
        f"{REFERENCE_DAY_COUNT} AS reference_day_count",
        f"{CALENDAR_DAY_COUNT} AS calendar_day_count",
        f"lag(gross) {data_rows} AS prev_gross",
        f"lag(net) {data_rows} AS prev_net",
    )
    return staged.selectExpr(
        "*",
        "CAST(round(gross, 0) AS BIGINT) AS gross_revenue",
        "CAST(round(net, 0) AS BIGINT) AS net_revenue",
        f"{rounded_ratio_sql('100BD * net', 'gross')} AS margin_percentage",
        f"CASE WHEN {DIVISOR_RULE} = 'calendar' THEN calendar_day_count"
        " ELSE reference_day_count END AS day_divisor",
    ).selectExpr(
        "*",
        f"{rounded_ratio_sql('gross', 'day_divisor')} AS daily_avg_gross_revenue",
        f"{rounded_ratio_sql('net', 'day_divisor')} AS daily_avg_net_revenue",
        f"{growth_sql('gross', 'prev_gross')} AS gross_percentage_period_over_period_growth",
        f"{growth_sql('net', 'prev_net')} AS net_percentage_period_over_period_growth",
    )


def side_by_side(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per request and week number, the current and the prior period's
    values next to each other, with year-over-year growth.

    Values of the prior period carry the suffix ``_prior``; ``has_current`` and
    ``has_prior`` tell whether each period lists the week (week 0 always), and
    ``has_data``/``has_data_prior`` whether it has data there. Conditional
    aggregation replaces a self-join, so the weekly frame is computed once.
    Labels are rebuilt from the integer year afterwards, so the aggregate holds
    fixed-width values only and runs as a hash aggregate.
    """
    per_period = [c for c in PERIOD_METRICS if c != "week"] + ["gross", "net", "has_data", "year"]
    request_cols = [c for c in (NET_YOY_SCALE, "run_date") if c not in keys]
    aggs = []
    for c in per_period:
        aggs.append(F.expr(f"max(CASE WHEN period = 'current' THEN `{c}` END) AS `{c}`"))
        aggs.append(F.expr(f"max(CASE WHEN period = 'prior' THEN `{c}` END) AS `{c}_prior`"))
    aggs += [F.expr(f"max(CASE WHEN period = 'current' THEN `{c}` END) AS `{c}`") for c in request_cols]
    aggs += [
        F.expr("max(period = 'current') AS has_current"),
        F.expr("max(period = 'prior') AS has_prior"),
    ]
    wide = metrics.groupBy(*keys, "raw_week").agg(*aggs)
    label = "concat(lpad(CAST(raw_week AS STRING), 2, '0'), '_', CAST({} AS STRING))"
    return wide.selectExpr(
        "*",
        f"{label.format('year')} AS week",
        f"{label.format('year_prior')} AS week_prior",
        f"{growth_sql('gross', 'gross_prior')} AS gross_percentage_year_over_year_growth",
        f"{growth_sql('net', 'net_prior', f'CAST({NET_YOY_SCALE} AS DECIMAL(3,0))')}"
        " AS net_percentage_year_over_year_growth",
    )
