"""Daily and weekly totals for report requests.

The fact is the only large input, and one customer may hold a large share of
its rows, so fact rows are shuffled into a join on the customer key only where
the matching dimension rows are too many to broadcast.
When the matching dimension rows are few enough (counted first), they are
broadcast and the join runs inside the scan's tasks; otherwise the needed
columns of the fact are shuffled once, and adaptive execution splits the
partition of a hot customer. Either way the result is per-``(segment, date)``
totals, whose size depends on the number of segments and days only.

Report requests (one segment, run date and options each; one row for a single
report, thousands for a schedule) expand into their two periods and the days
of each period; an equi-join on ``(segment, date)`` picks each request's days,
and one aggregate forms the weekly totals of every request at once. A
NULL-measure week-0 seed per period joins the aggregate, so every period
lists week 0 whether or not it has data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.functions.calendar import sunday_week
from periodlens.functions.periods import period_columns

MEASURES = ("revenue", "cost", "datacost")

# Per-request options a report can carry.
NET_YOY_SCALE = "net_yoy_scale"  # 1: net YoY as a rounded ratio (standard layout); 100: a percentage
DIVISOR_RULE = "divisor_rule"  # 'reference' or 'calendar' daily-average divisor


def _unique(names: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def single_request(
    spark: SparkSession,
    segment: str,
    run_date: dt.date | str,
    net_yoy_scale: int = 1,
    divisor_rule: str = "reference",
) -> DataFrame:
    """A one-row request table for one report."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return spark.range(1).select(
        F.lit(segment).cast("string").alias("segment"),
        F.lit(run_date).alias("run_date"),
        F.lit(net_yoy_scale).cast("int").alias(NET_YOY_SCALE),
        F.lit(divisor_rule).alias(DIVISOR_RULE),
    )


def with_period_dates(requests: DataFrame) -> DataFrame:
    """Add the cutoffs, years and period starts of each request's run date."""
    return requests.withColumns(period_columns("run_date"))


# Matching dimension rows ((customer_id, segment) pairs) up to this count are
# broadcast; above it the fact is shuffle-joined. Set
# ``periodlens.broadcastMatchRows`` in the session to change it.
BROADCAST_MATCH_ROWS = 2_000_000


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("periodlens.broadcastMatchRows", str(BROADCAST_MATCH_ROWS)))


def matched_totals(rows: DataFrame, matches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Measure sums and row counts of the rows whose customer is in ``matches``,
    per further column of ``matches`` and per column in ``by``. A customer
    listed twice counts twice.

    The matches are counted first. Within the broadcast limit they are
    broadcast and joined to the fact rows in the scan's own tasks, so the fact
    is never shuffled and a hot customer costs nothing extra. Beyond it, each
    fact row is shuffled once, with nothing but the columns summed here, and
    adaptive execution splits the partition of a hot customer. Summing per
    customer first would move nearly as many rows, only wider and twice: most
    customers have few rows a day.
    """
    keys = [*(c for c in matches.columns if c != "customer_id"), *by]
    rows = rows.where(F.col("customer_id").isNotNull())
    sums = [F.sum(m).alias(m) for m in MEASURES]
    if matches.count() <= broadcast_limit(rows.sparkSession):
        matches = F.broadcast(matches)
    joined = rows.join(matches, "customer_id", "inner")
    return joined.groupBy(*keys).agg(*sums, F.count(F.lit(1)).alias("row_count"))


def segment_daily_totals(
    fact: DataFrame, matches: DataFrame, date_filter: Column | None = None
) -> DataFrame:
    """Per ``(segment, date)`` totals of the fact rows matched by ``matches``
    (``customer_id, segment`` pairs; a pair listed twice counts twice)."""
    rows = fact.where(F.col("date").isNotNull())
    if date_filter is not None:
        rows = rows.where(date_filter)
    return matched_totals(rows, matches, ["date"])


def request_periods(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Two rows per request, 'current' and 'prior', each with its year, first
    day, cutoff and run date. ``requests`` must have the period dates."""
    carry = _unique([*keys, "segment", NET_YOY_SCALE, DIVISOR_RULE])
    current = F.struct(
        F.lit("current").alias("period"),
        F.col("year").alias("year"),
        F.col("start").alias("start"),
        F.col("as_of").alias("as_of"),
        F.col("run_date").alias("run_date"),
    )
    prior = F.struct(
        F.lit("prior").alias("period"),
        F.col("prior_year").alias("year"),
        F.col("prior_start").alias("start"),
        F.col("prior_as_of").alias("as_of"),
        F.col("prior_run_date").alias("run_date"),
    )
    return requests.select(*carry, F.inline(F.array(current, prior)))


def period_key_columns(keys: Sequence[str]) -> list[str]:
    """Columns that identify one period of one request in weekly frames."""
    return _unique(
        [*keys, "segment", NET_YOY_SCALE, DIVISOR_RULE, "period", "year", "start", "as_of", "run_date"]
    )


def weekly_totals(daily: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weekly totals of every request period, week 0 always listed.

    One row per request period and week with data, plus week 0 with
    ``has_data`` false where the period has no week-0 data. ``gross`` is the
    sum of the three measure sums, NULL when any is NULL; ``net`` is revenue;
    ``first_date`` is the week's earliest date with data. ``daily`` may hold
    totals of its own for each request, by having ``keys`` too.
    """
    pkeys = period_key_columns(keys)
    on = ["segment", "date", *(key for key in keys if key in daily.columns)]
    days = periods.withColumn("date", F.explode(F.sequence("start", "as_of")))
    rows = days.join(daily, on, "inner").select(
        *pkeys, sunday_week("date").alias("raw_week"), "date", *MEASURES, "row_count"
    )
    seeds = periods.select(
        *pkeys,
        F.lit(0).alias("raw_week"),
        F.lit(None).cast("date").alias("date"),
        *[F.lit(None).cast(daily.schema[m].dataType).alias(m) for m in MEASURES],
        F.lit(0).cast("bigint").alias("row_count"),
    )
    # Everything after this point groups or windows within one request (and,
    # until the side-by-side pivot, within one period), so one exchange serves
    # the weekly aggregate and the per-period window; keyed by request, it
    # serves the pivot too.
    both = rows.unionByName(seeds)
    both = both.repartition(*keys) if keys else both.repartition("period")
    weekly = both.groupBy(*pkeys, "raw_week").agg(
        *[F.sum(m).alias(m) for m in MEASURES],
        F.min("date").alias("first_date"),
        F.sum("row_count").alias("row_count"),
    )
    return weekly.selectExpr(
        "*",
        "concat(lpad(CAST(raw_week AS STRING), 2, '0'), '_', CAST(year AS STRING)) AS week",
        "revenue + cost + datacost AS gross",
        "revenue AS net",
        "row_count > 0 AS has_data",
    )


def request_weekly_totals(
    fact: DataFrame,
    matches: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    date_filter: Column | None = None,
) -> DataFrame:
    """Weekly totals for every request: daily totals of the matched rows,
    picked by each request's periods and summed per week."""
    daily = segment_daily_totals(fact, matches, date_filter)
    periods = request_periods(with_period_dates(requests), keys)
    return weekly_totals(daily, periods, keys)
