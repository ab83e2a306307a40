"""Approximate weekly statistics and the rest-of-year gross forecast.

The distinct-customer count uses HyperLogLog++ sketches, which merge
map-side, so no per-customer shuffle is needed; the quantiles use Spark's
approximate percentile over per-customer weekly sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.functions.calendar import sunday_week, week_label
from periodlens.functions.periods import ReportPeriod
from periodlens.operators.selection import join_matches, period_label, segment_matches
from periodlens.operators.weekly import MEASURES, segment_daily_totals

MONEY_SUM = "decimal(38,4)"
# Relative standard deviation of the distinct-count sketch; estimates stay
# well inside a 5% error.
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10000


def weekly_active_customers_approx(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod) -> DataFrame:
    """Estimated distinct customers with positive revenue per period and week
    with qualifying rows; duplicate dimension rows add no customers."""
    matches = segment_matches(dim, segment).select("customer_id")
    rows = join_matches(fact.where(period.date_filter()), matches.distinct(), "left_semi")
    year = F.when(F.col("period") == "current", F.lit(period.year)).otherwise(F.lit(period.prior_year))
    return (
        rows.groupBy(period_label(period).alias("period"), sunday_week("date").alias("raw_week"))
        .agg(
            F.approx_count_distinct(
                F.when(F.col("revenue") > 0, F.col("customer_id")), DISTINCT_RSD
            ).cast("double").alias("customers")
        )
        .select("period", "raw_week", week_label("raw_week", year).alias("week"), "customers")
    )


def weekly_customer_net_quantiles_approx(
    fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod
) -> DataFrame:
    """Per period and week with qualifying rows: the number of customers with a
    weekly net, and the approximate median, 90th and 99th percentile of those
    nets, NULL where no customer has one."""
    multiplicity = segment_matches(dim, segment).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("k")
    )
    nets = (
        join_matches(fact.where(period.date_filter()), multiplicity)
        .groupBy("customer_id", "k", period_label(period).alias("period"), sunday_week("date").alias("raw_week"))
        .agg(F.sum("revenue").alias("net"))
        .withColumn("net", (F.col("net") * F.col("k")).cast(MONEY_SUM))
    )
    q = F.percentile_approx("net", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = nets.groupBy("period", "raw_week").agg(F.count("net").alias("n"), q.alias("q"))
    return out.select(
        "period",
        "raw_week",
        F.col("n").cast("bigint").alias("n"),
        *[F.col("q")[i].cast(MONEY_SUM).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def with_scaled(df: DataFrame, name: str, amount: str, numerator: str, denominator: str) -> DataFrame:
    """Add ``name``: ``amount * numerator / denominator`` of three money sums with
    four decimals, rounded half away from zero to a whole number.

    The product can pass the 38 digits of a decimal, so the division runs as on
    paper: the upper digits of ``amount`` first, then the remainder with the
    lower nine. NULL where the denominator is 0 or anything is NULL."""
    whole = "cast(abs({}) * 10000BD as decimal(38, 0))".format
    columns = df.columns
    steps = df.selectExpr(
        "*",
        f"{whole(amount)} as _a",
        f"{whole(numerator)} as _n",
        f"nullif(cast({whole(denominator)} * 10000BD as decimal(38, 0)), 0BD) as _d",
        f"cast(signum({amount}) * signum({numerator}) * signum({denominator}) as bigint) as _sign",
    )
    steps = steps.selectExpr("*", "cast(_a div 1000000000BD as decimal(38, 0)) * _n as _upper")
    steps = steps.selectExpr(
        "*", "cast(_upper % _d as decimal(38, 0)) * 1000000000BD + (_a % 1000000000BD) * _n as _rest"
    )
    value = "(_upper div _d) * 1000000000L + (_rest div _d) + if(2BD * (_rest % _d) >= _d, 1L, 0L)"
    return steps.selectExpr(*columns, f"_sign * ({value}) as {name}")


def weekly_gross_forecast(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod) -> DataFrame:
    """Gross forecast for the weeks after the cutoff's week to the end of the
    current year: last year's whole-week gross times this year's trend.

    The trend factor is current over prior year-to-date gross, summed over the
    weeks whose gross is known in both periods. The fact is read once, over
    the current year to date and the whole prior year.
    """
    prior_year_start = period.prior_start
    prior_year_end = prior_year_start.replace(month=12, day=31)
    date = F.col("date")
    read = date.between(F.lit(period.start), F.lit(period.as_of)) | date.between(
        F.lit(prior_year_start), F.lit(prior_year_end)
    )
    daily = segment_daily_totals(fact, segment_matches(dim, segment), read)
    buckets = {
        "cur": date.between(F.lit(period.start), F.lit(period.as_of)),
        "pytd": date.between(F.lit(period.prior_start), F.lit(period.prior_as_of)),
        "pall": F.year(date) == F.lit(period.prior_year),
    }
    weekly = daily.groupBy(sunday_week("date").alias("raw_week")).agg(
        *[
            F.sum(F.when(cond, F.col(m))).alias(f"{m}_{b}")
            for b, cond in buckets.items()
            for m in MEASURES
        ]
    )
    gross = {
        b: F.col(f"revenue_{b}") + F.col(f"cost_{b}") + F.col(f"datacost_{b}") for b in buckets
    }
    weekly = weekly.select("raw_week", *[g.alias(f"gross_{b}") for b, g in gross.items()])
    both = F.col("gross_cur").isNotNull() & F.col("gross_pytd").isNotNull()
    totals = weekly.agg(
        F.sum(F.when(both, F.col("gross_cur"))).cast(MONEY_SUM).alias("trend_num"),
        F.sum(F.when(both, F.col("gross_pytd"))).cast(MONEY_SUM).alias("trend_den"),
        # At most 54 weeks, so that the weeks ahead need no second reading.
        F.map_from_entries(F.collect_list(F.struct("raw_week", F.col("gross_pall").cast(MONEY_SUM)))).alias("last_year"),
    )
    ahead = totals.select(
        "trend_num", "trend_den", "last_year", F.explode(F.sequence(F.lit(0), F.lit(53))).alias("raw_week")
    ).where(
        (F.col("raw_week") > sunday_week(F.lit(period.as_of)))
        & (F.col("raw_week") <= sunday_week(F.lit(period.start.replace(month=12, day=31))))
    )
    ahead = ahead.withColumn("prior_gross", F.try_element_at("last_year", "raw_week"))
    factor = F.col("trend_num").cast("double") / F.col("trend_den").cast("double")
    return with_scaled(ahead, "forecast_gross", "prior_gross", "trend_num", "trend_den").select(
        "raw_week",
        week_label("raw_week", F.lit(period.year)).alias("week"),
        "prior_gross",
        F.when(F.col("trend_den") != 0, factor).alias("factor"),
        "forecast_gross",
    )
