"""The Sunday-based week number over every day of 1990-2030, against the C
library's %U, and the comparison periods of edge run dates."""

import datetime as dt

from pyspark.sql import functions as F

from periodlens.functions.calendar import day_of_week, sunday_week, week_label
from periodlens.functions.periods import ReportPeriod


def test_sunday_week_matches_strftime_u(spark):
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(dt.date(1990, 1, 1)), F.lit(dt.date(2030, 12, 31)))).alias("d")
    )
    got = days.select("d", sunday_week("d").alias("w"), week_label(sunday_week("d"), F.year("d")).alias("l"),
                      day_of_week("d").alias("dow")).collect()
    assert len(got) == 14975
    for r in got:
        assert r["w"] == int(r["d"].strftime("%U")), r["d"]
        assert r["l"] == r["d"].strftime("%U_%Y")
        assert r["dow"] == r["d"].isoweekday() % 7 + 1


def test_periods_of_edge_run_dates():
    p = ReportPeriod.of("2018-09-24")
    assert (p.as_of, p.year, p.prior_as_of, p.prior_run_date) == (
        dt.date(2018, 9, 23), 2018, dt.date(2017, 9, 23), dt.date(2017, 9, 24))
    p = ReportPeriod.of("2016-03-01")
    assert (p.as_of, p.prior_as_of, p.prior_run_date) == (
        dt.date(2016, 2, 29), dt.date(2015, 2, 28), dt.date(2015, 3, 1))
    p = ReportPeriod.of("2019-01-01")
    assert (p.as_of, p.year, p.start, p.prior_start) == (
        dt.date(2018, 12, 31), 2018, dt.date(2018, 1, 1), dt.date(2017, 1, 1))
