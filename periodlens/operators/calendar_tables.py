"""Calendar tables derived from the ledger and from report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.functions.calendar import day_of_week, sunday_week, week_label
from periodlens.functions.periods import period_columns


def week_calendar(fact: DataFrame) -> DataFrame:
    """Every distinct ledger date with its year, Sunday-based week number,
    report week label and day of week (1 Sunday .. 7 Saturday)."""
    dates = fact.where(F.col("date").isNotNull()).select("date").distinct()
    return dates.select(
        "date",
        F.year("date").cast("int").alias("year"),
        sunday_week("date").alias("raw_week"),
        week_label(sunday_week("date"), F.year("date")).alias("week"),
        day_of_week("date").cast("int").alias("day_of_week"),
    )


def comparison_periods(runs: DataFrame) -> DataFrame:
    """Cutoff, prior cutoff, prior run date and years of every request."""
    p = period_columns("run_date")
    return runs.select(
        "run_id",
        "run_date",
        p["as_of"].alias("as_of"),
        p["year"].alias("year"),
        p["prior_as_of"].alias("prior_as_of"),
        p["prior_run_date"].alias("prior_run_date"),
        p["prior_year"].alias("prior_year"),
        F.date_format(p["as_of"], "yyyy-MM-dd").alias("as_of_text"),
    )
