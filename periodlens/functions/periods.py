"""Comparison periods.

A report run on ``run_date`` covers data up to the day before, the cutoff
``as_of``. The current period runs from 1 January of the cutoff's year through
the cutoff, so a run on 1 January reports the whole year just ended. The prior
period stops at the same calendar date one year earlier; a 29 February cutoff
becomes 28 February. Each period's own run date is its cutoff plus one day,
which caps the daily-average divisor.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one_year_back(day: dt.date) -> dt.date:
    if day.month == 2 and day.day == 29:
        return dt.date(day.year - 1, 2, 28)
    return day.replace(year=day.year - 1)


@dataclass(frozen=True)
class ReportPeriod:
    """The dates of one report run, computed once on the driver as literals."""

    run_date: dt.date

    @classmethod
    def of(cls, run_date: dt.date | str) -> ReportPeriod:
        if isinstance(run_date, str):
            run_date = dt.date.fromisoformat(run_date)
        return cls(run_date)

    @property
    def as_of(self) -> dt.date:
        return self.run_date - dt.timedelta(days=1)

    @property
    def year(self) -> int:
        return self.as_of.year

    @property
    def start(self) -> dt.date:
        return dt.date(self.year, 1, 1)

    @property
    def prior_as_of(self) -> dt.date:
        return _one_year_back(self.as_of)

    @property
    def prior_run_date(self) -> dt.date:
        return self.prior_as_of + dt.timedelta(days=1)

    @property
    def prior_year(self) -> int:
        return self.year - 1

    @property
    def prior_start(self) -> dt.date:
        return dt.date(self.prior_year, 1, 1)

    @property
    def as_of_text(self) -> str:
        return self.as_of.isoformat()

    def date_filter(self, date: Column | str = "date") -> Column:
        """Both year-to-date ranges as an OR of two ranges, which Parquet and
        JDBC sources evaluate at the scan."""
        d = F.col(date) if isinstance(date, str) else date
        return d.between(F.lit(self.start), F.lit(self.as_of)) | d.between(
            F.lit(self.prior_start), F.lit(self.prior_as_of)
        )


def period_columns(run_date: Column | str) -> dict[str, Column]:
    """The same dates as :class:`ReportPeriod`, as expressions over a column of
    run dates, for tables holding many requests."""
    rd = F.col(run_date) if isinstance(run_date, str) else run_date
    as_of = F.date_sub(rd, 1)
    prior_as_of = F.add_months(as_of, -12)
    year = F.year(as_of)
    return {
        "as_of": as_of,
        "year": year.cast("int"),
        "start": F.make_date(year, F.lit(1), F.lit(1)),
        "prior_as_of": prior_as_of,
        "prior_run_date": F.date_add(prior_as_of, 1),
        "prior_year": (year - 1).cast("int"),
        "prior_start": F.make_date(year - 1, F.lit(1), F.lit(1)),
    }
