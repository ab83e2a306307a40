"""The report calendar.

Weeks start on Sunday. Days before the first Sunday of a year form week 0 and
week ``n`` starts on the year's ``n``-th Sunday, so week numbers run from 0 to
53. This is neither ISO numbering nor Spark's ``weekofyear``; it equals the
C library's ``%U`` format.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(date: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(date))


def sunday_week(date: Column | str) -> Column:
    """Sunday-based week number of ``date`` within its year, 0 to 53."""
    d = _col(date)
    return F.call_function("div", F.dayofyear(d) + 7 - F.dayofweek(d), F.lit(7)).cast("int")


def week_label(raw_week: Column | str, year: Column | str) -> Column:
    """Report label ``WW_YYYY``: the week as two digits, an underscore, the year."""
    return F.concat(
        F.lpad(_col(raw_week).cast("string"), 2, "0"),
        F.lit("_"),
        _col(year).cast("string"),
    )


def wall_time(value: dt.datetime) -> Column:
    """A date and time without a zone. Built from text: a Python datetime would
    pass through the machine's time zone and the session's on its way."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
