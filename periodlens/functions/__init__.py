"""Column functions: the Sunday-based week calendar, report periods and the
exact rounded ratio every report metric uses."""

from periodlens.functions.calendar import day_of_week, sunday_week, week_label
from periodlens.functions.periods import ReportPeriod, period_columns
from periodlens.functions.ratios import rounded_ratio

__all__ = [
    "ReportPeriod",
    "day_of_week",
    "period_columns",
    "rounded_ratio",
    "sunday_week",
    "week_label",
]
