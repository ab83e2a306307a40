"""Reading the ledger in parallel date ranges.

A relational source is read with one JDBC query per date range, each a
partition of the resulting DataFrame. The ranges are half-open and
contiguous, the first also takes rows with a NULL date, and the last is
open-ended, so every source row lands in exactly one range however many
ranges are used; repeated rows are all kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from periodlens.sources.readers import Ledger, conform_dim, conform_fact


def date_range_predicates(
    bounds: Sequence[dt.date],
    column: str = "date",
    low: dt.date | None = None,
    high: dt.date | None = None,
) -> list[str]:
    """SQL conditions splitting rows by ``column`` at the sorted ``bounds``.

    Without ``low``/``high`` the conditions cover every row, NULL dates in the
    first range. With them, only rows with ``low <= date <= high`` are
    covered (no NULL dates).
    """
    cuts = sorted({b for b in bounds if (low is None or b > low) and (high is None or b <= high)})
    edges: list[str | None] = [None, *[f"DATE '{b.isoformat()}'" for b in cuts], None]
    preds = []
    for i in range(len(edges) - 1):
        parts = []
        if edges[i] is not None:
            parts.append(f"{column} >= {edges[i]}")
        if edges[i + 1] is not None:
            parts.append(f"{column} < {edges[i + 1]}")
        if low is not None:
            parts.append(f"{column} >= DATE '{low.isoformat()}'")
        if high is not None:
            parts.append(f"{column} <= DATE '{high.isoformat()}'")
        cond = " AND ".join(parts) if parts else "1 = 1"
        if i == 0 and low is None and high is None:
            cond = f"({cond}) OR {column} IS NULL"
        preds.append(cond)
    return preds


def monthly_bounds(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month after ``first`` up to ``last``."""
    out = []
    y, m = first.year, first.month
    while True:
        m += 1
        if m > 12:
            y, m = y + 1, 1
        day = dt.date(y, m, 1)
        if day > last:
            return out
        out.append(day)


def read_jdbc_ledger(
    spark: SparkSession,
    url: str,
    bounds: Sequence[dt.date],
    properties: dict[str, str] | None = None,
    fact_table: str = "fact_date_customer_campaign",
    dim_table: str = "dim_customer",
    low: dt.date | None = None,
    high: dt.date | None = None,
) -> Ledger:
    """The fact read in parallel date ranges and the dimension read whole,
    both conformed to the declared types."""
    props = dict(properties or {})
    fact = spark.read.jdbc(url, fact_table, predicates=date_range_predicates(bounds, low=low, high=high), properties=props)
    dim = spark.read.jdbc(url, dim_table, properties=props)
    return Ledger(conform_fact(fact), conform_dim(dim))


def split_by_date_ranges(
    fact: DataFrame,
    bounds: Sequence[dt.date],
    low: dt.date | None = None,
    high: dt.date | None = None,
) -> DataFrame:
    """The same range split over a file or table source: one filtered scan
    per range (each pruned to its own row groups), unioned."""
    parts = [fact.where(p) for p in date_range_predicates(bounds, low=low, high=high)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return conform_fact(out)
