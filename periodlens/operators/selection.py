"""Which dimension rows a report counts, and the qualifying fact rows.

A fact row counts once for every dimension row with its ``customer_id`` whose
segment matches the report's segment. The dimension is not assumed unique:
a key listed twice doubles its facts, exactly as an inner join does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodlens.functions.periods import ReportPeriod
from periodlens.operators.weekly import broadcast_limit

# Leading and trailing white space, including the no-break space and the other
# Unicode space characters.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Collation that ignores case and accents and treats compatibility variants
# (a no-break space and a plain space, say) alike.
LOOSE_COLLATION = "UNICODE_CI_AI"
# Control and format characters, such as a zero-width space. The collation skips
# them; a visible stand-in makes texts with and without them differ.
_INVISIBLE = r"[\p{Cc}\p{Cf}]"


def trimmed(text: Column) -> Column:
    """``text`` without white space at its ends, no-break spaces included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def _comparable(segment: Column) -> Column:
    return F.regexp_replace(trimmed(segment), _INVISIBLE, "\N{WHITE SQUARE}")


def loose_segment(segment: Column) -> Column:
    """A segment text for loose comparison: trimmed of white space and
    collated to ignore case and accents."""
    return F.collate(_comparable(segment), LOOSE_COLLATION)


def segment_matches(dim: DataFrame, segment: str, collated: bool = False) -> DataFrame:
    """Dimension rows matching ``segment``, as ``(customer_id, segment)``.

    Exact by default: case, spaces and Unicode form matter. With
    ``collated=True`` texts match regardless of case, accents and surrounding
    white space. NULL never matches. The output's ``segment`` is the requested
    text, so every match joins back to its request.
    """
    if collated:
        target = _comparable(F.lit(segment))
        cond = loose_segment(F.col("segment")) == target
    else:
        cond = F.col("segment") == F.lit(segment)
    return dim.where(cond & F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit(segment).alias("segment")
    )


def all_segment_matches(dim: DataFrame) -> DataFrame:
    """Every dimension row with a non-NULL segment, each under its exact text."""
    return dim.where(F.col("segment").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", "segment"
    )


def requested_segment_matches(dim: DataFrame, requests: DataFrame) -> DataFrame:
    """Dimension rows whose exact segment text some request names."""
    wanted = requests.where(F.col("segment").isNotNull()).select("segment").distinct()
    return all_segment_matches(dim).join(wanted, "segment", "left_semi").select(
        "customer_id", "segment"
    )


def join_matches(rows: DataFrame, matches: DataFrame, how: str = "inner") -> DataFrame:
    """Join fact rows to matching dimension rows on ``customer_id``.

    The matches are counted first; within the broadcast limit they are
    broadcast, so fact rows are never shuffled and a customer holding a large
    share of them costs nothing extra. Beyond it a shuffle join runs, where
    adaptive execution splits a skewed partition.
    """
    if matches.count() <= broadcast_limit(rows.sparkSession):
        matches = F.broadcast(matches)
    return rows.join(matches, "customer_id", how)


def period_label(period: ReportPeriod, date: Column | str = "date") -> Column:
    """'current' or 'prior' for a date inside one of the two periods, else NULL."""
    d = F.col(date) if isinstance(date, str) else date
    return (
        F.when(d.between(F.lit(period.start), F.lit(period.as_of)), F.lit("current"))
        .when(d.between(F.lit(period.prior_start), F.lit(period.prior_as_of)), F.lit("prior"))
    )


def segment_ytd_facts(fact: DataFrame, dim: DataFrame, segment: str, period: ReportPeriod) -> DataFrame:
    """The fact rows feeding one segment's report, once per matching dimension
    row, labelled with their period."""
    matches = segment_matches(dim, segment).select("customer_id")
    rows = join_matches(fact.where(period.date_filter()), matches)
    return rows.select(
        period_label(period).alias("period"),
        "date",
        "customer_id",
        "campaign_id",
        "revenue",
        "cost",
        "datacost",
    )
