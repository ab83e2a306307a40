"""Exact rounding for report metrics.

Every quotient in the report is rounded to a whole number, half away from
zero, from the exact value of the unrounded decimal sums. Spark's decimal
division rounds the quotient to a fixed scale first, which can move a value
that lies just under a half across it, so the quotient is taken with integral
division instead:

    rr(n, d) = sign(n * d) * ((2|n| + |d|) div 2|d|)

A zero or NULL divisor gives NULL whatever the session's ANSI setting, and a
negative divisor flips the sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """:func:`rounded_ratio` as SQL text over two SQL expressions."""
    n, d = f"({numerator})", f"({denominator})"
    q = f"((abs{n} + abs{n} + abs{d}) div nullif(abs{d} + abs{d}, 0))"
    return f"CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS BIGINT)"


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half away from zero, as bigint.

    Either argument may be SQL text; with both as text the whole expression
    is parsed once by Spark instead of being assembled call by call."""
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(rounded_ratio_sql(numerator, denominator))
    numerator = F.expr(numerator) if isinstance(numerator, str) else numerator
    denominator = F.expr(denominator) if isinstance(denominator, str) else denominator
    an = F.abs(numerator)
    ad = F.abs(denominator)
    divisor = F.nullif(ad + ad, F.lit(0))
    magnitude = F.call_function("div", an + an + ad, divisor)
    negative = (numerator < 0) != (denominator < 0)
    return F.when(negative, -magnitude).otherwise(magnitude).cast("bigint")
