"""Amounts far beyond the usual size, which distort a week's revenue and growth.

The usual size of a measure is its exact median. It is found without sorting the
ledger: amounts are whole numbers of ten-thousandths, and each pass over them counts
how many begin with each value of the next ``DIGIT_BITS`` binary digits, among those
that share the digits found so far. Five passes fix all digits, at every size of
table, and only the counts are brought together.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodlens.operators.weekly import MEASURES
from periodlens.sources.schemas import MONEY

DIGIT_BITS = 12
AMOUNT_BITS = 60  # an amount has at most 18 decimal digits
UNIT = Decimal("0.0001")


def _size(measure: str) -> Column:
    """The absolute amount in units of its last decimal place."""
    return (F.abs(F.col(measure)) * 10_000).cast("bigint")


def usual_sizes(fact: DataFrame, measures: tuple[str, ...] = MEASURES) -> dict[str, Decimal]:
    """For each measure, the median of its absolute amounts that are neither NULL
    nor 0, the lower one of two. Measures without such amounts are left out."""
    sizes = fact.select(F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), _size(m).alias("size")) for m in measures))))
    sizes = sizes.select("col.*").where("size > 0")
    found, rank = {}, {}
    for shift in range(AMOUNT_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        begun = F.lit(not found)
        for measure, digits in found.items():
            begun |= (F.col("measure") == measure) & (F.shiftright("size", shift + DIGIT_BITS) == digits)
        digit = F.shiftright("size", shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        counts: dict[str, dict[int, int]] = {}
        for row in sizes.where(begun).groupBy("measure", digit.alias("digit")).count().collect():
            counts.setdefault(row["measure"], {})[row["digit"]] = row["count"]
        for measure, by_digit in counts.items():
            left = rank.get(measure, (sum(by_digit.values()) + 1) // 2)
            for value in sorted(by_digit):
                if left <= by_digit[value]:
                    break
                left -= by_digit[value]
            rank[measure], found[measure] = left, found.get(measure, 0) << DIGIT_BITS | value
    return {measure: size * UNIT for measure, size in found.items()}


def amount_outliers(fact: DataFrame, factor: int = 1000) -> DataFrame:
    """A row for each fact row and measure whose absolute amount is more than
    ``factor`` times the measure's usual size."""
    sizes = usual_sizes(fact)
    entries = [
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("amount"), F.lit(sizes.get(m)).cast(MONEY).alias("usual_size"))
        for m in MEASURES
    ]
    far = F.filter(F.array(*entries), lambda e: F.abs(e.amount).cast("decimal(38,4)") > e.usual_size * F.lit(factor))
    return fact.select("date", "customer_id", "campaign_id", "loaded_at", F.explode(far).alias("e")).select(
        "date", "customer_id", "campaign_id", "loaded_at", "e.measure", "e.amount", "e.usual_size"
    )
