"""Distinct paying customers over any range of dates, from small daily summaries.

A summary is a sketch of the customers who paid on one day. Sketches of several days
merge into that of all of them, in which a customer who paid on many days still
counts once. So the ledger is read once, and any later question about a range reads
at most one sketch per day, of ``2 ** SKETCH_BITS`` bytes or less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.functions.periods import period_columns
from periodlens.operators.selection import all_segment_matches, join_matches

# Estimates are off by about 0.8 percent (one standard deviation).
SKETCH_BITS = 14


def daily_payer_sketches(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """``segment``, ``date`` and a sketch, ``payers``, of the customers of the
    segment with revenue above 0 on that day."""
    paid = fact.where((F.col("revenue") > 0) & F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    paid = paid.select("customer_id", "date").distinct()
    return (
        join_matches(paid, all_segment_matches(dim).distinct())
        .groupBy("segment", "date")
        .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("payers"))
    )


def payers_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (with ``segment``, ``from_date`` and ``to_date``, both included)
    and ``customers``, the estimated number of distinct paying customers. Equal
    ranges get equal estimates."""
    asked = ranges.select("segment", "from_date", "to_date").distinct()
    days = sketches.join(F.broadcast(asked), "segment").where(F.col("date").between(F.col("from_date"), F.col("to_date")))
    merged = days.groupBy("segment", "from_date", "to_date").agg(F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("customers"))
    found = ranges.join(merged, ["segment", "from_date", "to_date"], "left")
    return found.withColumn("customers", F.coalesce(F.col("customers"), F.lit(0)).cast("double"))


def report_ranges(runs: DataFrame) -> DataFrame:
    """The current and the prior range of every report request with a segment."""
    dates = period_columns("run_date")
    current = F.struct(F.lit("current").alias("period"), dates["start"].alias("from_date"), dates["as_of"].alias("to_date"))
    prior = F.struct(F.lit("prior").alias("period"), dates["prior_start"].alias("from_date"), dates["prior_as_of"].alias("to_date"))
    return runs.where(F.col("segment").isNotNull()).select("run_id", "segment", F.inline(F.array(current, prior)))
