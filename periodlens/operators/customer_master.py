"""A clean customer table: one row per customer and one spelling per segment, so
that reports neither multiply nor miss revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodlens.operators.selection import loose_segment, trimmed

TEXTS = ("customer_name", "segment", "country_code")


def common_spellings(dim: DataFrame) -> DataFrame:
    """For each ``segment`` text its ``spelling``: of all texts that differ from it
    only in case, accents or surrounding white space, the one on most rows; of
    equally frequent ones, the first in code point order."""
    texts = dim.where(F.col("segment").isNotNull()).groupBy("segment").count()
    texts = texts.withColumn("alike", loose_segment(F.col("segment")))
    best = texts.groupBy("alike").agg(F.min(F.struct(-F.col("count"), "segment")).alias("best"))
    return texts.join(best, "alike").select("segment", F.col("best.segment").alias("spelling"))


def clean_customers(dim: DataFrame) -> DataFrame:
    """One row per ``customer_id``. Name, segment and country are each taken from the
    latest row that has one (of several created at that time, the first text in code
    point order), ``created_at`` from the earliest. ``needs_review`` marks customers
    whose rows name more than one segment."""
    texts = {name: F.nullif(trimmed(F.col(name)), F.lit("")) for name in TEXTS}
    rows = dim.select("customer_id", "created_at", *(text.alias(name) for name, text in texts.items()))
    # There are few segments, but rows without one must stay.
    rows = rows.join(common_spellings(rows), "segment", "left").drop("segment").withColumnRenamed("spelling", "segment")
    at_once = rows.groupBy("customer_id", "created_at").agg(
        *(F.min(name).alias(name) for name in TEXTS), F.max("segment").alias("last_segment")
    )
    time = F.struct(F.col("created_at").isNotNull(), "created_at")

    def latest(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), time)).alias(name)

    return at_once.groupBy("customer_id").agg(
        *(latest(name) for name in TEXTS),
        F.min("created_at").alias("created_at"),
        F.coalesce(F.min("segment") != F.max("last_segment"), F.lit(False)).alias("needs_review"),
    )
