"""How likely each paying customer is to stop, learned from the ledger's own past.

A customer counts as stopped if ``HORIZON`` days pass without revenue above 0. Some
horizons back in time, it is already known who stopped. A logistic regression learns
from these earlier dates how recency and frequency of payments go with it, and judges
today's customers by the same measures. Nothing after the cutoff is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.sources.committed import written_once

HORIZON = 90
PAST_DATES = 4
SPANS = (7, 30, 90, 365)
MEASURES = ("since_last", "since_first", "pace", "net", *(f"days_{span}" for span in SPANS))


def paying_days(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """The days up to ``cutoff`` on which each customer paid, and how much, the days
    of a customer together."""
    paid = fact.where((F.col("revenue") > 0) & (F.col("date") <= F.lit(cutoff)) & F.col("customer_id").isNotNull())
    return paid.groupBy("customer_id", "date").agg(F.sum("revenue").cast("double").alias("net")).repartition("customer_id")


def measures_at(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """For each of ``dates``, ``at``, the measures of every customer who paid in the
    ``HORIZON`` days up to it, and whether they then ``stopped``."""
    rows = days.withColumn("at", F.explode(F.array(*(F.lit(date) for date in dates))))
    age = F.datediff("at", "date")
    past = age >= 0
    counts = {span: F.count_if(past & (age < span)).cast("double") for span in SPANS}
    found = rows.groupBy("customer_id", "at").agg(
        F.min(F.when(past, age)).cast("double").alias("last"),
        F.max(F.when(past & (age < 365), age)).cast("double").alias("first"),
        F.log1p(F.coalesce(F.sum(F.when(past & (age < HORIZON), F.col("net"))), F.lit(0.0))).alias("net"),
        *(F.log1p(count).alias(f"days_{span}") for span, count in counts.items()),
        counts[365].alias("n"),
        (F.count_if(~past & (age >= -HORIZON)) == 0).cast("double").alias("stopped"),
    )
    # How long the customer has been away, in terms of its usual distance between payments.
    usual = (F.col("first") - F.col("last") + 1) / F.col("n")
    return found.where(F.col("last") < HORIZON).withColumns(
        {"since_last": F.log1p("last"), "since_first": F.log1p("first"), "pace": F.log1p(F.col("last") / usual)}
    )


def customer_stop_risk(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """``risk``, from 0 to 1, that a customer who paid in the ``HORIZON`` days up to
    ``cutoff`` doesn't pay in the next ``HORIZON``. Without any past to learn from,
    it is 0.5 for all."""
    dates = [cutoff - dt.timedelta(days=HORIZON * i) for i in range(PAST_DATES + 1)]
    # Learning reads the measures many times, the ledger is read once.
    measured = written_once(measures_at(paying_days(fact, cutoff), dates), "stop_risk")
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    now, known = (vectors.transform(measured.where(at)) for at in (F.col("at") == F.lit(cutoff), F.col("at") < F.lit(cutoff)))
    if known.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("risk"))
    model = LogisticRegression(labelCol="stopped", regParam=1e-3).fit(known)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("risk"))
