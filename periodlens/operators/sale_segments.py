"""Revenue by the segment that a customer had on the day of a sale, and what
changes of segment did to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodlens.functions.calendar import sunday_week, week_label
from periodlens.operators.history import with_gross_net
from periodlens.operators.selection import join_matches
from periodlens.operators.weekly import MEASURES

MONEY_SUM = "decimal(38,4)"


def segment_periods(dim: DataFrame) -> DataFrame:
    """The segment of every customer from ``valid_from`` to ``valid_to``, both days
    included; NULL means without end. The periods of a customer don't overlap and
    leave no gap.

    A dimension row counts from the day of its ``created_at``, the latest of a day
    before the others. The first row also covers all earlier days. Of rows created
    at the same time, the first segment in code point order counts."""
    customer = Window.partitionBy("customer_id").orderBy("created_at")
    rows = dim.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "created_at").agg(F.min("segment").alias("segment"))
    day, next_day = F.to_date("created_at"), F.lead(F.to_date("created_at")).over(customer)
    rows = rows.select("customer_id", "segment", day.alias("day"), next_day.alias("next_day"), F.row_number().over(customer).alias("n"))
    # A row that another of the same day follows counts for no day of its own.
    own = rows.where(F.col("next_day").isNull() | (F.coalesce("day", F.lit("0001-01-01").cast("date")) < F.col("next_day")))
    own = own.select("customer_id", "segment", F.col("day").alias("valid_from"), F.date_sub("next_day", 1).alias("valid_to"))
    before = rows.where("n = 1 and day is not null")
    before = before.select("customer_id", "segment", F.lit(None).cast("date").alias("valid_from"), F.date_sub("day", 1).alias("valid_to"))
    return own.unionByName(before)


def revenue_by_segment_at_sale(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Weekly gross, net and number of rows per segment, each fact row under the
    segment of its day. Customers without a segment are a group of their own.

    The fact is summed per customer and day before it meets the dimension."""
    rows = fact.where(F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    daily = rows.groupBy("customer_id", "date").agg(*(F.sum(m).alias(m) for m in MEASURES), F.count("*").alias("row_count"))
    of_day = (F.col("valid_from").isNull() | (F.col("date") >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to"))
    )
    placed = join_matches(daily, segment_periods(dim)).where(of_day)
    weekly = placed.groupBy("segment", F.year("date").cast("int").alias("year"), sunday_week("date").alias("raw_week")).agg(
        *(F.sum(m).alias(m) for m in MEASURES), F.sum("row_count").cast("bigint").alias("row_count")
    )
    weekly = with_gross_net(weekly).withColumn("week", week_label("raw_week", "year"))
    return weekly.select("segment", "year", "raw_week", "week", "gross", "net", "row_count")


def segment_change_impact(fact: DataFrame, dim: DataFrame, days: int = 90) -> DataFrame:
    """Every change of a customer's segment, with the customer's net revenue in the
    ``days`` days before it and in the ``days`` days from it on; NULL where there
    was none. It tells how much of a segment's growth only moved there.

    Few customers ever change, so the ledger is cut down to theirs first."""
    customer = Window.partitionBy("customer_id").orderBy("valid_from")
    periods = segment_periods(dim).withColumn("old_segment", F.lag("segment").over(customer))
    later = F.row_number().over(customer) > 1
    changes = periods.withColumn("later", later).where(F.col("later") & ~F.col("segment").eqNullSafe(F.col("old_segment")))
    changes = changes.select("customer_id", F.col("valid_from").alias("changed_on"), "old_segment", F.col("segment").alias("new_segment"))
    near = F.col("date").between(F.date_sub("changed_on", days), F.date_add("changed_on", days - 1))
    rows = join_matches(fact.select("customer_id", "date", "revenue"), changes.select("customer_id", "changed_on")).where(near)
    before = F.col("date") < F.col("changed_on")
    nets = rows.groupBy("customer_id", "changed_on").agg(
        F.sum(F.when(before, F.col("revenue"))).cast(MONEY_SUM).alias("net_before"),
        F.sum(F.when(~before, F.col("revenue"))).cast(MONEY_SUM).alias("net_after"),
    )
    return changes.join(nets, ["customer_id", "changed_on"], "left")
