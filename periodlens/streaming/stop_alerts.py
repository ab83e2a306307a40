"""Alerts, while ledger rows arrive, when the revenue of a customer or a campaign stops.

What is said here of customers holds for campaigns too, if alerts are kept by
``campaign_id``. A customer who paid on one day and then on none for ``quiet_days`` days is reported
once the ledger reaches the last of those days. Rows count however late they arrive:
one that fills such a gap withdraws the alert.

Each micro-batch is summed per customer and day and stored. For the customers in it,
all stops are worked out again from their stored days; other customers' stops can't
have changed, except that time passes, so a stop is stored when it begins and becomes
an alert when the ledger's latest date reaches its ``alert_date``. Days, stops, the
alerts raised and withdrawn, and the files that were read are committed together (see
:mod:`periodlens.sources.committed`): a batch that is replayed after a restart, or
read again with a new checkpoint, finds its files done and changes nothing.

Stored days are merged as batches add up: ``MERGED`` folders that hold equally many
batches become one. So a batch reads few folders, and a day is rewritten seldom.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from periodlens.sources.committed import CommitLog, unique_name, until_committed
from periodlens.streaming.weekly_totals import INPUT_FILE, rows_of_files

MERGED = 8
MONEY_SUM = "decimal(38,4)"
STOPS = f"last_paid_date date, alert_date date, resumed_date date, net_before {MONEY_SUM}"
SCHEMAS = {"days": f"date date, paid boolean, net {MONEY_SUM}", "stops": STOPS, "events": f"{STOPS}, event string"}


def daily_payments(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Whether each customer paid on each day with rows, and the day's net revenue."""
    rows = rows.where(F.col(key).isNotNull() & F.col("date").isNotNull())
    paid = F.coalesce(F.bool_or(F.col("revenue") > 0), F.lit(False))
    return rows.groupBy(key, "date").agg(paid.alias("paid"), F.sum("revenue").cast(MONEY_SUM).alias("net"))


def summed_days(days: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row for each customer and day of several batches."""
    return days.groupBy(key, "date").agg(F.bool_or("paid").alias("paid"), F.sum("net").cast(MONEY_SUM).alias("net"))


def revenue_stops(days: DataFrame, quiet_days: int, key: str = "customer_id") -> DataFrame:
    """Every paying day that no other follows within ``quiet_days`` days.

    ``alert_date`` is the last of these days, ``resumed_date`` the next paying day,
    and ``net_before`` the net revenue of the ``quiet_days`` days up to the stop."""
    customer = Window.partitionBy(key)
    day = F.datediff("date", F.lit(dt.date(1970, 1, 1)))
    recent = customer.orderBy(day).rangeBetween(1 - quiet_days, 0)
    paying = days.withColumn("net_before", F.sum("net").over(recent).cast(MONEY_SUM)).where("paid")
    paying = paying.withColumn("resumed_date", F.lead("date").over(customer.orderBy("date")))
    alert_date = F.date_add("date", quiet_days)
    stopped = paying.where(F.col("resumed_date").isNull() | (F.col("resumed_date") > alert_date))
    return stopped.select(
        key, F.col("date").alias("last_paid_date"), alert_date.alias("alert_date"), "resumed_date", "net_before"
    )


def stops_of(days: DataFrame, customers: DataFrame, quiet_days: int, key: str = "customer_id") -> DataFrame:
    """The stops of ``customers``, from the ``days`` of several batches.

    If they are many, the join brings the days of each customer together, which then
    serves the daily sums and the windows too: a day is shuffled once."""
    return revenue_stops(summed_days(days.join(customers, key, "left_semi"), key), quiet_days, key)


def changed_alerts(before: DataFrame, after: DataFrame, key: str = "customer_id") -> DataFrame:
    """The alerts that only ``after`` has, as 'raised', and those that only ``before``
    has, as 'withdrawn'."""
    stop = [key, "last_paid_date"]
    rest = F.struct("alert_date", "resumed_date", "net_before")
    both = before.select(*stop, rest.alias("before")).join(after.select(*stop, rest.alias("after")), stop, "full_outer")
    changed = both.where(F.col("before").isNull() | F.col("after").isNull())
    event = F.when(F.col("before").isNull(), "raised").otherwise("withdrawn")
    return changed.select(*stop, F.coalesce("after", "before").alias("alert"), event.alias("event")).select(*stop, "alert.*", "event")


@dataclass
class StopAlerts:
    """Stored days, stops and events of every ``key`` under ``root``."""

    spark: SparkSession
    root: str
    quiet_days: int = 90
    key: str = "customer_id"

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/_commits")

    def _read(self, part: str, names: list[str]) -> DataFrame:
        schema = f"{self.key} long, {SCHEMAS[part]}"
        paths = [f"{self.root}/{part}/{name}" for name in names]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, part: str, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{self.root}/{part}/{name}")
        return self._read(part, [name])

    def _merge_days(self, folders: list[tuple[str, int]]) -> list[tuple[str, int]]:
        """``folders`` of days, each with its number of batches, after merging."""
        while len(folders) >= MERGED and folders[-MERGED][1] == folders[-1][1]:
            names, batches = zip(*folders[-MERGED:], strict=True)
            merged = unique_name("m")
            self._write(summed_days(self._read("days", names), self.key), "days", merged)
            folders = [*folders[:-MERGED], (merged, sum(batches))]
        return folders

    def alerts(self, records: list[dict] | None = None) -> DataFrame:
        """All alerts that stand."""
        records = self.log.records() if records is None else records
        latest = records[-1]["latest"] if records else None
        due = F.col("alert_date") <= F.lit(latest).cast("date")
        return self._read("stops", [record["data"] for record in records[-1:]]).where(due)

    def events(self) -> DataFrame:
        """Every alert 'raised' or 'withdrawn' so far, once each time."""
        return self._read("events", [record["data"] for record in self.log.records()])

    def add(self, batch: DataFrame) -> None:
        """Take in the rows of all files in ``batch`` that aren't known yet."""
        files = {row[0] for row in batch.select(INPUT_FILE).distinct().collect()}

        def step() -> None:
            records = self.log.records()
            new = sorted(files.difference(*(record["files"] for record in records)))
            if not new:
                return
            rows, name = rows_of_files(batch, new, files), unique_name("b")
            days = self._write(daily_payments(rows, self.key), "days", name)
            touched = days.select(self.key).distinct()
            folders = [(folder, batches) for record in records[-1:] for folder, batches in record["days"]]
            known = self._read("days", [folder for folder, _ in folders]).unionByName(days)
            stops = stops_of(known, touched, self.quiet_days, self.key)
            others = self._read("stops", [record["data"] for record in records[-1:]]).join(touched, self.key, "left_anti")
            self._write(others.unionByName(stops), "stops", name)

            latest = [record["latest"] for record in records[-1:]] + [rows.agg(F.max("date")).head()[0]]
            latest = max((str(day) for day in latest if day), default=None)
            record = {"data": name, "files": new, "latest": latest, "days": self._merge_days([*folders, (name, 1)])}
            self._write(changed_alerts(self.alerts(records), self.alerts([record]), self.key), "events", name)
            self.log.append_after(records[-1] if records else None, record)

        until_committed(step)


def start_stop_alerts(fact_stream: DataFrame, store: StopAlerts, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it takes in what has arrived and
    stops."""
    # A micro-batch is read with all columns of its stream, whatever is done with it.
    needed = fact_stream.select(store.key, "date", "revenue", INPUT_FILE)
    writer = needed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: store.add(batch))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
