"""Incremental loads that run repeatedly and survive stops.

:func:`load_landing` moves newly delivered extract files into the ledger:
valid lines are appended to the ledger table and invalid ones to the
quarantine, each line once per ``(source_file, line_no)``. The lines, the
rejects and the list of deliveries done are written as three new folders and
committed by one record, so a run that stops midway leaves nothing behind
and its rerun redoes exactly that work. Lines already loaded (from an earlier
delivery of the same file) are skipped by an anti-join on the line key.

:func:`upsert_weekly` keeps a table of segment weekly totals current: each
run sums only the fact rows loaded after the stored high-water mark, up to
its run time, and merges those sums into the stored weeks. The new table and
the new mark are committed together; a rerun of a finished run changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodlens.functions.calendar import wall_time
from periodlens.operators.history import HISTORY_COLUMNS, segment_weekly_history, with_gross_net
from periodlens.operators.landing import (
    LINE_KEY,
    PARSED_COLUMNS,
    QUARANTINE_COLUMNS,
    first_deliveries,
    parse_lines,
    rejected_rows,
    valid_rows,
)
from periodlens.plans.report_job import fresh_output_root
from periodlens.sources.committed import CommitLog, SnapshotTable, unique_name, until_committed, written_once
from periodlens.sources.readers import read_landing, read_ledger
from periodlens.sources.schemas import LANDING_SCHEMA

DELIVERY_KEY = ("source_file", "received_at")
_fields = {f.name: f for f in LANDING_SCHEMA.fields}
# Each delivery record names the ledger batch its lines went to, so a later
# run reads only the batches holding the same source files. ``whole`` tells whether
# that batch held the delivery to its end; if not, its other lines are still to come.
DELIVERY_SCHEMA = T.StructType(
    [*[_fields[c] for c in DELIVERY_KEY], T.StructField("batch", T.StringType()), T.StructField("whole", T.BooleanType())]
)


def _parsed_schema() -> T.StructType:
    from periodlens.sources.schemas import FACT_SCHEMA

    fact = {f.name: f for f in FACT_SCHEMA.fields}
    return T.StructType([_fields.get(c) or fact[c] for c in PARSED_COLUMNS])


PARSED_SCHEMA = _parsed_schema()
QUARANTINE_SCHEMA = T.StructType(
    [_fields.get(c) or T.StructField("reason", T.StringType()) for c in QUARANTINE_COLUMNS]
)


class LandingStore:
    """The ledger and quarantine tables fed from extract files, and the list of
    deliveries already loaded, all under one root and one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def _read(
        self, part: str, schema: T.StructType, batches: set[str] | None = None, records: list[dict] | None = None
    ) -> DataFrame:
        """The rows of ``part`` in all batches or the named ones. Lines that were
        withdrawn after their batch drop out; deliveries stay recorded as done."""
        found, paths = None, []
        for record in [*(self.log.records() if records is None else records), {}]:
            if part in record and (batches is None or record["ledger"] in batches):
                paths.append(f"{self.root}/{part}/{record[part]}")
            withdrawn = record.get("withdrawn") if part != "deliveries" else None
            if paths and (withdrawn or not record):
                read = self.spark.read.schema(schema).parquet(*paths)
                found, paths = read if found is None else found.unionByName(read), []
            if withdrawn and found is not None:
                files = self.spark.read.schema("source_file string").parquet(f"{self.root}/withdrawn/{withdrawn}")
                found = found.join(files, "source_file", "left_anti").select(schema.names)
        return self.spark.createDataFrame([], schema) if found is None else found

    def batches_with_files(self, files: DataFrame, records: list[dict]) -> set[str]:
        """Names of the stored batches holding lines of any of ``files``."""
        hits = self._read("deliveries", DELIVERY_SCHEMA, records=records).join(files, "source_file", "left_semi").select("batch").distinct()
        return {r["batch"] for r in hits.collect()}

    def ledger(self, records: list[dict] | None = None) -> DataFrame:
        """The loaded lines: all of them, or those that ``records`` add up to."""
        return self._read("ledger", PARSED_SCHEMA, records=records)

    def quarantine(self, records: list[dict] | None = None) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA, records=records)

    def deliveries(self) -> DataFrame:
        return self._read("deliveries", DELIVERY_SCHEMA)

    def load(self, lines: DataFrame, whole_deliveries: bool = True) -> dict | None:
        """Load landing ``lines`` (any deliveries, repeats allowed): skip lines
        already stored, commit the rest. Returns the commit record, or None
        when there was nothing to do.

        ``whole_deliveries`` says that ``lines`` hold each of their deliveries to
        its end, as time-bounded runs do. These are recorded as done, and later
        runs skip them before parsing. Streams, whose batches may split a
        delivery, record none as done and rely on the line keys alone. If another
        writer commits meanwhile, the lines are compared again with what is stored
        then.
        """

        def step() -> dict | None:
            records = self.log.records()
            batch = self.write_batch(lines, records, whole_deliveries)
            return batch and self.log.append_after(records[-1] if records else None, batch)

        return until_committed(step)

    def write_batch(self, lines: DataFrame, records: list[dict], whole_deliveries: bool = True) -> dict | None:
        """Write what ``lines`` add to the state of ``records``, and return the
        record that commits it; None if they add nothing."""
        done = self._read("deliveries", DELIVERY_SCHEMA, records=records).where("whole")
        deliveries = lines.select(*DELIVERY_KEY).distinct().join(done, list(DELIVERY_KEY), "left_anti")
        if deliveries.isEmpty():
            return None
        names = {part: unique_name("b") for part in ("ledger", "quarantine", "deliveries")}
        paths = {part: f"{self.root}/{part}/{name}" for part, name in names.items()}
        deliveries.withColumns({"batch": F.lit(names["ledger"]), "whole": F.lit(whole_deliveries)}).write.mode("errorifexists").parquet(
            paths["deliveries"]
        )
        deliveries = self.spark.read.schema(DELIVERY_SCHEMA).parquet(paths["deliveries"])
        batches = self.batches_with_files(deliveries.select("source_file").distinct(), records)
        known = self._read("ledger", PARSED_SCHEMA, batches, records).select(*LINE_KEY).unionByName(
            self._read("quarantine", QUARANTINE_SCHEMA, batches, records).select(*LINE_KEY)
        )
        fresh = first_deliveries(lines.join(deliveries, list(DELIVERY_KEY), "left_semi"))
        # Written rather than cached: a cached plan keeps every shuffle partition, so each
        # step after it would run as many tasks and write as many files, however few the lines.
        parsed = written_once(parse_lines(fresh.join(known, list(LINE_KEY), "left_anti")), "parsed_lines")
        valid_rows(parsed).write.mode("errorifexists").parquet(paths["ledger"])
        rejected_rows(parsed).write.mode("errorifexists").parquet(paths["quarantine"])
        return names


def load_landing(landing: DataFrame, root: str, received_before: dt.datetime | None = None) -> dict | None:
    """One scheduled run: load every delivery received before
    ``received_before`` (all, when None) that is not loaded yet."""
    lines = landing
    if received_before is not None:
        lines = lines.where(F.col("received_at") < wall_time(received_before))
    return LandingStore(landing.sparkSession, root).load(lines)


def _month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    out, y, m = [], first.year, first.month
    while True:
        m += 1
        if m > 12:
            y, m = y + 1, 1
        t = dt.datetime(y, m, 1)
        out.append(t)
        if t > last:
            return out


def landing_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load ``fact_landing`` under ``root`` in monthly runs, then once more,
    and return the loaded ledger lines."""
    landing = read_landing(spark, f"{root}/fact_landing.parquet")
    store_root = fresh_output_root(spark, "landing_load")
    span = landing.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if span["lo"] is not None:
        for cutoff in _month_starts(span["lo"], span["hi"]):
            load_landing(landing, store_root, cutoff)
    load_landing(landing, store_root)
    return LandingStore(spark, store_root).ledger()


def landing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load ``fact_landing`` under ``root`` into a new store and return the
    quarantine table it wrote: each invalid line once, with its reason."""
    landing = read_landing(spark, f"{root}/fact_landing.parquet")
    store_root = fresh_output_root(spark, "landing_quarantine")
    load_landing(landing, store_root)
    return LandingStore(spark, store_root).quarantine()


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("raw_week", T.IntegerType()),
        T.StructField("week", T.StringType()),
        *[T.StructField(c, T.DecimalType(38, 4)) for c in ("revenue", "cost", "datacost", "gross", "net")],
        T.StructField("row_count", T.LongType()),
    ]
)
WEEK_KEY = ("segment", "year", "raw_week")


def merge_weekly(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` weekly sums into ``stored`` weeks, adding new weeks. Sums
    of NULL stay NULL; gross is recomputed from the merged sums."""
    both = stored.select(*HISTORY_COLUMNS).unionByName(delta.select(*HISTORY_COLUMNS))
    merged = both.groupBy(*WEEK_KEY, "week").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "cost", "datacost")],
        F.sum("row_count").cast("bigint").alias("row_count"),
    )
    return with_gross_net(merged).select(*HISTORY_COLUMNS)


def upsert_weekly(fact: DataFrame, dim: DataFrame, root: str, run_time: dt.datetime) -> dict:
    """Merge the fact rows loaded after the stored high-water mark and up to
    ``run_time`` into the weekly totals table at ``root``."""
    spark = fact.sparkSession
    table = SnapshotTable(spark, root, HISTORY_SCHEMA)
    return until_committed(lambda: _upsert(table, fact, dim, run_time))


def _upsert(table: SnapshotTable, fact: DataFrame, dim: DataFrame, run_time: dt.datetime) -> dict:
    last = table.latest()
    mark = dt.datetime.fromisoformat(last["high_water_mark"]) if last else None
    if mark is not None and run_time <= mark:
        return last
    loaded = F.col("loaded_at") <= wall_time(run_time)
    if mark is not None:
        loaded = loaded & (F.col("loaded_at") > wall_time(mark))
    stored = table.read(last) if last else table.empty()
    delta = segment_weekly_history(fact.where(loaded), dim)
    return table.commit(merge_weekly(stored, delta), last, high_water_mark=run_time.isoformat())


def incremental_weekly_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the weekly upsert at the start of every half year until past the
    last load, then rerun the last run; return the stored table."""
    ledger = read_ledger(spark, root)
    table_root = fresh_output_root(spark, "weekly_upsert")
    span = ledger.fact.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if span["lo"] is None:
        return SnapshotTable(spark, table_root, HISTORY_SCHEMA).read()
    runs = [t for t in _month_starts(span["lo"], span["hi"]) if t.month in (1, 7) or t > span["hi"]]
    for t in runs:
        upsert_weekly(ledger.fact, ledger.dim, table_root, t)
    upsert_weekly(ledger.fact, ledger.dim, table_root, runs[-1])
    return SnapshotTable(spark, table_root, HISTORY_SCHEMA).read()
