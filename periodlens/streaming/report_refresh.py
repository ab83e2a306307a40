"""One segment's comparison report, republished as ledger rows stream in.

Each micro-batch is handled as a batch DataFrame: its rows in the report's
two year-to-date ranges are matched with the segment's dimension rows, summed
per day and added into a committed per-day totals table (at
most one row per day of the two periods). The report is then rebuilt from
that table and republished, replacing the previous version. Files added before
are recognised, so a replayed batch only republishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from periodlens.functions.calendar import wall_time
from periodlens.operators.report import ReportSpec, reports_from_daily
from periodlens.operators.selection import segment_matches
from periodlens.operators.weekly import MEASURES, segment_daily_totals, single_request
from periodlens.sources.committed import SnapshotTable
from periodlens.sources.sinks import publish, read_published, report_name
from periodlens.streaming.weekly_totals import INPUT_FILE, add_files

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(m, T.DecimalType(38, 4)) for m in MEASURES],
        T.StructField("row_count", T.LongType()),
    ]
)


def _typed(daily: DataFrame) -> DataFrame:
    return daily.select(
        "segment",
        "date",
        *[F.col(m).cast("decimal(38,4)").alias(m) for m in MEASURES],
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def merge_daily(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add per-day sums into stored days; sums of NULL stay NULL."""
    both = _typed(stored).unionByName(_typed(delta))
    merged = both.groupBy("segment", "date").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.sum("row_count").alias("row_count")
    )
    return _typed(merged)


def _refresh(spark, spec, dim, daily_table, out_root, fmt, batch):
    def add(stored: DataFrame, fact: DataFrame) -> DataFrame:
        if spec.known_before is not None:
            fact = fact.where(F.col("loaded_at") < wall_time(spec.known_before))
        matches = segment_matches(dim, spec.segment, spec.collated)
        return merge_daily(stored, segment_daily_totals(fact, matches, spec.period.date_filter()))

    add_files(daily_table, batch, add)
    publish(report_from_table(spark, spec, daily_table), out_root, report_name(spec.period.as_of_text, fmt), fmt)


def report_from_table(spark: SparkSession, spec: ReportSpec, daily_table: SnapshotTable, record=None) -> DataFrame:
    requests = single_request(spark, spec.segment, spec.run_date, spec.net_yoy_scale, spec.divisor_rule)
    return reports_from_daily(daily_table.read(record), requests, [], spec.prior_suffix)


def start_report_refresh(
    fact_stream: DataFrame,
    dim: DataFrame,
    spec: ReportSpec,
    state_root: str,
    out_root: str,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; the report is published under ``out_root`` after
    every micro-batch."""
    spark = fact_stream.sparkSession
    daily_table = SnapshotTable(spark, f"{state_root}/daily", DAILY_SCHEMA)
    # A micro-batch is read with all columns of its stream, whatever is done with it.
    needed = fact_stream.select("date", "customer_id", *MEASURES, "loaded_at", INPUT_FILE)
    writer = needed.writeStream.option("checkpointLocation", f"{state_root}/checkpoint").foreachBatch(
        lambda batch, _: _refresh(spark, spec, dim, daily_table, out_root, fmt, batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_report(spark: SparkSession, spec: ReportSpec, out_root: str, schema, fmt: str = "parquet") -> DataFrame | None:
    """The latest published report, ordered by week."""
    df = read_published(spark, out_root, report_name(spec.period.as_of_text, fmt), schema)
    return None if df is None else df.orderBy("raw_week")
