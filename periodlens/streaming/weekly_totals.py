"""Per-segment weekly totals kept current while ledger rows stream in.

Fact rows arrive as a stream (a folder of files, read in arrival order). Each
micro-batch is handled as an ordinary batch DataFrame, so adaptive execution
applies: its rows are matched with the static dimension, summed per segment and
week, and added into the stored weekly table, a committed snapshot (see
:mod:`periodlens.sources.committed`). There is no watermark: a row months
late still updates its own week, and nothing is dropped for lateness.

Every commit records the files that it added, and rows of files added before
are left out. So nothing is counted twice or lost when a batch is replayed after
a restart, when several feeds fill one table, or when a stream starts again with
a new checkpoint. Stream progress (offsets) lives in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from periodlens.operators.history import segment_weekly_history
from periodlens.operators.weekly import MEASURES
from periodlens.plans.incremental import HISTORY_SCHEMA, merge_weekly
from periodlens.sources.committed import SnapshotTable, until_committed
from periodlens.sources.schemas import FACT_SCHEMA

INPUT_FILE = "input_file"


def read_files(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Files appearing in ``folder`` (or matching a glob), oldest first.

    A micro-batch holds ``files_per_batch`` files; None takes in all that have arrived.
    Each micro-batch reads the dimension and the stored state again, so a backlog of
    many files belongs in one."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_fact_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Fact files as :func:`read_files` reads them, each row with its file."""
    return read_files(spark, folder, FACT_SCHEMA, files_per_batch).select("*", F.col("_metadata.file_path").alias(INPUT_FILE))


def rows_of_files(batch: DataFrame, new: list[str], files: set[str]) -> DataFrame:
    """The rows of the ``new`` ones among the ``files`` of ``batch``. Mostly all are new, and
    then no row's file needs to be looked up."""
    return batch if len(new) == len(files) else batch.where(F.col(INPUT_FILE).isin(new))


def add_files(table: SnapshotTable, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Commit ``merge(stored, rows)``, with the rows of ``batch`` whose files
    ``table`` hasn't got yet. A micro-batch holds whole files."""
    files = {row[0] for row in batch.select(INPUT_FILE).distinct().collect()}

    def step() -> None:
        records = table.log.records()
        new = sorted(files.difference(*(record["files"] for record in records)))
        if new:
            last = records[-1] if records else None
            stored = table.read(last) if last else table.empty()
            table.commit(merge(stored, rows_of_files(batch, new, files)), last, files=new)

    until_committed(step)


def start_weekly_totals(
    fact_stream: DataFrame,
    dim: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has arrived
    and stops, as a scheduled catch-up run would."""
    table = SnapshotTable(fact_stream.sparkSession, table_root, HISTORY_SCHEMA)
    # A micro-batch is read with all columns of its stream, whatever is done with it.
    needed = fact_stream.select("date", "customer_id", *MEASURES, INPUT_FILE)
    writer = needed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: add_files(
            table, batch, lambda stored, rows: merge_weekly(stored, segment_weekly_history(rows, dim))
        )
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_weekly_totals(spark: SparkSession, table_root: str) -> DataFrame:
    return SnapshotTable(spark, table_root, HISTORY_SCHEMA).read()
