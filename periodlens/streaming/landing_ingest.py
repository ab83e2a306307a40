"""Extract lines ingested continuously as they arrive.

Landing lines stream in delivery order. Each micro-batch is validated, its
lines de-duplicated by ``(source_file, line_no)`` against everything already
stored, and the valid and invalid lines committed to the ledger and the
quarantine (see :class:`periodlens.plans.incremental.LandingStore`). A second
delivery of a file, a batch replayed after a restart, a second feed and a new
checkpoint all find their lines stored already, or store them: only the line
key counts. Offsets live in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from periodlens.plans.incremental import LandingStore
from periodlens.sources.schemas import LANDING_SCHEMA
from periodlens.streaming.weekly_totals import read_files


def read_landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    return read_files(spark, folder, LANDING_SCHEMA, files_per_batch)


def start_landing_ingest(
    landing_stream: DataFrame, store_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    store = LandingStore(landing_stream.sparkSession, store_root)
    writer = (
        landing_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: store.load(batch, whole_deliveries=False))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
