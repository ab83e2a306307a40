"""Session settings the jobs are designed for.

The plans rely on adaptive query execution: partitions of the small
post-aggregation stages are coalesced at runtime, a dimension side that
turns out small is broadcast after its size is measured, and a shuffle join
partition holding a hot key is split. ``configure`` applies these to a
builder; cluster operators usually set them in ``spark-defaults.conf``
instead. ``spark.checkpoint.dir`` must name a folder every executor shares:
jobs publish reports and keep their commit records there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`SETTINGS` (and, if given, the shuffle partition count)."""
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
