"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodlens.sources.committed import shared_folder

BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, also after
    executors are lost."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_bytes(table: DataFrame) -> int:
    """About how much memory the rows of ``table`` take, texts and lists included."""

    def size(name: str, kind: T.DataType) -> F.Column:
        if isinstance(kind, T.ArrayType):
            fields = len(kind.elementType.fields) if isinstance(kind.elementType, T.StructType) else 1
            return F.lit(16) + F.greatest(F.size(name), F.lit(0)) * (8 + 8 * fields)
        return F.lit(16) + F.coalesce(F.octet_length(name), F.lit(0)) if isinstance(kind, T.StringType | T.BinaryType) else F.lit(8)

    columns = [size(field.name, field.dataType) for field in table.schema]
    return table.agg(F.sum(sum(columns, F.lit(16)).cast("long"))).head()[0] or 0


def matched(rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with a written table of numbers, texts and lists of numbers:
    sent to all executors if it takes at most ``BROADCAST_BYTES``, so that ``rows``
    needn't be shuffled, else by a shuffle."""
    return rows.join(F.broadcast(other) if table_bytes(other) <= BROADCAST_BYTES else other, keys, how)


def with_fields(rows: DataFrame, count: int, more: str) -> T.StructType:
    """The first ``count`` fields of ``rows``, and those that ``more`` lists in SQL."""
    return T.StructType([*rows.schema.fields[:count], *T.StructType.fromDDL(more).fields])


def text_bucket(key: str, buckets: int) -> F.Column:
    """``crc32`` of a key's text modulo ``buckets``: a stable way to set rows
    aside for validation. Rows without a key fall into bucket -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % buckets, F.lit(-1))


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows at most, the same ones each time: those whose keys
    have the smallest hashes. For fitting models on a bounded number of rows."""
    count = rows.count()
    if count <= size:
        return rows
    bound = (size << 64) // count - (1 << 63)  # the hashes are spread over all longs
    return rows.where(F.xxhash64(key) < bound).limit(size)
