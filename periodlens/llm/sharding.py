"""Balanced shards of a corpus by extendible hashing.

Every document has a hash; a shard holds all documents whose hashes begin with
its prefix. Starting from one bucket, those that exceed the byte limit are
split on further bits of the hash and the others stay, until every bucket fits.
The directory lists, for the prefix of each bucket, its size. A round takes the
next ``ROUND_BITS`` bits of all buckets still too large at once and keeps, along
every path, the shortest prefix that fits; so a handful of rounds serves any
corpus, and only documents of large buckets take part in the next.

Defined results: a NULL text counts no bytes. Repeated rows are numbered and
hashed with their number, so that they spread over shards as others do. A
document larger than the limit gets a shard of its own. Columns of the input other than key and text are never
read; those columns may hold any value, NULL included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import read_table, written

ROUND_BITS = 8
HASH_BITS = 64


def hashed_rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``copy`` (0 for the first of equal rows), ``n_bytes`` and the
    hash, as 64 binary digits, of every row."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias(key), F.octet_length(body).cast("long").alias("n_bytes"), F.xxhash64(body).alias("content"))
    rows = rows.groupBy(key, "n_bytes", "content").agg(F.count("*").alias("copies"))
    rows = rows.select(key, "n_bytes", "content", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    digits = F.lpad(F.conv(F.hex(F.xxhash64(key, "content", "copy")), 16, 2), HASH_BITS, "0")
    return rows.select(key, "copy", "n_bytes", digits.alias("digits"))


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``copy``, ``n_bytes``, ``shard`` (its prefix in binary digits,
    empty if all fits into one) and ``shard_bytes`` of every row."""
    rows = written(hashed_rows(docs, key, text))
    done, depth = [], 0
    while True:
        last = depth + ROUND_BITS >= HASH_BITS
        cells = rows.groupBy(F.substring("digits", 1, depth + ROUND_BITS).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n")
        )
        prefixes = cells.select("cell", "n_bytes", "n", F.explode(F.sequence(F.lit(depth), F.lit(depth + ROUND_BITS))).alias("bits"))
        prefixes = prefixes.withColumn("shard", F.expr("substring(cell, 1, bits)"))
        sizes = prefixes.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n"))
        fitting = sizes.where((F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1) | F.lit(last) & (F.length("shard") == HASH_BITS))
        directory = prefixes.select("cell", "shard").join(fitting, "shard").groupBy("cell")
        directory = written(directory.agg(F.min(F.struct(F.length("shard"), "shard", "shard_bytes")).alias("found")))
        placed = rows.withColumn("cell", F.substring("digits", 1, depth + ROUND_BITS)).join(directory, "cell", "left")
        done.append(placed.where("found is not null").select(key, "copy", "n_bytes", "found.shard", "found.shard_bytes"))
        rest = placed.where("found is null").select(rows.columns)
        if last or rest.isEmpty():
            break
        rows, depth = written(rest), depth + ROUND_BITS
    for part in done[1:]:
        done[0] = done[0].unionByName(part)
    return done[0]


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with at most 8 MB of text in each."""
    return assign_shards(read_table(spark, root, "documents"), max_bytes=8_000_000)
