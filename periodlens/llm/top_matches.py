"""Exact search for the vectors with the highest inner products.

The vectors are dealt out into blocks of bounded size, and every query goes to
every block. For each dimension a block has its entries as a list from high to
low, and one from low to high for queries that are negative there. A query reads
all its lists from the top, some more of each at a time, and looks nothing up in
between. What was read of a vector bounds its score: from below if all of its
other entries were the last ones of their lists, from above if they were the next
ones. Reading ends when few vectors have an upper bound as high as the k-th best
lower bound; no other can be among the k best. The scores of those few are then
worked out, and the k best of each block compete for the final places.

Defined results: vectors are compared with those of their own length. A query
doesn't find its own row, but it does find other rows with the same key. Equal
scores are ordered by key. If there are fewer than k others, all are returned.
Scores are exact up to 2**53. A NULL key is a key like any other and comes first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodlens.llm.tables import read_table, written
from periodlens.llm.vectors import fixed_point

BLOCK_ROWS = 1 << 15
LEAST_BLOCK_ROWS = 1 << 10
QUERY_ROWS = 128
READS = 4  # steps in which lists are read to their ends
FEW = 1 / 16  # share of a block's vectors that may be left when reading stops


class Block:
    """Vectors in order of their keys, with their entries as sorted lists."""

    def __init__(self, rows: np.ndarray, entries: np.ndarray):
        self.entries, self.by_row = entries, np.argsort(rows)
        self.rows = rows[self.by_row]
        both = np.concatenate([entries, -entries], axis=1).T
        self.order = np.argsort(-both, axis=1)
        self.lists = np.take_along_axis(both, self.order, axis=1)

    def contenders(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """For each query, which vectors may be among its ``k`` best; ``own``: the
        place of the query's own row, -1 if it isn't here."""
        weights = np.concatenate([queries, -queries], axis=1).clip(0)
        size = len(self.rows)
        here = np.flatnonzero(own >= 0)
        known = np.repeat(self.lists[:, -1:], size, axis=1)
        done = 0
        for read in range(1, READS + 1):
            depth = math.ceil(size * read / READS)
            np.put_along_axis(known, self.order[:, done:depth], self.lists[:, done:depth], axis=1)
            lower = weights @ known
            upper = weights @ np.maximum(known, self.lists[:, depth - 1 : depth]) if depth < size else lower
            lower[here, own[here]] = upper[here, own[here]] = -np.inf
            bound = np.partition(lower, size - k, axis=1)[:, size - k, None] if k < size else -np.inf
            left = upper >= bound
            if left.mean() <= FEW:
                break
            done = depth
        left[here, own[here]] = False
        return left

    def best(self, rows: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The places and scores of the ``k`` best vectors for each query."""
        at = np.searchsorted(self.rows, rows).clip(max=len(self.rows) - 1)
        own = np.where(self.rows[at] == rows, self.by_row[at], -1)
        for query, left in zip(queries, self.contenders(queries, own, k), strict=True):
            found = np.flatnonzero(left)
            scores = self.entries[found] @ query
            first = np.argsort(-scores, kind="stable")[:k]
            yield found[first], scores[first]


def search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best vectors in each block for each query. In: dims, block, turn (0 for
    the block's vectors, 1 for queries), row, entries, key; sorted by all but row
    and entries."""
    held: list[pa.RecordBatch] = []
    block, of = None, None
    for batch in filter(len, batches):
        groups = np.stack([batch.column(i).to_numpy() for i in range(3)])
        cuts = np.flatnonzero((np.diff(groups) != 0).any(axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            dims, number, turn = groups[:, a].tolist()
            if of != (dims, number):
                held, block, of = [], None, (dims, number)
            if not turn:
                held.append(batch.slice(a, b - a))
                continue
            if held and block is None:
                vectors = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                block = Block(*numbers(vectors, dims))
            for at in range(a, b, QUERY_ROWS) if held else ():
                part = batch.slice(at, min(QUERY_ROWS, b - at))
                places, scores = zip(*block.best(*numbers(part, dims), k), strict=True)
                query, match = np.repeat(np.arange(len(part)), [len(found) for found in places]), np.concatenate(places)
                columns = [rows.column(i).take(pa.array(at)) for rows, at in ((part, query), (vectors, match)) for i in (3, 5)]
                columns.append(pa.array(np.concatenate(scores).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, names=["query_row", "query", "row", "match", "score"])


def numbers(part: pa.RecordBatch, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and entries of vectors with ``dims`` entries."""
    return part.column(3).to_numpy(), part.column(4).flatten().to_numpy().reshape(-1, dims).astype(float)


def top_matches(vectors: DataFrame, asks: Column, k: int, key: str = "vec_id") -> DataFrame:
    """For every row that ``asks``, the ``k`` other rows with the highest inner
    products of ``entries``: ``query`` (its key), ``rank`` from 1, ``match`` and
    ``score``."""
    rows = vectors.select(
        F.size("entries").alias("dims"), F.monotonically_increasing_id().alias("row"), "entries", F.col(key).alias("key"), asks.alias("asks")
    )
    rows = written(rows)
    size = rows.count()
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(size / BLOCK_ROWS), min(tasks, math.ceil(size / LEAST_BLOCK_ROWS)), 1)
    columns = ["dims", "block", "turn", "row", "entries", "key"]
    held = rows.withColumns({"block": F.pmod(F.xxhash64("row"), F.lit(blocks)), "turn": F.lit(0)})
    asked = rows.where("asks").withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")), "turn": F.lit(1)})
    both = held.select(columns).unionByName(asked.select(columns))
    both = both.repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("dims", "block", "turn", "key")
    kind = vectors.schema[key].dataType.simpleString()
    found = both.mapInArrow(
        lambda batches: search_blocks(batches, k), f"query_row long, query {kind}, row long, match {kind}, score long"
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "match", "row")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query", "rank", "match", "score")


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = fixed_point(read_table(spark, root, "embeddings"), "vec_id", "embedding", scale=256)
    found = top_matches(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("match").alias("vec_id"), "score")
