"""Near-duplicate documents by fingerprints that differ in a few bits.

A document's fingerprint has 64 bits, each the majority of that bit among the
hashes of its word shingles; similar texts get fingerprints at small Hamming
distance. To link all fingerprints at up to three differing bits, a fingerprint
is cut into two segments of 32 bits: one of them differs in one bit at most.
So every distinct fingerprint is put in a table under each segment, looks up
all keys within one bit of its own segments, and the complete distance decides
about what it meets there.

Copies share a fingerprint and take part as one. In crowded buckets, as large
groups of near copies make them, pairs aren't enumerated: members are linked
through the points in the small Hamming balls around them, so work and links
grow with the number of members.

Defined results: texts without a word, NULL included, get fingerprint 0 and are
linked like any other. Rows with one key each keep their own fingerprint, and
so do rows without a key. Columns of the input other than key and text are
never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.components import connected_components, local_components
from periodlens.llm.tables import read_table, with_fields, written

SEED = 42
MAX_BITS = 3
ONE_BIT = np.array([0] + [1 << i for i in range(32)], np.uint32)
TWO_BITS = np.array([*ONE_BIT.tolist()] + [1 << i | 1 << j for i, j in combinations(range(32), 2)], np.uint32)
CROWD = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    total, ones = len(ends), np.zeros(64, np.int64)
    for some in range(0, total, 65536):
        hashes = [digest(line[a:b], SEED) for a, b in zip(starts[some : some + 65536], ends[some : some + 65536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (its 64 bits as a long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[key, "fingerprint"])

    rows = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, with_fields(rows, 1, "fingerprint long"))


def crowd_links(home: np.ndarray, guest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within a crowded bucket, as positions in ``home`` then ``guest``.

    Both hold the other segments. Homes share the bucket's key, so up to three
    bits may differ there; guests are one bit off, which leaves two. Points in
    the ball of one bit around a home stand for it: whoever reaches such a point
    within its own small ball is near enough to that home."""
    points, first = np.unique((home[:, None] ^ ONE_BIT).ravel(), return_index=True)
    owner = first // len(ONE_BIT)
    found = []
    for members, ball, offset in ((home, TWO_BITS, 0), (guest, ONE_BIT, len(home))):
        for some in range(0, len(members), 2048):
            reach = (members[some : some + 2048, None] ^ ball).ravel()
            at = np.minimum(np.searchsorted(points, reach), len(points) - 1)
            hit = np.flatnonzero(points[at] == reach)
            pairs = np.unique(owner[at[hit]] << 32 | (offset + some + hit // len(ball)))
            found.append(pairs)
    pairs = np.concatenate(found)
    return pairs >> 32, pairs & 0xFFFFFFFF


def bucket_links(bucket: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that met in a bucket: two arrays of
    fingerprints. ``bucket``: segment number and key, ``prints`` unsigned."""
    order = np.lexsort((prints, bucket))
    bucket, prints = bucket[order], prints[order]
    upper = bucket >> 32 == 1
    own = np.where(upper, prints >> np.uint64(32), prints & np.uint64(0xFFFFFFFF)).astype(np.int64)
    home = own == (bucket & 0xFFFFFFFF)
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    size = np.diff(np.r_[start, len(bucket)])
    useful = (size > 1) & np.logical_or.reduceat(home, start)
    left, right = [], []
    for at, n in zip(start[useful & (size > CROWD)].tolist(), size[useful & (size > CROWD)].tolist(), strict=True):
        part, is_home = prints[at : at + n], home[at : at + n]
        other = (part if upper[at] else part >> np.uint64(32)).astype(np.uint32)
        members = np.r_[part[is_home], part[~is_home]]
        a, b = crowd_links(other[is_home], other[~is_home])
        left.append(members[a])
        right.append(members[b])
    small = np.repeat(useful & (size <= CROWD), size)
    bucket, prints, home = bucket[small], prints[small], home[small]
    for step in range(1, min(CROWD, len(prints))):
        a, b = prints[:-step], prints[step:]
        near = (bucket[:-step] == bucket[step:]) & (home[:-step] | home[step:]) & (np.bitwise_count(a ^ b) <= MAX_BITS)
        left.append(a[near])
        right.append(b[near])
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of ``distinct`` (one
    column, no repeats) which differ in at most three bits. A task reduces its
    links to a forest, so there are fewer links than fingerprints in buckets."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if not met:
            return
        bucket, prints = (np.concatenate(x) for x in zip(*met, strict=True))
        left, right = bucket_links(bucket, prints.view(np.uint64))
        nodes, ends = np.unique(np.r_[left, right], return_inverse=True)
        root = local_components(ends[: len(left)], ends[len(left) :], len(nodes))
        moved = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[moved].view(np.int64)), pa.array(nodes[root[moved]].view(np.int64))], names=["a", "b"]
        )

    flips = "array(0L, " + ", ".join(f"{1 << bit}L" for bit in range(32)) + ")"
    low = distinct.select(F.expr(f"explode({flips})").alias("flip"), "fingerprint").select(
        F.expr("(fingerprint & 4294967295L) ^ flip").alias("bucket"), "fingerprint"
    )
    high = distinct.select(F.expr(f"explode({flips})").alias("flip"), "fingerprint").select(
        F.expr("(shiftrightunsigned(fingerprint, 32) ^ flip) | 4294967296L").alias("bucket"), "fingerprint"
    )
    return low.unionByName(high).repartition("bucket").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row: the smallest
    key that can be reached over links between fingerprints."""
    rows = written(fingerprints(docs, shingle_words, key, text))
    distinct = written(rows.groupBy("fingerprint").agg(F.min(key).alias("first_key")))
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint")))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_key").alias("component_id"))
    return rows.join(grouped.select("fingerprint", "root").join(smallest, "root").drop("root"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
