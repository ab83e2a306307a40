"""Quality of documents by the votes of similar labelled ones.

Quality shows in how a text is written more than in what it says, so its terms
are surface forms: sequences of four kinds of characters (runs of letters,
capitals, digits, white space, and each punctuation mark as itself) and words
that repeat within a few words. Weighted counts of these terms are projected on
the main directions of a bounded sample of labelled documents, which gives
latent semantic vectors. The labelled vectors go to all executors. There, blocks
of documents are multiplied with all of them, and the nearest neighbours vote,
each weighing as much as it is similar.

Defined results: a NULL or empty text has a zero vector, is equally far from
all, and gets the share of good documents in the sample; so does every text if
nothing is labelled, with a share of one half. Rows are judged one by one, so
repeated rows and keys get equal results. Input columns other than the named
ones are never read.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import hashed_sample, read_table, text_bucket

TERMS = 1024
LAGS = 3
DIRECTIONS = 48
NEIGHBOURS = 15
BLOCK = 512

KINDS = np.ones(256, np.uint64)  # lower-case letters, and all beyond ASCII
KINDS[list(range(65, 91))] = 2
KINDS[list(range(48, 58))] = 3
KINDS[:33] = 4
KINDS[10] = 5
KINDS[[ord(mark) for mark in string.punctuation]] = np.arange(6, 6 + len(string.punctuation))
BYTE_HASHES = np.random.default_rng(2).integers(0, 2**63, 256)


def term_counts(text: str | None) -> np.ndarray:
    """Shares of a text's terms: character sequences by hash, then repetitions."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    out = np.zeros(TERMS + LAGS, np.float32)
    for start in range(0, len(data), 1 << 20):
        part = data[start : start + (1 << 20)]
        kinds = KINDS[part]
        kinds = kinds[np.r_[True, kinds[1:] != kinds[:-1]]]
        if len(kinds) > 3:
            code = ((kinds[:-3] * np.uint64(64) + kinds[1:-2]) * np.uint64(64) + kinds[2:-1]) * np.uint64(64) + kinds[3:]
            slot = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)
            out[:TERMS] += np.bincount(slot.astype(np.int64), minlength=TERMS)
        space = part <= 32
        begins = np.flatnonzero(~space & np.r_[True, space[:-1]])
        if len(begins) > LAGS:
            words = np.add.reduceat(np.where(space, 0, BYTE_HASHES[part]), begins)
            out[TERMS:] += [(words[lag:] == words[:-lag]).sum() for lag in range(1, LAGS + 1)]
    out[:TERMS] /= max(out[:TERMS].sum(), 1)
    out[TERMS:] /= max(len(data) / 6, 1)
    return np.sqrt(out)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length one; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Weights of terms, main directions, and labelled vectors with labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(counts * self.weights) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the nearest neighbours' votes for good quality."""
        similar = self.embed(counts) @ self.vectors.T
        if (k := min(NEIGHBOURS, len(self.labels))) < len(self.labels):
            nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        else:
            nearest = np.broadcast_to(np.arange(k), (len(counts), k))
        votes = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0) ** 4
        total = votes.sum(axis=1)
        share = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.where(total > 1e-9, np.clip(share, 0, 1), self.labels.mean())


def fit(texts: list[str | None], labels: list[int]) -> Neighbours:
    """Latent directions and vectors of labelled texts."""
    counts = np.stack([term_counts(text) for text in texts])
    weights = np.log((len(texts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 0.1
    rows = unit(counts * weights)
    _, directions = np.linalg.eigh(rows.T @ rows)
    found = Neighbours(weights, directions[:, ::-1][:, :DIRECTIONS].astype(np.float32), rows, np.array(labels, np.float32))
    found.vectors = found.embed(counts)
    return found


def fit_on(labelled: DataFrame, text: str = "text", quality: str = "quality", key: str = "doc_id", sample: int = 4000) -> Neighbours | None:
    """Neighbours from at most ``sample`` rows of ``labelled``."""
    rows = hashed_sample(labelled.where(F.col(quality).isNotNull()), key, sample).select(text, quality).collect()
    return fit([row[0] for row in rows], [row[1] for row in rows]) if rows else None


def score_documents(docs: DataFrame, neighbours: Neighbours | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for better quality) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(neighbours)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            for start in range(0, len(batch) if shared.value else 0, BLOCK):
                block = batch.column(1)[start : start + BLOCK]
                scores[start : start + BLOCK] = shared.value.score(np.stack([term_counts(t.as_py()) for t in block]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[key, "score"])

    rows = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    return rows.mapInArrow(judge, f"`{key}` {rows.schema[0].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = text_bucket("doc_id", 5) == 0
    labelled = docs.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", "quality"), "doc_id")
    scores = score_documents(docs, fit_on(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
