"""Language of documents by a small convolutional network over bytes.

A text's bytes are cut into windows of fixed length. Each byte is looked up in
an embedding; filters two, three and four bytes wide slide over the window, the
maximum of each filter's response goes on to a softmax over the languages. A
document's score for a language is the mean over all its windows, weighted by
the letters in them. The network is trained here, in numpy, on windows from a
bounded sample of labelled documents.

Defined results: a text that is NULL or holds no letter gets the language
``und`` and score 0. Without labelled rows to learn from, all texts do. Rows
are judged one by one, so repeated rows and keys get equal results. Input
columns other than the named ones are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import hashed_sample, read_table, text_bucket, with_fields

UNKNOWN = "und"
WINDOW = 192
EMBEDDING = 8
WIDTHS = (2, 3, 4)
FILTERS = 16
STEPS = 600
BATCH = 128
LETTER = regex.compile(r"\p{L}")
#: Filters are stored at the greatest width; narrow ones are zero beyond their own.
REACH = np.repeat(np.repeat([[w > i for w in WIDTHS] for i in range(max(WIDTHS))], EMBEDDING, 0), FILTERS, 1)


def windows(text: str) -> np.ndarray:
    """The text's lower-case bytes as rows of ``WINDOW``, the last filled with spaces."""
    data = text.lower().encode()
    return np.frombuffer(data.ljust(-(-len(data) // WINDOW) * WINDOW), np.uint8).reshape(-1, WINDOW)


def letters(rows: np.ndarray) -> np.ndarray:
    """Bytes of letters in each window; all of a text beyond ASCII counts."""
    return ((rows >= 97) & (rows <= 122) | (rows >= 128)).sum(axis=1)


@dataclass
class Network:
    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def patches(self, rows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the widest filter at each position."""
        embedded = self.embedding[rows]
        places = rows.shape[1] - max(WIDTHS) + 1
        return np.concatenate([embedded[:, i : i + places] for i in range(max(WIDTHS))], axis=2)

    def responses(self, patches: np.ndarray) -> np.ndarray:
        flat = patches.reshape(-1, patches.shape[2]) @ self.filters
        return flat.reshape(len(patches), patches.shape[1], -1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.filter_bias, 0) @ self.dense + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        parts = [self.responses(self.patches(rows[i : i + 64])).max(axis=1) for i in range(0, len(rows), 64)]
        return self.probabilities(np.concatenate(parts))


def train(texts: list[str], languages: list[str], seed: int = 0) -> Network:
    """A network fitted to labelled texts by stochastic gradients with momentum
    scaled by their size (Adam)."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    n_filters = FILTERS * len(WIDTHS)
    network = Network(
        names,
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.25, REACH.shape) * REACH).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, (n_filters, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    cut = [windows(text) for text in texts]
    rows = np.concatenate(cut)
    labels = np.repeat([names.index(language) for language in languages], [len(part) for part in cut])
    useful = letters(rows) > WINDOW // 8
    rows, labels = rows[useful], labels[useful]
    weights = [network.embedding, network.filters, network.filter_bias, network.dense, network.bias]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1 if len(rows) else 0):
        chosen = rng.integers(0, len(rows), BATCH)
        gradients = gradients_of(network, rows[chosen], labels[chosen])
        rate = 0.01 * min(1, 2 * (1 - step / (STEPS + 1)))
        for weight, gradient, m, s in zip(weights, gradients, mean, spread, strict=True):
            m += 0.1 * (gradient - m)
            s += 0.01 * (gradient**2 - s)
            weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return network


def gradients_of(network: Network, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the cross entropy, for each array of weights. Only the place where a
    filter responds most passes its gradient on."""
    patches = network.patches(rows)
    responses = network.responses(patches)
    place = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, place[:, None], axis=1)[:, 0]
    active = np.maximum(pooled + network.filter_bias, 0)
    error = network.probabilities(pooled)
    error[np.arange(len(rows)), labels] -= 1
    error /= len(rows)
    back = (error @ network.dense.T) * (active > 0)
    strongest = patches[np.arange(len(rows))[:, None], place]
    filters = np.einsum("bf,bfe->ef", back, strongest) * REACH
    embedding = np.zeros_like(network.embedding)
    to_bytes = (back[:, :, None] * network.filters.T).reshape(*back.shape, max(WIDTHS), EMBEDDING)
    under = rows[np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(max(WIDTHS))]
    np.add.at(embedding, under, to_bytes)
    return [embedding, filters.astype(np.float32), back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def train_on(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = 3000, key: str = "doc_id") -> Network | None:
    """A network trained on at most ``sample`` rows of ``labelled``."""
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    rows = hashed_sample(usable, key, sample).select(text, language).collect()
    return train([row[0] for row in rows], [row[1] for row in rows]) if rows else None


def predict_languages(docs: DataFrame, network: Network | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every row."""

    def judge(body: str | None) -> tuple[str, float]:
        if network is None or not body or not LETTER.search(body):
            return UNKNOWN, 0.0
        total = np.zeros(len(network.languages))
        weight = 0
        for start in range(0, len(body), 1 << 20):
            rows = windows(body[start : start + (1 << 20)])
            counts = letters(rows)
            total += counts @ network.predict(rows)
            weight += counts.sum()
        best = int(total.argmax())
        return network.languages[best], float(min(total[best] / max(weight, 1), 1))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(body.as_py()) for body in batch.column(1)]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, "lang_pred", "score"])

    rows = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    return rows.mapInArrow(predict, with_fields(rows, 1, "lang_pred string, score double"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    held_out = text_bucket("doc_id", 3) == 1
    found = predict_languages(docs, train_on(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
