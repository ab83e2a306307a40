"""Whitening of vectors: rotated and scaled so that their covariance is the
identity.

The principal components are found incrementally. Every partition holds the
eigenvalues and eigenvectors of what it has read so far, and takes in more by
updates of rank one: a vector's deviation from the mean changes the eigenvalues to
the roots of a secular equation, one between each two old ones. Directions that
the vector doesn't touch, or that share an eigenvalue, are left out of the equation
(deflation). The rows of a batch are first replaced by the rows of their triangular
factor, which have the same scatter but are never more than the vectors have
entries. The partitions' results are combined in the same way, a few at a time:
each component of one is an update of the other, as is the distance of their means.

Rounding errors of many updates would add up, so a last pass over all vectors
computes their covariance within the components found (Rayleigh-Ritz) and turns
them to where it is diagonal.

Sums are kept in whole numbers, so means and deviations from them are exact.

Defined results: vectors of another length than most have are left out, as they
span another space; of equally frequent lengths, the longest counts. Repeated rows
count as often as they occur, and repeated keys do no harm. A component along which
the vectors don't differ can't be scaled: its values are NULL. Input columns other
than key and entries are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import read_table, with_fields
from periodlens.llm.vectors import fixed_point

BISECTIONS = 64
NO_VARIANCE = 1e-12  # share of the total variance
MERGE_GROUPS = (1024, 32, 1)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots x of 1 + sum(weights / (poles - x)) = 0, one above each of the
    rising ``poles``, and the distances of all poles (columns) from each (rows).
    A root is measured from its nearest pole, which keeps small distances exact."""
    last = np.arange(len(poles)) == len(poles) - 1
    room = np.diff(np.append(poles, poles[-1] + weights.sum()))
    distance = poles - poles[:, None]
    in_upper_half = 1 + (weights / (distance - room[:, None] / 2)).sum(axis=1) < 0
    base = np.arange(len(poles)) + (in_upper_half & ~last)
    distance = poles - poles[base][:, None]
    low = np.where(in_upper_half, np.where(last, room / 2, -room / 2), 0.0)
    high = np.where(in_upper_half, np.where(last, room, 0.0), room / 2)
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (weights / (distance - middle[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    # The end away from the base can't fall on a pole.
    offset = np.where(base > np.arange(len(poles)), low, high)
    return poles[base] + offset, distance - offset[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors after ``added`` times itself was added
    to the matrix with the given ones."""
    part = vectors.T @ added
    small = 8 * np.finfo(float).eps * max(np.abs(values).max(), part @ part)
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= small):
        length = np.hypot(part[i], part[i + 1])
        if length and part[i]:
            cos, sin = part[i + 1] / length, part[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
            part[i], part[i + 1] = 0, length
    touched = np.flatnonzero(np.abs(part) * np.linalg.norm(part) > small)
    if len(touched):
        poles, part = values[touched], part[touched]
        roots, distance = secular_roots(poles, part**2)
        # Weights for which these roots are exact, so that eigenvectors are orthogonal.
        gaps = poles - poles[:, None]
        np.fill_diagonal(gaps, 1)
        weights = np.sqrt(np.abs(np.prod(distance / gaps, axis=0)))
        turned = np.copysign(weights, part) / distance
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        values = values.copy()
        values[touched] = roots
        vectors[:, touched] = vectors[:, touched] @ turned.T
    order = np.argsort(values)
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, exact sums and principal components of some vectors: ``vectors``
    are the eigenvectors of their scatter about their mean, ``values`` its
    eigenvalues."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims, np.int64), np.zeros(dims), np.eye(dims))

    def add(self, n: int, sums: np.ndarray, parts: np.ndarray) -> None:
        """Take in ``n`` vectors whose scatter about their mean is that of the
        rows ``parts`` about zero."""
        if self.n:
            between = np.sqrt(self.n * n / (self.n + n))
            parts = np.vstack([parts, between * (sums / n - self.sums / self.n)])
        for part in parts:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, part)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        sums = rows.sum(axis=0)
        centred = rows - sums / len(rows)
        self.add(len(rows), sums, np.linalg.qr(centred, mode="r") if len(rows) > len(sums) else centred)

    def as_batch(self) -> pa.RecordBatch:
        columns = [pa.array([self.n])] + [pa.array([x.ravel().tolist()]) for x in (self.sums, self.values, self.vectors)]
        return pa.RecordBatch.from_arrays(columns, names=["n", "sums", "values", "vectors"])


SPECTRUM = "n long, sums array<long>, values array<double>, vectors array<double>"


def matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def find_spectrum(rows: DataFrame, dims: int) -> Spectrum | None:
    """The spectrum of all ``entries``; only the final one reaches the caller."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dims)
        for batch in filter(len, batches):
            spectrum.add_rows(matrix(batch.column(0), dims))
        if spectrum.n:
            yield spectrum.as_batch()

    def merge(group: pa.Table) -> pa.Table:
        spectrum = Spectrum.empty(dims)
        for part in group.select(["n", "sums", "values", "vectors"]).to_pylist():
            components = np.reshape(part["vectors"], (dims, dims)) * np.sqrt(np.maximum(part["values"], 0))
            spectrum.add(part["n"], np.array(part["sums"]), components.T)
        return pa.Table.from_batches([spectrum.as_batch()]).append_column("part", group.column("part")[:1])

    found = rows.select("entries").mapInArrow(read, SPECTRUM).withColumn("part", F.spark_partition_id())
    for groups in MERGE_GROUPS:
        found = found.withColumn("part", F.col("part") % groups).groupBy("part").applyInArrow(merge, f"{SPECTRUM}, part int")
    last = found.head()
    return last and Spectrum(last.n, np.array(last.sums), np.array(last.values), np.reshape(last.vectors, (dims, dims)))


def projected(batch: pa.RecordBatch, column: int, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return (matrix(batch.column(column), len(mean)) - mean) @ axes


def projected_covariance(rows: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of all ``entries`` after projection on the columns of ``axes``."""
    size = axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            at = projected(batch, 0, mean, axes)
            total += at.T @ at
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["place", "product"])

    sums = rows.select("entries").mapInArrow(products, "place long, product double").groupBy("place").agg(F.sum("product"))
    total = np.zeros(size * size)
    for place, product in sums.collect():
        total[place] = product
    return total.reshape(size, size) / n


def whiten(vectors: DataFrame, components: int, key: str = "vec_id") -> DataFrame:
    """``key``, ``component`` (from 1, by falling variance), ``n`` (the number of
    vectors), ``deviation`` (n times the vector's distance from the mean, squared,
    exact), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of all whitened vectors is from the
    identity at most), for each vector and its first ``components`` components.

    ``entries`` of ``vectors`` are whole numbers."""
    sizes = vectors.groupBy(F.size("entries").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).head()
    dims = sizes.dims if sizes else 1
    rows = vectors.where(F.size("entries") == dims)
    spectrum = find_spectrum(rows, dims) or Spectrum.empty(dims)
    n, mean = max(spectrum.n, 1), spectrum.sums / max(spectrum.n, 1)
    axes = np.linalg.qr(spectrum.vectors)[0]
    values, turned = np.linalg.eigh(projected_covariance(rows, n, mean, axes))
    total = values.sum()
    values, axes = values[::-1][:components], (axes @ turned)[:, ::-1][:, :components]
    varied = values > NO_VARIANCE * total
    scaled = axes[:, varied] / np.sqrt(values[varied])
    covariance = projected_covariance(rows, n, mean, scaled)
    identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    # Whole numbers near the mean keep the squares below within a long.
    centre = np.rint(mean).astype(np.int64)
    rest = spectrum.sums - n * centre

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            whitened = np.full((len(batch), count), np.nan)
            whitened[:, varied] = projected(batch, 1, mean, scaled)
            near = matrix(batch.column(1), dims) - centre
            again = np.repeat(np.arange(len(batch)), count)
            columns = [
                batch.column(0).take(pa.array(again)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array((near * near).sum(axis=1)[again]),
                pa.array((near @ rest)[again]),
                pa.array(whitened.ravel(), from_pandas=True),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "component", "squares", "across", "whitened"])

    fields = with_fields(rows.select(key), 1, "component int, squares long, across long, whitened double")
    found = rows.select(key, "entries").mapInArrow(project, fields)
    count, offset = F.lit(n).cast("decimal(38,0)"), F.lit(sum(x * x for x in rest.tolist())).cast("decimal(38,0)")
    shares = F.array(*(F.lit(float(value / total) if total else 0.0) for value in values))
    return found.select(
        key,
        "component",
        F.lit(n).cast("long").alias("n"),
        (count * count * F.col("squares") - 2 * count * F.col("across") + offset).cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.element_at(shares, F.col("component")).alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings, whitened, along their eight main components. A deviation
    beyond the range of a long, as over a million vectors can have, is NULL."""
    vectors = fixed_point(read_table(spark, root, "embeddings"), "vec_id", "embedding", scale=1024, offset=100_000)
    found = whiten(vectors, components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
