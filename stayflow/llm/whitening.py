"""Project embeddings on their leading principal components, scaled to variance 1.

Entries are rounded down to multiples of 1/256 and kept as whole numbers, so that equal
embeddings are equal exactly and sums don't depend on their order. The components are fitted on each
distinct vector once; copies, however many, weigh no more than one. Sums and products are added up
within each task, so what is shuffled and what reaches the driver is a matrix of the vectors' dimension.

Defined results: rows without a vector, or with a null or non-finite entry, are left out; shorter
vectors count as filled up with zeros; entries beyond ``LARGEST`` / 256 count as that; a component without variance
can't be scaled and is left out, so equal vectors, or a single one, give no rows; ``deviation`` is null if it
exceeds a long; repeated rows and null ids are projected each by themselves; other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.spectrum import leading_pairs
from stayflow.llm.text import map_batches, saved

STEPS_PER_UNIT, LARGEST = 256, 2**31 - 1
PIECE = 4096
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def packed_vectors(dimension: int):
    """Whole-number vectors as bytes, all lowest bytes first: the others are alike and compress well."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            vectors = batch.column("embedding")
            sizes = np.diff(vectors.offsets.to_numpy())
            x = np.zeros((len(batch), dimension))
            x[np.arange(dimension) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
            x = np.clip(np.floor(STEPS_PER_UNIT * x), -LARGEST, LARGEST).astype("<i4")
            planes = x.view(np.uint8).reshape(len(x), dimension, 4).transpose(0, 2, 1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([p.tobytes() for p in planes], pa.binary())], names=["vec_id", "x"])

    return batches


def unpacked(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for start in range(0, len(whole), PIECE):
            batch = whole.slice(start, PIECE)
            planes = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.uint8).reshape(len(batch), 4, dimension)
            yield batch, np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i4")[..., 0].astype(np.int64)


def sums(fit: DataFrame, dimension: int) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sum per dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimension + 1, np.int64)
        for _, x in unpacked(batches, dimension):
            total += np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimension + 1)), pa.array(total)], names=["i", "total"])

    rows = map_batches(fit, add, "i long, total long").groupBy("i").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(dimension + 1, np.int64)
    for row in rows:
        total[row.i] = row.total
    return int(total[-1]), total[:-1]


def covariance(fit: DataFrame, n: int, total: np.ndarray, components: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of what they give on ``components``, with divisor ``n``.

    Vectors are centred on the whole numbers next to their mean before they are multiplied. Such products
    add up exactly, and the mean's remaining fraction, at most a half, is taken off at the end.
    """
    dimension = len(total)
    middle = (2 * total + n) // (2 * n)
    fraction = (total - middle * n) / n
    width = dimension if components is None else components.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for _, x in unpacked(batches, dimension):
            y = (x - middle).astype(float)
            if components is not None:
                y = (y - fraction) @ components
            products += y.T @ y
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(products[i, j])], names=["i", "j", "product"])

    out = np.zeros((width, width))
    for row in map_batches(fit, multiply, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).collect():
        out[row.i, row.j] = out[row.j, row.i] = row["product"] / n
    return out - np.outer(fraction, fraction) if components is None else out


@dataclass
class Whitening:
    """What the fit found; ``components`` are scaled to give variance 1."""

    n: int
    total: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of the squares of n * x - total, exact; null beyond a long."""
        away = self.n * x - self.total
        too_large = (away.astype(float) ** 2).sum(axis=1) > 2.0**62
        return pa.array((away * away).sum(axis=1), mask=too_large)

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(self.explained)
        for batch, x in unpacked(batches, len(self.total)):
            place = pa.array(np.repeat(np.arange(len(x)), k))
            size = len(place)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(place), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(size, self.n)), self.deviation(x).take(place),
                 pa.array(((x - self.total / self.n) @ self.components).ravel()), pa.array(np.tile(self.explained, len(x))),
                 pa.array(np.full(size, self.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def fit_whitening(fit: DataFrame, dimension: int, most: int) -> Whitening:
    n, total = sums(fit, dimension)
    if not n:
        return Whitening(1, total, np.zeros((dimension, 0)), np.zeros(0), 0.0)
    v = covariance(fit, n, total)
    values, vectors = leading_pairs(v, most)
    components = vectors / np.sqrt(values)
    error = np.abs(covariance(fit, n, total, components) - np.eye(len(values))).max(initial=0) if len(values) else 0.0
    return Whitening(n, total, components, values / np.trace(v), float(error))


def whiten(embeddings: DataFrame, most: int = 4) -> DataFrame:
    """Per vector and component (``most`` at most): vec_id, component, n (vectors fitted on), deviation, whitened,
    explained (the component's share of the variance) and identity_error (of the whitened vectors' covariance)."""
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    vectors = vectors.where(F.col("embedding").isNotNull() & finite)
    dimension = vectors.agg(F.max(F.size("embedding")).alias("size")).first()["size"] or 0
    packed = saved(map_batches(vectors, packed_vectors(dimension), "vec_id long, x binary"), "whole-vectors")
    model = fit_whitening(saved(packed.select("x").distinct(), "distinct-vectors"), dimension, most)
    return map_batches(packed, model.rows, WHITENED)
