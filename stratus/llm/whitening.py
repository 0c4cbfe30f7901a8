"""Whitening of embedding vectors by shifted Cholesky QR.

The centred rows X are made orthogonal without moving them: a pass over the data sums the small Gram matrix
of the rows, its Cholesky factor R turns them into X R^-1 by a triangular solve, and the next pass does the
same with those. The first factor gets a shift, so that it exists however unequal the directions are; after
three passes the rows are orthogonal to rounding, and the product of the factors is the R of X = Q R. The
singular values and vectors of that small R are the deviations and directions of the data.

Forming the covariance once and taking its eigenvectors would square the condition of the data; this doesn't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import save
from stratus.llm.vectors import common_length, integer_vectors, matrices

#: Components are multiples of 1 / SCALE.
SCALE = 256
COMPONENTS = 4
PASSES = 3


@dataclass
class Whitening:
    """What maps a vector to its whitened components.

    count vectors with the given sums were learned from. directions has a column for each component; variances
    and shares (of the total variance) belong to them. error is the largest entry by which the covariance of the
    whitened vectors departs from the identity.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """count * x - sums, exactly; of type object where a long is too small."""
        if self.count * int(np.abs(x).max(initial=1)) + int(np.abs(self.sums).max(initial=0)) < 1 << 62:
            return self.count * x - self.sums.astype(np.int64)
        return self.count * x.astype(object) - self.sums.astype(object)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.deviations(x) / self.count).astype(np.float64)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """A column for each component; NaN where the data have no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, self.centred(x) @ self.directions / np.sqrt(self.variances), np.nan)


def _squares(deviations: np.ndarray) -> np.ndarray:
    """Exact sums of squares of all rows."""
    most = int(np.abs(deviations).max(initial=0))
    if most * most * deviations.shape[1] >= 1 << 63:
        deviations = deviations.astype(object)
    return (deviations * deviations).sum(1)


def _sums(spark: SparkSession, rows: DataFrame, dims: int) -> tuple[int, np.ndarray]:
    """The number of rows and the sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(dims, np.int64)
        for _, x in matrices(batches, dims):
            count, total = count + len(x), total + x.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims)), pa.array(np.full(dims, count)), pa.array(total)], ["dim", "n", "total"])

    parts = rows.mapInArrow(run, "dim long, n long, total long").groupBy("dim").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)")))
    found = sorted(tuple(r) for r in parts.collect())
    return (int(found[0][1]) if found else 0), np.array([int(r[2]) for r in found], object)


def _gram(rows: DataFrame, dims: int, factors: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The Gram matrix of the rows that factors makes of each batch.

    Every task sends one number for each cell of the upper triangle; they are added up in a shuffle, so the
    driver gets one matrix however many tasks there are.
    """
    upper = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x in matrices(batches, dims):
            q = factors(x)
            total += q.T @ q
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    out = np.zeros((width, width))
    for cell, value in rows.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        out[upper[0][cell], upper[1][cell]] = out[upper[1][cell], upper[0][cell]] = value
    return out


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor; a larger shift is taken where rounding leaves no positive matrix."""
    least = np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny * 1e30)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def fit_whitening(spark: SparkSession, rows: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Learns from the integer vectors in column x, each different one counting once.

    The components are numbered by falling variance, each with its largest entry positive. Directions in which
    the data do not vary have variance 0.
    """
    fit = save(spark, rows.select("x").distinct(), "distinct-vectors")
    count, sums = _sums(spark, fit, dims)
    components = min(components, dims)
    out = Whitening(count, sums, np.eye(dims)[:, :components], np.zeros(components), np.zeros(components))
    if not count:
        return out
    product, factors = np.eye(dims), []
    for k in range(PASSES):
        done = tuple(factors)

        def orthogonal(x: np.ndarray) -> np.ndarray:
            q = out.centred(x)
            for r in done:
                q = np.linalg.solve(r.T, q.T).T
            return q

        gram = _gram(fit, dims, orthogonal, dims)
        if not k and not np.trace(gram):  # all vectors are equal
            return out
        # The usual shift of the first pass: rounding errors of the Gram matrix stay below it.
        shift = 11 * (count * dims + dims * (dims + 1)) * np.finfo(float).eps * np.trace(gram) if not k else 0.0
        factors.append(_factor(gram, min(shift, 1e-3 * np.trace(gram))))
        product = factors[-1] @ product
    _, deviations, directions = np.linalg.svd(product)
    chosen = directions[:components].T
    out.directions = chosen * np.sign(chosen[np.abs(chosen).argmax(0), np.arange(components)])
    deviations = np.where(deviations > deviations[0] * dims * 1e-12, deviations, 0)
    out.variances = deviations[:components] ** 2 / count
    out.shares = deviations[:components] ** 2 / (deviations**2).sum()
    varied = int((out.variances > 0).sum())
    covariance = _gram(fit, dims, lambda x: out.whitened(x)[:, :varied], varied) / count
    out.error = float(np.abs(covariance - np.eye(varied)).max())
    return out


def whiten_vectors(
    spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The whitened components of every vector: one row for each vector and component.

    Each entry c counts as floor(scale * c). Null vectors, those with a null or non-finite entry, and those of
    another length than most are left out; repeated rows each get their rows but are learned from once. Columns:
    id, component (from 1, by falling variance), n (different vectors), deviation (the squared length of
    n * x less the sum of all n vectors, exactly), whitened, explained (the component's share of the variance)
    and identity_error (how far the covariance of the whitened vectors is from the identity, at most). whitened
    is null for components without variance.
    """
    dims = common_length(vectors, vector_column)
    rows = save(spark, integer_vectors(vectors, scale, dims, id_column, vector_column), "vectors")
    model = fit_whitening(spark, rows, dims, components)
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model.variances)
        for batch, x in matrices(batches, dims):
            whitened = model.whitened(x)
            squares = pa.array(_squares(model.deviations(x)).tolist(), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(x)), width))
            columns = [
                batch.column("id").take(each), pa.array(np.tile(np.arange(1, width + 1), len(x)), pa.int32()), pa.array(np.full(len(each), model.count)),
                squares.take(each), pa.array(whitened.ravel(), from_pandas=True), pa.array(np.tile(model.shares, len(x))), pa.array(np.full(len(each), model.error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
