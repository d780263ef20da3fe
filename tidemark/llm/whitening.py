"""Whitening of vectors: coordinates along the leading principal components, each with variance 1.

Vectors hold whole numbers, so their sums are exact and all differences from the
mean are taken before anything is multiplied. The covariance is taken over the
fit list, each distinct vector once, by adding up one square table per task. That
table, whose size depends on the dimension only, comes to the driver: Householder
reflections make it tridiagonal, counts of sign changes (Sturm) close in on the
leading eigenvalues, and inverse iteration finds their vectors, made orthogonal
within clusters of close eigenvalues. The projection is sent to all tasks.

Vectors that are null, hold nulls or have fewer entries than the longest ones take
no part. Components without variance are left out, so a table of equal vectors gives
no rows, like an empty one. Repeated rows and null keys are projected like others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.workers import provide_package

#: Eigenvalues closer than this share of the largest have their vectors made orthogonal.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q with ``matrix = Q T Q'``, by Householder reflections."""
    a, size = matrix.astype(np.float64), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += length if v[0] >= 0 else -length
        v /= np.linalg.norm(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each of ``values``: the negative pivots of T - value."""
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    pivot = diagonal[0] - values
    below = (pivot < 0).astype(np.int64)
    for k in range(1, len(diagonal)):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = diagonal[k] - values - off[k - 1] ** 2 / pivot
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, to the last bit that bisection can tell."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(wanted, (diagonal - reach).min())
    high = np.full(wanted, (diagonal + reach).max())
    place = len(diagonal) - np.arange(wanted)  # so many eigenvalues are at most the wanted one
    while True:
        middle = (low + high) / 2
        open_ = (middle > low) & (middle < high)
        if not open_.any():
            return middle
        above = eigenvalues_below(diagonal, off, middle) >= place
        high, low = np.where(open_ & above, middle, high), np.where(open_ & ~above, middle, low)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; a zero pivot counts as a tiny one."""
    size = len(diagonal)
    tiny = np.finfo(np.float64).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(np.float64).tiny)
    rows = np.zeros((size, 3))
    rows[:, 0] = diagonal - shift
    rows[:-1, 1] = off
    x = right.copy()
    for k in range(size - 1):
        below = np.array([off[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            x[k], x[k + 1] = x[k + 1], x[k]
        if rows[k, 0] == 0:
            rows[k, 0] = tiny
        factor = below[0] / rows[k, 0]
        rows[k + 1] = [below[1] - factor * rows[k, 1], below[2] - factor * rows[k, 2], 0]
        x[k + 1] -= factor * x[k]
    for k in range(size - 1, -1, -1):
        later = rows[k, 1] * x[k + 1] if k + 1 < size else 0.0
        later += rows[k, 2] * x[k + 2] if k + 2 < size else 0.0
        x[k] = (x[k] - later) / (rows[k, 0] if abs(rows[k, 0]) > tiny else tiny)
    return x


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Eigenvalues too small to tell from zero are left out.
    """
    diagonal, off, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(wanted, len(diagonal)))
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    values = values[values > scale * len(diagonal) * np.finfo(np.float64).eps * 4]
    vectors = np.zeros((len(diagonal), len(values)))
    rng, cluster = np.random.default_rng(0), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * values[0]:
            cluster = k
        near = vectors[:, cluster:k]
        x = rng.normal(size=len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x))
            x /= np.abs(x).max()
            for _ in range(2):
                x -= near @ (near.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return values, q @ vectors


@dataclass
class Projection:
    """What turns a vector into whitened coordinates."""

    n: int  # vectors on the fit list
    sums: np.ndarray  # exact sums of the fit list by dimension
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """Whole part and remainder (in nths) of the mean."""
        return np.divmod(self.sums, max(self.n, 1))

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = self.split()
        return (x - whole) - rest / max(self.n, 1)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of ``(n x - sum)`` squared for each vector; null if it needs more than 64 bits."""
        whole, rest = self.split()
        apart = x - whole
        bound = (np.abs(apart).max(initial=0) + 1.0) * self.n
        if bound**2 * max(x.shape[1], 1) < 2**62:
            return ((apart * self.n - rest) ** 2).sum(axis=1).tolist()
        exact = ((apart.astype(object) * self.n - rest.astype(object)) ** 2).sum(axis=1)
        return [int(e) if e < 2**63 else None for e in exact]


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def fit_whitening(vectors: DataFrame, components: int, folder: str) -> Projection:
    """Fit on each distinct vector of ``vectors(v)``, whole numbers of one length, once."""
    spark = vectors.sparkSession
    provide_package(spark)
    distinct = stored(vectors.select("v").distinct(), folder)
    dimension = distinct.agg(F.max(F.size("v"))).first()[0] or 0
    if dimension <= 0:
        empty = np.zeros(0)
        return Projection(0, np.zeros(0, np.int64), empty, np.zeros((0, 0)), empty, 0.0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(dimension, np.int64), 0
        for batch in batches:
            sums += _matrix(batch.column("v"), dimension).sum(axis=0)
            n += batch.num_rows
        yield pa.record_batch({"k": np.arange(dimension), "total": sums, "n": np.full(dimension, n)})

    moments = distinct.mapInArrow(add_up, "k long, total long, n long").groupBy("k").agg(F.sum("total"), F.sum("n"))
    rows = sorted(tuple(r) for r in moments.collect())
    n, sums = rows[0][2], np.array([r[1] for r in rows], np.int64)
    mean = Projection(n, sums, *[np.zeros(0)] * 3, 0.0)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((dimension, dimension))
        for batch in batches:
            apart = mean.centred(_matrix(batch.column("v"), dimension))
            table += apart.T @ apart
        yield pa.record_batch({"cell": np.arange(dimension**2), "total": table.ravel()})

    cells = distinct.mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    covariance = np.zeros(dimension**2)
    covariance[cells["cell"].to_numpy()] = cells["total"].to_numpy() / n
    covariance = covariance.reshape(dimension, dimension)
    values, found = leading_components((covariance + covariance.T) / 2, components)
    whitener = found / np.sqrt(values)
    error = np.abs(whitener.T @ covariance @ whitener - np.eye(len(values))).max(initial=0)
    return Projection(n, sums, values, found, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whiten(vectors: DataFrame, components: int, folder: str) -> DataFrame:
    """Whitened coordinates of ``vectors(id, v)``, one row per vector and component.

    Besides ``component`` and ``whitened``: ``n``, the length of the fit list;
    ``deviation``, the exact sum over dimensions of (n v - sum of the fit list)
    squared; ``explained``, the component's share of the variance; and
    ``identity_error``, how far the covariance of the whitened fit list is from the
    identity.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.size("v") > 0).where(~F.exists("v", lambda x: x.isNull()))
    dimension = usable.agg(F.max(F.size("v"))).first()[0] or 0
    usable = usable.where(F.size("v") == dimension)
    fitted = fit_whitening(usable, components, folder)
    shared = spark.sparkContext.broadcast(fitted)
    key = vectors.schema["id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        count = len(fit.values)
        if not count:
            return
        whitener = fit.components / np.sqrt(fit.values)
        for batch in batches:
            x = _matrix(batch.column("v"), dimension)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.record_batch(
                {
                    "id": batch.column("id").take(pa.array(each)),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(each), fit.n),
                    "deviation": pa.array(fit.deviations(x), pa.int64()).take(pa.array(each)),
                    "whitened": (fit.centred(x) @ whitener).ravel(),
                    "explained": np.tile(fit.explained, len(x)),
                    "identity_error": np.full(len(each), fit.identity_error),
                }
            )

    return usable.select("id", "v").mapInArrow(
        project,
        f"id {key}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
