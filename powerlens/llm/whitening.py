"""Whitening of embeddings with components from a contour-integral eigensolver.

Vectors are put on an integer grid, so means and deviations are exact. One pass adds
up dimensions, a second one the products of centred entries; both return one row a
cell of a dimensions-by-dimensions table, whatever the number of vectors. Only that
table reaches the driver.

The eigenvectors of the covariance come from FEAST. The spectrum is cut into slices
that hold few eigenvalues each. In every slice a quadrature of the resolvent around
it projects trial vectors onto its eigenvectors, and Rayleigh-Ritz extracts them. The
inertia of the shifted covariance tells how many there must be, so none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 64
OFFSET = 1_000_000
#: Entries beyond this size are brought back to it, so that sums of them stay exact.
LARGEST = 1 << 40
#: A slice of the spectrum is cut again while it holds more eigenvalues than this.
SLICE = 8
NODES = 12
#: Directions with less than this share of the total variance hold rounding errors only.
LEAST_SHARE = 1e-12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix similar to the symmetric ``a`` (Householder)."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_below(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Number of eigenvalues below ``shift``: the negative pivots of the shifted matrix (Sylvester's law of inertia)."""
    count, pivot = 0, 1.0
    for d, b in zip(diagonal, np.append(0.0, beside)):
        pivot = d - shift - b * b / pivot
        pivot = pivot if pivot else -1e-300
        count += pivot < 0
    return count


def slices(below, low: float, high: float, least: float):
    """Yield (low, high, eigenvalues inside), from the top, cut until few are inside or the width is ``least``."""
    inside = below(high) - below(low)
    if inside > SLICE and high - low > least:
        middle = (low + high) / 2
        yield from slices(below, middle, high, least)
        yield from slices(below, low, middle, least)
    elif inside:
        yield low, high, inside


def contour_eigenpairs(a: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenpairs of the symmetric ``a`` between ``low`` and ``high``."""
    size, scale = len(a), np.abs(a).max()
    x, weight = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (x + 1))
    radius = (high - low) / 2
    solver = [np.linalg.inv((low + radius + radius * t) * np.eye(size) - a) for t in turn]
    width = min(size, 2 * inside + 4)
    basis = np.random.default_rng(inside).normal(size=(size, width))
    for _ in range(60):
        projected = sum(w * radius * (t * (s @ basis)).real for w, t, s in zip(weight, turn, solver)) / 2
        q, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(q.T @ a @ q)
        basis = q @ mix
        # the filter is near one inside the slice and falls off outside, so the wanted vectors are those it keeps best
        best = np.sort(np.argsort(np.abs(values - low - radius), kind="stable")[:inside])
        if np.linalg.norm(a @ basis[:, best] - basis[:, best] * values[best], axis=0).max() <= 1e-13 * scale * size:
            break
    return values[best], basis[:, best]


def eigenpairs(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their vectors as columns.

    Directions without variance are left out, so there may be fewer.
    """
    total = np.trace(a)
    if not total > 0:
        return np.zeros(0), np.zeros((len(a), 0))
    a = a / total
    diagonal, beside = tridiagonal(a)
    values, vectors, found = [], [], 0
    for low, high, inside in slices(lambda shift: count_below(diagonal, beside, shift), LEAST_SHARE, 1 + 1e-9, 1e-9):
        e, v = contour_eigenpairs(a, low, high, inside)
        values.append(e[::-1])
        vectors.append(v[:, ::-1])
        found += inside
        if found >= wanted:
            break
    # neighbouring slices are solved apart; one more Rayleigh-Ritz step makes all vectors orthogonal
    q, _ = np.linalg.qr(np.concatenate(vectors, 1))
    e, mix = np.linalg.eigh(q.T @ a @ q)
    order = np.argsort(-e, kind="stable")[:wanted]
    return e[order] * total, (q @ mix)[:, order]


@dataclass
class Whitening:
    """A fitted transform: ``(x - sums / n) @ components / sqrt(eigenvalues)``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding as doubles) whose vector is not empty and holds finite numbers only."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.select("vec_id", v.alias("embedding")).where((F.size(v) > 0) & finite)


def on_grid(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The grid values of the vectors with ``size`` entries, and which rows they are."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.flatnonzero(lengths == size)
    flat = column.flatten().to_numpy()[np.repeat(lengths == size, lengths)]
    return (np.clip(np.floor(GRID * flat), -LARGEST, LARGEST).astype(np.int64) + OFFSET).reshape(len(rows), size), rows


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all usable rows of ``vectors`` (vec_id, embedding); None without any.

    If vectors differ in length, the most frequent length counts, the longest of equals.
    """
    rows = usable(vectors)
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not lengths:
        return None
    size, n = lengths["size"], lengths["count"]

    def add(of, kind):
        def run(batches):
            total = 0
            for batch in batches:
                total = total + of(on_grid(batch.column(0), size)[0])
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "v"])

        summed = rows.select("embedding").mapInArrow(run, f"cell int, v {kind}").groupBy("cell").agg(F.sum("v").alias("v"))
        return summed.orderBy("cell").toArrow()["v"].to_numpy()

    sums = add(lambda x: x.sum(0), "long")
    mean = sums // n

    def products(x):
        centred = (x - mean).astype(float)
        return centred.T @ centred

    rest = (sums - n * mean) / n
    covariance = add(products, "double").reshape(size, size) / n - np.outer(rest, rest)
    covariance = (covariance + covariance.T) / 2
    e, v = eigenpairs(covariance, components)
    scaled = v / np.sqrt(e)
    off = np.abs(scaled.T @ covariance @ scaled - np.eye(len(e))).max(initial=0.0)
    return Whitening(n, sums, v, e, float(np.trace(covariance)), float(off))


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """(vec_id, deviation, whitened) of every usable row with a vector of the fitted length.

    ``deviation`` is the squared distance to the mean times n squared, exactly; null where
    that takes more than 64 bits. ``whitened`` has one value for each component. Repeated
    rows and null ids stay.
    """

    def run(batches):
        n, sums = model.n, model.sums
        scaled = model.components / np.sqrt(model.eigenvalues)
        for batch in batches:
            x, rows = on_grid(batch.column(1), len(sums))
            mean = sums // n
            near = (x - mean).astype(float) - (sums - n * mean) / n
            fits = (near**2).sum(1) * float(n) ** 2 < 2**63 * (1 - 1e-9)
            gap = np.where(fits[:, None], n * (x - mean) - (sums - n * mean), 0)
            values = near @ scaled
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array((gap**2).sum(1), pa.int64(), mask=~fits),
                pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel())),
            ], ["vec_id", "deviation", "whitened"])

    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return usable(vectors).mapInArrow(run, schema)
