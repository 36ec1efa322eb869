"""Whitening of vectors by spectral divide-and-conquer.

Spark sums up the vectors and their covariance; what reaches the driver depends
on the number of dimensions alone.  There the polar factor of the covariance,
shifted to the middle of its spectrum, gives the projector on the components
above the shift.  That splits the space in two, and both parts are split in the
same way until single components are left.  Their axes go to all tasks, which
project each vector and scale it to unit variance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
FLAT = 1e-13            # share of the whole variance below which a component has none
MOST = 2 ** 63 - 1


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by dynamically weighted
    Halley steps.  ``low`` bounds the smallest singular value from below."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS / n
    while low < 1 - 4 * EPS:
        sq = low * low
        d = np.cbrt(4 * (1 - sq) / sq / sq)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - sq) / (sq * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(n)]))[0]
        x = v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        x, low = (x + x.T) / 2, min(1.0, low * (u + v * sq) / (1 + w * sq))
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span an invariant subspace of
    ``a``, and their number.  The shift must not meet an eigenvalue, for which
    the projector would not be idempotent; then the next shift is tried."""
    n, diagonal = len(a), np.diag(a)
    middle, spread = diagonal.mean(), np.linalg.norm(a - diagonal.mean() * np.eye(n)) / n
    best = None
    for shift in [np.median(diagonal), *(middle + spread * t for t in (0, .1, -.1, .3, -.3, .7, -.7))]:
        p = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        size, error = round(np.trace(p)), np.linalg.norm(p @ p - p)
        if 0 < size < n and (best is None or error < best[0]):
            best = error, size, p
            if error < 100 * n * EPS:
                break
    error, size, p = best
    span = np.linalg.qr(p @ np.random.default_rng(n).normal(size=(n, size)))[0]
    return np.linalg.qr(p @ span, mode="complete")[0], size


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns."""
    def axes(part: np.ndarray) -> np.ndarray:
        n = len(part)
        if n == 1 or np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= 4 * n * EPS * scale:
            return np.eye(n)                                 # equal eigenvalues: any basis will do
        basis, size = split(part)
        turned = basis.T @ part @ basis
        turned = (turned + turned.T) / 2
        return np.hstack([basis[:, :size] @ axes(turned[:size, :size]), basis[:, size:] @ axes(turned[size:, size:])])

    scale = np.linalg.norm(a)
    found = np.linalg.qr(axes(a))[0]
    values = np.einsum("ij,ik,kj->j", found, a, found)
    order = np.argsort(-values, kind="stable")
    return values[order], found[:, order]


@dataclass
class Whitening:
    """What was learned from ``n`` vectors of whole numbers."""

    n: int
    total: list[int]            # exact sum per dimension
    axes: np.ndarray            # one column per component, scaled to unit variance
    explained: list[float]      # share of the whole variance per component
    identity_error: float       # largest entry of the whitened covariance minus the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean, taken from whole numbers before any rounding."""
        whole = [t // self.n for t in self.total]
        rest = np.array([(t - w * self.n) / self.n for t, w in zip(self.total, whole)])
        return (x - np.array(whole, np.int64)) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared length of ``n * x - total``, exactly; None if it exceeds a long."""
        largest = self.n * int(np.abs(x).max()) + max(map(abs, self.total))
        kind = np.int64 if largest ** 2 * x.shape[1] <= MOST else object
        if kind is np.int64 or largest > MOST:
            apart = x.astype(kind) * self.n - np.array(self.total, kind)
        else:
            apart = x * self.n - np.array(self.total, np.int64)
            if int(np.abs(apart).max()) ** 2 * x.shape[1] > MOST:
                apart = apart.astype(object)
        return [s if s <= MOST else None for s in (apart * apart).sum(axis=1).tolist()]


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_sums(vectors: DataFrame) -> list[int]:
    """Sum of column ``x`` (arrays of longs of one length) in every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:                                   # halves of a long cannot overflow
                x = _rows(b.column(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(x.shape[1])), pa.array((x >> 32).sum(0)), pa.array((x & 0xFFFFFFFF).sum(0))],
                    names=["i", "high", "low"])

    parts = vectors.select("x").mapInArrow(add, "i bigint, high bigint, low bigint").groupBy("i").agg(
        *(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")))
    return [int(r.high) * 2 ** 32 + int(r.low) for r in parts.orderBy("i").collect()]


def covariance(vectors: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of every two dimensions of ``centred(x)``."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            if b.num_rows:
                y = centred(_rows(b.column(0)))
                total = total + y.T @ y
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "s"])

    sums = (vectors.select("x").mapInArrow(multiply, "i bigint, j bigint, s double")
            .groupBy("i", "j").agg(F.sum("s").alias("s")).orderBy("i", "j").toArrow())
    size = round(len(sums) ** 0.5)
    return sums["s"].to_numpy().reshape(size, size) / n


def fit(vectors: DataFrame, count: int = 32) -> Whitening | None:
    """Learn from all rows of ``vectors``, whose column ``x`` holds arrays of
    longs of one length.  Components without variance are left out; there is
    nothing to learn without rows."""
    n = vectors.count()
    if not n:
        return None
    learned = Whitening(n, exact_sums(vectors), np.zeros(0), [], 0.0)
    spread = covariance(vectors, n, learned.centred)
    whole = float(np.trace(spread))
    values, axes = components(spread) if whole > 0 else (np.zeros(0), np.zeros((len(spread), 0)))
    kept = np.flatnonzero(values[:count] > FLAT * whole)
    learned.axes, learned.explained = axes[:, kept] / np.sqrt(values[kept]), (values[kept] / whole).tolist()
    if len(kept):
        learned.identity_error = float(np.abs(covariance(vectors, n, learned.whitened) - np.eye(len(kept))).max())
    return learned


def apply(vectors: DataFrame, learned: Whitening) -> DataFrame:
    """``key``, ``whitened`` (array<double>, one number per component) and
    ``deviation`` of every row of ``vectors``, which has columns ``key`` and ``x``."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = _rows(b.column(1))
                y = learned.whitened(x)
                offsets = pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.ListArray.from_arrays(offsets, pa.array(y.ravel())),
                     pa.array(learned.deviation(x), pa.int64())], names=["key", "whitened", "deviation"])

    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.select("key", "x").mapInArrow(project, f"key {kind}, whitened array<double>, deviation bigint")


def fixed_point(vectors: DataFrame, scale: int, offset: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``x``: every entry times ``scale``, rounded down, plus ``offset``, as a long.

    Rows are left out whose vector is null, empty, of another length than most,
    or holds an entry that is null, not finite or too large for a long.
    Repeated rows and null keys stay.
    """
    usable = f"size(v) > 0 AND forall(v, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < {2 ** 62 // scale}D)"
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v")).where(usable)
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("v") == (usual.n if usual else 0)).select(
        "key", F.expr(f"transform(v, c -> floor({scale} * c) + {offset}L)").alias("x"))
