"""Whitening of embeddings onto their strongest components.

Entries are counted in units of 1/64 and centred on whole units before they are
multiplied, so sums and products are whole numbers: the covariance comes out
the same however the rows are spread over tasks.  Only its dimensions squared
reach the driver, never rows.

The eigenvectors come from contour integration (FEAST).  The spectrum is cut
into short intervals.  For each, solves of the covariance shifted by points on
a circle around the interval add up to a projection that keeps only the
eigenvectors inside, and a Rayleigh-Ritz step separates them.  The inertia of
the shifted covariance tells how many eigenvalues an interval holds, so none is
missed: an interval is done when as many eigenpairs have converged.

Rows whose vector is NULL, holds a NULL or non-finite entry, or has another
length than most are left out.  Equal rows get equal results.  Directions in
which all vectors agree cannot be whitened and are no components; so an empty
table, or one of equal vectors, gives no rows.  Entries beyond 2**29 count as
that.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.vectors import matrix, summed, usable_vectors

UNITS = 64
#: Eigenvalues that one contour encloses, and points on its upper half.
ENCLOSED, POINTS = 8, 8
_EPS = np.finfo(float).eps


def in_units(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers (still doubles), rounded down."""
    return np.clip(np.floor(UNITS * vectors), -2.0**35, 2.0**35)


# -- eigenvectors of a symmetric matrix ---------------------------------------

def inertia(matrix: np.ndarray) -> Callable[[float], int]:
    """A function that counts the eigenvalues above a shift.

    Reflections bring the matrix to three diagonals once; the signs of the
    pivots of the shifted matrix are then those of its eigenvalues.
    """
    a = matrix.copy()
    for k in range(len(a) - 2):
        u = np.zeros(len(a))
        u[k + 1:] = a[k + 1:, k]
        u[k + 1] += np.copysign(np.linalg.norm(u), u[k + 1])
        if (size := np.linalg.norm(u)) > 0:
            u *= np.sqrt(2) / size
            a -= np.outer(u, u @ a)
            a -= np.outer(a @ u, u)
    diagonal, beside = np.diag(a).tolist(), [0.0, *(np.diag(a, 1) ** 2).tolist()]
    least = _EPS * max(np.abs(matrix).max(initial=0), 1e-300)

    def above(shift: float) -> int:
        count, pivot = 0, 1.0
        for d, b in zip(diagonal, beside, strict=True):
            pivot = d - shift - b / pivot
            if abs(pivot) < least:
                pivot = -least
            count += pivot > 0
        return count
    return above


def intervals(above: Callable[[float], int], low: float, high: float, least: float
              ) -> list[tuple[float, float]]:
    """Intervals that hold all eigenvalues between two shifts, highest first.

    Each holds at most ``ENCLOSED``, unless they lie too close for a cut.  Cuts
    keep away from eigenvalues.
    """
    inside = above(low) - above(high)
    if inside <= ENCLOSED or high - low < least:
        return [(low, high)] if inside else []
    for share in (0.5, 0.42, 0.58, 0.34, 0.66, 0.26, 0.74, 0.18, 0.82):
        cut, space = low + share * (high - low), 0.01 * (high - low)
        if above(cut - space) == above(cut + space):
            return intervals(above, cut, high, least) + intervals(above, low, cut, least)
    return [(low, high)]


def enclosed_eigenvectors(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors of the eigenvalues between ``low`` and ``high``."""
    n, scale = len(matrix), np.abs(matrix).sum(0).max()
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    radius = (high - low) / 2
    shifted = (low + radius + radius * turns)[:, None, None] * np.eye(n) - matrix
    width = min(n, 2 * count + 8)
    basis = np.random.default_rng(0).standard_normal((n, width))
    while True:
        for _ in range(12):
            solved = np.linalg.solve(shifted, np.broadcast_to(basis.astype(complex), (POINTS, *basis.shape)))
            kept = np.einsum("p,pij->ij", weights * turns * radius / 2, solved).real
            frame, _ = np.linalg.qr(kept)
            values, within = np.linalg.eigh(frame.T @ matrix @ frame)
            basis = frame @ within
            residual = np.linalg.norm(matrix @ basis - basis * values, axis=0)
            done = (values > low) & (values <= high) & (residual <= n * _EPS * scale)
            if done.sum() == count:
                return basis[:, done]
        if width == n:
            raise ArithmeticError(f"{done.sum()} of {count} eigenvectors found between {low} and {high}")
        width = min(n, 2 * width)
        more = np.random.default_rng(width).standard_normal((n, width - basis.shape[1]))
        basis = np.hstack([basis, more])


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    n, high = len(matrix), 1.001 * np.abs(matrix).sum(0).max(initial=0)
    above, least = inertia(matrix), 16 * n * _EPS * high
    found, have = [np.zeros((n, 0))], 0
    for a, b in intervals(above, least, high, 1e-7 * high) if high > 0 else []:
        if have < wanted:
            found.append(enclosed_eigenvectors(matrix, a, b, above(a) - above(b)))
            have += found[-1].shape[1]
    frame, _ = np.linalg.qr(np.hstack(found))
    values, within = np.linalg.eigh(frame.T @ matrix @ frame)
    order = np.argsort(-values)[:wanted]
    vectors = (frame @ within)[:, order]
    # either sign is right: the entry that stands out is positive
    peak = np.abs(vectors).argmax(0) if vectors.size else np.zeros(0, int)
    return values[order], vectors * np.sign(vectors[peak, np.arange(len(order))])


# -- whitening ---------------------------------------------------------------

class Whitening(NamedTuple):
    """What was fitted; sums and means are in units, ``vectors`` has a column for each component."""

    n: int
    sums: list[int]
    centre: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened rows, centred on whole units before the exact rest of the mean goes."""
        rest = (np.array(self.sums, float) - self.n * self.centre) / self.n
        return (in_units(vectors) - self.centre - rest) @ (self.vectors / np.sqrt(self.values))

    def deviation(self, vectors: np.ndarray) -> pa.Array:
        """Squared distance from the mean, times ``n`` squared, exactly."""
        x = in_units(vectors).astype(np.int64)
        gap = self.n * x - np.array(self.sums, np.int64)
        if (gap.astype(float) ** 2).sum(1).max(initial=0) < 2.0**62:
            return pa.array((gap * gap).sum(1)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(sum(g * g for g in row)) for row in gap.tolist()], pa.decimal128(38, 0))


def fit_whitening(vectors: DataFrame, n: int, size: int, components: int = 32) -> Whitening | None:
    """The whitening of ``n`` vectors of one length (the only column).

    None if no direction can be whitened.
    """
    if not n:
        return None
    sums = summed(vectors, lambda batch: in_units(matrix(batch.column(0))).sum(0), (size,))
    centre = np.round(sums / n)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = in_units(matrix(batch.column(0))) - centre
        return centred.T @ centred

    rest = (sums - n * centre) / n
    covariance = summed(vectors, products, (size, size)) / n - np.outer(rest, rest)
    values, directions = leading_eigenpairs(covariance, components)
    if not len(values):
        return None
    return Whitening(n, [int(s) for s in sums], centre, values, directions, float(np.trace(covariance)))


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32
           ) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``.

    A row for each vector and component.  ``explained`` is the component's share
    of the variance, and ``identity_error`` how far the covariance of all
    whitened vectors is from the identity at most.
    """
    rows, n, size = usable_vectors(
        table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    model = fit_whitening(rows.select("vector"), n, size, components)
    if model is None:
        return rows.limit(0).select(
            "id", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"),
            F.lit(0).cast("decimal(38,0)").alias("deviation"),
            *(F.lit(0.0).alias(name) for name in ("whitened", "explained", "identity_error")))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = model.apply(matrix(batch.column(0)))
        return white.T @ white

    found = len(model.values)
    spread = summed(rows.select("vector"), products, (found, found)) / model.n
    error = float(np.abs(spread - np.eye(found)).max())

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def white(vectors: pa.Array) -> pa.Array:
        v = matrix(vectors)
        flat = model.apply(v).ravel() if len(v) else np.zeros(0)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, found), pa.int32()), pa.array(flat))
        return pa.StructArray.from_arrays([model.deviation(v), lists], ["deviation", "whitened"])

    shares = F.array(*(F.lit(float(v / model.total)) for v in model.values))
    return (rows.select("id", white("vector").alias("w"))
            .select("id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
