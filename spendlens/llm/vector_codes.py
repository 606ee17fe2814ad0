"""Compression of vectors to short codes by product quantization.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook of its position.  Codebooks are learned from
all vectors by k-means, in whole numbers, so every run gives the same codes.

Assigning every part anew in each round would compare all parts with all
entries.  Instead the parts of each block of vectors form a metric tree, built
from the middle out: parts gather around about the square root of their number
of anchors, far apart from each other; the balls of the anchors are merged two
by two up to the root, and each ball is divided in the same way further down.
A ball caches the count and sum of its parts.  A round walks down with the list
of entries that could be nearest to any part of a ball.  Children inherit what
is left of it, and where one entry is left it owns the whole ball, whose cached
sum is all that the round needs.  Only leaves that are still disputed compare
part by part.

Trees are built once and stored.  Their size is bounded by the block; the
driver sees codebooks only.

Vectors that are NULL, hold NULL or non-finite entries or have another length
than most have no code.  Repeated rows each get theirs.  With fewer vectors
than entries the codebooks are as short.  Entries
beyond 8192 count as that.
"""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.vectors import is_complete, matrix, summed, usable_vectors
from spendlens.session import materialize

UNITS = 1024
#: Vectors whose parts share a tree, and parts that a leaf may hold.
BLOCK, LEAF = 4096, 16


def parts_of(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Entries in units of 1/1024, rounded down: part positions, vectors, places."""
    whole = np.clip(np.floor(UNITS * vectors), -2.0**23, 2.0**23)
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` and ``b``; exact for whole numbers."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


# -- metric trees ---------------------------------------------------------------

def anchors(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Divide points among anchors: each new one is the point farthest from its own.

    A new anchor takes points that are nearer to it.  None of those within half
    the distance of the two anchors can be, so they are not looked at.
    """
    gap = np.sqrt(distances(points, points[:1])[:, 0])
    owner, chosen = np.zeros(len(points), int), [0]
    while len(chosen) < count and gap.max() > 0:
        far = int(gap.argmax())
        apart = np.sqrt(((points[chosen] - points[far]) ** 2).sum(1))
        near = np.flatnonzero(gap > apart[owner] / 2)
        new = np.sqrt(((points[near] - points[far]) ** 2).sum(1))
        stolen = new < gap[near]
        owner[near[stolen]], gap[near[stolen]] = len(chosen), new[stolen]
        chosen.append(far)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


class Tree:
    """Balls of points, children before parents; the root comes last.

    Points lie in the order of the balls, each of which is a run of them.
    """

    def __init__(self, points: np.ndarray, runs: np.ndarray, children: np.ndarray, radius: np.ndarray) -> None:
        self.points, self.runs, self.children, self.radius = points.astype(float), runs, children, radius
        sums = np.vstack([np.zeros(points.shape[1]), np.cumsum(self.points, 0)])
        self.count, self.sum = runs[:, 1] - runs[:, 0], sums[runs[:, 1]] - sums[runs[:, 0]]
        self.centre = self.sum / self.count[:, None]

    def packed(self) -> bytes:
        """All that the sums do not follow from; whole numbers below 2**24 fit single precision."""
        return pickle.dumps((self.points.astype(np.float32), self.runs, self.children, self.radius))


class Growth:
    """Builds the tree of a block of points from the middle out."""

    def __init__(self, points: np.ndarray) -> None:
        self.points, self.placed = points, 0
        self.order: list[np.ndarray] = []
        self.runs: list[tuple[int, int]] = []
        self.children: list[tuple[int, int]] = []
        self._divide(np.arange(len(points)))

    def tree(self) -> Tree:
        points = self.points[np.concatenate(self.order)]
        radius = [np.sqrt(((points[a:b] - points[a:b].mean(0)) ** 2).sum(1).max()) for a, b in self.runs]
        return Tree(points, np.array(self.runs, np.int32), np.array(self.children, np.int32), np.array(radius))

    def _ball(self, low: int, left: int = -1, right: int = -1) -> int:
        self.runs.append((low, self.placed))
        self.children.append((left, right))
        return len(self.runs) - 1

    def _divide(self, rows: np.ndarray) -> int:
        """Add the ball of these points after all balls inside it; return its number."""
        groups = anchors(self.points[rows], int(np.ceil(np.sqrt(len(rows))))) if len(rows) > LEAF else [rows]
        if len(groups) > 1:
            return self._lay_out(self._merged([rows[g] for g in groups]))
        self.order.append(rows)
        self.placed += len(rows)
        return self._ball(self.placed - len(rows))

    def _merged(self, groups: list[np.ndarray]) -> tuple:
        """The groups in nested pairs: the two nearest are merged until one is left."""
        centres = np.array([self.points[g].mean(0) for g in groups])
        sizes, nested = np.array([len(g) for g in groups], float), list(groups)
        gaps = distances(centres, centres)
        np.fill_diagonal(gaps, np.inf)
        for _ in range(len(groups) - 1):
            a, b = sorted(divmod(int(gaps.argmin()), len(groups)))
            nested[a] = (nested[a], nested[b])
            centres[a] = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
            sizes[a] += sizes[b]
            gaps[a] = gaps[:, a] = np.where(np.isinf(gaps[a]), np.inf, ((centres - centres[a]) ** 2).sum(1))
            gaps[b] = gaps[:, b] = np.inf
        return nested[0]

    def _lay_out(self, nested: tuple | np.ndarray) -> int:
        if isinstance(nested, np.ndarray):
            return self._divide(nested)
        low = self.placed
        left, right = map(self._lay_out, nested)
        return self._ball(low, left, right)


def owned(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry is nearest to, and their sums.

    On ties the first entry wins.
    """
    count, total = np.zeros(len(entries)), np.zeros(entries.shape)
    between = np.sqrt(np.maximum(distances(entries, entries), 0))
    balls = np.array([len(tree.runs) - 1])
    could = np.ones((1, len(entries)), bool)
    while len(balls):
        gap = np.where(could, distances(tree.centre[balls], entries), np.inf)
        best = gap.argmin(1)
        # An entry is out if the whole ball lies on the best one's side of the plane between the two.
        lead = gap - gap[np.arange(len(balls)), best][:, None]
        could &= lead <= 2 * tree.radius[balls][:, None] * between[best] * (1 + 1e-9) + 1e-3
        settled = could.sum(1) == 1
        np.add.at(count, best[settled], tree.count[balls[settled]])
        np.add.at(total, best[settled], tree.sum[balls[settled]])
        balls, could = balls[~settled], could[~settled]
        leaf = tree.children[balls, 0] < 0
        for ball, left in zip(balls[leaf], could[leaf], strict=True):
            points, able = tree.points[slice(*tree.runs[ball])], np.flatnonzero(left)
            nearest = able[distances(points, entries[able]).argmin(1)]
            np.add.at(count, nearest, 1)
            np.add.at(total, nearest, points)
        balls, could = tree.children[balls[~leaf]].ravel(), np.repeat(could[~leaf], 2, 0)
    return count, total


# -- codebooks --------------------------------------------------------------------

def _trees(vectors: DataFrame, parts: int) -> DataFrame:
    """``part, tree``: stored metric trees over each part position of blocks of vectors."""
    def build(batches):
        waiting, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(matrix(batch.column(0)))
                rows += batch.num_rows
            if rows >= BLOCK:
                yield from grown(np.concatenate(waiting))
                waiting, rows = [], 0
        if rows:
            yield from grown(np.concatenate(waiting))

    def grown(vectors):
        for first in range(0, len(vectors), BLOCK):
            for part, points in enumerate(parts_of(vectors[first:first + BLOCK], parts)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([Growth(points).tree().packed()], pa.binary())],
                    ["part", "tree"])

    return materialize(vectors.mapInArrow(build, "part int, tree binary"))


def fit_codebooks(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
                  entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (parts, entries, places) of a table's vectors, in units.

    They start as the parts of the vectors with the smallest ids; a NULL id
    comes last, and equal ids are told apart by their vectors.
    """
    rows, n, size = usable_vectors(table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    if size % parts:
        raise ValueError(f"vectors of {size} entries have no {parts} equal parts")
    if not n:
        return np.zeros((parts, 0, 0))
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow().column(0)
    books = parts_of(matrix(first), parts)
    trees = _trees(rows.select("vector"), parts)
    for _ in range(rounds):
        def gathered(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1))
            for part, tree in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                count, sums = owned(Tree(*pickle.loads(tree.as_py())), books[part])
                total[part] += np.column_stack([count, sums])
            return total

        total = summed(trees, gathered, (*books.shape[:2], books.shape[2] + 1))
        count = total[..., :1]
        books = np.where(count > 0, np.floor(total[..., 1:] / np.maximum(count, 1)), books)
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries as decimal numbers, in order, comma-separated."""
    return hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def vector_code(vector: Column, books: np.ndarray) -> Column:
    """``codes, error``: the nearest entry of each part, and the squared distances in all.

    NULL for vectors that the codebooks do not fit.
    """
    parts, _, places = books.shape

    @F.arrow_udf("struct<codes:array<int>,error:long>")
    def code(vectors: pa.Array) -> pa.Array:
        fits = np.asarray(vectors.is_valid())
        codes, error = np.zeros((fits.sum(), parts), np.int32), np.zeros(fits.sum())
        for at, points in enumerate(parts_of(matrix(vectors.drop_null()), parts) if fits.any() else []):
            gap = distances(points, books[at])
            codes[:, at] = gap.argmin(1)
            error += gap[np.arange(len(gap)), codes[:, at]]
        ends = pa.array(np.concatenate([[0], np.cumsum(fits * parts)]), pa.int32())
        errors = np.zeros(len(fits), np.int64)
        errors[fits] = error
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(errors)], ["codes", "error"],
            mask=pa.array(~fits))

    return code(F.when(is_complete(vector) & (F.size(vector) == parts * places) & (F.size(vector) > 0), vector))
