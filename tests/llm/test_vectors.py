"""Whitening and vector codes against plain numpy on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import queries, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, n string"


def table(spark, rows):
    return spark.createDataFrame(
        [(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", "x") for i, v, label in rows],
        SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors; a third of them are copies of one."""
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.4, (6, 8))
    found = (centres[rng.integers(0, 6, 400)] + rng.normal(0, 0.05, (400, 8))).astype(np.float32)
    found[::3] = found[0]
    return found


BROKEN = [(901, None, 1), (902, [1.0, None] * 4, 1), (903, [float("nan")] * 8, 1), (904, [float("inf")] * 8, None),
          (905, [], 1), (906, [1.0, 2.0], 1)]


# -- whitening ---------------------------------------------------------------

@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), np.r_[np.full(20, 5.0), np.linspace(0.1, 1, 20)], np.r_[np.ones(7), np.zeros(33)],
    10.0 ** -np.linspace(0, 12, 40), np.ones(40), np.array([3.0]), 4 + 1e-9 * np.arange(40), np.zeros(5)])
def test_eigenpairs_are_complete(values):
    frame, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = frame * values @ frame.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 32)
    wanted = np.sort(values[values > 1e-11])[::-1][:32]
    assert len(found) == len(wanted) and np.allclose(found, wanted, atol=1e-13, rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_inertia_counts_eigenvalues():
    matrix = np.random.default_rng(2).normal(size=(30, 30))
    matrix = matrix + matrix.T
    above, values = whitening.inertia(matrix), np.linalg.eigvalsh(matrix)
    assert [above(s) for s in np.linspace(-20, 20, 90)] == [int((values > s).sum()) for s in np.linspace(-20, 20, 90)]


def test_whitened_rows_equal_numpy(spark, vectors):
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    found = whitening.whiten(table(spark, rows + BROKEN).repartition(5)).toPandas()
    x = np.floor(64 * vectors.astype(float))
    n, gap = len(x), x - x.mean(0)
    covariance = gap.T @ gap / n
    values, directions = np.linalg.eigh(covariance)
    wanted = (gap @ directions / np.sqrt(values))[:, ::-1]
    wide = found.pivot(index="id", columns="component", values="whitened")
    assert wide.shape == (400, 8) and set(found["n"]) == {n}
    assert np.allclose(np.abs(wide.to_numpy()), np.abs(wanted), atol=1e-9)
    one = found[found["component"] == 1].sort_values("id")
    assert [int(d) for d in one["deviation"]] == [sum(int(v) ** 2 for v in row) for row in n * x - x.sum(0)]
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values[::-1] / np.trace(covariance)) and found["identity_error"].max() < 1e-9


def test_deviation_beyond_a_long_is_exact():
    model = whitening.Whitening(10**9, [0, 10**9], np.zeros(2), np.ones(2), np.eye(2), 2.0)
    assert [int(d) for d in model.deviation(np.array([[2.0, 0.0], [0.0, 1.0]])).to_pylist()] == [
        128**2 * 10**18 + 10**18, 63**2 * 10**18]


@pytest.mark.parametrize("rows", [[], BROKEN[:5], [(1, [1.0, 2.0], 0)] * 3])
def test_nothing_to_whiten(spark, rows):
    found = whitening.whiten(table(spark, rows))
    assert found.columns == ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.collect() == []


# -- codes -------------------------------------------------------------------

def plain_codes(x, parts, entries, rounds):
    """Codebooks by comparing every part with every entry, then codes and errors."""
    x = np.floor(1024 * x.astype(float)).astype(np.int64).reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        gaps = ((x[:, :, None] - books[None]) ** 2).sum(3)
        return gaps.argmin(2), gaps.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (mine := codes[:, p] == e).any():
                    books[p, e] = x[mine, p].sum(0) // mine.sum()
    return books, *nearest()


@pytest.mark.parametrize(("parts", "entries", "block"), [(4, 256, 4096), (2, 20, 64), (1, 3, 100), (8, 500, 4096)])
def test_codes_equal_plain_k_means(spark, vectors, monkeypatch, parts, entries, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    docs = table(spark, BROKEN + rows).repartition(3)
    books = vector_codes.fit_codebooks(docs, parts=parts, entries=entries)
    wanted, codes, errors = plain_codes(vectors, parts, entries, 4)
    assert (books == wanted).all()
    found = docs.select("vec_id", vector_codes.vector_code(F.col("embedding"), books).alias("f")).collect()
    assert {r["vec_id"] for r in found if r["f"] is None} == {i for i, _, _ in BROKEN}
    found = sorted((r["vec_id"], r["f"]["codes"], r["f"]["error"]) for r in found if r["f"])
    assert found == [(i, c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist(), strict=True))]


def test_balls_hold_their_points():
    points = np.floor(np.random.default_rng(5).random((700, 3)) * 50)
    tree = vector_codes.Growth(points).tree()
    assert sorted(map(tuple, tree.points)) == sorted(map(tuple, points))
    assert tuple(tree.runs[-1]) == (0, 700)
    for (low, high), (left, right), radius, centre in zip(tree.runs, tree.children, tree.radius, tree.centre, strict=True):
        assert np.sqrt(((tree.points[low:high] - centre) ** 2).sum(1)).max() <= radius * (1 + 1e-12)
        if left >= 0:
            assert (tree.runs[left][0], tree.runs[left][1], tree.runs[right][1]) == (low, tree.runs[right][0], high)


def test_codes_of_an_empty_table(spark):
    books = vector_codes.fit_codebooks(table(spark, []))
    assert books.shape == (4, 0, 0)
    rows = table(spark, BROKEN)
    assert rows.where(vector_codes.vector_code(F.col("embedding"), books).isNotNull()).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.fit_codebooks(table(spark, [(1, [1.0, 2.0, 3.0], 0)]))


def test_queries_over_a_folder(spark, vectors, tmp_path):
    """Errors are added up by label, with rows that have none as a label of their own."""
    wide = np.tile(vectors, 4)
    rows = [(i, v, None if i % 3 == 0 else i % 3) for i, v in enumerate(wide)]
    table(spark, rows + BROKEN).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.embedding_codes(spark, str(tmp_path)).toPandas().sort_values("vec_id")
    books, codes, errors = plain_codes(wide, 4, 256, 4)
    assert list(found.columns) == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert found["code"].tolist() == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert found["label_error"].tolist() == [int(errors[i % 3::3].sum()) for i in range(len(wide))]
    assert set(found["codebooks_sha256"]) == {vector_codes.codebooks_digest(books)}
    white = queries.whitened_embeddings(spark, str(tmp_path))
    assert dict(white.dtypes)["deviation"] == "bigint" and white.count() == 400 * 8
