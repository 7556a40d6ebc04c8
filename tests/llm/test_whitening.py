"""Whitening against numpy's eigenvalues, and its exact columns against plain integers."""

from __future__ import annotations

import numpy as np

from starweave.llm.whitening import Whitening, deviations, jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def made(spark, vectors):
    return spark.createDataFrame([(i, vector, "x") for i, vector in enumerate(vectors)], SCHEMA)


def test_factor_and_rotations_give_the_eigenvalues():
    rng = np.random.default_rng(3)
    for width, rank in ((1, 1), (6, 6), (12, 5), (40, 40)):
        mixed = rng.normal(size=(width, rank)) * np.logspace(0, -3, rank)
        matrix = mixed @ mixed.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (width, rank)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-12)
        values, directions = jacobi(factor)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6, atol=1e-14)
        assert np.allclose(directions.T @ directions, np.eye(rank), atol=1e-10)
        assert np.allclose(matrix @ directions, directions * values, atol=1e-12)


def test_whitened_rows_equal_a_plain_computation(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7))).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:20]])
    got = whiten(made(spark, vectors.tolist()), components=4).toPandas().sort_values(["vec_id", "component"])
    grid = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, sums = len(grid), grid.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert (got["n"] == n).all() and (got["identity_error"] < 1e-9).all() and len(got) == 4 * n
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums, strict=True)) for row in grid]
    assert got["deviation"].tolist() == np.repeat(exact, 4).tolist()
    assert np.allclose(got["explained"], np.tile(values[:4] / values.sum(), n), rtol=1e-9)
    want = ((grid - sums / n) @ directions[:, :4] / np.sqrt(values[:4]))
    assert np.allclose(np.abs(got["whitened"]), np.abs(want).ravel(), atol=1e-7)


def test_unusable_and_flat_vectors(spark):
    inf = float("inf")
    bad = [None, [None, 1.0], [float("nan"), 1.0], [inf, 0.0], [0.0, -inf]]
    got = whiten(made(spark, [*bad, [1.0, 2.0], [3.0, 2.0], [3.0, 2.0]])).toPandas()
    # only the first dimension varies, so there is one component
    assert sorted(got["vec_id"]) == [5, 6, 7] and set(got["component"]) == {1} and set(got["n"]) == {3}
    assert whiten(made(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(made(spark, bad)).count() == 0
    assert whiten(made(spark, [[1.0]]).limit(0)).columns == got.columns.tolist()


def test_deviations_beyond_a_long_are_null():
    grid = np.array([[1_000_000, 1_000_000], [1_000_100, 1_000_000]])
    n = 10 ** 8
    fitted = Whitening(n, np.array([10 ** 6 * n, 10 ** 6 * n]), np.eye(2), np.ones(2))
    assert deviations(grid, fitted) == [0, None]
