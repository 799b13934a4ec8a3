"""Whitening against a dense eigenvalue solver and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from walletflow.llm.whitening import count_above, leading_eigenpairs, tridiagonal, whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


def spread(eigenvalues, seed=0) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2))
    return turn @ np.diag(eigenvalues) @ turn.T


@pytest.mark.parametrize("eigenvalues", [
    [9, 7, 5, 3, 1, .5], [4, 4, 4, 1, 1], [5, 5 - 1e-9, 2, 1], [3, 0, 0, 0], [1e6, 1, 1e-3], [2.0], [7, 7], np.linspace(1, 2, 40)])
def test_leading_eigenpairs(eigenvalues):
    matrix = spread(eigenvalues)
    expected = sorted((v for v in eigenvalues if v > 0), reverse=True)[:6]
    values, vectors = leading_eigenpairs(matrix, 6)
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-12 * max(eigenvalues))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-11 * max(eigenvalues))


def test_pivots_count_eigenvalues():
    matrix = spread([8, 5, 5, 2, -1, -3], seed=2)
    assert [count_above(*tridiagonal(matrix), s) for s in (9, 6, 4, 0, -2, -4)] == [0, 1, 3, 4, 5, 6]


def test_whitening_equals_dense_solver(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 6)) @ np.diag([3, 2, 1, .5, .2, .1]) + 40
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [None] * 6, "x"), (903, [float("nan")] * 6, "x"), (904, [float("inf")] * 6, "x")]
    found = sorted(whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), components=4).collect())
    assert [r.vec_id for r in found] == list(range(300))
    x = np.floor(1024 * vectors).astype(np.int64)
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = (x - x.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    white = np.array([r.whitened for r in found])
    assert np.allclose(white, expected * np.sign((white * expected).sum(axis=0)), atol=1e-8)
    assert np.allclose(found[0].explained, values[:-5:-1] / values.sum())
    assert found[0].identity_error < 1e-9
    assert [r.deviation for r in found] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_odd_vectors(spark):
    def run(vectors):
        return sorted(whiten(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)).collect())

    assert run([]) == [] and run([None]) == []
    assert [(r.deviation, r.whitened) for r in run([[1.0, 2.0]] * 3)] == [(0, [])] * 3
    assert [len(r.whitened) for r in run([[1.0, 2.0], [2.0, 4.0], [2.0, 4.0]])] == [1, 1, 1]
    huge = run([[1e15, 0.0], [-1e15, 1.0], [0.0, 0.0]])
    assert [r.deviation for r in huge] == [None] * 2 + [1024 ** 2] and len(huge[0].whitened) >= 1
    with pytest.raises(ValueError, match="length"):
        run([[1.0], [1.0, 2.0]])
