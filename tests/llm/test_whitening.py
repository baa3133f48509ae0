import math

import numpy as np
import pytest

from grosz.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>"


def matrices():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(40, 30))
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    yield "random", a.T @ a / 40
    yield "repeated eigenvalues", turn @ np.diag([5.0] * 4 + [2.0] * 3 + [1e-3] * 23) @ turn.T
    yield "diagonal", np.diag(np.arange(30.0))
    yield "identity", np.eye(7)
    yield "one direction", np.outer(np.arange(6), np.arange(6)) / 3
    yield "blocks", np.kron(np.diag([3.0, 3.0, 1.0]), [[2.0, 1.0], [1.0, 2.0]])
    yield "one dimension", np.array([[4.0]])
    yield "two dimensions", np.array([[2.0, -1.0], [-1.0, 2.0]])
    yield "wide range", turn @ np.diag(10.0 ** -np.arange(0, 9, 0.3)) @ turn.T


@pytest.mark.parametrize(("matrix"), [m for _, m in matrices()], ids=[n for n, _ in matrices()])
def test_components_solve_the_eigenproblem(matrix):
    values, vectors = principal_components(matrix, 12)
    expected = np.linalg.eigvalsh(matrix)[::-1][:12]
    expected = expected[expected > 1e-12 * np.trace(matrix)]
    np.testing.assert_allclose(values, expected, atol=1e-14 * np.trace(matrix))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-13 * np.trace(matrix))


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(400, 10)) * np.arange(1, 11) + 100).astype(np.float32)
    nan, inf = float("nan"), float("inf")
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(7, data[7].tolist()), (None, data[8].tolist())]
    odd = [(500, None), (501, []), (502, [nan] * 10), (503, [inf] * 10), (504, [None] * 10), (505, [1.0] * 9)]
    frame = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS n", "2 AS id", "3 AS vector")
    got = whiten(frame, 6).collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in rows)

    x = np.floor(64 * np.array([v for _, v in rows], np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    deviation = {str(i): int(((n * v - sums) ** 2).sum()) for (i, _), v in zip(rows, x, strict=True)}
    assert all(r.n == n and int(r.deviation) == deviation[str(r.vec_id)] for r in got)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    np.testing.assert_allclose(got[0].explained, values[:6] / values.sum(), rtol=1e-9)
    whitened = np.array([r.whitened for r in got])
    np.testing.assert_allclose(whitened.T @ whitened / n, np.eye(6), atol=1e-9)
    np.testing.assert_allclose(whitened.mean(axis=0), 0, atol=1e-9)
    assert got[0].identity_error < 1e-9


def test_without_variance_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)
    assert [(r.n, int(r.deviation), r.whitened, r.identity_error) for r in whiten(frame).collect()] == [(2, 0, [], 0.0)] * 2
    assert whiten(frame.where("false")).count() == 0


def test_sums_beyond_a_long(spark):
    frame = spark.createDataFrame([(1, [1e14, 0.0]), (2, [-1e14, 0.0])], "vec_id long, embedding array<double>")
    got = whiten(frame).collect()
    assert [int(r.deviation) for r in got] == [(2 * 64 * 10**14) ** 2] * 2
    assert sorted(round(r.whitened[0], 9) for r in got) == [-1, 1]
    assert math.isclose(got[0].explained[0], 1)
