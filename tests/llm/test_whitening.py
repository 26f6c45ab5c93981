import itertools
import math

import numpy as np
import pytest

from shoplens.llm.whitening import characteristic_polynomial, fit_components, largest_roots, whiten, whole_vectors


def frame(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>").selectExpr("*", "'x' as carried", "1 as n").repartition(3)


def test_equals_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(200, 7)) @ np.diag([5, 3, 2, 1, 0.5, 0.2, 0.1]) + 4
    odd = [None, [], [1.0] * 6, [math.nan] * 7, [1.0] * 6 + [None], [1.0] * 6 + [math.inf]]
    vectors = [*v.tolist(), *v[:60].tolist(), *odd]
    rows = whiten(frame(spark, vectors)).collect()
    assert len(rows) == 4 * 260 and {r.component for r in rows} == {1, 2, 3, 4} and {r.n for r in rows} == {200} and rows[0].carried == "x"

    x = np.floor(v * 256)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(4):
        want = (x - x.mean(0)) @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        own = sorted((r.vec_id, r.whitened, r.explained, r.deviation) for r in rows if r.component == k + 1)
        got = np.array([r[1] for r in own])
        assert np.allclose(got[:200], want * np.sign(want @ got[:200]), atol=1e-9) and np.array_equal(got[200:], got[:60])
        assert own[0][2] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
        assert [r[3] for r in own[:200]] == [sum((200 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in x]
    assert 0 <= rows[0].identity_error < 1e-12


def test_equal_variances_and_missing_ones(spark):
    # The corners of a cube spread alike in three directions and not at all in the fourth.
    corners = [[*map(float, c), 7.0] for c in itertools.product((0, 1), repeat=3)]
    rows = whiten(frame(spark, corners)).collect()
    assert len(rows) == 3 * 8 and all(r.explained == pytest.approx(1 / 3) for r in rows) and rows[0].identity_error < 1e-12
    points = np.array([[r.whitened for r in sorted(rows, key=lambda r: (r.vec_id, r.component)) if r.vec_id == i] for i in range(8)])
    assert np.allclose(points.T @ points / 8, np.eye(3))


def test_tables_without_variance_give_no_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        found = whiten(frame(spark, vectors))
        assert found.collect() == [] and found.columns == ["vec_id", "carried", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_large_entries_stay_exact(spark):
    vectors = [[2.0**45, 1.0], [-(2.0**44), 3.0], [5.0, 2.0**50]]
    rows = {r.vec_id: r.deviation for r in whiten(frame(spark, vectors)).where("component = 1").collect()}
    x = [[int(c) * 256 for c in v] for v in vectors]
    assert rows == {i: sum((3 * c - sum(r[k] for r in x)) ** 2 for k, c in enumerate(v)) for i, v in enumerate(x)}
    assert fit_components(whole_vectors(frame(spark, vectors), "embedding")).identity_error < 1e-12


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(5)
    half = rng.integers(-9, 9, (6, 4))
    matrix = (half @ half.T).tolist()
    polynomial = characteristic_polynomial(spark, matrix)
    for x in (-3, 0, 11):
        assert sum(c * x**i for i, c in enumerate(polynomial)) == round(np.linalg.det(x * np.eye(6) - np.array(matrix)))
    # (x - 5)^2 (x - 2) x
    roots = largest_roots([0, -50, 45, -12, 1], 4, 20)
    assert roots == [5 << 20, 5 << 20, 2 << 20]
