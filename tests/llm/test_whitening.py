"""Whitening against a plain eigenvalue decomposition, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from catchment.llm.whitening import jacobi_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<double>, N string"


def test_whitened_vectors_equal_plain_decomposition(spark):
    rng = np.random.default_rng(6)
    plain = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    vectors = [*plain.tolist(), *plain[:50].tolist(), [1e3, -1e3, 0.0, -0.0, 3.0, 1e-9]]
    odd = [None, [], [None] * 6, [math.nan, *[1.0] * 5], [math.inf, *[1.0] * 5], [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "clash") for i, v in enumerate([*vectors, *odd])], SCHEMA).repartition(3)
    rows = whiten(df, components=3).collect()

    x = [[math.floor(256 * c) for c in v] for v in vectors]
    fit = [list(v) for v in {tuple(v) for v in x}]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array(fit, float) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert {(r.vec_id, r.component) for r in rows} == {(i, k) for i in range(len(vectors)) for k in (1, 2, 3)}
    sign = {}
    for r in rows:
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums)) and r.identity_error < 1e-8
        e = values[-r.component]
        assert math.isclose(r.explained, e / values.sum(), rel_tol=1e-8)
        z = (np.array(x[r.vec_id]) - np.array(sums) / n) @ axes[:, -r.component] / math.sqrt(e)
        if abs(z) > 0.1:
            assert sign.setdefault(r.component, np.sign(z * r.whitened)) == np.sign(z * r.whitened)
        assert math.isclose(abs(z), abs(r.whitened), rel_tol=1e-6, abs_tol=1e-6)


def test_vectors_that_hardly_vary(spark):
    line = [(i, [float(i % 5), 2.0 * (i % 5), 1.0], None) for i in range(20)]
    rows = whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert len(rows) == 20 and all(r.component == 1 and r.n == 5 and math.isclose(r.explained, 1) for r in rows)
    same = spark.createDataFrame([(1, [1.0, 2.0], None)] * 3, SCHEMA)
    assert whiten(same).count() == whiten(same.limit(0)).count() == 0


def test_factor_and_rotation_keep_the_matrix():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(9, 7)) * 10.0 ** np.arange(-3, 4)
    matrix = a @ a.T  # rank 7
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (9, 7) and np.allclose(factor @ factor.T, matrix)
    rotated = jacobi_columns(factor)
    norms = np.sqrt((rotated**2).sum(0))
    assert np.allclose(rotated.T @ rotated / np.outer(norms, norms), np.eye(7), atol=1e-12)
    assert np.allclose(np.sort(norms**2), np.linalg.eigvalsh(matrix)[2:])
