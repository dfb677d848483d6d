"""Whitening against plain numpy on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from powerlens.llm import whitening


@pytest.mark.parametrize("make", [
    lambda r: r.normal(size=(500, 64)),
    lambda r: r.normal(size=(500, 40)) * np.logspace(0, -4, 40),
    lambda r: np.eye(32)[r.integers(0, 32, 500)],
    lambda r: np.repeat(r.normal(size=(300, 5)), 4, 1),
    lambda r: r.normal(size=(5, 20)),
    lambda r: r.normal(size=(50, 1)),
    lambda r: np.concatenate([np.eye(12), -np.eye(12)]),
])
def test_eigenpairs(make):
    x = make(np.random.default_rng(1))
    a = np.cov(x.T, bias=True).reshape(x.shape[1], -1)
    e, v = whitening.eigenpairs(a, 16)
    true = np.linalg.eigvalsh(a)[::-1]
    assert len(e) == min(16, (true > 1e-12 * true.sum()).sum())
    assert np.allclose(e, true[: len(e)], rtol=1e-9, atol=1e-14 * true[0])
    assert np.allclose(v.T @ v, np.eye(len(e)), atol=1e-12) and np.allclose(a @ v, v * e, atol=1e-11 * true[0])


def test_inertia_counts_eigenvalues():
    a = np.random.default_rng(3).normal(size=(30, 30))
    a += a.T
    for shift in np.linspace(-12, 12, 50):
        assert whitening.count_below(*whitening.tridiagonal(a), shift) == (np.linalg.eigvalsh(a) < shift).sum()


def test_whitened_vectors(spark):
    x = np.random.default_rng(2).normal(size=(400, 6)).astype(np.float32)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(7, [float(c) for c in x[7]]), (None, [0.5] * 6)]
    odd = [(900, None), (901, []), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    model = whitening.fit_whitening(table, 4)
    got = sorted(whitening.whiten(table, model).collect(), key=lambda r: (r["vec_id"] is None, r["vec_id"]))
    rows.sort(key=lambda r: (r[0] is None, r[0]))
    grid = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    n, sums = len(grid), grid.sum(0)
    assert [r["vec_id"] for r in got] == [i for i, _ in rows] and model.n == n and (model.sums == sums).all()
    assert [r["deviation"] for r in got] == [int(d) for d in ((n * grid - sums) ** 2).sum(1)]
    w = np.array([r["whitened"] for r in got])
    assert np.allclose(w.T @ w / n, np.eye(4), atol=1e-9) and np.allclose(w.mean(0), 0, atol=1e-9) and model.identity_error < 1e-9
    assert np.allclose(w, (grid - sums / n) @ model.components / np.sqrt(model.eigenvalues), atol=1e-6)


def test_equal_no_and_huge_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r["deviation"], r["whitened"]) for r in whitening.whiten(table, whitening.fit_whitening(table)).collect()] == [(0, []), (0, [])]
    assert whitening.fit_whitening(table.limit(0)) is None and whitening.whiten(table, None).count() == 0
    far = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0])], "vec_id long, embedding array<double>")
    assert [r["deviation"] for r in whitening.whiten(far, whitening.fit_whitening(far)).collect()] == [None, None]
