"""Whitening against a full eigenvalue decomposition, with equal eigenvalues and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.whitening import Projection, leading_components, whiten


def matrices():
    rng = np.random.default_rng(3)
    q = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    yield "random", (lambda m: m @ m.T)(rng.normal(size=(30, 40)))
    yield "clusters", q @ np.diag([9.0] * 5 + [9 - 1e-9] * 3 + [4.0] * 10 + [1e-3] * 12) @ q.T
    yield "low rank", (lambda m: m @ m.T)(rng.normal(size=(30, 4)))
    yield "diagonal", np.diag(np.arange(30.0))
    yield "one", np.array([[2.0]])
    yield "zero", np.zeros((5, 5))


@pytest.mark.parametrize("matrix", [pytest.param(m, id=name) for name, m in matrices()])
def test_leading_components(matrix):
    values, vectors = leading_components(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1][:16]
    top = max(expected[0], 1e-300)
    assert np.allclose(values, expected[: len(values)], rtol=0, atol=1e-12 * top)
    assert (expected[len(values) :] < 1e-12 * top).all() or top == 1e-300
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * top)


def test_whitened_table(spark, tmp_path):
    rng = np.random.default_rng(4)
    spread = rng.normal(size=(200, 6)) * [50, 30, 20, 10, 5, 1]
    x = np.floor(spread).astype(np.int64) + 1_000_000
    x[150:] = x[0]  # copies count once when fitting
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(900, None, 1), (901, [1, None, 3, 4, 5, 6], 1), (902, [1, 2], 1), (None, x[1].tolist(), 1)]
    table = spark.createDataFrame(rows, "id long, v array<long>, component int").repartition(4)
    got = whiten(table, 4, str(tmp_path / "a")).toPandas()
    assert len(got) == 4 * 201 and not got.id.isin([900, 901, 902]).any()
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    known = got[got.id.notna()].sort_values(["id", "component"])
    assert np.allclose(np.abs(known.whitened.to_numpy().reshape(-1, 4)), np.abs(expected), atol=1e-8)
    assert known.deviation.to_numpy().reshape(-1, 4)[:, 0].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(known.explained[:4], values[::-1][:4] / values.sum()) and (got.n == n).all()
    assert (got.identity_error < 1e-9).all()

    assert whiten(table.limit(0), 4, str(tmp_path / "b")).count() == 0
    assert whiten(table.where("id >= 150 AND id < 900"), 4, str(tmp_path / "c")).count() == 0


def test_deviations_stay_exact():
    sums = np.array([7, -3], np.int64)
    fit = Projection(2, sums, *[np.zeros(0)] * 3, 0.0)
    x = np.array([[2**31, 5], [2**40, 0]], np.int64)
    assert fit.deviations(x) == [(2 * 2**31 - 7) ** 2 + 13**2 if (2 * 2**31 - 7) ** 2 + 13**2 < 2**63 else None, None]
