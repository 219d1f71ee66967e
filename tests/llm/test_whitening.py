"""Whitening, compared with a dense eigensolver and exact integers. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from screenlytics.llm.whitening import counts_below, leading_components, tridiagonal, whiten

VECTORS = "vec_id long, embedding array<float>, component string"


def _matrix(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = {
        "spread": np.geomspace(1e-3, 1e4, 40),
        "clusters": np.repeat([5.0, 5 + 1e-9, 3, 1e-6], 10),
        "low rank": np.concatenate([np.zeros(37), [1, 2, 2]]),
        "diagonal": np.arange(40.0),
        "equal": np.full(40, 2.0),
    }[kind]
    return np.diag(values) if kind in ("diagonal", "equal") else q @ np.diag(values) @ q.T


@pytest.mark.parametrize("kind", ["spread", "clusters", "low rank", "diagonal", "equal"])
def test_components_are_eigenvectors(kind):
    matrix = _matrix(kind)
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_components(matrix, 20)
    size = np.abs(matrix).max() * 40
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:20], atol=1e-14 * size)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-12
    diagonal, beside, _ = tridiagonal(matrix)
    assert counts_below(diagonal, beside, np.array([values[0] + size, values[-1] - size - 1])).tolist() == [40, 0]


@pytest.mark.parametrize("width", [1, 2, 7])
def test_whitened_vectors_match_a_dense_solution(spark, tmp_path, width):
    rng = np.random.default_rng(width)
    data = (rng.normal(size=(300, width)) @ rng.normal(size=(width, width)) + 3).astype("f4")
    data[5] = data[6]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [float("nan")] * width, "x"), (902, [None] * width, "x"), (903, [float("-inf")] * width, "x"), (904, [], "x")]
    found = whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(4), str(tmp_path)).collect()
    x = np.floor(64 * data.astype("f8")).astype(int) + 1_000_000
    y = x - x.mean(0)
    values, vectors = np.linalg.eigh(y.T @ y / 300)
    expected = np.abs(y @ vectors[:, ::-1] / np.sqrt(values[::-1]))
    assert len(found) == 300 * width and {r.n for r in found} == {300}
    got = np.zeros((300, width))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(0)))
        assert np.isclose(r.explained, values[-r.component] / values.sum(), rtol=1e-9) and r.identity_error < 1e-8
    assert np.allclose(np.abs(got), expected, atol=1e-8) and np.allclose(got.T @ got / 300, np.eye(width), atol=1e-8)


def test_vectors_without_spread_have_no_components(spark, tmp_path):
    for name, rows in {"none": [], "one": [(1, [1.0, 2.0], "")], "equal": [(i, [1.0, 2.0], "") for i in range(3)]}.items():
        found = whiten(spark.createDataFrame(rows, VECTORS), f"{tmp_path}/{name}")
        assert found.columns[:2] == ["vec_id", "component"] and found.collect() == []
    some = whiten(spark.createDataFrame([(i, [1.0, float(i), 2.0 * i], "") for i in range(4)], VECTORS), f"{tmp_path}/line").collect()
    assert {r.component for r in some} == {1} and len(some) == 4
