"""Whitened vectors against a covariance taken directly."""

from __future__ import annotations

import numpy as np
import pytest

from tillbook.llm.whitening import covariance, pair_squares, whitened

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def whole(vectors):
    return np.floor(np.asarray(vectors, "f4").astype("f8") * 1024).astype(np.int64) + 100_000


@pytest.mark.parametrize("high", [3, 5000, 1 << 40])
def test_covariances_come_from_variances_alone(high):
    x = np.random.default_rng(high).integers(-high, high, (300, 5))
    x[:, 3] = -x[:, 0]
    sums = x.sum(0)
    centre = np.round(sums / 300).astype(np.int64)
    got = covariance(300, 300 * centre - sums, pair_squares(x - centre).tolist())
    want = np.cov(x.T, bias=True)
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9 * np.abs(want).max())


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 40
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")], [1.0], []]
    rows = [(i, v, "", "") for i, v in enumerate([*vectors.tolist(), *odd])] + [(7, vectors[7].tolist(), "", ""), (None, [1.0] * 6, "", "")]
    got = whitened(spark.createDataFrame(rows, SCHEMA).repartition(3), 4).orderBy("vec_id", "component").toPandas()
    x = whole([*vectors[:8], *vectors[7:], [1, 0, 0, 0, 0, 0], [0] * 6])
    ids = [*range(8), *range(7, 500), 504, 505]
    n, sums = len(x), x.sum(0)
    assert got.vec_id.tolist() == sorted(np.repeat(ids, 4).tolist()) and set(got.n) == {n}
    exact = {i: int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))) for i, v in zip(ids, x)}
    assert [int(d) for d in got.deviation] == [exact[i] for i in got.vec_id]
    once = got.drop_duplicates(["vec_id", "component"]).whitened.to_numpy().reshape(-1, 4)
    w = np.insert(once, 8, once[7], axis=0)
    assert np.abs(w.T @ w / n - np.eye(4)).max() < 1e-9 and got.identity_error.max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(got.explained[:4], values[:4] / values.sum(), rtol=1e-9)


def test_vectors_without_variance_and_no_vectors(spark):
    flat = spark.createDataFrame([(i, [float(i), 2.0, -float(i)], "", "") for i in range(4)], SCHEMA)
    rows = whitened(flat).orderBy("vec_id", "component").collect()
    assert [r.whitened is None for r in rows] == [False, True, True] * 4
    assert {r.whitened for r in whitened(flat.where("vec_id = 1")).collect()} == {None}
    assert whitened(flat.limit(0)).count() == 0
