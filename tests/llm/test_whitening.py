"""Whitening against a plain computation, on random vectors and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from contrail.llm import whitening


@pytest.mark.parametrize("variances", [np.logspace(0, -6, 40), np.ones(8), np.zeros(5), [3, 3, 3, 1, 1, 0], [2, 1, 0], [5], []])
def test_components_are_eigenvectors(variances):
    d = len(variances)
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((d, d)))[0]
    matrix = turn * np.array(variances, float) @ turn.T
    values, vectors = whitening.principal_components(matrix)
    assert np.allclose(values, sorted(variances, reverse=True), atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(d), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13)


def test_embeddings_are_whitened(spark, tmp_path):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 1 / (1 + k)) + rng.random() for k in range(20)] for _ in range(300)]
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19]
    rows = [(i, v, 0) for i, v in enumerate([*vectors, *vectors[:50], *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 10**6
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, turned = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 350 * 16
    for row in got:
        v, k = x[row["vec_id"] % 300], 20 - row["component"]
        assert row["n"] == n and row["deviation"] == ((n * v - sums) ** 2).sum()
        assert abs(row["whitened"]) == pytest.approx(abs((v - sums / n) @ turned[:, k]) / values[k] ** 0.5, abs=1e-7)
        assert row["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9) and row["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[1e30, 0.0], [0.0, 1.0], [3.0, 1.0], [1.0]]])
def test_few_and_extreme_vectors(spark, tmp_path, vectors):
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {r["vec_id"] for r in rows} == ({0, 1, 2} if len(vectors) == 4 else set())
