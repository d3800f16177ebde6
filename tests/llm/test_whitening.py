"""Exact covariances and whitened vectors against plain integer arithmetic, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ferry.llm import whitening


@pytest.mark.parametrize(("low", "high", "rows"), [(-40, 40, 200), (0, 1, 5), (-(2**52), 2**52, 130), (7, 8, 64)])
def test_cross_products_are_exact(low, high, rows):
    values = np.random.default_rng(rows).integers(low, high, (rows, 5))
    exact = values.astype(object)
    assert (whitening.cross_products(values) == exact.T @ exact).all()


def test_squares_are_exact():
    for largest in (2**20, 2**46, 2**52):
        values, less = np.random.default_rng(1).integers(-largest, largest, (50, 7)), np.arange(7)
        exact = [sum((1000 * int(v) - int(x)) ** 2 for v, x in zip(row, less, strict=True)) for row in values]
        assert [int(x) for x in whitening._squares(values, 1000, less)] == exact


def test_whitened_components(spark, tmp_path):
    """NULL vectors and entries, NaN, infinity, another length and repeated rows beside ordinary vectors."""
    chosen = np.random.default_rng(4)
    good = (chosen.normal(size=(400, 6)) @ chosen.normal(size=(6, 6)) * 0.7).tolist()
    good += good[:30]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, i) for i, v in enumerate(good + odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whiten_embeddings(spark, str(tmp_path)).collect()
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in good]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    centred = np.array([[n * a - s for a, s in zip(v, sums, strict=True)] for v in x], object)
    covariance = (centred.T @ centred / n**3).astype(float)
    assert len(got) == 6 * n
    places = np.zeros((n, 6))
    for r in got:
        places[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum(int(c) ** 2 for c in centred[r.vec_id])
        assert r.identity_error < 1e-9
    assert np.abs(np.cov(places.T, bias=True) - np.eye(6)).max() < 1e-9
    explained = [next(r.explained for r in got if r.component == k) for k in range(1, 7)]
    assert np.allclose(explained, np.sort(np.linalg.eigvalsh(covariance))[::-1] / covariance.trace())
    # Whitened distances are those of the inverse covariance.
    steps = (centred / n).astype(float)
    assert np.allclose((places**2).sum(axis=1), np.einsum("ij,jk,ik->i", steps, np.linalg.inv(covariance), steps))


def test_tables_without_variance(spark, tmp_path):
    for name, rows in (("none", []), ("null", [(1, None)]), ("equal", [(1, [0.5, 1.0]), (2, [0.5, 1.0])])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.whiten_embeddings(spark, f"{tmp_path}/{name}").collect() == []
