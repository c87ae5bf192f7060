"""Whitening, against numpy's eigenvectors of the whole covariance matrix. All vectors are made up."""

import numpy as np
import pytest

from tariffline.llm import queries
from tariffline.llm.whitening import exact_deviations, largest_eigenpairs, minres


def test_minres_solves_indefinite_systems():
    r = np.random.default_rng(1)
    q = np.linalg.qr(r.normal(size=(12, 12)))[0]
    a = q @ np.diag([5, -3, 2, -1, 4, 1, 7, -6, 3, 9, -8, 6.0]) @ q.T
    right = r.normal(size=(12, 3))
    right[:, 2] = 0
    assert np.allclose(a @ minres(lambda x: a @ x, right, 12), right)


@pytest.mark.parametrize("size, values", [(150, np.r_[9, 8.99, 8.9, 5, np.linspace(4.9, 0, 146)]), (5, [3, 3, 1, 0, 0]), (3, [0, 0, 0]), (90, np.r_[4, 2, np.zeros(88)])])
def test_eigenpairs_reach_double_precision(size, values):
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0]
    a = (q * np.array(values, float)) @ q.T
    found, vectors = largest_eigenpairs(lambda x: a @ x, size, 4)
    assert np.allclose(found, values[:4], atol=1e-12)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-12 and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_deviations_are_exact():
    rows, sums = np.array([[2 ** 30, -5], [3, 2 ** 29]]), np.array([7.0, -11.0])
    exact = [sum((10 ** 4 * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in rows]
    assert exact_deviations(rows, 10 ** 4, sums) == [x if x < 2 ** 63 else None for x in exact]
    assert exact_deviations(rows // 2 ** 12, 10, sums) == [sum((10 * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in rows // 2 ** 12]


def test_whitened_embeddings_equal_numpy(spark, scratch_dir):
    r = np.random.default_rng(3)
    rows = [(i, [float(x) for x in r.normal(size=6) * [3, 2.5, 2, 1, 1, 0.5]]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 500)]  # one vector that is very common
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf"), 1.0]), (904, [1.0, 2.0]), (None, [0.5] * 6)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    exact = {i: np.floor(256 * np.array((v + [0.0] * 6)[:6])) for i, v in rows + odd[4:]}
    distinct = np.unique(list(exact.values()), axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = queries.whiten_embeddings(spark, scratch_dir).collect()
    assert len(found) == 4 * len(exact)
    signs = {}
    for x in found:
        at = -x.component
        plain = (exact[x.vec_id] - mean) @ vectors[:, at] / np.sqrt(values[at])
        assert abs(plain * signs.setdefault(at, np.sign(plain * x.whitened)) - x.whitened) < 1e-10
        assert x.deviation == int(((n * exact[x.vec_id] - distinct.sum(axis=0)) ** 2).sum()) and x.n == n
        assert abs(x.explained - values[at] / values.sum()) < 1e-12 and x.identity_error < 1e-10


def test_vectors_without_variance_have_no_components(spark, scratch_dir):
    for name, rows in {"same": [(1, [1.0, 2.0]), (2, [1.0, 2.0])], "none": [], "null": [(1, None)]}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch_dir}/{name}/embeddings.parquet")
        assert queries.whiten_embeddings(spark, f"{scratch_dir}/{name}").count() == 0
