"""Whitening against NumPy in double precision, and the refinement on matrices with known eigenvectors."""

import math

import numpy as np
import pytest

from voxspark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_equals_numpy(spark):
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 3).astype(np.float32)
    rows = [(i, v, "x") for i, v in enumerate(x.tolist())]
    odd = [None, [None] * 12, [math.nan] + [0.0] * 11, [math.inf] * 12, [1.0], []]
    docs = spark.createDataFrame(rows + [(1000 + i, v, "x") for i, v in enumerate(odd)], SCHEMA).repartition(3)
    got = whitening.whiten(docs).orderBy("vec_id", "component").collect()
    assert len(got) == 400 * 8 and {r.n for r in got} == {400} and got[0].identity_error < 1e-9

    whole = np.floor(1024 * x.astype(float)).astype(np.int64) + 100000
    far = ((400 * whole - whole.sum(0)) ** 2).sum(1)
    assert [r.deviation for r in got[::8]] == far.tolist()
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = ((whole - whole.mean(0)) @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    found = np.array([r.whitened for r in got]).reshape(400, 8)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert np.allclose([r.explained for r in got[:8]], (values / values.sum())[::-1][:8])


def test_few_or_equal_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).isEmpty()
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [1.0, 2.0], "")], SCHEMA)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 for r in same)
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 0.0], "") for i in range(3)], SCHEMA)).where("component = 1")
    assert sorted(abs(r.whitened) for r in line.collect()) == pytest.approx([0, 1.5**0.5, 1.5**0.5])


@pytest.mark.parametrize("spread", [1e-2, 1e-6, 1e-9, 0])
def test_refinement_of_clustered_eigenvalues(spread):
    rng = np.random.default_rng(2)
    q = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    values = np.sort(np.concatenate([5 + spread * np.arange(6), np.linspace(0.1, 40, 24)]))[::-1]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, vectors = whitening.refine(a, np.linalg.eigh(a.astype(np.float32))[1])
    assert np.allclose(found, values, atol=1e-13 * 40)
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-15 * 4
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13


def test_products_keep_every_digit():
    x = np.array([[2**40 + 1, 3], [5, -2**41]])
    assert whitening.exact_product(x)[0, 0] == (2**40 + 1) ** 2 + 25
    assert (whitening.exact_product(x // 2**20) == (x // 2**20).T @ (x // 2**20)).all()
