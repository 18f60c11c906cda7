"""Eigenpairs and whitening against dense linear algebra."""

import numpy as np
import pytest

from lakeferry.llm import eigen, jobs, whitening
from tests.conftest import data_dir


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 64), np.r_[np.ones(60), 5, 5, 5, 5], np.r_[np.zeros(62), 3, 7], np.r_[np.full(50, 1e-9), 1e6], np.zeros(5), np.array([4.0]), np.r_[1, 2.0],
])
def test_eigenpairs_to_double_precision(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))
    a = turn * values @ turn.T
    found, vectors = eigen.largest_eigenpairs(lambda block: a @ block, len(a), 4)
    top = np.sort(values)[::-1][:4]
    assert found == pytest.approx(top, abs=1e-12 * max(1, top[0]))
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-12 * max(1, top[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(top))).max() < 1e-12


def expected(x):
    """Exact deviations and dense whitening of integer vectors, by the different ones among them."""
    fit = np.unique(x, axis=0)
    n, apart = len(fit), fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    z = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    sums = fit.sum(axis=0)
    return n, [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x], z, values[::-1][:4] / values.sum()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recorded_embeddings(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    n, deviation, z, explained = expected(np.floor(256 * np.array([r.embedding for r in rows], float)).astype(int))
    got = jobs.whitened_embeddings(spark, data_dir(scale)).orderBy("vec_id", "component").collect()
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    order = np.argsort([r.vec_id for r in rows], kind="stable")
    assert [r.deviation for r in got[::4]] == [deviation[i] for i in order]
    if len({r.vec_id for r in rows}) == len(rows):
        own = np.array([r.whitened for r in got]).reshape(-1, 4)
        assert np.abs(np.abs(own) - np.abs(z[order])).max() < 1e-9
    assert [r.explained for r in got[:4]] == pytest.approx(explained, rel=1e-9)


SCHEMA = "vector array<long>, doc string, whitened int, part int"


def whitened(spark, vectors):
    rows = spark.createDataFrame([(v, "x", 1, 2) for v in vectors], SCHEMA)
    return whitening.whiten(rows, whitening.fit_whitening(rows)).collect()


def test_odd_vectors(spark):
    assert whitened(spark, []) == whitened(spark, [None, []]) == whitened(spark, [[1, 2]] * 9) == []
    short = whitened(spark, [[1], [1, 0], [3, 1], None, []])  # a short vector ends in zeros
    assert [r.deviation for r in short[:2]] == [r.deviation for r in short[1::-1]] and len(short) == 4
    assert {len(r.whitened) for r in whitened(spark, [[1, 5, 0], [2, 5, 0], [4, 5, 0]])} == {1}
    assert [r.deviation for r in whitened(spark, [[1 << 40], [-(1 << 40)]])] == [None, None]
    assert [r.deviation for r in whitened(spark, [[1 << 29], [-(1 << 29)]])] == [1 << 60] * 2
