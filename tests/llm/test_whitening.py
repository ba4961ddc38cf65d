"""Whitened embeddings against NumPy's own eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from storelens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x int, n int"
_rng = np.random.default_rng(5)
MIXED = (_rng.normal(size=(300, 24)) * np.linspace(0.1, 2, 24)) @ _rng.normal(size=(24, 24)) / 5


def rows_of(matrix: np.ndarray) -> list[tuple]:
    return [(i, [float(x) for x in row], 1, 0, 0) for i, row in enumerate(matrix)]


def odd_rows() -> list[tuple]:
    vectors = [None, [math.nan] * 24, [math.inf] + [0.0] * 23, [None] + [0.0] * 23, [], [1.0, 2.0]]
    return [(1000 + i, v, None, 0, 0) for i, v in enumerate(vectors)]


CASES = {
    "odd and repeated rows": (rows_of(MIXED) + [(500 + i, r[1], 2, 0, 0) for i, r in enumerate(rows_of(MIXED)[:50] * 3)] + odd_rows(), 16),
    "fewer rows than dimensions": (rows_of(MIXED[:6]), 5),
    "two dimensions": (rows_of(MIXED[:, :2]), 2),
    "equal variances": (rows_of(np.vstack([np.eye(4), -np.eye(4)])), 4),
}


@pytest.mark.parametrize("rows, components", CASES.values(), ids=CASES.keys())
def test_components_equal_the_eigenvectors_of_the_covariance(spark, tmp_path, rows, components):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_components(spark, str(tmp_path)).toPandas()
    kept = [(i, [np.float32(c) for c in v]) for i, v, *_ in rows if v and len(v) == len(rows[0][1]) and all(c is not None and math.isfinite(c) for c in v)]
    ids, x = [i for i, _ in kept], np.floor(64 * np.array([v for _, v in kept], float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    assert len(got) == len(ids) * components and sorted(set(got.component)) == list(range(1, components + 1))
    deviation = dict(zip(ids, ((n * x - sums) ** 2).sum(axis=1).tolist(), strict=True))
    assert all(deviation[r.vec_id] == r.deviation for r in got.itertuples())
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    explained = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, values[::-1][:components] / values.sum(), rtol=1e-9)
    if len(set(np.round(values[-components:], 6))) == components:  # else the directions are free
        reference = (x - sums / n) @ vectors[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])
        assert np.allclose(np.abs(wide), np.abs(reference), atol=1e-6)
        assert np.allclose(np.abs((wide * reference).sum(axis=0)), (reference**2).sum(axis=0))


@pytest.mark.parametrize("rows", [[], odd_rows()[:5], rows_of(MIXED[:1]) * 3], ids=["no rows", "no usable rows", "one distinct vector"])
def test_tables_that_vary_in_nothing_have_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_components(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("d", [1, 2, 7, 40])
@pytest.mark.parametrize("kind", ["graded", "repeated", "short"])
def test_small_variances_keep_their_digits(d, kind):
    a = _rng.normal(size=(60, d))
    a = {"graded": a * np.logspace(0, -6, d), "repeated": np.vstack([np.eye(d)] * 3), "short": a[: max(1, d // 2)]}[kind]
    r = np.linalg.qr(np.vstack([np.zeros((d, d)), a]), mode="r")
    values, vectors = whitening.principal_directions(r)
    exact = np.linalg.svd(a, compute_uv=False) ** 2
    exact = exact[exact > 1e-20 * exact[0]]
    assert np.allclose(values[: len(exact)], exact, rtol=1e-11)
    kept = vectors[:, : len(exact)]
    assert np.allclose(kept.T @ kept, np.eye(len(exact)), atol=1e-10)
