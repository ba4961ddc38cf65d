"""Samples, quartiles and co-purchases against plain Python over generated rows."""

from __future__ import annotations

import numpy as np
import pytest

from storelens.operators import profiling, sampling


@pytest.mark.parametrize("n", [0, 1, 7, 500, 4999, 5000, 9000])
def test_samples_are_the_smallest_hashes(spark, n):
    rows = spark.range(5000).selectExpr("id as k", "id * 2 as v")
    hashes = {r.k: r.h for r in rows.select("k", sampling.seeded_hash("k", 7).alias("h")).collect()}
    expected = sorted(hashes, key=lambda k: (hashes[k], k))[:n]
    assert sorted(r.k for r in sampling.sample_exact(rows, "k", n, 7).collect()) == sorted(expected)


def test_a_cut_outside_its_expected_range_is_found_too(spark):
    keys = spark.range(1000).selectExpr("0 as s", "id as k", "id as _h")  # hashes that aren't spread
    quotas = spark.createDataFrame([(0, 1000, 10)], "s int, n_lines long, quota long")
    assert sampling.sample_cuts(keys, "k", quotas, "s").first()["_cut"].k == 9


def test_quartiles_of_many_rows_are_exact(spark):
    rng = np.random.default_rng(2)
    n = profiling.MANY + 20_003
    columns = {"a": rng.normal(size=n), "b": rng.integers(0, 5, n).astype(float), "c": np.full(n, 3.0), "d": rng.permutation(n).astype(float)}
    values = spark.range(n).coalesce(1).mapInPandas(
        lambda batches: (b.assign(**{c: v[b["id"].to_numpy()] for c, v in columns.items()})[[*columns]] for b in batches),
        "a double, b double, c double, d double",
    ).persist()
    found = {r.column_name: (r.q25, r.median, r.q75) for r in profiling.profile_describe(values).collect()}
    for name, v in columns.items():
        assert np.allclose(found[name], np.quantile(v, [0.25, 0.5, 0.75]), rtol=1e-12), name
