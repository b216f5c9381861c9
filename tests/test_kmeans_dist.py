"""The distributed exact 1-D k-means agrees with the in-task solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators.kmeans1d import fit_kmeans_1d, solve_histogram
from basketry.operators.kmeans1d_dist import fit_large_group


def _hist(spark, values, weights):
    rows = [("all", float(v), float(w)) for v, w in zip(values, weights)]
    return spark.createDataFrame(rows, "grp string, value double, weight double")


@pytest.mark.parametrize("seed,n,limit", [(1, 400, 60)])
def test_large_group_matches_local_solver(spark, seed, n, limit):
    rng = np.random.default_rng(seed)
    # Skewed, clumpy values like household spend: a few dense clusters and a long tail.
    values = np.unique(np.round(np.concatenate([
        rng.lognormal(3, 1, n // 2), rng.normal(200, 5, n // 4), rng.uniform(0, 1000, n // 4)
    ]), 3))
    weights = rng.integers(1, 20, values.size)
    want = solve_histogram(values, weights, 4, curve_k=6)
    got = fit_large_group(_hist(spark, values, weights), 4, 6, limit)
    assert got.k == want.k
    assert got.uppers == want.uppers
    assert got.sizes == pytest.approx(want.sizes)
    assert got.centres == pytest.approx(want.centres, rel=1e-9)
    assert got.withinss == pytest.approx(want.withinss, rel=1e-6)
    assert got.totss == pytest.approx(want.totss, rel=1e-9)
    for kc in range(1, 7):
        assert got.curve[kc] == pytest.approx(want.curve[kc], rel=1e-6, abs=1e-6)


def test_front_end_routes_large_groups(spark):
    rng = np.random.default_rng(7)
    small = [("a", float(v)) for v in rng.integers(0, 5, 50)]
    big = [("b", float(v)) for v in np.round(rng.exponential(50, 600), 2)]
    df = spark.createDataFrame(small + big, "g string, v double")
    fits = fit_kmeans_1d(df, "v", "g", k=4, curve_k=4, local_limit=80)
    vals, counts = np.unique([v for _, v in big], return_counts=True)
    want = solve_histogram(vals, counts, 4, curve_k=4)
    assert fits["b"].uppers == want.uppers
    assert fits["b"].curve[4] == pytest.approx(want.curve[4], rel=1e-6)
    vals_a, counts_a = np.unique([v for _, v in small], return_counts=True)
    assert fits["a"].uppers == solve_histogram(vals_a, counts_a, 4).uppers


def test_200000_distinct_values_agree_with_the_in_task_solver(spark):
    df = spark.range(200_000).select(F.xxhash64("id").cast("double").alias("v"))
    one = fit_kmeans_1d(df, "v", k=3)["all"]
    many = fit_kmeans_1d(df, "v", k=3, local_limit=60_000)["all"]
    assert many.uppers == one.uppers
    assert many.sizes == one.sizes
