"""SMOTE: exact neighbours against brute force, and the balanced output's make-up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketry.operators import smote as search
from basketry.operators.smote import Cells, nearest_neighbours, nearest_of, smote


def _brute_force(keys, pts, k):
    out = {}
    for i, key in enumerate(keys):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        order = np.lexsort((keys, d))[:k]
        out[key] = [(int(keys[j]), float(d[j])) for j in order]
    return out


def test_neighbours_exact_with_a_crowded_value(spark):
    rng = np.random.default_rng(11)
    n = 300
    # A third of the rows share one value on the widest axis, and half of these are one point.
    a = np.where(np.arange(n) < n // 3, 0.5, rng.uniform(0, 1, n))
    b = np.where(np.arange(n) < n // 6, 0.1, rng.uniform(0, 0.3, n))
    keys = np.arange(1000, 1000 + n)
    df = spark.createDataFrame(
        [(int(kk), float(x), float(y)) for kk, x, y in zip(keys, a, b)], "hh long, a double, b double"
    )
    got = nearest_neighbours(df, "hh", ["a", "b"], k=5, cell_size=16).collect()
    want = _brute_force(keys, np.column_stack([a, b]), 5)
    by_key: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r["hh"], r["nn_rank"])):
        by_key.setdefault(r["hh"], []).append((r["nn_key"], r["dist"]))
    assert set(by_key) == set(want)
    for key, pairs in want.items():
        assert [p[0] for p in by_key[key]] == [p[0] for p in pairs]
        assert np.allclose([p[1] for p in by_key[key]], [p[1] for p in pairs])


def _comparisons(n, sampled=None):
    """Rows compared for each of n random points of four features, in cells of about 64 cut by a sample."""
    x = np.random.default_rng(2).uniform(0, 1, (n, 4))
    sampled = sampled or n
    cells = Cells(x[:sampled], max(16, 64 * sampled // n))
    while True:
        cell = cells.of(x)
        numbers, sizes = np.unique(cell, return_counts=True)
        if not (sizes > 128).any():
            break
        large = {c: x[cell == c][:sampled] for c in numbers[sizes > 128]}
        cells.refine(large, dict.fromkeys(large, 64))
    members = [np.flatnonzero(cell == c) for c in numbers]
    cells.enclose(numbers, np.array([x[m].min(0) for m in members]), np.array([x[m].max(0) for m in members]))
    radius = np.zeros(n)
    for m in members:
        row, _, dist = nearest_of(x[m], x[m], m, 6)
        np.maximum.at(radius, m[row], dist)
    row, found = cells.within(x, radius)
    # The search descends the tree, and finds the cells that a look at every box finds.
    for k in range(0, n, n // 50):
        gap = [np.maximum(np.maximum(x[m].min(0) - x[k], x[k] - x[m].max(0)), 0) for m in members]
        assert set(found[row == k]) == set(numbers[np.sqrt((np.array(gap) ** 2).sum(1)) <= radius[k] * (1 + 1e-9)])
    return sizes[np.searchsorted(numbers, found)].sum() / n


def test_comparisons_grow_far_slower_than_the_square():
    assert _comparisons(16_000) < 2 * _comparisons(2_000)  # the square would be 8


def test_comparisons_stay_flat_beyond_the_sample():
    few, many = _comparisons(16_000, sampled=500), _comparisons(64_000, sampled=500)
    assert many < 1.3 * few < 1.3 * 16_000 / 20


def test_neighbours_are_exact_when_cells_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(search, "SAMPLE_ROWS", 60)
    points = np.random.default_rng(6).uniform(0, 1, (700, 2)).round(3)
    df = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in enumerate(points)], "hh long, a double, b double")
    got: dict[int, list] = {}
    for r in sorted(nearest_neighbours(df, "hh", ["a", "b"], k=4, cell_size=20).collect(), key=lambda r: (r["hh"], r["nn_rank"])):
        got.setdefault(r["hh"], []).append(r["nn_key"])
    assert got == {key: [n for n, _ in near] for key, near in _brute_force(np.arange(700), points, 4).items()}


def test_smote_sizes_and_ranges(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), float(rng.uniform(0, 10)), float(rng.integers(0, 3)), int(i % 5 == 0)) for i in range(200)]
    train = spark.createDataFrame(rows, "hh long, f1 double, f2 double, y int")
    out = smote(train, "hh", "y", ["f1", "f2"], cell_size=8)
    m = 40
    counts = {r["y"]: r["n"] for r in out.groupBy("y").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 5 * m, 0: 4 * m}
    assert out.filter("synthetic = 1").count() == 4 * m
    # Synthetic rows lie between minority rows, so inside their bounding box.
    mino = [r for r in rows if r[3] == 1]
    lo1, hi1 = min(r[1] for r in mino), max(r[1] for r in mino)
    stats = out.filter("synthetic = 1").agg(F.min("f1"), F.max("f1")).first()
    assert lo1 <= stats[0] and stats[1] <= hi1
