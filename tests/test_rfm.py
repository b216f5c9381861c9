"""RFM scoring, LTV tiers and the LTV model table.

Scores are checked against an independent plain O(k n^2) dynamic program
over measures computed in DuckDB, and the clustering solver against brute
force on small inputs.
"""

from __future__ import annotations

import itertools
from decimal import Decimal

import numpy as np
import pytest
from helpers import assert_same, sql_rows

from basketry.operators.kmeans1d import fit_kmeans_1d, solve_histogram
from basketry.plans import ltv as L
from basketry.plans import rfm as R
from basketry.sources.readers import Tables


def plain_dp_groups(values, k):
    """Group index (1-based, ascending) per distinct value by a plain O(k n^2) DP."""
    x = np.array(sorted(set(values)), dtype=float)
    w = np.array([sum(1 for v in values if v == xi) for xi in x], dtype=float)
    n = len(x)
    kk = min(k, n)

    def cost(a, b):
        xs, ws = x[a : b + 1], w[a : b + 1]
        m = (ws * xs).sum() / ws.sum()
        return float((ws * (xs - m) ** 2).sum())

    c = [[cost(a, b) if b >= a else 0.0 for b in range(n)] for a in range(n)]
    d = [[c[0][i] for i in range(n)]]
    back = [[0] * n]
    for j in range(1, kk):
        dj, bj = [float("inf")] * n, [-1] * n
        for i in range(j, n):
            for t in range(j - 1, i):
                v = d[j - 1][t] + c[t + 1][i]
                if v < dj[i] - 1e-9 * max(1.0, abs(dj[i]) if dj[i] != float("inf") else 1.0):
                    dj[i], bj[i] = v, t
        d.append(dj)
        back.append(bj)
    ends, e = [n - 1], n - 1
    for j in range(kk - 1, 0, -1):
        e = back[j][e]
        ends.append(e)
    ends = ends[::-1]
    group = {}
    start = 0
    for gi, end in enumerate(ends, start=1):
        for i in range(start, end + 1):
            group[x[i]] = gi
        start = end + 1
    return group, kk


def test_solver_matches_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(150):
        x = np.unique(rng.normal(size=rng.integers(1, 10)) * 50)
        w = rng.integers(1, 4, size=len(x)).astype(float)
        for k in (1, 2, 3, 4):
            fit = solve_histogram(x, w, k, curve_k=5)
            best = min(
                sum(
                    float((w[a:b] * (x[a:b] - (w[a:b] * x[a:b]).sum() / w[a:b].sum()) ** 2).sum())
                    for a, b in zip((0, *cuts), (*cuts, len(x)))
                )
                for cuts in itertools.combinations(range(1, len(x)), min(k, len(x)) - 1)
            )
            assert sum(fit.withinss) == pytest.approx(best, rel=1e-9, abs=1e-9)
            assert fit.curve[1] == pytest.approx(fit.totss)


def test_fewer_values_than_groups(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (5.0,)], "v double")
    fit = fit_kmeans_1d(df, "v", k=4)["all"]
    assert fit.k == 2 and fit.sizes == [2.0, 1.0] and fit.withinss == [0.0, 0.0]


def test_recency_hand_case(spark):
    # Values 0, 2, 10, 12, 20, 22, 30, 32 give centres 1, 11, 21, 31, total SS 8,
    # and as recency scores 4, 4, 3, 3, 2, 2, 1, 1.
    vals = [0, 2, 10, 12, 20, 22, 30, 32]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    fit = fit_kmeans_1d(df, "v", k=4)["all"]
    assert fit.centres == [1.0, 11.0, 21.0, 31.0]
    assert sum(fit.withinss) == pytest.approx(8.0)
    from basketry.operators.kmeans1d import ranked_score
    from pyspark.sql import functions as F

    got = [r.s for r in df.select(ranked_score(F.col("v"), fit, reverse=True).alias("s")).collect()]
    assert got == [4, 4, 3, 3, 2, 2, 1, 1]


MEASURES_SQL = """
WITH h AS (SELECT household_key, MAX(day) AS last_day, COUNT(DISTINCT day) AS freq,
                  SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS sls
           FROM basket_lines {where} GROUP BY 1)
SELECT household_key, (SELECT MAX(last_day) FROM h) - last_day AS rec, freq, sls FROM h
"""


@pytest.mark.parametrize("feature_only", [False, True])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rfm_scores_match_plain_dp(spark, request, folder, feature_only):
    base = request.getfixturevalue(folder)
    where = "WHERE week_no <= 50" if feature_only else ""
    rows = sql_rows(base, MEASURES_SQL.format(where=where))
    rec = {r[0]: r[1] for r in rows}
    freq = {r[0]: r[2] for r in rows}
    sls = {r[0]: float(r[3]) for r in rows}
    g_rec, k_rec = plain_dp_groups(list(rec.values()), 4)
    g_freq, _ = plain_dp_groups(list(freq.values()), 4)
    g_sls, _ = plain_dp_groups(list(sls.values()), 4)
    lines = Tables(spark, base).basket_lines
    job = R.household_rfm_scores_feature_period if feature_only else R.household_rfm_scores
    got = {r.household_key: r for r in job(lines).collect()}
    assert set(got) == set(rec)
    for hh, r in got.items():
        assert r.rec == rec[hh] and r.freq == freq[hh] and float(r.sls) == pytest.approx(sls[hh])
        assert r.rec_score == k_rec + 1 - g_rec[rec[hh]]
        assert r.freq_score == g_freq[freq[hh]]
        assert r.mon_score == g_sls[sls[hh]]
        assert r.overall_score == r.rec_score + r.freq_score + r.mon_score
        want = "High val" if r.overall_score >= 9 else "Mid Val" if r.overall_score >= 6 else "Low Val"
        assert r.segment == want


def test_segment_thresholds(spark):
    df = spark.createDataFrame([(5,), (6,), (8,), (9,)], "s int")
    got = [r.seg for r in df.select(R.segment_of(df.s).alias("seg")).collect()]
    assert got == ["Low Val", "Mid Val", "Mid Val", "High val"]


def test_elbow_curve_properties(spark, sf001):
    curve = R.run_rfm_elbow_curve(spark, sf001).collect()
    centres = {(r.measure, r.score): r for r in R.run_rfm_cluster_centres(spark, sf001).collect()}
    by_measure = {}
    for r in curve:
        by_measure.setdefault(r.measure, {})[r.k] = r.wss
    for m, wss in by_measure.items():
        ks = sorted(wss)
        assert ks == list(range(1, 11))
        assert all(wss[a] >= wss[b] - 1e-6 for a, b in zip(ks, ks[1:]))
        assert wss[1] == pytest.approx(centres[(m, 1)].totss)
        four = sum(centres[(m, s)].withinss for s in range(1, 5))
        assert wss[4] == pytest.approx(four, rel=1e-9)


def test_ltv_tiers_and_dataset(spark, sf001):
    lines = Tables(spark, sf001).basket_lines
    tiers = {r.household_key: r for r in L.ltv_tiers(lines).collect()}
    ltv = {r[0]: float(r[1]) for r in sql_rows(sf001, """
        SELECT household_key, SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc))
        FROM basket_lines WHERE week_no > 51 GROUP BY 1""")}
    groups, k = plain_dp_groups(list(ltv.values()), 4)
    names = {1: "Low LTV", 2: "Med LTV", 3: "High LTV", 4: "High LTV"}
    assert set(tiers) == set(ltv)
    for hh, r in tiers.items():
        assert r.ltv_seg == names[groups[ltv[hh]]]
    data = L.ltv_dataset(lines).collect()
    feature = {r[0] for r in sql_rows(sf001, "SELECT DISTINCT household_key FROM basket_lines WHERE week_no <= 50")}
    assert {r.household_key for r in data} == feature
    for r in data:
        if r.household_key not in ltv:
            assert r.ltv == Decimal("0.00") and r.ltv_seg == "Low LTV"
    prof = {r.column_name: r.na_pct for r in L.ltv_null_profile(lines).collect()}
    lapsed = sum(1 for h in feature if h not in ltv)
    assert prof["ltv"] == prof["ltv_seg"] == pytest.approx(round(lapsed / len(feature), 5) * 100)
    assert all(v == 0.0 for c, v in prof.items() if c not in ("ltv", "ltv_seg"))
    hot = L.segment_one_hot(L.ltv_dataset(lines)).collect()
    assert all(r.seg_high_val + r.seg_mid_val + r.seg_low_val == 1 for r in hot)


def test_correlation_and_vif(spark, sf001):
    data = L.run_ltv_dataset(spark, sf001)
    rows = data.select(*L.CORR_VARIABLES).collect()
    m = np.array([[float(v) for v in r] for r in rows])
    want = np.corrcoef(m, rowvar=False)
    got = {(r.var1, r.var2): r.corr for r in L.ltv_score_correlation(data).collect()}
    for i, a in enumerate(L.CORR_VARIABLES):
        for j, b in enumerate(L.CORR_VARIABLES):
            assert got[(a, b)] == pytest.approx(want[i, j], abs=1e-9)
    inv = np.linalg.inv(np.corrcoef(m[:, [1, 0, 2]], rowvar=False))
    vif = {r.term: r.vif for r in L.ltv_score_vif(data).collect()}
    assert vif["rec_score"] == pytest.approx(inv[0, 0])
    assert vif["freq_score"] == pytest.approx(inv[1, 1])
    assert vif["mon_score"] == pytest.approx(inv[2, 2])


def test_segment_by_demographics_zero_cells(spark, sf001):
    rows = R.run_segment_by_demographics(spark, sf001).collect()
    levels = {(r.attribute, r.level) for r in rows}
    assert len(rows) == 3 * len(levels)
    n_demo = sql_rows(sf001, """SELECT COUNT(*) FROM demographics WHERE household_key IN
                                (SELECT household_key FROM basket_lines)""")[0][0]
    for attr in {a for a, _ in levels}:
        assert sum(r.households for r in rows if r.attribute == attr) == n_demo


def test_null_percent_hand_case(spark):
    from basketry.operators.profile import null_percent

    df = spark.createDataFrame([(1, None), (2, 3), (3, 4)], "a int, b int")
    got = {r.column_name: r.na_pct for r in null_percent(df).collect()}
    assert got["a"] == 0.0 and got["b"] == pytest.approx(33.333)


def test_segment_sizes_sum(spark, sf001):
    rows = R.run_rfm_segment_sizes(spark, sf001).collect()
    for period in ("all", "feature"):
        assert sum(r.share for r in rows if r.period == period) == pytest.approx(1.0)
    _ = assert_same


def test_segment_ltv_transition_matches_brute_force(spark, sf0001):
    dataset = L.ltv_dataset(Tables(spark, sf0001).basket_lines).cache()
    rows = dataset.select("segment", "ltv_seg", "ltv").collect()
    got = {(r["segment"], r["ltv_seg"]): r for r in L.segment_ltv_transition(dataset).collect()}
    assert len(got) == len(R.SEGMENTS) * len(L.TIERS)
    for seg in R.SEGMENTS:
        in_seg = [r for r in rows if r["segment"] == seg]
        for tier in L.TIERS:
            cell = [float(r["ltv"]) for r in in_seg if r["ltv_seg"] == tier]
            out = got[(seg, tier)]
            assert out["households"] == len(cell)
            if in_seg:
                assert out["share_pct"] == pytest.approx(100.0 * len(cell) / len(in_seg))
            else:
                assert out["share_pct"] is None
            if cell:
                assert out["mean_ltv"] == pytest.approx(sum(cell) / len(cell))
            else:
                assert out["mean_ltv"] is None
    dataset.unpersist()


def test_segment_migration_matches_brute_force(spark, sf0001):
    lines = Tables(spark, sf0001).basket_lines
    early = R.household_rfm_scores_feature_period(lines).cache()
    late = R.household_rfm_scores_outcome_period(lines).cache()
    a = {r["household_key"]: r["segment"] for r in early.collect()}
    b = {r["household_key"]: r["segment"] for r in late.collect()}
    got = {(r["from_segment"], r["to_segment"]): r for r in R.segment_migration(early, late).collect()}
    levels = (*R.SEGMENTS, R.ABSENT)
    assert len(got) == len(levels) ** 2 - 1
    moves: dict[tuple[str, str], int] = {}
    for hh in set(a) | set(b):
        key = (a.get(hh, R.ABSENT), b.get(hh, R.ABSENT))
        moves[key] = moves.get(key, 0) + 1
    for (f, t), row in got.items():
        assert row["households"] == moves.get((f, t), 0)
        total = sum(n for (ff, _), n in moves.items() if ff == f)
        if total:
            assert row["share_pct"] == pytest.approx(100.0 * moves.get((f, t), 0) / total)
        else:
            assert row["share_pct"] is None
    assert sum(r["households"] for r in got.values()) == len(set(a) | set(b))
