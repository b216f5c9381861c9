"""Fitted models against solutions worked out by other means."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.ml.accuracy import accuracy_tests, chi_squared_tail, exact_interval, mcnemar
from basketry.ml.evaluation import binary_metrics
from basketry.ml.forest import grow_tree
from basketry.ml.linear import INTERCEPT, fit_logistic, fit_ols
from basketry.operators.profile import describe, measure_spread, value_frequencies
from basketry.plans import assortment, campaigns, ltv_models, trends
from basketry.plans.ltv_models import boosted_predictions
from helpers import assert_same


def _scored(spark):
    """Made-up households whose tier follows the monetary score."""
    rows = [
        (k, 1 + k % 4, 1 + k // 4 % 4, 1 + k // 16 % 4, ("Low LTV", "Low LTV", "Med LTV", "High LTV")[k // 16 % 4], "test" if k % 5 == 0 else "train")
        for k in range(320)
    ]
    return spark.createDataFrame(rows, "household_key long, rec_score int, freq_score int, mon_score int, ltv_seg string, split string")


def test_two_boosting_rounds_each_add_three_tenths(spark):
    got = boosted_predictions(_scored(spark)).toPandas()
    target = got["ltv_seg"].map({"Low LTV": 1.0, "Med LTV": 2.0, "High LTV": 3.0})
    mean = target[got["split"] == "train"].mean()
    # Trees that fit exactly leave 0.7 of the residual each round.
    np.testing.assert_allclose(got["score"], target + 0.49 * (mean - target), atol=1e-9)


def test_redemption_lag_by_hand(spark):
    """Made up: household 1 bought on days 3 and 8 and redeemed on day 5, household 2 only bought afterwards."""
    camp = spark.createDataFrame([(1, 2, 9), (2, 1, 5)], "campaign int, start_day int, end_day int")
    coupons = spark.createDataFrame([(10, 100, 1), (10, 101, 1)], "coupon_upc long, product_id long, campaign int")
    redeemed = spark.createDataFrame([(1, 5, 10, 1), (1, 5, 10, 1), (2, 4, 10, 1), (3, 4, 10, 1)], "household_key long, day int, coupon_upc long, campaign int")
    lines = spark.createDataFrame([(1, 1, 100), (1, 3, 101), (1, 8, 100), (2, 6, 100), (3, 10, 100)], "household_key long, day int, product_id long")
    got = {r["campaign"]: r for r in campaigns.coupon_redemption_lag(camp, coupons, redeemed, lines).collect()}
    assert tuple(got[1])[:6] == (1, 4, 3, 2, 0, 1)
    assert got[1]["mean_lag"] == pytest.approx(2 / 3) and got[1]["median_lag"] == 2
    assert tuple(got[2]) == (2, 0, 0, 0, 0, 0, None, None)


def test_ordinal_fit_has_no_slope_left_and_reports_unestimable_scores(spark):
    """Made-up tiers with noise; mon_score is the same for everyone, so it cannot be estimated."""
    rng = np.random.default_rng(3)
    x = rng.integers(1, 5, (600, 2))
    tier = np.digitize(x @ [0.8, 0.4] + rng.logistic(size=600), [2.5, 4.5])
    rows = [(k, int(a), int(b), 2, ltv_models.TIERS[t], "train") for k, ((a, b), t) in enumerate(zip(x, tier))]
    df = spark.createDataFrame(rows, "household_key long, rec_score int, freq_score int, mon_score int, ltv_seg string, split string")
    scored, fit = ltv_models.ordinal_predictions(df)
    assert fit.converged and fit.features == ["freq_score", "rec_score"]

    def loglik(theta):
        cdf = 1 / (1 + np.exp(-(np.append(theta[:2], np.inf)[None, :] - (x[:, ::-1] @ theta[2:])[:, None])))
        p = np.diff(np.column_stack((np.zeros(600), cdf)), axis=1)
        return np.log(p[np.arange(600), tier]).sum()

    theta = np.concatenate((fit.cuts, fit.beta))
    assert fit.loglik == pytest.approx(loglik(theta))
    step = 1e-3 * np.eye(4)
    slope = [(loglik(theta + s) - loglik(theta - s)) / 2e-3 for s in step]
    np.testing.assert_allclose(slope, 0, atol=1e-3)
    bend = [[(loglik(theta + a + b) - loglik(theta + a - b) - loglik(theta - a + b) + loglik(theta - a - b)) / 4e-6 for a in step] for b in step]
    np.testing.assert_allclose(fit.std_errors, np.sqrt(np.diag(np.linalg.inv(-np.array(bend)))), rtol=1e-3)
    table = {r["term"]: r for r in ltv_models.ordinal_coefficients(spark, fit).collect()}
    assert table["mon_score"]["estimate"] is None
    assert table["rec_score"]["aic"] == pytest.approx(-2 * fit.loglik + 8)


def test_forest_learns_tiers_that_follow_a_score(spark):
    rows = _scored(spark)
    got = ltv_models.forest_predictions(rows, num_trees=40).toPandas()
    assert len(got) == 320 and (got["ltv_seg"] == got["predicted"]).mean() > 0.95


def test_a_tree_repeats_what_it_was_given():
    """Made-up counts: one class for each combination, and two that were not drawn."""
    x = np.array([(a, b) for a in range(4) for b in range(4)], float)
    counts = np.zeros((16, 3), int)
    right = (x[:, 0] + x[:, 1]) % 3
    counts[np.arange(16), right.astype(int)] = 5
    counts[[3, 9]] = 0
    for seed in range(5):
        got = grow_tree(x, counts, np.random.default_rng(seed))
        assert (got == right)[counts.any(1)].all() and got.max() < 3


def test_spread_against_all_pairs_and_a_full_sort(spark):
    rng = np.random.default_rng(9)
    columns = {"a": rng.normal(size=101).round(1), "b": np.arange(101) * 0.01, "c": np.full(101, 3.0), "one": np.array([7.0] + [np.nan] * 100)}
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, "a double, b double, c double, one double")
    got = {r["column_name"]: r.asDict() for r in measure_spread(df, list(columns)).collect()}
    for name, x in columns.items():
        x = x[~np.isnan(x)]
        n, r = len(x), got[name]
        assert (r["n"], r["distinct_n"]) == (n, len(set(x))) and r["mean"] == pytest.approx(x.mean())
        for q in (5, 10, 25, 50, 75, 90, 95):
            assert r[f"q{q:02d}"] == pytest.approx(np.quantile(x, q / 100))
        if n == 1:
            assert r["gmd"] is None and r["info"] is None
            continue
        assert r["gmd"] == pytest.approx(np.abs(x[:, None] - x).sum() / (n * (n - 1)))
        share = np.unique(x, return_counts=True)[1] / n
        assert r["info"] == pytest.approx((1 - (share**3).sum()) / (1 - 1 / n**2) if len(share) > 1 else 0)
    assert got["b"]["info"] == pytest.approx(1)
    small = measure_spread(spark.createDataFrame([(1,), (2,), (2,), (5,)], "v int"), ["v"]).first()
    assert (small["gmd"], small["info"], small["q25"], small["q50"]) == (2, pytest.approx(0.9), 1.75, 2)
    profile = {(r["column_name"], r["statistic"]): r["value"] for r in describe(df.withColumn("t", F.lit("x"))).collect()}
    assert profile["one", "missing"] == 100 and profile["t", "distinct"] == 1 and profile["a", "gmd"] == got["a"]["gmd"]
    assert measure_spread(df.limit(0), ["a"]).count() == 0


def test_logistic_and_least_squares_against_direct_solutions(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = (x @ [1.0, -0.5] + rng.logistic(size=400) > 0).astype(int)
    df = spark.createDataFrame([(float(a), float(b), float(a + b), int(t)) for (a, b), t in zip(x, y)], "a double, b double, both double, y int")
    fit = fit_logistic(df, "y", ["a", "b", "both"])
    assert fit.kept == ["a", "b"] and fit.table.estimate[3] is None
    design = np.column_stack((np.ones(400), x))
    beta = np.array([fit.coefficients[c] for c in (INTERCEPT, "a", "b")])
    np.testing.assert_allclose(design.T @ (y - 1 / (1 + np.exp(-design @ beta))), 0, atol=1e-6)
    table, _ = fit_ols(df, "y", ["a", "b", "both"])
    np.testing.assert_allclose(table.estimate[:3], np.linalg.lstsq(design, y, rcond=None)[0], atol=1e-9)
    assert table.estimate[3] is None


def test_accuracy_statistics_by_hand():
    n, right, low, high, largest, p, lean = accuracy_tests([[3, 1], [2, 4]], corrected=True)
    assert (n, right, largest, lean) == (10, 0.7, 0.6, 1)
    assert (low, high, p) == pytest.approx((0.34755, 0.93326, 0.38228), abs=1e-5)
    assert exact_interval(0, 5)[0] == pytest.approx(0) and exact_interval(5, 5)[1] == pytest.approx(1)
    assert mcnemar([[1, 2, 0], [3, 1, 0], [0, 1, 1]]) is None
    assert chi_squared_tail(7.814728, 3) == pytest.approx(0.05, abs=1e-6)
    assert accuracy_tests([[0, 0], [0, 0]])[:2] == (0, None)
    assert binary_metrics(3, 1, 2, 4)["sensitivity"] == 0.75


def test_value_frequencies_keep_the_ends_of_wide_columns(spark):
    df = spark.createDataFrame([(k, "ab"[k % 2]) for k in range(30)], "n int, s string")
    got = {(r["column_name"], r["value"]): (r["n"], r["share"]) for r in value_frequencies(df, ["n", "s"]).collect()}
    assert {v for c, v in got if c == "n"} == {"0", "1", "2", "3", "4", "25", "26", "27", "28", "29"}
    assert got["s", "a"] == (15, 0.5)


@pytest.mark.parametrize(
    "run, sql",
    [
        (assortment.run_commodity_affinity, assortment.COMMODITY_AFFINITY_SQL),
        (assortment.run_promotion_lift, assortment.PROMOTION_LIFT_SQL),
        (trends.run_new_household_retention, trends.NEW_HOUSEHOLD_RETENTION_SQL),
    ],
)
def test_reports_agree_with_sql(spark, sf0001, run, sql):
    assert_same(run(spark, sf0001), sf0001, sql)
