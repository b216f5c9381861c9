"""Whole jobs on small tables: what they return, what they write, and that the parts agree."""

import csv
import glob
import math

import pytest

from basketry.ml.linear import INTERCEPT
from basketry.plans import ltv, ltv_models, redemption_model, reports
from basketry.plans.propensity import FEATURES
from basketry.plans.rfm import rfm_profile
from basketry.sources.readers import Tables


def _csv(folder):
    """Rows of a CSV export, each of whose files has a header."""
    rows = []
    for path in glob.glob(f"{folder}/*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def _counts(rows, actual, predicted, levels):
    return {(a, p): sum((r[actual], r[predicted]) == (a, p) for r in rows) for a in levels for p in levels}


@pytest.fixture(scope="module")
def redemption(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("redemption"))
    return out, redemption_model.redemption_propensity(Tables(spark, sf001), out).collect()


def test_redemption_scores_follow_the_written_coefficients(spark, redemption):
    out, scored = redemption
    table = {r["household_key"]: r for r in spark.read.parquet(f"{out}/model_table").collect()}
    assert {r["household_key"] for r in scored} == {k for k, r in table.items() if r["split"] == "test"}
    weights = {r["term"]: r["estimate"] or 0.0 for r in spark.read.parquet(f"{out}/coefficients").collect()}
    for r in scored:
        row = table[r["household_key"]]
        link = weights[INTERCEPT] + sum(weights[f] * row[f] for f in FEATURES)
        assert r["redeem"] == row["redeem"]
        assert r["prob"] == pytest.approx(1 / (1 + math.exp(-link)) if link > -700 else 0.0, abs=1e-9)
        assert r["predicted"] == int(r["prob"] > 0.5)


def test_redemption_reports_and_export(spark, redemption):
    out, scored = redemption
    cells = _counts(scored, "redeem", "predicted", (0, 1))
    want = {"tp": cells[1, 1], "fn": cells[1, 0], "fp": cells[0, 1], "tn": cells[0, 0]}
    reports = [spark.read.parquet(f"{out}/confusion_test"), redemption_model.redemption_confusion_report(spark.read.parquet(f"{out}/scored_test"))]
    for report in reports:
        found = {r["metric"]: r["value"] for r in report.collect()}
        assert {k: found[k] for k in want} == want
        assert found["accuracy"] == pytest.approx((cells[1, 1] + cells[0, 0]) / len(scored))
    exported = {int(r["household_key"]): (int(r["redeem"]), float(r["prob"]), int(r["predicted"])) for r in _csv(f"{out}/scored_test_csv")}
    assert exported == {r["household_key"]: tuple(r)[1:] for r in scored}


def test_probability_of_exactly_the_threshold_is_not_a_redemption(spark):
    from basketry.ml.linear import fit_logistic

    # Made up: as many redeem as not whatever the feature, so every probability is one half.
    rows = spark.createDataFrame([(k, "test", k % 2, float(k // 2 % 2)) for k in range(8)], "household_key long, split string, redeem int, x double")
    scored = redemption_model.score(rows, fit_logistic(rows, "redeem", ["x"])).collect()
    assert {(r["prob"], r["predicted"]) for r in scored} == {(0.5, 0)}


def test_next_campaign_ranks_the_cohort(spark, sf001, tmp_path):
    got = redemption_model.next_campaign_propensity(Tables(spark, sf001), str(tmp_path)).collect()
    ordered = sorted(got, key=lambda r: (-r["prob"], r["household_key"]))
    assert [r["rank"] for r in ordered] == list(range(1, len(got) + 1))
    weights = {r["term"]: r["estimate"] or 0.0 for r in spark.read.parquet(f"{tmp_path}/coefficients").collect()}
    first = ordered[0]
    assert first["prob"] == pytest.approx(1 / (1 + math.exp(-weights[INTERCEPT] - sum(weights[f] * first[f] for f in FEATURES))))
    assert len(_csv(f"{tmp_path}/ranked_csv")) == len(got)


@pytest.fixture(scope="module")
def tiers(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tiers"))
    return out, ltv_models.ltv_tier_prediction(Tables(spark, sf0001).basket_lines, out).collect()


def test_tier_predictions_of_the_test_households(spark, sf0001, tiers):
    out, scored = tiers
    table = {r["household_key"]: r for r in spark.read.parquet(f"{out}/model_table").collect()}
    assert {r["household_key"]: r["ltv_seg"] for r in scored} == {k: r["ltv_seg"] for k, r in table.items() if r["split"] == "test"}
    lines = Tables(spark, sf0001).basket_lines
    for column, job in (("pred_ordinal", ltv_models.ltv_tier_ordinal_logit), ("pred_forest", ltv_models.ltv_tier_random_forest)):
        alone = {r["household_key"]: r["predicted"] for r in job(lines).filter("split = 'test'").collect()}
        assert {r["household_key"]: r[column] for r in scored} == alone
    exported = {int(r.pop("household_key")): r for r in _csv(f"{out}/scored_test_csv")}
    assert exported == {r["household_key"]: {k: v for k, v in r.asDict().items() if k != "household_key"} for r in scored}


def test_tier_confusion_and_class_statistics_by_hand(spark, tiers):
    out, scored = tiers
    levels = ltv.TIERS
    written = spark.read.parquet(f"{out}/confusion_test").collect()
    table = spark.read.parquet(f"{out}/scored_test")
    by_hand = {m: _counts(scored, "ltv_seg", c, levels) for m, c in ltv_models.PREDICTIONS.items()}
    for report in (written, ltv_models.ltv_confusion_report(table).collect()):
        assert {(r["model"], r["actual"], r["predicted"]): r["n"] for r in report} == {(m, *pair): n for m, cells in by_hand.items() for pair, n in cells.items()}
        for r in report:
            cells = by_hand[r["model"]]
            right = sum(cells[v, v] for v in levels) / len(scored)
            chance = sum(sum(cells[v, p] for p in levels) * sum(cells[a, v] for a in levels) for v in levels) / len(scored) ** 2
            assert r["accuracy"] == pytest.approx(right)
            assert r["kappa"] == (pytest.approx((right - chance) / (1 - chance)) if chance < 1 else None)
    for r in ltv_models.ltv_class_statistics(table.selectExpr("*", "'test' AS split")).filter("split = 'test'").collect():
        cells, v = by_hand[r["model"]], r["level"]
        actual = sum(cells[v, p] for p in levels)
        assert r["tp"] == cells[v, v] and r["tp"] + r["fn"] == actual and r["tp"] + r["fn"] + r["fp"] + r["tn"] == len(scored)
        assert r["sensitivity"] == (pytest.approx(cells[v, v] / actual) if actual else None)


def test_tier_forecast_adds_up(spark, sf0001, tmp_path):
    got = ltv_models.ltv_tier_forecast(Tables(spark, sf0001).basket_lines, str(tmp_path)).collect()
    assert got and len({r["household_key"] for r in got}) == len(got) == len(_csv(f"{tmp_path}/forecast_csv"))
    for r in got:
        odds = dict(zip(ltv.TIERS, (r["p_low"], r["p_med"], r["p_high"])))
        assert sum(odds.values()) == pytest.approx(1) and odds[r["predicted"]] == max(odds.values())


def test_first_report_writes_its_tables(spark, sf0001, tmp_path):
    lines = Tables(spark, sf0001).basket_lines
    scores = reports.trends_and_rfm_report(lines, str(tmp_path))
    households = lines.select("household_key").distinct().count()
    assert scores.count() == households
    assert spark.read.parquet(f"{tmp_path}/weekly_new_households").agg({"new_cust": "sum"}).first()[0] == households
    centres = spark.read.parquet(f"{tmp_path}/rfm_centres").collect()
    assert all(sum(c["size"] for c in centres if c["measure"] == m) == households for m in ("rec", "freq", "sls"))
    profile = {(r["column_name"], r["statistic"]): r["value"] for r in rfm_profile(lines).collect()}
    assert profile["sls", "n"] == households and profile["overall_score", "min"] >= 3
    assert profile["freq", "q50"] == scores.approxQuantile("freq", [0.5], 0)[0] or households % 2 == 0
