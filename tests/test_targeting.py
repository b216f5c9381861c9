"""Offers, silent households and trade figures against DuckDB SQL, and the examples worked out by hand."""

import pandas as pd
import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from basketry.operators.profile import distribution_distance
from basketry.plans import assortment, targeting, trends
from basketry.plans.redemption_model import redemption_gain_table

CASES = [
    (targeting.run_lapsing_households, targeting.LAPSING_HOUSEHOLDS_SQL),
    (targeting.run_household_coupon_picks, targeting.HOUSEHOLD_COUPON_PICKS_SQL),
    (targeting.run_new_category_recommendations, targeting.NEW_CATEGORY_RECOMMENDATIONS_SQL),
    (assortment.run_department_growth, assortment.DEPARTMENT_GROWTH_SQL),
    (assortment.run_price_response, assortment.PRICE_RESPONSE_SQL),
    (trends.run_weekly_trend_check, trends.WEEKLY_TREND_CHECK_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[run.__name__ for run, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_matches_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same(run(spark, base), base, sql)


def test_silence_against_own_gaps(spark):
    lines = spark.createDataFrame([(1, 1), (1, 4), (1, 6), (1, 6), (1, 16), (2, 20), (3, 19), (3, 20)], "household_key long, day int")
    got = {r["household_key"]: tuple(r)[1:] for r in targeting.lapsing_households(lines).collect()}
    assert got == {1: (3, 3.0, 10, 4, pytest.approx(1 / 3)), 3: (1, 1.0, 1, 0, 1.0)}


def test_recommendations_in_one_block_and_in_many(spark):
    """Made up: A bought x and y, B only x."""
    lines = spark.createDataFrame([(1, 10), (1, 11), (1, 11), (2, 10), (2, 99)], "household_key long, product_id long")
    products = spark.createDataFrame([(10, "x"), (11, "y"), (12, "z")], "product_id long, sub_commodity_desc string")
    for held in (1, targeting.LIKENESSES):
        assert [tuple(r) for r in targeting.new_category_recommendations(lines, products, likenesses=held).collect()] == [(2, 1, "y", 0.707106781)]
    assert targeting.new_category_recommendations(lines.limit(0), products).count() == 0


def test_recommendations_take_few_households_at_a_time():
    batches = [pd.DataFrame({"household_key": range(a, b)}) for a, b in ((0, 25), (25, 25), (25, 27))]
    for kinds, most in ((3, 4), (50, 1)):
        parts = list(targeting._slices(iter(batches), kinds, cells=12))
        assert max(map(len, parts)) == most and [h for part in parts for h in part["household_key"]] == list(range(27))


def test_price_response_by_hand(spark):
    rows = [(1, 1, 8, 8), (1, 2, 1, 2), (1, 2, 1, 2), (1, 3, 0, 5), (2, 1, 3, 1), (2, 2, 6, 2)]
    lines = spark.createDataFrame(rows, "product_id long, week_no int, quantity int, paid int").withColumn("sales_value", F.col("paid").cast("decimal(18,2)"))
    got = {r["product_id"]: r for r in assortment.price_response(lines, spark.createDataFrame([(1,), (2,)], "product_id long")).collect()}
    assert (got[1]["weeks"], got[1]["mean_price"], got[1]["elasticity"], got[1]["r2"]) == (2, 1.2, pytest.approx(-2), pytest.approx(1))
    assert got[2]["weeks"] == 2 and got[2]["elasticity"] is None and got[2]["r2"] is None


def test_distance_of_two_distributions(spark):
    then, now = (spark.createDataFrame([(v, 1) for v in range(a, a + 4)], "v int, w int") for a in (1, 3))
    got = {r["feature"]: tuple(r)[1:] for r in distribution_distance(then, now, ["v", "w"]).collect()}
    assert got == {"v": (4, 4, 2.5, 4.5, 0.5), "w": (4, 4, 1.0, 1.0, 0.0)}
    assert [tuple(r) for r in distribution_distance(then, now.limit(0), ["v"]).collect()] == [("v", 4, 0, 2.5, None, None)]
    assert [tuple(r) for r in distribution_distance(then.limit(0), now.limit(0), ["v"]).collect()] == [("v", 0, 0, None, None, None)]


def test_gain_table_by_hand(spark):
    rows = [(k, int(k in (0, 1, 7)), 1 - k / 20) for k in range(13)]
    scored = spark.createDataFrame(rows, "household_key long, redeem int, prob double")
    got = {r["tenth"]: r for r in redemption_gain_table(scored).collect()}
    sizes = [sum(-(-10 * i // 13) == t for i in range(1, 14)) for t in range(1, 11)]
    assert [got[t]["households"] for t in range(1, 11)] == sizes
    assert got[1]["reached"] == pytest.approx(1 / 3) and got[1]["lift"] == pytest.approx(13 / 3)
    assert got[10]["reached"] == got[10]["lift"] == 1 and got[10]["min_prob"] == pytest.approx(0.4)
    assert redemption_gain_table(scored.withColumn("redeem", F.lit(0))).filter("reached IS NULL AND lift IS NULL").count() == 10
    assert redemption_gain_table(scored.limit(0)).count() == 0
