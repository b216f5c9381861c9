"""Campaign, coupon and propensity-feature jobs against DuckDB SQL."""

from __future__ import annotations

import pytest
from helpers import assert_same, sql_rows

from basketry.plans import campaigns as C
from basketry.plans import propensity as P
from basketry.sources.readers import Tables

CASES = [
    ("campaign_reach", C.run_campaign_reach, C.CAMPAIGN_REACH_SQL),
    ("campaign_type_crosstab", C.run_campaign_type_crosstab, C.CAMPAIGN_TYPE_CROSSTAB_SQL),
    ("campaign_cohort", C.run_campaign_cohort, C.CAMPAIGN_COHORT_SQL),
    ("cohort_demographics", C.run_cohort_demographics, C.COHORT_DEMOGRAPHICS_SQL),
    ("cohort_redeemers", C.run_cohort_redeemers, C.COHORT_REDEEMERS_SQL),
    ("coupon_usage", C.run_coupon_usage, C.COUPON_USAGE_SQL),
    ("unredeemed_coupons", C.run_unredeemed_coupons, C.UNREDEEMED_COUPONS_SQL),
    ("campaign_audit", C.run_campaign_audit, C.CAMPAIGN_AUDIT_SQL),
    ("campaign_window_spend", C.run_campaign_window_spend, C.CAMPAIGN_WINDOW_SPEND_SQL),
    ("campaign_uplift", C.run_campaign_uplift, C.CAMPAIGN_UPLIFT_SQL),
    ("coupon_product_reach", C.run_coupon_product_reach, C.COUPON_PRODUCT_REACH_SQL),
    ("redemption_anomalies", C.run_redemption_anomalies, C.REDEMPTION_ANOMALIES_SQL),
    ("campaign_exposure", C.run_campaign_exposure, C.CAMPAIGN_EXPOSURE_SQL),
    ("redemption_label", C.run_redemption_label, C.REDEMPTION_LABEL_SQL),
    ("redemption_rates", C.run_redemption_rates, C.REDEMPTION_RATES_SQL),
    ("observation_purchases", P.run_observation_purchases, P.OBSERVATION_PURCHASES_SQL),
    (
        "enriched_observation_lines",
        P.run_enriched_observation_lines,
        P.ENRICHED_OBSERVATION_LINES_SQL,
    ),
    ("shopping_features", P.run_shopping_features, P.SHOPPING_FEATURES_SQL),
    ("propensity_dataset", P.run_propensity_dataset, P.PROPENSITY_DATASET_SQL),
    ("propensity_class_balance", P.run_propensity_class_balance, P.PROPENSITY_CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


def test_redemption_rates_hand_case(spark):
    # A made-up household, targeted by one past campaign, that redeemed three of its coupons.
    targets = spark.createDataFrame(
        [(71, 8, "TypeA"), (71, 13, "TypeA")], "household_key long, campaign int, description string"
    )
    reds = spark.createDataFrame(
        [(71, 424, 501, 8), (71, 424, 502, 8), (71, 424, 503, 8)],
        "household_key long, day int, coupon_upc long, campaign int",
    )
    cohort = C.campaign_cohort(targets)
    row = C.redemption_rates(cohort, targets, reds).collect()[0]
    assert row.cmps_rate == 100.0 and row.rdms_rate == 18.75
    assert sorted(r.coupon_upc for r in reds.collect()) == [501, 502, 503]


def test_private_brand_share_uses_all_rows(spark):
    rows = [
        (1, 1, 1, 1, 1, 1, None, 1, "D", "Private", "C", "S", None, "0", "0"),
        (1, 1, 2, 1, 1, 1, None, 1, "D", "National", "C", "S", None, "0", "0"),
        (2, 2, 1, 1, 1, 1, None, 1, "D", "National", "C", "S", None, "0", "0"),
        (2, 2, 2, 1, 1, 1, None, 1, "D", "National", "C", "S", None, "0", "0"),
        (2, 2, 3, 1, 1, 1, None, 1, "D", "National", "C", "S", None, "0", "0"),
    ]
    schema = (
        "household_key long, basket_id long, day int, week_no int, product_id long, store_id long, "
        "sales_value decimal(18,2), manufacturer int, department string, brand string, "
        "commodity_desc string, sub_commodity_desc string, curr_size_of_product string, "
        "display string, mailer string"
    )
    feats = {r.household_key: r for r in P.shopping_features(spark.createDataFrame(rows, schema)).collect()}
    assert feats[1].pvt_brnd == pytest.approx(2000.0)
    assert feats[2].pvt_brnd == 0.0


def test_split_exact_and_deterministic(spark, sf001):
    table = P.run_propensity_dataset(spark, sf001)
    n = table.count()
    a = {r.household_key: r.split for r in P.propensity_train_test_split(table).collect()}
    b = {
        r.household_key: r.split
        for r in P.propensity_train_test_split(table.repartition(5, "redeem")).collect()
    }
    c = {r.household_key: r.split for r in P.propensity_train_test_split(table, seed=7).collect()}
    assert a == b
    assert a != c
    assert len(a) == n
    assert sum(1 for v in a.values() if v == "train") == round(0.75 * n)


def test_split_rounds_half_to_even(spark):
    from basketry.operators.ordering import seeded_split, train_size

    assert train_size(6, 0.75) == 4 and train_size(10, 0.75) == 8
    df = spark.range(6).withColumnRenamed("id", "k")
    got = seeded_split(df, "k").filter("split = 'train'").count()
    assert got == 4


def test_cohort_counts_sql(spark, sf001):
    n = P.run_propensity_dataset(spark, sf001).count()
    want = sql_rows(sf001, f"SELECT COUNT(*) FROM ({P.PROPENSITY_DATASET_SQL})")[0][0]
    assert n == want
    _ = Tables(spark, sf001)


def test_broadcast_only_below_the_bound(spark):
    from basketry.operators.joins import broadcast_if_small

    small = spark.range(5)
    big = spark.range(50)
    fact = spark.range(1000).withColumnRenamed("id", "k")
    hinted = fact.join(broadcast_if_small(small, max_rows=10), fact.k == small.id)
    plain = fact.join(broadcast_if_small(big, max_rows=10), fact.k == big.id)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().analyzed().toString().lower()
    assert plain.count() == 50 and hinted.count() == 5
