"""Weekly trends, history extent and household measures against DuckDB SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest
from helpers import assert_same

from basketry.plans import households as H
from basketry.plans import trends as T
from basketry.sources.readers import Tables
from basketry.sources.schemas import BASKET_LINES

CASES = [
    (T.weekly_kpis, T.WEEKLY_KPIS_SQL),
    (T.weekly_kpis_long, T.WEEKLY_KPIS_LONG_SQL),
    (T.weekly_new_households, T.WEEKLY_NEW_HOUSEHOLDS_SQL),
    (T.household_first_week, T.HOUSEHOLD_FIRST_WEEK_SQL),
    (T.data_extent, T.DATA_EXTENT_SQL),
    (T.period_household_counts, T.PERIOD_HOUSEHOLD_COUNTS_SQL),
    (T.basket_totals, T.BASKET_TOTALS_SQL),
    (H.household_recency, H.HOUSEHOLD_RECENCY_SQL),
    (H.household_frequency, H.HOUSEHOLD_FREQUENCY_SQL),
    (H.household_monetary, H.HOUSEHOLD_MONETARY_SQL),
    (H.outcome_ltv, H.OUTCOME_LTV_SQL),
    (H.household_index, H.HOUSEHOLD_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(Tables(spark, base).basket_lines), base, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_partition_invariant(spark, sf001, job, sql):
    lines = Tables(spark, sf001).basket_lines.repartition(13, "basket_id")
    assert_same(job(lines), sf001, sql)


@pytest.mark.parametrize("held", [0, 1000])
def test_first_week_is_attached_without_sorting_the_lines(spark, held):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = T.household_first_week(_hand_lines(spark), max_broadcast=held)
        want = [(10, 1), (11, 1), (12, 1), (20, 50), (21, 50), (30, 52)]
        assert sorted((r.basket_id, r.first_week) for r in found.collect()) == want
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _hand_lines(spark):
    # (household, basket, day, week, sales_value, retail_disc, coupon_match_disc)
    raw = [
        (1, 10, 1, 1, "10.00", "-1.00", "-0.50"),
        (1, 11, 1, 1, "5.00", "0.00", "0.00"),
        (2, 20, 350, 50, "8.00", "-2.00", "0.00"),
        (2, 21, 351, 51, "100.00", "0.00", "0.00"),
        (1, 12, 358, 52, "20.00", "0.00", "0.00"),
        (3, 30, 360, 52, "7.00", "0.00", "0.00"),
    ]
    rows = [
        (h, b, d, w, 1, 1, Decimal(s), 1, Decimal(r), 1000, Decimal("0.00"), Decimal(c), None)
        for h, b, d, w, s, r, c in raw
    ]
    return spark.createDataFrame(rows, BASKET_LINES)


def test_hand_computed_week_one(spark):
    lines = _hand_lines(spark)
    week1 = [r for r in T.weekly_kpis(lines).collect() if r.week_no == 1][0]
    assert week1.rev == Decimal("16.50") and week1.cust == 1 and week1.orders == 2
    new = {r.week_no: r.new_cust for r in T.weekly_new_households(lines).collect()}
    assert new == {1: 1, 50: 1, 51: 0, 52: 1}


def test_hand_computed_feature_period(spark):
    lines = _hand_lines(spark)
    feature = H.household_measures(lines.filter("week_no <= 50"))
    got = {r.household_key: (r.rec, r.freq, r.sls) for r in feature.collect()}
    assert got[1] == (349, 1, Decimal("16.50"))
    assert got[2] == (0, 1, Decimal("10.00"))
    ltv = {r.household_key: r.ltv for r in H.outcome_ltv(lines).collect()}
    assert ltv == {1: Decimal("20.00"), 3: Decimal("7.00")}
