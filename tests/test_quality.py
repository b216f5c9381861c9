"""Data-quality reports, approximate dashboards and the line de-duplication."""

from __future__ import annotations

import math

import pytest
from helpers import assert_same, sql_rows

from basketry.plans import quality as Q
from basketry.plans.trends import WEEKLY_KPIS_SQL

CASES = [
    ("column_null_percent", Q.run_column_null_percent, Q.COLUMN_NULL_PERCENT_SQL),
    ("late_line_report", Q.run_late_line_report, Q.LATE_LINE_REPORT_SQL),
    ("unknown_product_lines", Q.run_unknown_product_lines, Q.UNKNOWN_PRODUCT_LINES_SQL),
    ("promotion_key_conflicts", Q.run_promotion_key_conflicts, Q.PROMOTION_KEY_CONFLICTS_SQL),
    ("basket_lines_dedup", Q.run_basket_lines_dedup, Q.BASKET_LINES_DEDUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_weekly_households_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {r[0]: (r[2], r[3]) for r in sql_rows(base, WEEKLY_KPIS_SQL)}
    got = {r.week_no: (r.cust_approx, r.orders_approx) for r in Q.run_approx_weekly_households(spark, base).collect()}
    assert set(got) == set(exact)
    for week, (cust, orders) in exact.items():
        assert abs(got[week][0] - cust) <= 0.05 * cust
        assert abs(got[week][1] - orders) <= 0.05 * orders


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_spend_quantiles_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    spend = sorted(
        r[1]
        for r in sql_rows(base, """SELECT household_key,
            SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) FROM basket_lines GROUP BY 1""")
    )
    n = len(spend)
    for r in Q.run_approx_spend_quantiles(spark, base).collect():
        assert r.value in spend
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(spend) if v == r.value]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_dedup_keeps_earliest_and_null_keys(spark):
    import datetime as dt
    from decimal import Decimal

    from basketry.sources.schemas import BASKET_LINES

    t0 = dt.datetime(2024, 1, 2, 8, 0)
    base = (1, 10, 1, 1, 5, 1, Decimal("1.00"), None, None, 800, None, Decimal("0.00"))
    rows = [(*base, t0 + dt.timedelta(days=3)), (*base, t0), (*base, t0)]
    df = spark.createDataFrame(rows, BASKET_LINES)
    out = Q.basket_lines_dedup(df).collect()
    assert len(out) == 1 and out[0].loaded_at == t0
