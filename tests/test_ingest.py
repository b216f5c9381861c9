"""Ingest jobs: columns by name, name normalisation, validation and quarantine."""

from __future__ import annotations

import os

from helpers import assert_same, sql_rows

from basketry.sources import ingest as I
from basketry.sources.readers import clean_names, snake_case, table_path
from basketry.sources.schemas import LINE_COLUMNS


def test_snake_case():
    assert snake_case("HouseholdKey") == "household_key"
    assert snake_case("WEEK_NO") == "week_no"
    assert snake_case(" Sales Value ") == "sales_value"
    assert snake_case("COUPON_MATCH_DISC") == "coupon_match_disc"


def test_clean_names_unique(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    assert clean_names(df).columns == ["a_b", "a_b_2"]


def test_basket_lines_matches_valid_rows(spark, odd_dir, scratch):
    out = os.path.join(scratch, "lines")
    good = I.ingest_basket_lines(spark, table_path(odd_dir, "basket_lines"), out)
    bad = spark.read.parquet(f"{out}/basket_lines_quarantine")
    total = sql_rows(odd_dir, "SELECT COUNT(*) FROM basket_lines")[0][0]
    assert good.count() + bad.count() == total
    assert good.columns == list(LINE_COLUMNS)
    assert_same(
        good,
        odd_dir,
        """SELECT * FROM basket_lines WHERE household_key IS NOT NULL AND basket_id IS NOT NULL
           AND day IS NOT NULL AND week_no IS NOT NULL AND product_id IS NOT NULL
           AND sales_value IS NOT NULL AND day BETWEEN 1 AND 714 AND week_no = (day - 1) // 7 + 1""",
    )


def test_basket_lines_csv_by_name_with_bad_rows(spark, scratch):
    # Made-up feed rows: columns renamed, reordered and padded with an extra column.
    header = (
        "Extra,Loaded At,WEEK_NO,Day,HouseholdKey,basket_id,product_id,quantity,sales_value,"
        "store_id,retail_disc,trans_time,coupon_disc,coupon_match_disc"
    )
    rows = [
        "x,2024-01-02 10:00:00,1,1,7,100,5,1,2.50,3,-0.10,930,,0.00",
        "x,2024-01-02 10:00:00,2,1,7,101,5,1,2.50,3,-0.10,930,,0.00",
        "x,2024-01-02 10:00:00,1,0,7,102,5,1,2.50,3,-0.10,930,,0.00",
        "x,2024-01-02 10:00:00,1,1,,103,5,1,2.50,,,930,,0.00",
    ]
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w") as fh:
        fh.write(header + "\n" + "\n".join(rows) + "\n")
    out = os.path.join(scratch, "out")
    good = I.ingest_basket_lines(spark, path, out, fmt="csv").collect()
    bad = {r.basket_id: r.reason for r in spark.read.parquet(f"{out}/basket_lines_quarantine").collect()}
    assert [r.basket_id for r in good] == [100]
    assert bad == {
        101: "week_no disagrees with day",
        102: "day outside 1-714",
        103: "household_key is null",
    }


def test_products(spark, odd_dir, scratch):
    got = I.ingest_products(spark, table_path(odd_dir, "products"), os.path.join(scratch, "p"))
    assert_same(
        got.select(
            "product_id", "manufacturer", "department", "brand", "commodity_desc",
            "sub_commodity_desc", "curr_size_of_product",
        ),
        odd_dir,
        """SELECT product_id, manufacturer, upper(trim(department)), brand, commodity_desc,
                  sub_commodity_desc, NULLIF(trim(curr_size_of_product), '')
           FROM products WHERE product_id IS NOT NULL""",
    )


def test_promotions(spark, odd_dir, scratch):
    got = I.ingest_promotions(spark, table_path(odd_dir, "promotions"), os.path.join(scratch, "pr"))
    assert_same(got, odd_dir, "SELECT DISTINCT * FROM promotions")


def test_campaign_history(spark, odd_dir, scratch):
    out = os.path.join(scratch, "c")
    got = I.ingest_campaign_history(spark, odd_dir, out)
    from basketry.plans.campaigns import TYPE_SQL

    assert_same(
        got.select("household_key", "campaign", "description"),
        odd_dir,
        f"SELECT household_key, campaign, MIN({TYPE_SQL}) FROM campaign_targets GROUP BY 1, 2",
    )
    reds = spark.read.parquet(f"{out}/redemptions")
    assert dict(reds.dtypes)["coupon_upc"] == "bigint"
    assert reds.count() == sql_rows(odd_dir, "SELECT COUNT(*) FROM redemptions")[0][0]


def test_demographics(spark, odd_dir, scratch):
    got = I.ingest_demographics(spark, table_path(odd_dir, "demographics"), os.path.join(scratch, "d"))
    from basketry.sources.schemas import DEMOGRAPHIC_ATTRIBUTES as A

    assert_same(
        got, odd_dir, f"SELECT household_key, {', '.join(f'trim({a})' for a in A)} FROM demographics"
    )


def test_products_repeats_account_for_every_row(spark, scratch):
    # Made-up catalog rows: id 1 three identical copies and one variant, id 2 once, a null id.
    cols = ["product_id", "manufacturer", "department", "brand", "commodity_desc",
            "sub_commodity_desc", "curr_size_of_product"]
    rows = [
        (1, 10, "grocery", "National", "A", "a1", "1 LB"),
        (1, 10, "grocery", "National", "A", "a1", "1 LB"),
        (1, 10, "grocery", "National", "A", "a1", "1 LB"),
        (1, 9, "grocery", "Private", "A", "a1", None),
        (2, 11, " deli ", "National", "B", "b1", " "),
        (None, 12, "misc", "National", "C", "c1", "2 OZ"),
    ]
    src = os.path.join(scratch, "raw_products")
    spark.createDataFrame(rows, cols).write.parquet(src)
    out = os.path.join(scratch, "p2")
    good = I.ingest_products(spark, src, out)
    kept = sorted((r["product_id"], r["manufacturer"]) for r in good.collect())
    assert kept == [(1, 9), (2, 11)]
    bad = spark.read.parquet(os.path.join(out, "products_quarantine"))
    reasons = sorted((r["product_id"] or 0, r["reason"]) for r in bad.collect())
    assert reasons == [(0, "product_id is null")] + [(1, "repeated product_id")] * 3
    assert good.count() + bad.count() == len(rows)
