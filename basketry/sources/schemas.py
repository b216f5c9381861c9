"""Declared schemas of the eight retail input tables.

Every reader selects and casts columns by these names, so files that carry
extra columns, or the same columns in another order, load the same way.
Money is DECIMAL(18,2) so that sums stay exact; keys are 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

BASKET_LINES = T.StructType(
    [
        T.StructField("household_key", T.LongType()),
        T.StructField("basket_id", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week_no", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sales_value", MONEY),
        T.StructField("store_id", T.LongType()),
        T.StructField("retail_disc", MONEY),
        T.StructField("trans_time", T.IntegerType()),
        T.StructField("coupon_disc", MONEY),
        T.StructField("coupon_match_disc", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("manufacturer", T.IntegerType()),
        T.StructField("department", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("commodity_desc", T.StringType()),
        T.StructField("sub_commodity_desc", T.StringType()),
        T.StructField("curr_size_of_product", T.StringType()),
    ]
)

PROMOTIONS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("week_no", T.IntegerType()),
        T.StructField("display", T.StringType()),
        T.StructField("mailer", T.StringType()),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("start_day", T.IntegerType()),
        T.StructField("end_day", T.IntegerType()),
    ]
)

COUPONS = T.StructType(
    [
        T.StructField("coupon_upc", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("campaign", T.IntegerType()),
    ]
)

CAMPAIGN_TARGETS = T.StructType(
    [
        T.StructField("household_key", T.LongType()),
        T.StructField("campaign", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

REDEMPTIONS = T.StructType(
    [
        T.StructField("household_key", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("coupon_upc", T.LongType()),
        T.StructField("campaign", T.IntegerType()),
    ]
)

DEMOGRAPHIC_ATTRIBUTES = (
    "age_desc",
    "marital_status_code",
    "income_desc",
    "homeowner_desc",
    "hh_comp_desc",
    "household_size_desc",
    "kid_category_desc",
)

DEMOGRAPHICS = T.StructType(
    [T.StructField("household_key", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in DEMOGRAPHIC_ATTRIBUTES]
)

TABLES: dict[str, T.StructType] = {
    "basket_lines": BASKET_LINES,
    "products": PRODUCTS,
    "promotions": PROMOTIONS,
    "campaigns": CAMPAIGNS,
    "coupons": COUPONS,
    "campaign_targets": CAMPAIGN_TARGETS,
    "redemptions": REDEMPTIONS,
    "demographics": DEMOGRAPHICS,
}

LINE_COLUMNS = tuple(f.name for f in BASKET_LINES.fields)
# A purchase line is identified by every column except its arrival time.
LINE_IDENTITY = tuple(c for c in LINE_COLUMNS if c != "loaded_at")
