"""Features and label of the coupon-redemption propensity model.

The cohort's purchase lines inside the observation-campaign windows are
enriched with product attributes and the store's weekly promotion codes,
then summarised per household into shopping breadth, private-brand share
and promotion exposure. Together with past redemption rates and the
performance-campaign label they form the model table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import in_day_windows, ratio
from basketry.operators.ordering import seeded_split
from basketry.plans.campaigns import (
    CAMPAIGN_COHORT_SQL,
    OBS_CAMPAIGNS,
    REDEMPTION_LABEL_SQL,
    REDEMPTION_RATES_SQL,
    campaign_cohort,
    redemption_label,
    redemption_rates,
)
from basketry.session import materialize
from basketry.sources.readers import Tables
from basketry.sources.schemas import LINE_COLUMNS

# Inclusive day windows of the observation campaigns 26, 30 and 8.
OBS_WINDOWS = ((224, 264), (323, 369), (412, 460))

PRODUCT_ATTRIBUTES = (
    "manufacturer",
    "department",
    "brand",
    "commodity_desc",
    "sub_commodity_desc",
    "curr_size_of_product",
)

FEATURES = (
    "str_cnt",
    "mnf_cnt",
    "dpt_cnt",
    "pvt_brnd",
    "display",
    "mailer",
    "cmps_rate",
    "rdms_rate",
)

SPLIT_SEED = 234
TRAIN_FRACTION = 0.75


def observation_purchases(
    lines: DataFrame, cohort: DataFrame, windows: Sequence[tuple[int, int]] = OBS_WINDOWS
) -> DataFrame:
    """Cohort households' lines (repeats kept) on any day of the observation windows.

    The day predicate is pushed into the Parquet scan; the cohort is a
    semi-join, so lines are never multiplied.
    """
    return (
        lines.filter(in_day_windows(F.col("day"), windows))
        .join(cohort, "household_key", "left_semi")
        .select(*LINE_COLUMNS)
    )


_WINDOWS_SQL = "(day BETWEEN 224 AND 264 OR day BETWEEN 323 AND 369 OR day BETWEEN 412 AND 460)"

OBSERVATION_PURCHASES_SQL = f"""
SELECT * FROM basket_lines WHERE {_WINDOWS_SQL}
  AND household_key IN ({CAMPAIGN_COHORT_SQL})
"""

ENRICHED_COLUMNS = (
    "household_key",
    "basket_id",
    "day",
    "week_no",
    "product_id",
    "store_id",
    "sales_value",
    *PRODUCT_ATTRIBUTES,
    "display",
    "mailer",
)


def enriched_observation_lines(
    observed: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Observation lines with product attributes and the store's promotion codes.

    Lines of unknown products are dropped. Each line appears once per
    promotion row of its (product, store, week) and once with codes '0' when
    there is none; a null store matches nothing.
    """
    prod = products.select("product_id", *PRODUCT_ATTRIBUTES)
    promo = promotions.select("product_id", "store_id", "week_no", "display", "mailer")
    joined = observed.join(prod, "product_id").join(
        promo, ["product_id", "store_id", "week_no"], "left"
    )
    return joined.select(
        *[c for c in ENRICHED_COLUMNS if c not in ("display", "mailer")],
        F.coalesce("display", F.lit("0")).alias("display"),
        F.coalesce("mailer", F.lit("0")).alias("mailer"),
    )


ENRICHED_OBSERVATION_LINES_SQL = f"""
SELECT o.household_key, o.basket_id, o.day, o.week_no, o.product_id, o.store_id, o.sales_value,
       p.manufacturer, p.department, p.brand, p.commodity_desc, p.sub_commodity_desc,
       p.curr_size_of_product, COALESCE(c.display, '0') AS display, COALESCE(c.mailer, '0') AS mailer
FROM ({OBSERVATION_PURCHASES_SQL}) o
JOIN products p ON p.product_id = o.product_id
LEFT JOIN promotions c ON c.product_id = o.product_id AND c.store_id = o.store_id
                      AND c.week_no = o.week_no
"""


def shopping_features(enriched: DataFrame) -> DataFrame:
    """Per household: distinct stores, manufacturers and departments, private-brand
    share and promotion exposure during the observation windows.

    pvt_brnd divides the household's private-brand rows by the rows of all
    households (times 10,000), as the study defines it; display and mailer
    are promoted rows per distinct shopping day.
    """
    aggregated = enriched.groupBy("household_key").agg(
        F.count("*").alias("_rows"),
        F.count_distinct("store_id").alias("str_cnt"),
        F.count_distinct("manufacturer").alias("mnf_cnt"),
        F.count_distinct(F.lower(F.trim(F.col("department")))).alias("dpt_cnt"),
        F.count_if(F.col("brand") == F.lit("Private")).alias("_pvt"),
        F.count_if(F.col("display") != F.lit("0")).alias("_disp"),
        F.count_if(F.col("mailer") != F.lit("0")).alias("_mail"),
        F.count_distinct("day").alias("_days"),
    )
    # Written once, so the rows of all households are summed without a second pass over the lines.
    per_hh = materialize(aggregated)
    total_rows = per_hh.select(F.sum("_rows")).scalar()
    return per_hh.select(
        "household_key",
        F.col("str_cnt").cast("bigint").alias("str_cnt"),
        F.col("mnf_cnt").cast("bigint").alias("mnf_cnt"),
        F.col("dpt_cnt").cast("bigint").alias("dpt_cnt"),
        ratio(F.col("_pvt"), total_rows, 10000.0).alias("pvt_brnd"),
        ratio(F.col("_disp"), F.col("_days")).alias("display"),
        ratio(F.col("_mail"), F.col("_days")).alias("mailer"),
    )


SHOPPING_FEATURES_SQL = f"""
WITH e AS ({ENRICHED_OBSERVATION_LINES_SQL})
SELECT household_key, COUNT(DISTINCT store_id) AS str_cnt, COUNT(DISTINCT manufacturer) AS mnf_cnt,
       COUNT(DISTINCT lower(trim(department))) AS dpt_cnt,
       CAST(COUNT(*) FILTER (WHERE brand = 'Private') AS DOUBLE) / (SELECT COUNT(*) FROM e) * 10000 AS pvt_brnd,
       CAST(COUNT(*) FILTER (WHERE display <> '0') AS DOUBLE) / COUNT(DISTINCT day) AS display,
       CAST(COUNT(*) FILTER (WHERE mailer <> '0') AS DOUBLE) / COUNT(DISTINCT day) AS mailer
FROM e GROUP BY 1
"""


def propensity_dataset(
    lines: DataFrame,
    targets: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
    redemptions: DataFrame,
    windows: Sequence[tuple[int, int]] = OBS_WINDOWS,
    past: Sequence[int] = OBS_CAMPAIGNS,
) -> DataFrame:
    """Model table: eight behaviour features and the redemption label per household.

    Shopping is observed in `windows`, redemptions in the `past` campaigns.

    Cohort households without an enriched observation line are absent.
    """
    cohort = campaign_cohort(targets)
    observed = observation_purchases(lines, cohort, windows)
    feats = shopping_features(enriched_observation_lines(observed, products, promotions))
    rates = redemption_rates(cohort, targets, redemptions, past)
    label = redemption_label(cohort, redemptions)
    return (
        feats.join(rates, "household_key")
        .join(label, "household_key", "left")
        .select(
            "household_key",
            "str_cnt",
            "mnf_cnt",
            "dpt_cnt",
            "pvt_brnd",
            "display",
            "mailer",
            "cmps_rate",
            "rdms_rate",
            F.coalesce("redeem", F.lit(0)).cast("int").alias("redeem"),
        )
    )


PROPENSITY_DATASET_SQL = f"""
SELECT f.household_key, f.str_cnt, f.mnf_cnt, f.dpt_cnt, f.pvt_brnd, f.display, f.mailer,
       r.cmps_rate, r.rdms_rate, CAST(COALESCE(l.redeem, 0) AS INTEGER) AS redeem
FROM ({SHOPPING_FEATURES_SQL}) f JOIN ({REDEMPTION_RATES_SQL}) r USING (household_key)
LEFT JOIN ({REDEMPTION_LABEL_SQL}) l USING (household_key)
"""


def propensity_class_balance(model_table: DataFrame) -> DataFrame:
    """Households per redeem value and their share of the table."""
    sizes = materialize(model_table.groupBy("redeem").agg(F.count("*").alias("n")))
    total = sizes.select(F.sum("n")).scalar()
    return sizes.select("redeem", "n", ratio(F.col("n"), total).alias("share")).orderBy("redeem")


PROPENSITY_CLASS_BALANCE_SQL = f"""
WITH d AS ({PROPENSITY_DATASET_SQL})
SELECT redeem, COUNT(*) AS n, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM d) AS share
FROM d GROUP BY 1
"""


def propensity_train_test_split(
    model_table: DataFrame, frac: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Seeded exact-size 75/25 split of the model table's households, not stratified."""
    return seeded_split(model_table.select("household_key"), "household_key", frac, seed)


# --- runners -----------------------------------------------------------------


def run_observation_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return observation_purchases(t.basket_lines, campaign_cohort(t.campaign_targets))


def run_enriched_observation_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    observed = observation_purchases(t.basket_lines, campaign_cohort(t.campaign_targets))
    return enriched_observation_lines(observed, t.products, t.promotions)


def run_shopping_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return shopping_features(run_enriched_observation_lines(spark, base_dir))


def _dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return propensity_dataset(
        t.basket_lines, t.campaign_targets, t.products, t.promotions, t.redemptions
    )


def run_propensity_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dataset(spark, base_dir)


def run_propensity_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return propensity_class_balance(_dataset(spark, base_dir))


def run_propensity_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return propensity_train_test_split(_dataset(spark, base_dir))
