"""Data-quality reports and fast approximate dashboards over the purchase feed.

* column_null_percent: missing-value percentages of the line table;
* late_line_report: how long lines take to reach the warehouse, per week;
* approx_weekly_households / approx_spend_quantiles: HyperLogLog++ distinct
  counts and Greenwald-Khanna quantiles, one pass and no exact sort;
* unknown_product_lines / promotion_key_conflicts: keys that break joins;
* basket_lines_dedup: the feed with repeated and re-sent lines removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import money_sum, revenue
from basketry.operators.profile import null_percent, null_percent_sql
from basketry.plans.households import household_monetary
from basketry.sources.readers import Tables
from basketry.sources.schemas import LINE_COLUMNS, LINE_IDENTITY, MONEY_SUM

# Day 1 of the purchase calendar is 2024-01-01 (UTC), in microseconds since the epoch.
DAY_ONE_MICROS = 1_704_067_200 * 1_000_000
MICROS_PER_HOUR = 3_600 * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SPEND_QUANTILES = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)


def column_null_percent(lines: DataFrame) -> DataFrame:
    """Percentage of nulls in each of the line table's columns."""
    return null_percent(lines, list(LINE_COLUMNS))


COLUMN_NULL_PERCENT_SQL = null_percent_sql("SELECT * FROM basket_lines", LINE_COLUMNS)


def purchase_micros():
    """Purchase time of a line in epoch microseconds: day start plus trans_time (HHMM)."""
    return (
        F.lit(DAY_ONE_MICROS)
        + (F.col("day").cast("long") - 1) * F.lit(MICROS_PER_DAY)
        + F.floor(F.col("trans_time") / 100).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.pmod(F.col("trans_time"), F.lit(100)).cast("long") * F.lit(60 * 1_000_000)
    )


def late_line_report(lines: DataFrame) -> DataFrame:
    """Per purchase week: lines, lines over 1 and 7 days late, and the largest delay in hours."""
    delay = F.unix_micros(F.col("loaded_at")) - purchase_micros()
    return (
        lines.select("week_no", delay.alias("_delay"))
        .groupBy("week_no")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("_delay") > MICROS_PER_DAY).alias("late_1d"),
            F.count_if(F.col("_delay") > 7 * MICROS_PER_DAY).alias("late_7d"),
            (F.max("_delay").cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
        .orderBy("week_no")
    )


LATE_LINE_REPORT_SQL = f"""
WITH d AS (SELECT week_no,
    epoch_us(loaded_at) - ({DAY_ONE_MICROS} + (CAST(day AS BIGINT) - 1) * {MICROS_PER_DAY}
      + CAST(trans_time // 100 AS BIGINT) * {MICROS_PER_HOUR}
      + CAST(trans_time % 100 AS BIGINT) * 60000000) AS delay
  FROM basket_lines)
SELECT week_no, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE delay > {MICROS_PER_DAY}) AS late_1d,
       COUNT(*) FILTER (WHERE delay > {7 * MICROS_PER_DAY}) AS late_7d,
       CAST(MAX(delay) AS DOUBLE) / {MICROS_PER_HOUR} AS max_delay_hours
FROM d GROUP BY 1
"""


def approx_weekly_households(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct households and baskets per week.

    Sketches merge map-side, so no distinct keys are shuffled; repeated rows
    do not change a sketch.
    """
    return (
        lines.groupBy("week_no")
        .agg(
            F.approx_count_distinct("household_key", rsd).alias("cust_approx"),
            F.approx_count_distinct("basket_id", rsd).alias("orders_approx"),
        )
        .orderBy("week_no")
    )


def approx_spend_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of household net spend; each value is a household's own spend.

    The rank error is at most n / accuracy.
    """
    spend = household_monetary(lines)
    qs = [float(q) for q in SPEND_QUANTILES]
    return spend.agg(F.percentile_approx("sls", qs, accuracy).alias("_v")).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("r")
    ).select(F.col("r.q").alias("q"), F.col("r.value").cast(MONEY_SUM).alias("value"))


def unknown_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is not in the catalog, summarised per product id."""
    return (
        lines.join(products.select("product_id"), "product_id", "left_anti")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("household_key").alias("n_households"),
            money_sum(revenue()).alias("rev"),
        )
    )


UNKNOWN_PRODUCT_LINES_SQL = """
SELECT product_id, COUNT(*) AS n_lines, COUNT(DISTINCT household_key) AS n_households,
       CAST(SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS DECIMAL(38,2)) AS rev
FROM basket_lines WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY 1
"""


def promotion_key_conflicts(promotions: DataFrame) -> DataFrame:
    """(product, store, week) keys listed more than once, with their distinct code pairs."""
    return (
        promotions.groupBy("product_id", "store_id", "week_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("display", "mailer")).alias("n_distinct"),
        )
        .filter(F.col("n_rows") >= 2)
    )


PROMOTION_KEY_CONFLICTS_SQL = """
SELECT product_id, store_id, week_no, COUNT(*) AS n_rows,
       COUNT(DISTINCT (display, mailer)) AS n_distinct
FROM promotions GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""


def basket_lines_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct line (all columns but loaded_at, nulls equal), earliest arrival.

    Grouping treats nulls as equal keys, so lines that differ only by null
    discounts still collapse. The grouping key covers every column, so a
    household holding many lines spreads over many tasks.
    """
    return (
        lines.groupBy(*LINE_IDENTITY)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .select(*LINE_COLUMNS)
    )


BASKET_LINES_DEDUP_SQL = f"""
SELECT {", ".join(LINE_IDENTITY)}, MIN(loaded_at) AS loaded_at
FROM basket_lines GROUP BY ALL
"""


# --- runners -----------------------------------------------------------------


def run_column_null_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_null_percent(Tables(spark, base_dir).basket_lines)


def run_late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_line_report(Tables(spark, base_dir).basket_lines)


def run_approx_weekly_households(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_weekly_households(Tables(spark, base_dir).basket_lines)


def run_approx_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_spend_quantiles(Tables(spark, base_dir).basket_lines)


def run_unknown_product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unknown_product_lines(t.basket_lines, t.products)


def run_promotion_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return promotion_key_conflicts(Tables(spark, base_dir).promotions)


def run_basket_lines_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_lines_dedup(Tables(spark, base_dir).basket_lines)
