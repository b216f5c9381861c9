"""Per-household recency, frequency and monetary measures.

* recency `rec`: the last day in the data given minus the household's last
  purchase day (0 for households buying on the last day);
* frequency `freq`: distinct shopping days (two baskets on one day count once);
* monetary `sls`: summed net revenue.

`household_measures` computes all three in one aggregation over the lines,
which the RFM scoring shares. The last day of the data is a scalar subquery,
so no window over the whole household table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import in_weeks, money_sum, revenue
from basketry.operators.ordering import with_row_id
from basketry.plans.trends import OUTCOME_AFTER_WEEK
from basketry.session import materialize
from basketry.sources.readers import Tables


def lines_in_weeks(lines: DataFrame, weeks: tuple[int, int] | None) -> DataFrame:
    cond = in_weeks(F.col("week_no"), weeks)
    return lines if cond is None else lines.filter(cond)


def household_measures(lines: DataFrame) -> DataFrame:
    """(household_key, rec, freq, sls) for every household with a line."""
    # Written once, so the last day in the data and the result are both read
    # from the household table instead of aggregating the lines twice.
    per_hh = materialize(
        lines.groupBy("household_key").agg(
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("freq"),
            money_sum(revenue()).alias("sls"),
        )
    )
    last_day = per_hh.select(F.max("last_day")).scalar()
    return per_hh.select(
        "household_key",
        (last_day - F.col("last_day")).cast("int").alias("rec"),
        F.col("freq").cast("bigint").alias("freq"),
        "sls",
    )


def household_recency(lines: DataFrame, weeks: tuple[int, int] | None = None) -> DataFrame:
    """Days from the last day in the (week-restricted) data to each household's last day."""
    scoped = lines_in_weeks(lines, weeks)
    per_hh = materialize(scoped.groupBy("household_key").agg(F.max("day").alias("last_day")))
    last_day = per_hh.select(F.max("last_day")).scalar()
    return per_hh.select("household_key", (last_day - F.col("last_day")).cast("int").alias("rec"))


HOUSEHOLD_RECENCY_SQL = """
WITH h AS (SELECT household_key, MAX(day) AS last_day FROM basket_lines GROUP BY 1)
SELECT household_key, CAST((SELECT MAX(last_day) FROM h) - last_day AS INTEGER) AS rec FROM h
"""


def household_frequency(lines: DataFrame, weeks: tuple[int, int] | None = None) -> DataFrame:
    """Distinct shopping days per household."""
    return (
        lines_in_weeks(lines, weeks)
        .groupBy("household_key")
        .agg(F.count_distinct("day").cast("bigint").alias("freq"))
    )


HOUSEHOLD_FREQUENCY_SQL = """
SELECT household_key, COUNT(DISTINCT day) AS freq FROM basket_lines GROUP BY 1
"""


def household_monetary(lines: DataFrame, weeks: tuple[int, int] | None = None) -> DataFrame:
    """Summed net revenue per household (may be zero or negative)."""
    return (
        lines_in_weeks(lines, weeks)
        .groupBy("household_key")
        .agg(money_sum(revenue()).alias("sls"))
    )


HOUSEHOLD_MONETARY_SQL = """
SELECT household_key,
       CAST(SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS DECIMAL(38,2)) AS sls
FROM basket_lines GROUP BY 1
"""


def outcome_ltv(lines: DataFrame, outcome_after: int = OUTCOME_AFTER_WEEK) -> DataFrame:
    """Lifetime value: each household's net revenue after week `outcome_after`.

    No discounting, margin or churn adjustment; week 51 is in no period.
    """
    return (
        lines.filter(F.col("week_no") > outcome_after)
        .groupBy("household_key")
        .agg(money_sum(revenue()).alias("ltv"))
    )


OUTCOME_LTV_SQL = """
SELECT household_key,
       CAST(SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS DECIMAL(38,2)) AS ltv
FROM basket_lines WHERE week_no > 51 GROUP BY 1
"""


def household_index(lines: DataFrame) -> DataFrame:
    """Dense 1..n row number of the distinct households, in key order."""
    households = lines.select("household_key").distinct()
    return with_row_id(households, ["household_key"], name="row_id")


HOUSEHOLD_INDEX_SQL = """
SELECT household_key, ROW_NUMBER() OVER (ORDER BY household_key) AS row_id
FROM (SELECT DISTINCT household_key FROM basket_lines)
"""


def run_household_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_recency(Tables(spark, base_dir).basket_lines)


def run_household_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_frequency(Tables(spark, base_dir).basket_lines)


def run_household_monetary(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_monetary(Tables(spark, base_dir).basket_lines)


def run_outcome_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcome_ltv(Tables(spark, base_dir).basket_lines)


def run_household_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_index(Tables(spark, base_dir).basket_lines)
