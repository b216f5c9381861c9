"""Weekly trading trends and the size of the purchase history.

Every function takes the purchase-line table (rows as given, repeated rows
counted) and returns a small aggregate. Revenue is the line's net revenue
(`basketry.functions.columns.revenue`), summed as an exact decimal.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the tables; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.columns import money_sum, revenue
from basketry.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from basketry.session import materialize
from basketry.sources.readers import Tables

FEATURE_END_WEEK = 50
OUTCOME_AFTER_WEEK = 51
#: Weeks whose level of trade is typical.
TRUSTED_WEEKS = (16, 100)


def weekly_kpis(lines: DataFrame) -> DataFrame:
    """Per week with lines: net revenue, distinct households and distinct baskets."""
    return (
        lines.groupBy("week_no")
        .agg(
            money_sum(revenue()).alias("rev"),
            F.count_distinct("household_key").alias("cust"),
            F.count_distinct("basket_id").alias("orders"),
        )
        .orderBy("week_no")
    )


WEEKLY_KPIS_SQL = """
SELECT week_no,
       CAST(SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS DECIMAL(38,2)) AS rev,
       COUNT(DISTINCT household_key) AS cust,
       COUNT(DISTINCT basket_id) AS orders
FROM basket_lines GROUP BY week_no
"""


def weekly_kpis_long(lines: DataFrame) -> DataFrame:
    """The weekly figures reshaped to one row per week and measure, as doubles."""
    wide = weekly_kpis(lines).select(
        "week_no",
        F.col("rev").cast("double").alias("rev"),
        F.col("cust").cast("double").alias("cust"),
        F.col("orders").cast("double").alias("orders"),
    )
    return wide.unpivot("week_no", ["rev", "cust", "orders"], "variable", "value")


WEEKLY_KPIS_LONG_SQL = f"""
WITH w AS ({WEEKLY_KPIS_SQL})
SELECT week_no, 'rev' AS variable, CAST(rev AS DOUBLE) AS value FROM w
UNION ALL SELECT week_no, 'cust', CAST(cust AS DOUBLE) FROM w
UNION ALL SELECT week_no, 'orders', CAST(orders AS DOUBLE) FROM w
"""


def household_first_weeks(lines: DataFrame) -> DataFrame:
    """(household_key, first_week): each household's smallest week_no."""
    return lines.groupBy("household_key").agg(F.min("week_no").alias("first_week"))


def weekly_new_households(lines: DataFrame) -> DataFrame:
    """Households whose first purchase falls in each trading week (0 when none)."""
    starts = (
        household_first_weeks(lines)
        .groupBy(F.col("first_week").alias("week_no"))
        .agg(F.count("*").alias("new_cust"))
    )
    weeks = lines.select("week_no").distinct()
    return (
        weeks.join(starts, "week_no", "left")
        .select("week_no", F.coalesce("new_cust", F.lit(0)).cast("bigint").alias("new_cust"))
        .orderBy("week_no")
    )


WEEKLY_NEW_HOUSEHOLDS_SQL = """
WITH f AS (SELECT household_key, MIN(week_no) AS first_week FROM basket_lines GROUP BY 1),
     c AS (SELECT first_week AS week_no, COUNT(*) AS n FROM f GROUP BY 1)
SELECT w.week_no, CAST(COALESCE(c.n, 0) AS BIGINT) AS new_cust
FROM (SELECT DISTINCT week_no FROM basket_lines) w LEFT JOIN c USING (week_no)
"""


def new_household_retention(lines: DataFrame) -> DataFrame:
    """Of the households that started in a week, how many buy in each later week.

    Each household is reduced to its set of weeks, so the lines are read and
    shuffled once; the rest works on one row per pair of weeks.
    """
    weeks = lines.groupBy("household_key").agg(F.collect_set("week_no").alias("weeks"))
    active = materialize(
        weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
        .groupBy("first_week", (F.col("week") - F.col("first_week")).alias("weeks_since"))
        .agg(F.count("*").alias("active"))
    )
    last = active.select(F.max(F.col("first_week") + F.col("weeks_since"))).scalar()
    started = active.filter("weeks_since = 0").select("first_week", F.col("active").alias("households"))
    since = F.explode(F.sequence(F.lit(0), last - F.col("first_week")))
    return (
        started.select("first_week", since.alias("weeks_since"), "households")
        .join(active, ["first_week", "weeks_since"], "left")
        .withColumn("active", F.coalesce("active", F.lit(0)).cast("bigint"))
        .withColumn("retention", F.col("active").cast("double") / F.col("households"))
    )


NEW_HOUSEHOLD_RETENTION_SQL = """
WITH f AS (SELECT household_key, MIN(week_no) AS first_week FROM basket_lines GROUP BY 1),
s AS (SELECT first_week, COUNT(*) AS households FROM f GROUP BY 1),
a AS (SELECT first_week, week_no, COUNT(DISTINCT household_key) AS active
      FROM basket_lines JOIN f USING (household_key) GROUP BY 1, 2)
SELECT s.first_week, CAST(w.n AS INTEGER) AS weeks_since, households, COALESCE(active, 0) AS active,
       CAST(COALESCE(active, 0) AS DOUBLE) / households AS retention
FROM s JOIN range(200) w(n) ON s.first_week + w.n <= (SELECT MAX(week_no) FROM basket_lines)
LEFT JOIN a ON a.first_week = s.first_week AND a.week_no = s.first_week + w.n
"""


def weekly_trend_check(kpis: DataFrame, trusted: tuple[int, int] = TRUSTED_WEEKS) -> DataFrame:
    """Per week with lines: how many weeks are missing before it, and which of its figures stand out.

    A figure stands out if it lies more than one and a half quartile ranges
    outside the quartiles of the `trusted` weeks. `kpis` has a row a week, so
    the windows over all of it stay small.
    """
    span = F.when(F.col("week_no").between(*trusted), 1)
    columns = {"rev": F.col("rev").cast("double"), "cust": F.col("cust"), "orders": F.col("orders")}
    limits = {name: F.percentile(span * value, F.array(F.lit(0.25), F.lit(0.75))).over(Window.partitionBy()) for name, value in columns.items()}
    gap = F.col("week_no") - F.lag("week_no").over(Window.orderBy("week_no")) - 1
    found = kpis.select("week_no", F.coalesce(gap, F.lit(0)).cast("int").alias("missing_before"), *columns, *[q.alias(f"q_{name}") for name, q in limits.items()])
    flags = []
    for name, value in columns.items():
        low, high = F.col(f"q_{name}")[0], F.col(f"q_{name}")[1]
        flags.append(((value < low - 1.5 * (high - low)) | (value > high + 1.5 * (high - low))).alias(f"{name}_outlier"))
    return found.select("week_no", "missing_before", *flags)


WEEKLY_TREND_CHECK_SQL = f"""
WITH k AS ({WEEKLY_KPIS_SQL}),
q AS (SELECT quantile_cont(CAST(rev AS DOUBLE), [0.25, 0.75]) AS r, quantile_cont(CAST(cust AS DOUBLE), [0.25, 0.75]) AS c,
             quantile_cont(CAST(orders AS DOUBLE), [0.25, 0.75]) AS o
      FROM k WHERE week_no BETWEEN 16 AND 100)
SELECT week_no, CAST(COALESCE(week_no - LAG(week_no) OVER (ORDER BY week_no) - 1, 0) AS INTEGER) AS missing_before,
       rev < r[1] - 1.5 * (r[2] - r[1]) OR rev > r[2] + 1.5 * (r[2] - r[1]) AS rev_outlier,
       cust < c[1] - 1.5 * (c[2] - c[1]) OR cust > c[2] + 1.5 * (c[2] - c[1]) AS cust_outlier,
       orders < o[1] - 1.5 * (o[2] - o[1]) OR orders > o[2] + 1.5 * (o[2] - o[1]) AS orders_outlier
FROM k, q
"""


def household_first_week(lines: DataFrame, max_broadcast: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every purchase line with its household's first trading week attached.

    The first week is aggregated per household (map-side partial minimum, so
    a household holding a large share of the lines costs one partial row per
    task) and joined back. The lines stream past a hash table of households,
    of all of them or, beyond `max_broadcast`, of a part: they are never
    sorted, so a task's memory does not grow with a household's lines.
    """
    weeks = broadcast_if_small(materialize(household_first_weeks(lines)), max_broadcast, larger="shuffle_hash")
    return lines.join(weeks, "household_key").select(*lines.columns, "first_week")


HOUSEHOLD_FIRST_WEEK_SQL = """
SELECT b.*, f.first_week
FROM basket_lines b JOIN (SELECT household_key, MIN(week_no) AS first_week
                          FROM basket_lines GROUP BY 1) f USING (household_key)
"""


def data_extent(lines: DataFrame) -> DataFrame:
    """One row: week and day span, line count, distinct households and baskets."""
    return lines.agg(
        F.min("week_no").alias("min_week"),
        F.max("week_no").alias("max_week"),
        F.min("day").alias("min_day"),
        F.max("day").alias("max_day"),
        F.count("*").alias("n_lines"),
        F.count_distinct("household_key").alias("n_households"),
        F.count_distinct("basket_id").alias("n_baskets"),
    )


DATA_EXTENT_SQL = """
SELECT MIN(week_no) AS min_week, MAX(week_no) AS max_week, MIN(day) AS min_day,
       MAX(day) AS max_day, COUNT(*) AS n_lines,
       COUNT(DISTINCT household_key) AS n_households, COUNT(DISTINCT basket_id) AS n_baskets
FROM basket_lines
"""


def period_of(week_col, feature_end: int = FEATURE_END_WEEK, outcome_after: int = OUTCOME_AFTER_WEEK):
    """'feature' for weeks <= feature_end, 'outcome' for weeks > outcome_after, else null."""
    return F.when(week_col <= feature_end, F.lit("feature")).when(
        week_col > outcome_after, F.lit("outcome")
    )


def period_household_counts(
    lines: DataFrame, feature_end: int = FEATURE_END_WEEK, outcome_after: int = OUTCOME_AFTER_WEEK
) -> DataFrame:
    """Lines, households and revenue of the feature and outcome periods, in one scan.

    The weeks between the two periods belong to neither.
    """
    return (
        lines.withColumn("period", period_of(F.col("week_no"), feature_end, outcome_after))
        .filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("household_key").alias("n_households"),
            money_sum(revenue()).alias("rev"),
        )
        .orderBy("period")
    )


PERIOD_HOUSEHOLD_COUNTS_SQL = """
SELECT period, COUNT(*) AS n_lines, COUNT(DISTINCT household_key) AS n_households,
       CAST(SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS DECIMAL(38,2)) AS rev
FROM (SELECT *, CASE WHEN week_no <= 50 THEN 'feature' WHEN week_no > 51 THEN 'outcome' END AS period
      FROM basket_lines)
WHERE period IS NOT NULL GROUP BY period
"""


def basket_totals(lines: DataFrame) -> DataFrame:
    """One summary row per basket: household, day, store, line count, units, revenue."""
    return lines.groupBy("basket_id").agg(
        F.min("household_key").alias("household_key"),
        F.min("day").alias("day"),
        F.min("week_no").alias("week_no"),
        F.max("store_id").alias("store_id"),
        F.count("*").alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(revenue()).alias("rev"),
    )


BASKET_TOTALS_SQL = """
SELECT basket_id, MIN(household_key) AS household_key, MIN(day) AS day, MIN(week_no) AS week_no,
       MAX(store_id) AS store_id, COUNT(*) AS n_lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS DECIMAL(38,2)) AS rev
FROM basket_lines GROUP BY basket_id
"""


# --- runners: read the tables of a folder and run one job -------------------


def run_weekly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_kpis(Tables(spark, base_dir).basket_lines)


def run_weekly_kpis_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_kpis_long(Tables(spark, base_dir).basket_lines)


def run_weekly_new_households(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_new_households(Tables(spark, base_dir).basket_lines)


def run_household_first_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_first_week(Tables(spark, base_dir).basket_lines)


def run_data_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_extent(Tables(spark, base_dir).basket_lines)


def run_period_household_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return period_household_counts(Tables(spark, base_dir).basket_lines)


def run_basket_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_totals(Tables(spark, base_dir).basket_lines)


def run_new_household_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return new_household_retention(Tables(spark, base_dir).basket_lines)


def run_weekly_trend_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_trend_check(materialize(weekly_kpis(Tables(spark, base_dir).basket_lines)))
