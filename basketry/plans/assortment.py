"""Which products sell together, and whether promoting them pays.

* `commodity_affinity`: kinds of product found in one basket more often than
  chance, for choosing the products of a shared coupon;
* `department_growth`: where trade grew or shrank from the feature to the outcome period;
* `price_response`: how weekly sales of a product follow its price;
* `promotion_lift`: revenue of promoted product-store-weeks against the same
  product and store in its other weeks, by kind of promotion and department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import money_sum, revenue, zero_money
from basketry.operators.joins import broadcast_if_small
from basketry.plans.trends import FEATURE_END_WEEK, OUTCOME_AFTER_WEEK
from basketry.session import materialize
from basketry.sources.readers import Tables


def commodity_affinity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per pair of commodities bought in one basket: baskets with each, with both, and the lift.

    A lift of 1 means chance. Lines of unknown products are ignored. Each
    basket is reduced to its distinct commodities before pairs are made, so
    their number is bounded by the catalog, not by the lines of a basket.
    """
    named = broadcast_if_small(products.select("product_id", "commodity_desc"))
    baskets = materialize(
        lines.select("basket_id", "product_id")
        .join(named, "product_id")
        .groupBy("basket_id")
        .agg(F.array_sort(F.collect_set("commodity_desc")).alias("c"))
    )
    total = baskets.select(F.count("*")).scalar()
    single = baskets.select(F.explode("c").alias("c")).groupBy("c").agg(F.count("*").alias("n"))
    later = "transform(slice(c, i + 2, size(c)), b -> struct(a AS commodity_a, b AS commodity_b))"
    pairs = (
        baskets.select(F.explode(F.expr(f"flatten(transform(c, (a, i) -> {later}))")).alias("p"))
        .groupBy("p.commodity_a", "p.commodity_b")
        .agg(F.count("*").alias("baskets_both"))
    )
    for side in ("a", "b"):
        sizes = single.select(F.col("c").alias(f"commodity_{side}"), F.col("n").alias(f"baskets_{side}"))
        pairs = pairs.join(broadcast_if_small(sizes), f"commodity_{side}")
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        "commodity_a",
        "commodity_b",
        "baskets_a",
        "baskets_b",
        "baskets_both",
        (F.col("baskets_both").cast("double") * total / chance).alias("lift"),
    )


COMMODITY_AFFINITY_SQL = """
WITH c AS (SELECT DISTINCT basket_id, commodity_desc AS c FROM basket_lines JOIN products USING (product_id)),
n AS (SELECT c, COUNT(*) AS n FROM c GROUP BY c)
SELECT x.c AS commodity_a, y.c AS commodity_b, a.n AS baskets_a, b.n AS baskets_b, COUNT(*) AS baskets_both,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT basket_id) FROM c) / (a.n * b.n) AS lift
FROM c x JOIN c y ON y.basket_id = x.basket_id AND y.c > x.c
JOIN n a ON a.c = x.c JOIN n b ON b.c = y.c
GROUP BY x.c, y.c, a.n, b.n
"""


def promotion_lift(lines: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per kind of promotion and department: revenue of promoted weeks against what other weeks suggest.

    A product in a store counts if it has both promoted and other trading
    weeks; weeks without a sale count as zero. base_rev is the number of
    promoted weeks times the mean revenue of the other weeks.

    Lines and promotions are stacked and summed per product, store and week,
    so they meet in one aggregation instead of a join.
    """
    weeks = materialize(lines.select("week_no").distinct())
    n_weeks = weeks.select(F.count("*")).scalar()
    key = ["product_id", "store_id", "week_no"]
    sold = lines.select(*key, F.lit(False).alias("display"), F.lit(False).alias("mailer"), revenue().alias("rev"))
    promoted = promotions.join(broadcast_if_small(weeks), "week_no", "left_semi").select(
        *key, (F.col("display") != "0").alias("display"), (F.col("mailer") != "0").alias("mailer"), zero_money().alias("rev")
    )
    kinds = ("display", "mailer")
    weekly = (
        sold.union(promoted)
        .filter("store_id IS NOT NULL")
        .groupBy(*key)
        .agg(*[F.max(k).alias(k) for k in kinds], money_sum(F.col("rev")).alias("rev"))
    )
    figures = [
        F.struct(
            F.lit(k).alias("kind"),
            F.count_if(k).alias("n"),
            F.coalesce(money_sum(F.when(F.col(k), F.col("rev"))), zero_money()).alias("promo"),
            money_sum(F.col("rev")).alias("all"),
        )
        for k in kinds
    ]
    pairs = (
        weekly.groupBy("product_id", "store_id")
        .agg(F.array(*figures).alias("f"))
        .select("product_id", F.inline("f"))
        .filter((F.col("n") > 0) & (F.col("n") < n_weeks))
    )
    departments = products.select("product_id", F.upper(F.trim("department")).alias("department"))
    base = F.col("n") * (F.col("all") - F.col("promo")).cast("double") / (n_weeks - F.col("n"))
    return (
        pairs.join(broadcast_if_small(departments), "product_id")
        .groupBy("kind", "department")
        .agg(
            F.sum("n").alias("promo_weeks"),
            money_sum(F.col("promo")).alias("promo_rev"),
            F.sum(base).alias("base_rev"),
        )
        .withColumn("lift", F.try_divide(F.col("promo_rev").cast("double"), F.col("base_rev")))
    )


PROMOTION_LIFT_SQL = """
WITH w AS (SELECT DISTINCT week_no FROM basket_lines),
p AS (SELECT DISTINCT k.kind, product_id, store_id, week_no
      FROM promotions, (VALUES ('display'), ('mailer')) k(kind)
      WHERE CASE k.kind WHEN 'display' THEN display ELSE mailer END <> '0' AND week_no IN (SELECT week_no FROM w)),
r AS (SELECT product_id, store_id, week_no,
             SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS rev
      FROM basket_lines GROUP BY ALL),
t AS (SELECT product_id, store_id, SUM(rev) AS rev FROM r GROUP BY ALL),
q AS (SELECT kind, product_id, store_id, COUNT(*) AS n, COALESCE(SUM(rev), 0) AS rev
      FROM p LEFT JOIN r USING (product_id, store_id, week_no) GROUP BY ALL),
b AS (SELECT kind, upper(trim(department)) AS department, q.n, q.rev,
             q.n * CAST(COALESCE(t.rev, 0) - q.rev AS DOUBLE) / ((SELECT COUNT(*) FROM w) - q.n) AS base
      FROM q JOIN products USING (product_id) LEFT JOIN t USING (product_id, store_id)
      WHERE q.n < (SELECT COUNT(*) FROM w))
SELECT kind, department, CAST(SUM(n) AS BIGINT) AS promo_weeks, CAST(SUM(rev) AS DECIMAL(38,2)) AS promo_rev,
       SUM(base) AS base_rev, CAST(SUM(rev) AS DOUBLE) / NULLIF(SUM(base), 0) AS lift
FROM b GROUP BY 1, 2
"""


def department_growth(
    lines: DataFrame, products: DataFrame, feature_end: int = FEATURE_END_WEEK, outcome_after: int = OUTCOME_AFTER_WEEK
) -> DataFrame:
    """Revenue and buying households before and after, by department and commodity, by department, and in total.

    Rows of a department have a null commodity_desc, the total has two nulls.
    Lines of unknown products and of the weeks between the periods are left
    out. Each household is one row per place before households are counted,
    so no distinct count has to hold them.
    """
    places = products.select("product_id", F.upper(F.trim("department")).alias("department"), "commodity_desc")
    before, after = F.col("week_no") <= feature_end, F.col("week_no") > outcome_after
    key = ["department", "commodity_desc"]
    sums = [money_sum(F.when(period, revenue())).alias(f"rev_{name}") for name, period in (("before", before), ("after", after))]
    bought = [F.max(period).alias(f"in_{name}") for name, period in (("before", before), ("after", after))]
    each = lines.filter(before | after).join(broadcast_if_small(places), "product_id").groupBy(*key, "household_key").agg(*sums, *bought)
    levels = each.groupingSets([[*key, "household_key"], ["department", "household_key"], ["household_key"]], *key, "household_key")
    by_household = levels.agg(
        F.grouping_id().alias("level"),
        *[money_sum(F.col(c)).alias(c) for c in ("rev_before", "rev_after")],
        *[F.max(c).alias(c) for c in ("in_before", "in_after")],
    )
    found = by_household.groupBy("level", *key).agg(
        *[F.coalesce(money_sum(F.col(c)), zero_money()).alias(c) for c in ("rev_before", "rev_after")],
        *[F.count_if(f"in_{p}").alias(f"households_{p}") for p in ("before", "after")],
    )
    growth = F.when(F.col("rev_before") > 0, F.col("rev_after").cast("double") / F.col("rev_before").cast("double"))
    return found.withColumn("growth", growth).drop("level")


DEPARTMENT_GROWTH_SQL = """
SELECT upper(trim(department)) AS department, commodity_desc,
       CAST(COALESCE(SUM(r) FILTER (WHERE week_no <= 50), 0) AS DECIMAL(38,2)) AS rev_before,
       CAST(COALESCE(SUM(r) FILTER (WHERE week_no > 51), 0) AS DECIMAL(38,2)) AS rev_after,
       COUNT(DISTINCT household_key) FILTER (WHERE week_no <= 50) AS households_before,
       COUNT(DISTINCT household_key) FILTER (WHERE week_no > 51) AS households_after,
       CASE WHEN SUM(r) FILTER (WHERE week_no <= 50) > 0
            THEN CAST(COALESCE(SUM(r) FILTER (WHERE week_no > 51), 0) AS DOUBLE) / CAST(SUM(r) FILTER (WHERE week_no <= 50) AS DOUBLE) END AS growth
FROM (SELECT *, sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc) AS r FROM basket_lines WHERE week_no <> 51)
JOIN products USING (product_id)
GROUP BY ROLLUP (1, 2) HAVING COUNT(*) > 0
"""


def price_response(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: elasticity of its weekly units to its weekly price, the slope between their logarithms.

    A week counts if both units and money paid are above 0. elasticity is
    null if the price never changes, r2 if price or units never do.
    """
    weekly = lines.groupBy("product_id", "week_no").agg(F.sum("quantity").alias("units"), F.sum("sales_value").alias("paid"))
    # Equal prices must compare as equal, so they are divided as decimals.
    price = F.col("paid").cast("decimal(20,2)") / F.col("units").cast("decimal(12,0)")
    weekly = weekly.filter((F.col("units") > 0) & (F.col("paid") > 0)).withColumn("price", price)
    y, x = F.log(F.col("units").cast("double")), F.log(F.col("price").cast("double"))
    varies = {c: F.min(c) < F.max(c) for c in ("price", "units")}
    known = broadcast_if_small(products.select("product_id"))
    return weekly.join(known, "product_id", "left_semi").groupBy("product_id").agg(
        F.count("*").alias("weeks"),
        (F.sum("paid").cast("double") / F.sum("units")).alias("mean_price"),
        F.when(varies["price"], F.regr_slope(y, x)).alias("elasticity"),
        F.when(varies["price"] & varies["units"], F.regr_r2(y, x)).alias("r2"),
    )


PRICE_RESPONSE_SQL = """
WITH w AS (SELECT product_id, week_no, SUM(quantity) AS u, SUM(sales_value) AS p FROM basket_lines GROUP BY 1, 2),
l AS (SELECT product_id, u, p, ln(CAST(u AS DOUBLE)) AS y, ln(CAST(p AS DOUBLE) / u) AS x FROM w
      WHERE u > 0 AND p > 0 AND product_id IN (SELECT product_id FROM products))
SELECT product_id, COUNT(*) AS weeks, CAST(SUM(p) AS DOUBLE) / SUM(u) AS mean_price,
       CASE WHEN MAX(x) - MIN(x) > 1e-12 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN MAX(x) - MIN(x) > 1e-12 AND MAX(u) > MIN(u) THEN corr(y, x) ** 2 END AS r2
FROM l GROUP BY 1
"""


# --- runners -----------------------------------------------------------------


def run_commodity_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return commodity_affinity(t.basket_lines, t.products)


def run_promotion_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return promotion_lift(t.basket_lines, t.products, t.promotions)


def run_department_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return department_growth(t.basket_lines, t.products)


def run_price_response(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return price_response(t.basket_lines, t.products)
