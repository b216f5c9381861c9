"""Whom to win back, and what to offer each household next.

* `lapsing_households`: silence judged by the household's own past gaps;
* `household_coupon_picks`: the coupons to mail, by how often their products are bought;
* `new_category_recommendations`: kinds of product that households with like tastes buy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_if_small
from basketry.session import materialize, output_dir
from basketry.sources.readers import Tables, write_csv

PICKS = 16
RECOMMENDATIONS = 10
#: Likenesses of two kinds that are held in memory at a time.
LIKENESSES = 4_000_000
#: Cells of a table of households by kinds that a task fills at a time.
CELLS = 1_000_000


def lapsing_households(lines: DataFrame) -> DataFrame:
    """Per household with two or more shopping days: its gaps between them, and how its present silence compares.

    A household has at most as many shopping days as the calendar, so its
    days are gathered in one row, however many lines it has.
    """
    days = materialize(lines.groupBy("household_key").agg(F.array_sort(F.collect_set("day")).alias("days")))
    last_day = days.select(F.max(F.element_at("days", -1))).scalar()
    gaps = F.array_sort(F.zip_with(F.expr("slice(days, 2, size(days) - 1)"), F.expr("slice(days, 1, size(days) - 1)"), lambda b, a: b - a))
    found = days.filter(F.size("days") > 1).select(
        "household_key", gaps.alias("gap"), (last_day - F.element_at("days", -1)).cast("int").alias("silent_days")
    )
    n = F.size("gap")
    return found.select(
        "household_key",
        n.cast("bigint").alias("gaps"),
        F.expr("(gap[(size(gap) - 1) div 2] + gap[size(gap) div 2]) / 2D").alias("median_gap"),
        F.element_at("gap", -1).cast("int").alias("longest_gap"),
        "silent_days",
        (F.size(F.filter("gap", lambda g: g >= F.col("silent_days"))) / n.cast("double")).alias("share_as_long"),
    )


LAPSING_HOUSEHOLDS_SQL = """
WITH d AS (SELECT DISTINCT household_key, day FROM basket_lines),
g AS (SELECT household_key, day - LAG(day) OVER (PARTITION BY household_key ORDER BY day) AS gap FROM d),
s AS (SELECT household_key, (SELECT MAX(day) FROM d) - MAX(day) AS silent_days FROM d GROUP BY 1)
SELECT household_key, COUNT(*) AS gaps, median(gap) AS median_gap, MAX(gap) AS longest_gap, ANY_VALUE(silent_days) AS silent_days,
       CAST(COUNT(*) FILTER (WHERE gap >= silent_days) AS DOUBLE) / COUNT(*) AS share_as_long
FROM g JOIN s USING (household_key) WHERE gap IS NOT NULL GROUP BY 1
"""


def coupon_picks(lines: DataFrame, coupons: DataFrame, picks: int = PICKS) -> DataFrame:
    """Each household's `picks` coupons whose products it buys on most days, ties to the smaller code.

    Lines shrink to distinct days per household and product before they meet
    the coupons, and those of one household are spread over many tasks.
    """
    offers = broadcast_if_small(coupons.select("coupon_upc", "product_id").distinct())
    bought = lines.select("household_key", "product_id", "day").distinct()
    days = bought.join(offers, "product_id").select("household_key", "coupon_upc", "day").distinct()
    counted = days.groupBy("household_key", "coupon_upc").agg(F.count("*").alias("buying_days"))
    # At most as many rows a household as there are coupons.
    rank = F.row_number().over(Window.partitionBy("household_key").orderBy(F.desc("buying_days"), "coupon_upc"))
    return counted.withColumn("rank", rank).filter(F.col("rank") <= picks).select("household_key", "rank", "coupon_upc", "buying_days")


def household_coupon_picks(lines: DataFrame, coupons: DataFrame, out_dir: str) -> DataFrame:
    """The mailing list. Writes it under `out_dir` as picks (Parquet) and picks_csv (CSV with a header)."""
    coupon_picks(lines, coupons).write.parquet(f"{out_dir}/picks")
    found = lines.sparkSession.read.parquet(f"{out_dir}/picks")
    write_csv(found, f"{out_dir}/picks_csv")
    return found


HOUSEHOLD_COUPON_PICKS_SQL = """
WITH n AS (SELECT household_key, coupon_upc, COUNT(DISTINCT day) AS buying_days
           FROM basket_lines JOIN (SELECT DISTINCT coupon_upc, product_id FROM coupons) USING (product_id) GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY household_key ORDER BY buying_days DESC, coupon_upc) AS rank FROM n)
SELECT household_key, CAST(rank AS INTEGER) AS rank, coupon_upc, buying_days FROM r WHERE rank <= 16
"""


def _slices(batches: Iterator[pd.DataFrame], kinds: int, cells: int = CELLS) -> Iterator[pd.DataFrame]:
    """The rows of `batches`, so many at a time that a table of them by `kinds` has at most about `cells` cells."""
    rows = max(1, cells // kinds)
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def _indicators(sets: pd.Series, kinds: int) -> np.ndarray:
    """One row of 0s and 1s for each set of kind numbers."""
    x = np.zeros((len(sets), kinds))
    x[np.repeat(np.arange(len(sets)), sets.str.len()), np.concatenate(sets.to_list())] = 1
    return x


def new_category_recommendations(lines: DataFrame, products: DataFrame, top: int = RECOMMENDATIONS, likenesses: int = LIKENESSES) -> DataFrame:
    """Each household's `top` kinds of product that it never bought, by their likeness to those it did buy.

    Two kinds are alike by the households that bought both, divided by the
    square root of the product of their buyers. Households are held as sets
    of kinds; a task multiplies many of them at once with the likenesses.
    These number the square of the catalog's kinds, and are made and used for
    so many kinds at a time that at most about `likenesses` are held. A task
    takes few households at a time, so its memory does not grow with them.
    """
    spark = lines.sparkSession
    named = broadcast_if_small(products.select("product_id", F.col("sub_commodity_desc").alias("kind")).filter("kind IS NOT NULL"))
    pairs = materialize(lines.select("household_key", "product_id").distinct().join(named, "product_id").select("household_key", "kind").distinct())
    # Sorted as Python sorts text: by code points, which breaks ties.
    buyers = dict(sorted(map(tuple, pairs.groupBy("kind").agg(F.count("*")).collect())))
    names, n = list(buyers), len(buyers)
    columns = "household_key BIGINT, rank INT, sub_commodity_desc STRING, score DOUBLE"
    if not n:
        return spark.createDataFrame([], columns)
    numbers = spark.createDataFrame(list(zip(names, range(n))), "kind string, number int")
    baskets = materialize(pairs.join(broadcast_if_small(numbers), "kind").groupBy("household_key").agg(F.collect_list("number").alias("kinds")))
    size = np.sqrt(np.array([buyers[k] for k in names], float))
    width = max(1, likenesses // n)
    found = None
    for start in range(0, n, width):
        block = slice(start, min(start + width, n))

        def together(batches: Iterator[pd.DataFrame], block: slice = block) -> Iterator[pd.DataFrame]:
            both = np.zeros((n, block.stop - block.start))
            for part in _slices(batches, n):
                x = _indicators(part["kinds"], n)
                both += x.T @ x[:, block]
            a, b = np.nonzero(both)
            yield pd.DataFrame({"a": a, "b": b, "n": both[a, b].astype(np.int64)})

        counts = baskets.select("kinds").mapInPandas(together, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toPandas()
        like = np.zeros((n, block.stop - block.start))
        like[counts["a"], counts["b"]] = counts["n"]
        like /= size[:, None] * size[block]

        def best(batches: Iterator[pd.DataFrame], block: slice = block, like: np.ndarray = like) -> Iterator[pd.DataFrame]:
            for part in _slices(batches, n):
                x = _indicators(part["kinds"], n)
                score = np.round(x @ like, 9)
                score[x[:, block] > 0] = 0
                order = np.argsort(-score, axis=1, kind="stable")[:, :top]
                row, place = np.nonzero(np.take_along_axis(score, order, 1) > 0)
                kind = order[row, place]
                yield pd.DataFrame({"household_key": part["household_key"].to_numpy()[row], "number": kind + block.start, "score": score[row, kind]})

        part = baskets.mapInPandas(best, "household_key long, number int, score double")
        found = part if found is None else found.union(part)
    # At most `top` rows a household for each block.
    rank = F.row_number().over(Window.partitionBy("household_key").orderBy(F.desc("score"), "number"))
    ranked = found.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.join(broadcast_if_small(numbers), "number").select("household_key", "rank", F.col("kind").alias("sub_commodity_desc"), "score")


NEW_CATEGORY_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT household_key AS h, sub_commodity_desc AS k FROM basket_lines JOIN products USING (product_id)),
n AS (SELECT k, COUNT(*) AS n FROM b GROUP BY 1),
l AS (SELECT x.k AS a, y.k AS b, COUNT(*) / sqrt(CAST(ANY_VALUE(p.n) AS DOUBLE) * ANY_VALUE(q.n)) AS likeness
      FROM b x JOIN b y ON y.h = x.h AND y.k <> x.k JOIN n p ON p.k = x.k JOIN n q ON q.k = y.k GROUP BY 1, 2),
s AS (SELECT h, l.b AS k, round(SUM(likeness), 9) AS score FROM b JOIN l ON l.a = b.k GROUP BY 1, 2),
r AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY h ORDER BY score DESC, k) AS rank
      FROM s ANTI JOIN b ON b.h = s.h AND b.k = s.k WHERE score > 0)
SELECT h AS household_key, CAST(rank AS INTEGER) AS rank, k AS sub_commodity_desc, score FROM r WHERE rank <= 10
"""


# --- runners -----------------------------------------------------------------


def run_lapsing_households(spark: SparkSession, base_dir: str) -> DataFrame:
    return lapsing_households(Tables(spark, base_dir).basket_lines)


def run_household_coupon_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return household_coupon_picks(t.basket_lines, t.coupons, output_dir(spark, "household_coupon_picks"))


def run_new_category_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return new_category_recommendations(t.basket_lines, t.products)
