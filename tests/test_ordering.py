"""Dense row numbers over more rows than one partition holds, and splits of an exact size."""

from pyspark.sql import functions as F

from basketry.operators.ordering import nth_smallest, seeded_split, with_row_id


def test_row_ids_are_dense_and_in_order_with_other_columns(spark):
    rows = spark.range(1_000_000).select((F.xxhash64("id")).alias("key"), (F.col("id") % 7).alias("other"))
    numbered = with_row_id(rows, ["key"], partitions=16)
    n, distinct, low, high = numbered.agg(F.count("*"), F.count_distinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    assert (n, distinct, low, high) == (1_000_000, 1_000_000, 1, 1_000_000)
    smallest = [r["key"] for r in rows.orderBy("key").limit(50).collect()]
    assert [r["key"] for r in numbered.filter("row_id <= 50").orderBy("row_id").collect()] == smallest


def test_nth_smallest_among_ties(spark):
    rows = spark.range(3000).select("id", (F.xxhash64(F.col("id") % 400) % 900 * F.lit(1 << 40)).alias("v"))
    ordered = sorted((r["v"], r["id"]) for r in rows.collect())
    for n in (1, 2, 1500, 3000):
        for few in (1, 100, 50_000):
            assert nth_smallest(rows, "v", "id", n, few) == ordered[n - 1]
    assert nth_smallest(rows, "v", "id", 0) is None


def test_split_takes_the_households_with_the_smallest_draws(spark):
    rows = spark.range(1001).withColumnRenamed("id", "k")
    numbered = with_row_id(rows.withColumn("draw", F.xxhash64(F.lit(234), "k")), ["draw", "k"])
    want = {r["k"] for r in numbered.filter("row_id <= 751").collect()}
    assert {r["k"] for r in seeded_split(rows, "k").filter("split = 'train'").collect()} == want
    assert seeded_split(rows.limit(0), "k").count() == 0
