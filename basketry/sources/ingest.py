"""Ingest jobs: load raw feeds, validate, quarantine bad rows, write clean tables.

Every job reads its input as stored (Parquet, CSV or any Spark format),
normalises column names to lower snake case, takes the declared columns
by name and casts them, and writes its tables under `out_dir`. Rows that
fail validation go to a quarantine table with a reason, so clean plus
quarantined rows always account for the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import campaign_type
from basketry.session import output_dir
from basketry.sources import schemas
from basketry.sources.readers import clean_names, conform, read_raw, table_path

FIRST_DAY = 1
LAST_DAY = 714
REQUIRED_LINE_COLUMNS = ("household_key", "basket_id", "day", "week_no", "product_id", "sales_value")


def load(
    spark: SparkSession, path: str, schema, fmt: str = "parquet", malformed: str | None = None
) -> DataFrame:
    """Read a raw file, normalise its column names and conform it to `schema`."""
    return conform(clean_names(read_raw(spark, path, fmt)), schema, malformed)


def line_problem() -> Column:
    """Why a purchase line is unusable, or null when it is good. `_malformed` lists values that could not be read."""
    out = F.when(F.size("_malformed") > 0, F.concat(F.lit("malformed "), F.array_join("_malformed", ", ")))
    for c in REQUIRED_LINE_COLUMNS:
        cond = F.col(c).isNull()
        msg = F.lit(f"{c} is null")
        out = out.when(cond, msg)
    out = out.when(~F.col("day").between(FIRST_DAY, LAST_DAY), F.lit("day outside 1-714"))
    expected_week = F.floor((F.col("day") - 1) / 7).cast("int") + 1
    return out.when(F.col("week_no") != expected_week, F.lit("week_no disagrees with day"))


def ingest_basket_lines(
    spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Validate the purchase-line feed; write good lines partitioned by week, bad ones to quarantine.

    Returns the good lines (repeats kept) as written.
    """
    lines = load(spark, source, schemas.BASKET_LINES, fmt, malformed="_malformed")
    lines = lines.withColumn("_problem", line_problem()).drop("_malformed")
    good = lines.filter(F.col("_problem").isNull()).drop("_problem")
    bad = lines.filter(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    good.write.mode("overwrite").partitionBy("week_no").parquet(f"{out_dir}/basket_lines")
    bad.write.mode("overwrite").parquet(f"{out_dir}/basket_lines_quarantine")
    return spark.read.parquet(f"{out_dir}/basket_lines").select(*schemas.LINE_COLUMNS)


def ingest_products(spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Tidy the catalog: department trimmed and upper-cased, pack size trimmed (empty is null).

    A null product id, or every repeat of a product id but one, is quarantined.
    """
    raw = load(spark, source, schemas.PRODUCTS, fmt)
    size = F.trim(F.col("curr_size_of_product"))
    tidy = raw.withColumn("department", F.upper(F.trim(F.col("department")))).withColumn(
        "curr_size_of_product", F.when(size == "", F.lit(None)).otherwise(size)
    )
    others = [c for c in tidy.columns if c != "product_id"]
    # Identical rows collapse to one row with a count (map-side, so a product
    # id repeated across much of the feed never piles up in one task). Each
    # product keeps its smallest row in column order, nulls first; every other
    # row, and every extra copy of the kept row, is quarantined.
    counted = tidy.groupBy(*tidy.columns).agg(F.count("*").alias("_n"))
    row = F.struct(*[F.col(c) for c in others])
    keep = (
        counted.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min(row).alias("_keep"))
    )
    joined = counted.join(keep, "product_id", "left").withColumn(
        "_kept", F.col("product_id").isNotNull() & row.eqNullSafe(F.col("_keep"))
    )
    good = joined.filter("_kept").select(*tidy.columns)
    extra = F.when(F.col("_kept"), F.col("_n") - 1).otherwise(F.col("_n"))
    bad = (
        joined.filter(extra > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), extra.cast("int"))))
        .withColumn(
            "reason",
            F.when(F.col("product_id").isNull(), F.lit("product_id is null")).otherwise(
                F.lit("repeated product_id")
            ),
        )
        .select(*tidy.columns, "reason")
    )
    good.write.mode("overwrite").parquet(f"{out_dir}/products")
    bad.write.mode("overwrite").parquet(f"{out_dir}/products_quarantine")
    return spark.read.parquet(f"{out_dir}/products")


def ingest_promotions(
    spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Drop exact repeats of promotion rows; write them partitioned by week.

    Rows sharing a product, store and week but differing in codes are all kept.
    """
    promos = load(spark, source, schemas.PROMOTIONS, fmt).distinct()
    promos.write.mode("overwrite").partitionBy("week_no").parquet(f"{out_dir}/promotions")
    return spark.read.parquet(f"{out_dir}/promotions").select(
        *[f.name for f in schemas.PROMOTIONS.fields]
    )


def normalised_targets(targets: DataFrame) -> DataFrame:
    """One row per (household, campaign), description written 'TypeA', 'TypeB' or 'TypeC'."""
    return targets.groupBy("household_key", "campaign").agg(
        F.min(campaign_type(F.col("description"))).alias("description")
    )


def ingest_campaign_history(
    spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Write campaigns, coupons and redemptions as stored and the normalised targeting table.

    `source_dir` holds campaigns, campaign_targets, coupons and redemptions.
    Coupon codes stay 64-bit integers. Returns the targeting table.
    """
    def src(name: str) -> str:
        return table_path(source_dir, name)

    for name in ("campaigns", "coupons", "redemptions"):
        load(spark, src(name), schemas.TABLES[name], fmt).write.mode("overwrite").parquet(
            f"{out_dir}/{name}"
        )
    targets = normalised_targets(load(spark, src("campaign_targets"), schemas.CAMPAIGN_TARGETS, fmt))
    targets.write.mode("overwrite").parquet(f"{out_dir}/campaign_targets")
    return spark.read.parquet(f"{out_dir}/campaign_targets")


def ingest_demographics(
    spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Demographic bands trimmed of surrounding spaces; nulls and 'Unknown' kept."""
    demo = load(spark, source, schemas.DEMOGRAPHICS, fmt)
    trimmed = demo.select(
        "household_key", *[F.trim(F.col(a)).alias(a) for a in schemas.DEMOGRAPHIC_ATTRIBUTES]
    )
    trimmed.write.mode("overwrite").parquet(f"{out_dir}/demographics")
    return spark.read.parquet(f"{out_dir}/demographics")


# --- runners: ingest one folder's tables into a new output folder ---------------


def run_ingest_basket_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_basket_lines(
        spark, table_path(base_dir, "basket_lines"), output_dir(spark, "ingest_basket_lines")
    )


def run_ingest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_products(spark, table_path(base_dir, "products"), output_dir(spark, "ingest_products"))


def run_ingest_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_promotions(
        spark, table_path(base_dir, "promotions"), output_dir(spark, "ingest_promotions")
    )


def run_ingest_campaign_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_campaign_history(spark, base_dir, output_dir(spark, "ingest_campaign_history"))


def run_ingest_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_demographics(
        spark, table_path(base_dir, "demographics"), output_dir(spark, "ingest_demographics")
    )
