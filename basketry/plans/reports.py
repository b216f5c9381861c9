"""The first job: weekly trends, new households and RFM scores of every household.

Reads the purchase lines with their declared schema (columns by name),
writes the weekly trend table, the weekly new-household table and the
household RFM score table (with the cluster centres behind the scores), and
returns the score table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.rfm import cluster_centres, score_households
from basketry.plans.trends import weekly_kpis, weekly_new_households
from basketry.session import output_dir
from basketry.sources.readers import read_table


def trends_and_rfm_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write weekly_kpis, weekly_new_households, rfm_scores and rfm_centres under `out_dir`."""
    spark = lines.sparkSession
    weekly_kpis(lines).write.mode("overwrite").parquet(f"{out_dir}/weekly_kpis")
    weekly_new_households(lines).write.mode("overwrite").parquet(f"{out_dir}/weekly_new_households")
    result = score_households(lines)
    result.scores.write.mode("overwrite").parquet(f"{out_dir}/rfm_scores")
    cluster_centres(result.fits, spark).write.mode("overwrite").parquet(f"{out_dir}/rfm_centres")
    return spark.read.parquet(f"{out_dir}/rfm_scores")


def run_trends_and_rfm_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "basket_lines")
    return trends_and_rfm_report(lines, output_dir(spark, "trends_and_rfm_report"))
