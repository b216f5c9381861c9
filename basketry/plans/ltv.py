"""Lifetime-value tiers and the LTV model table.

Households are scored on R, F and M over the feature period (weeks 1-50)
and labelled by the value they bring in the outcome period (weeks 52 on):
outcome revenue is split into four groups by exact one-dimensional k-means,
the lowest group is 'Low LTV', the second 'Med LTV' and the top two
'High LTV'. Feature-period households that buy nothing later get ltv 0 and
'Low LTV'; households buying only later are not in the model table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.kmeans1d import fit_kmeans_1d, group_index
from basketry.operators.ordering import seeded_split
from basketry.operators.profile import measure_spread, null_percent, value_frequencies
from basketry.plans.households import outcome_ltv
from basketry.plans.rfm import household_rfm_scores, household_rfm_scores_feature_period
from basketry.plans.trends import FEATURE_END_WEEK, OUTCOME_AFTER_WEEK
from basketry.session import materialize
from basketry.sources.readers import Tables
from basketry.sources.schemas import MONEY_SUM

# Tier names, lowest first, as the study writes them.
TIERS = ("Low LTV", "Med LTV", "High LTV")
SCORES = ("rec_score", "freq_score", "mon_score")
SPLIT_SEED = 234
TRAIN_FRACTION = 0.75

DATASET_COLUMNS = (
    "household_key",
    "rec",
    "freq",
    "sls",
    "rec_score",
    "freq_score",
    "mon_score",
    "overall_score",
    "segment",
    "ltv",
    "ltv_seg",
)


def ltv_tiers(lines: DataFrame, outcome_after: int = OUTCOME_AFTER_WEEK) -> DataFrame:
    """(household_key, ltv, ltv_seg) for every household buying after `outcome_after`."""
    ltv = materialize(outcome_ltv(lines, outcome_after))
    fit = fit_kmeans_1d(ltv, "ltv", k=4).get("all")
    if fit is None:
        return ltv.select("household_key", "ltv", F.lit(None).cast("string").alias("ltv_seg"))
    idx = group_index(F.col("ltv"), fit)
    tier = (
        F.when(idx == 1, F.lit(TIERS[0])).when(idx == 2, F.lit(TIERS[1])).otherwise(F.lit(TIERS[2]))
    )
    return ltv.select("household_key", "ltv", tier.alias("ltv_seg"))


def ltv_dataset_unfilled(
    lines: DataFrame,
    feature_end: int = FEATURE_END_WEEK,
    outcome_after: int = OUTCOME_AFTER_WEEK,
) -> DataFrame:
    """Feature-period RFM left-joined to outcome tiers, before lapsed households are filled."""
    features = household_rfm_scores_feature_period(lines, feature_end)
    tiers = ltv_tiers(lines, outcome_after)
    return features.join(tiers, "household_key", "left").select(*DATASET_COLUMNS)


def fill_lapsed(unfilled: DataFrame) -> DataFrame:
    """Lapsed households (no outcome line) get ltv 0 and 'Low LTV'."""
    return unfilled.withColumn(
        "ltv", F.coalesce(F.col("ltv"), F.lit(0).cast(MONEY_SUM))
    ).withColumn("ltv_seg", F.coalesce(F.col("ltv_seg"), F.lit(TIERS[0])))


def ltv_dataset(lines: DataFrame) -> DataFrame:
    """The LTV model table, one row per feature-period household."""
    return fill_lapsed(ltv_dataset_unfilled(lines))


def ltv_null_profile(lines: DataFrame) -> DataFrame:
    """Percentage of missing values per column of the model table before filling."""
    return null_percent(ltv_dataset_unfilled(lines), list(DATASET_COLUMNS))


def segment_one_hot(dataset: DataFrame) -> DataFrame:
    """Replace `segment` by one 0/1 column per value segment."""
    return dataset.select(
        "household_key",
        "rec_score",
        "freq_score",
        "mon_score",
        "overall_score",
        (F.col("segment") == "High val").cast("int").alias("seg_high_val"),
        (F.col("segment") == "Mid Val").cast("int").alias("seg_mid_val"),
        (F.col("segment") == "Low Val").cast("int").alias("seg_low_val"),
        "ltv",
        "ltv_seg",
    )


def segment_ltv_transition(dataset: DataFrame) -> DataFrame:
    """How early value segments turn into later LTV tiers.

    One row per (feature-period segment, outcome LTV tier), all nine cells
    kept: households, their share of the segment's households in percent,
    and their mean lifetime value (null for an empty cell). It shows how far
    the RFM segments alone already separate later value, which the tier
    models then try to improve on. The counts are one aggregation of the
    model table; the grid it is matched to has nine rows.
    """
    from basketry.plans.rfm import SEGMENTS

    spark = dataset.sparkSession
    cells = dataset.groupBy("segment", "ltv_seg").agg(
        F.count("*").alias("households"), F.avg(F.col("ltv").cast("double")).alias("mean_ltv")
    )
    grid = spark.createDataFrame([(s, t) for s in SEGMENTS for t in TIERS], "segment string, ltv_seg string")
    filled = grid.join(F.broadcast(cells), ["segment", "ltv_seg"], "left").select(
        "segment", "ltv_seg", F.coalesce("households", F.lit(0)).cast("bigint").alias("households"), "mean_ltv"
    )
    # Nine rows: the per-segment window is trivially small.
    per_segment = F.sum("households").over(Window.partitionBy("segment"))
    return filled.select(
        "segment",
        "ltv_seg",
        "households",
        F.when(per_segment > 0, F.col("households") * 100.0 / per_segment).alias("share_pct"),
        "mean_ltv",
    ).orderBy("segment", "ltv_seg")


def ltv_train_test_split(
    dataset: DataFrame, frac: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Seeded exact-size split of the model table's households."""
    return seeded_split(dataset.select("household_key"), "household_key", frac, seed)


# --- score correlation and variance inflation ----------------------------------

CORR_VARIABLES = ("freq_score", "rec_score", "mon_score", "ltv")


def _moments(df: DataFrame, names: tuple[str, ...]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and covariance matrix of `names` in one aggregation."""
    cols = {v: F.col(v).cast("double") for v in names}
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(cols[v]).alias(f"m_{i}") for i, v in enumerate(names)]
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if j >= i:
                aggs.append(F.covar_samp(cols[a], cols[b]).alias(f"c_{i}_{j}"))
    row = df.agg(*aggs).first()
    p = len(names)
    mean = np.array([row[f"m_{i}"] or 0.0 for i in range(p)])
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"c_{i}_{j}"]
            cov[i, j] = cov[j, i] = float("nan") if v is None else v
    return int(row["n"]), mean, cov


def ltv_score_correlation(dataset: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the three scores and ltv."""
    _, _, cov = _moments(dataset, CORR_VARIABLES)
    rows = []
    for i, a in enumerate(CORR_VARIABLES):
        for j, b in enumerate(CORR_VARIABLES):
            den = cov[i, i] * cov[j, j]
            corr = None
            if np.isfinite(den) and den > 0:
                corr = 1.0 if i == j else float(cov[i, j] / np.sqrt(den))
            rows.append((a, b, corr))
    return dataset.sparkSession.createDataFrame(rows, "var1 string, var2 string, corr double")


def ltv_score_vif(dataset: DataFrame) -> DataFrame:
    """Variance inflation 1 / (1 - R^2) of each score regressed on the other two."""
    names = ("rec_score", "freq_score", "mon_score")
    _, _, cov = _moments(dataset, names)
    rows = []
    for j, name in enumerate(names):
        others = [i for i in range(len(names)) if i != j]
        vif = None
        if np.isfinite(cov).all() and cov[j, j] > 0:
            sxx = cov[np.ix_(others, others)]
            sxy = cov[others, j]
            try:
                beta = np.linalg.solve(sxx, sxy)
                r2 = float(sxy @ beta / cov[j, j])
            except np.linalg.LinAlgError:
                beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
                r2 = float(sxy @ beta / cov[j, j])
            if r2 < 1.0 - 1e-12:
                vif = 1.0 / (1.0 - r2)
        rows.append((name, vif))
    return dataset.sparkSession.createDataFrame(rows, "term string, vif double")


# --- runners -----------------------------------------------------------------


def run_ltv_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_tiers(Tables(spark, base_dir).basket_lines)


def run_ltv_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_dataset(Tables(spark, base_dir).basket_lines)


def run_ltv_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_null_profile(Tables(spark, base_dir).basket_lines)


def run_segment_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_one_hot(run_ltv_dataset(spark, base_dir))


def run_ltv_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_train_test_split(run_ltv_dataset(spark, base_dir))


def run_ltv_score_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_score_correlation(run_ltv_dataset(spark, base_dir))


def run_ltv_score_vif(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_score_vif(run_ltv_dataset(spark, base_dir))


def run_segment_ltv_transition(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_ltv_transition(ltv_dataset(Tables(spark, base_dir).basket_lines))


def _scored_tables(lines: DataFrame) -> dict[str, tuple[DataFrame, tuple[str, ...], tuple[str, ...]]]:
    """{name: (table, its measures, its text columns)} of the household tables that scoring makes."""
    scores = ("rec", "freq", "sls", *SCORES, "overall_score")
    return {
        "household_rfm_scores": (household_rfm_scores(lines), scores, ("segment",)),
        "household_rfm_scores_feature_period": (household_rfm_scores_feature_period(lines), scores, ("segment",)),
        "ltv_tiers": (ltv_tiers(lines), ("ltv",), ("ltv_seg",)),
    }


def run_rfm_value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value frequencies of the household RFM tables and of the LTV tiers, named by `source`."""
    tables = _scored_tables(Tables(spark, base_dir).basket_lines)
    parts = [value_frequencies(df, numbers + texts).select(F.lit(name).alias("source"), "*") for name, (df, numbers, texts) in tables.items()]
    return parts[0].union(parts[1]).union(parts[2])


def run_rfm_measure_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quantiles, Gini mean difference and information of the same tables' measures, named by `source`."""
    tables = _scored_tables(Tables(spark, base_dir).basket_lines)
    parts = [measure_spread(df, numbers).select(F.lit(name).alias("source"), "*") for name, (df, numbers, _) in tables.items()]
    return parts[0].union(parts[1]).union(parts[2])
