"""RFM scoring: recency, frequency and monetary scores, value segments and reports.

Each measure is split into four groups by exact one-dimensional k-means and
the groups, ranked by their mean, score 1 (lowest) to 4; recency is
reversed so the most recent households score highest. The three scores add
up to `overall_score` (3-12), which names a value segment.

The household table is computed once from the lines (one aggregation) and
checkpointed, because the clustering of all three measures and the final
scoring both read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.kmeans1d import GroupFit, fit_kmeans_1d, ranked_score
from basketry.operators.profile import crosstab_long, describe
from basketry.plans.households import household_measures
from basketry.plans.trends import FEATURE_END_WEEK, OUTCOME_AFTER_WEEK
from basketry.sources.readers import Tables
from basketry.sources.schemas import DEMOGRAPHIC_ATTRIBUTES

MEASURES = ("rec", "freq", "sls")
# Segment names as the study spells them (note the lower-case v in 'High val').
SEGMENTS = ("High val", "Mid Val", "Low Val")
HIGH_FROM = 9
MID_FROM = 6
N_GROUPS = 4
ELBOW_MAX_K = 10


def segment_of(overall: Column, high: int = HIGH_FROM, mid: int = MID_FROM) -> Column:
    """'High val' at overall_score >= high, 'Mid Val' at >= mid, else 'Low Val'."""
    return (
        F.when(overall >= high, F.lit(SEGMENTS[0]))
        .when(overall >= mid, F.lit(SEGMENTS[1]))
        .otherwise(F.lit(SEGMENTS[2]))
    )


@dataclass
class RfmResult:
    scores: DataFrame  # one row per household
    fits: dict[str, GroupFit]  # per measure: the clustering behind the scores


def _long_measures(measures: DataFrame) -> DataFrame:
    return measures.select(
        "household_key",
        F.col("rec").cast("double").alias("rec"),
        F.col("freq").cast("double").alias("freq"),
        F.col("sls").cast("double").alias("sls"),
    ).unpivot("household_key", list(MEASURES), "measure", "value")


def score_households(
    lines: DataFrame, k: int = N_GROUPS, curve_k: int | None = None
) -> RfmResult:
    """Score every household of `lines` on R, F and M, sum the scores, name a segment."""
    measures = household_measures(lines)  # read from a checkpointed household table
    fits = fit_kmeans_1d(_long_measures(measures), "value", "measure", k=k, curve_k=curve_k)
    rec_score = ranked_score(F.col("rec"), fits["rec"], reverse=True).cast("int")
    freq_score = ranked_score(F.col("freq"), fits["freq"]).cast("int")
    mon_score = ranked_score(F.col("sls"), fits["sls"]).cast("int")
    scored = measures.select(
        "household_key",
        "rec",
        "freq",
        "sls",
        rec_score.alias("rec_score"),
        freq_score.alias("freq_score"),
        mon_score.alias("mon_score"),
    ).withColumn(
        "overall_score", (F.col("rec_score") + F.col("freq_score") + F.col("mon_score")).cast("int")
    ).withColumn("segment", segment_of(F.col("overall_score")))
    return RfmResult(scored, fits)


def household_rfm_scores(lines: DataFrame) -> DataFrame:
    """RFM scores and segment of every household over all weeks."""
    return score_households(lines).scores


def household_rfm_scores_feature_period(
    lines: DataFrame, feature_end: int = FEATURE_END_WEEK
) -> DataFrame:
    """RFM scores and segment computed on weeks 1..feature_end only."""
    return score_households(lines.filter(F.col("week_no") <= feature_end)).scores


def household_rfm_scores_outcome_period(
    lines: DataFrame, outcome_after: int = OUTCOME_AFTER_WEEK
) -> DataFrame:
    """RFM scores and segment computed on weeks after `outcome_after` only."""
    return score_households(lines.filter(F.col("week_no") > outcome_after)).scores


# Level for a household that buys in one period but not the other.
ABSENT = "none"


def segment_migration(early: DataFrame, late: DataFrame) -> DataFrame:
    """How households move between value segments from one scoring to the next.

    One row per (from_segment, to_segment) with the household count and its
    share of the from-segment's households in percent; every cell of the
    segment grid is kept, with 'none' for households present in only one
    scoring (new or lapsed). Scores are re-fitted on each period, so a
    segment means the same relative standing in both.
    """
    a = early.select("household_key", F.col("segment").alias("from_segment"))
    b = late.select("household_key", F.col("segment").alias("to_segment"))
    cells = (
        a.join(b, "household_key", "full")
        .select(
            F.coalesce("from_segment", F.lit(ABSENT)).alias("from_segment"),
            F.coalesce("to_segment", F.lit(ABSENT)).alias("to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("households"))
    )
    levels = (*SEGMENTS, ABSENT)
    grid = early.sparkSession.createDataFrame(
        [(f, t) for f in levels for t in levels if (f, t) != (ABSENT, ABSENT)],
        "from_segment string, to_segment string",
    )
    filled = grid.join(F.broadcast(cells), ["from_segment", "to_segment"], "left").select(
        "from_segment", "to_segment", F.coalesce("households", F.lit(0)).cast("bigint").alias("households")
    )
    # Fifteen rows: the per-segment window is trivially small.
    per_from = F.sum("households").over(Window.partitionBy("from_segment"))
    return filled.select(
        "from_segment",
        "to_segment",
        "households",
        F.when(per_from > 0, F.col("households") * 100.0 / per_from).alias("share_pct"),
    ).orderBy("from_segment", "to_segment")


def cluster_centres(fits: dict[str, GroupFit], spark: SparkSession) -> DataFrame:
    """Centre, size and within-group sum of squares of each measure's groups, by score."""
    rows = []
    for measure in MEASURES:
        fit = fits[measure]
        for i in range(fit.k):
            score = fit.k - i if measure == "rec" else i + 1
            rows.append(
                (measure, score, fit.centres[i], int(fit.sizes[i]), fit.withinss[i], fit.totss)
            )
    return spark.createDataFrame(
        rows, "measure string, score int, centre double, size bigint, withinss double, totss double"
    )


def rfm_cluster_centres(lines: DataFrame) -> DataFrame:
    result = score_households(lines)
    return cluster_centres(result.fits, lines.sparkSession)


def rfm_elbow_curve(lines: DataFrame, k_max: int = ELBOW_MAX_K) -> DataFrame:
    """Least within-group sum of squares for k = 1..k_max groups of each measure."""
    measures = household_measures(lines)  # read from a checkpointed household table
    fits = fit_kmeans_1d(_long_measures(measures), "value", "measure", k=1, curve_k=k_max)
    rows = [(m, kc, fits[m].curve.get(kc, 0.0)) for m in MEASURES for kc in range(1, k_max + 1)]
    return lines.sparkSession.createDataFrame(rows, "measure string, k int, wss double")


def segment_sizes(scores: DataFrame, period: str) -> DataFrame:
    total = scores.select(F.count("*")).scalar()
    return (
        scores.groupBy("segment")
        .agg(F.count("*").alias("households"))
        .select(
            F.lit(period).alias("period"),
            "segment",
            "households",
            F.try_divide(F.col("households").cast("double"), total.cast("double")).alias("share"),
        )
    )


def rfm_segment_sizes(lines: DataFrame, feature_end: int = FEATURE_END_WEEK) -> DataFrame:
    """Households per value segment, over all weeks and over the feature period."""
    return segment_sizes(household_rfm_scores(lines), "all").unionByName(
        segment_sizes(household_rfm_scores_feature_period(lines, feature_end), "feature")
    )


def rfm_profile(lines: DataFrame) -> DataFrame:
    """Descriptive profile of each column of the household RFM table."""
    scores = household_rfm_scores(lines)
    return describe(
        scores,
        ["rec", "freq", "sls", "rec_score", "freq_score", "mon_score", "overall_score", "segment"],
    )


def segment_by_demographics(scores: DataFrame, demographics: DataFrame) -> DataFrame:
    """Households per (demographic attribute, trimmed level, value segment), zeros kept.

    Households without a demographic record are left out; a null level is
    its own level.
    """
    joined = scores.select("household_key", "segment").join(demographics, "household_key")
    stacked = joined.select(
        "segment",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("attribute"), F.trim(F.col(a)).alias("level"))
                    for a in DEMOGRAPHIC_ATTRIBUTES
                ]
            )
        ).alias("r"),
    ).select("r.attribute", "r.level", "segment")
    return crosstab_long(stacked, ["attribute", "level"], "segment", SEGMENTS, "households").select(
        "attribute", "level", "segment", "households"
    )


# --- runners -----------------------------------------------------------------


def run_household_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_rfm_scores(Tables(spark, base_dir).basket_lines)


def run_household_rfm_scores_feature_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_rfm_scores_feature_period(Tables(spark, base_dir).basket_lines)


def run_rfm_cluster_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_cluster_centres(Tables(spark, base_dir).basket_lines)


def run_rfm_elbow_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_elbow_curve(Tables(spark, base_dir).basket_lines)


def run_rfm_segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_segment_sizes(Tables(spark, base_dir).basket_lines)


def run_rfm_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_profile(Tables(spark, base_dir).basket_lines)


def run_segment_by_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return segment_by_demographics(household_rfm_scores(t.basket_lines), t.demographics)


def run_rfm_segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = Tables(spark, base_dir).basket_lines
    return segment_migration(
        household_rfm_scores_feature_period(lines), household_rfm_scores_outcome_period(lines)
    )
