"""Which cohort households will redeem a coupon in the performance campaigns.

The propensity model table is split once (seeded, 75/25, exact, not
stratified); only the training rows are balanced with SMOTE; an
unpenalised logistic regression is fitted on the balanced rows; the
untouched test households are scored and classified at probability > 0.5.
Probabilities fitted on balanced data are not calibrated to the true
redemption rate: they rank households, they do not estimate the rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.ml.accuracy import accuracy_tests
from basketry.ml.evaluation import binary_report, confusion_cells
from basketry.ml.linear import LogisticFit, fit_logistic, logistic_probability
from basketry.operators.ordering import with_row_id
from basketry.operators.profile import distribution_distance
from basketry.operators.smote import smote
from basketry.plans.campaigns import PERF_CAMPAIGNS
from basketry.plans.ltv import TIERS
from basketry.plans.ltv_models import PREDICTIONS, run_ltv_tier_prediction
from basketry.plans.propensity import FEATURES, propensity_dataset, propensity_train_test_split
from basketry.session import materialize, output_dir
from basketry.sources.readers import Tables, write_csv

THRESHOLD = 0.5
SEED = 234
# Inclusive day windows of the performance campaigns 13 and 16.
LATEST_WINDOWS = ((500, 540), (560, 600))


def model_rows(tables: Tables) -> DataFrame:
    """The propensity model table with each household's split, computed once."""
    data = propensity_dataset(
        tables.basket_lines,
        tables.campaign_targets,
        tables.products,
        tables.promotions,
        tables.redemptions,
    )
    data = materialize(data)
    split = propensity_train_test_split(data)
    return materialize(data.join(split, "household_key"))


def smote_balanced_training(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Training rows balanced with SMOTE (over 400, k 8, under 100); test rows never enter."""
    train = rows.filter(F.col("split") == "train")
    return smote(train, "household_key", "redeem", FEATURES, over=400, k=8, under=100, seed=seed)


def coefficient_table(fit: LogisticFit, spark: SparkSession) -> DataFrame:
    ex = fit.table.extra
    rows = [
        (*r, ex["null_deviance"], ex["residual_deviance"], ex["aic"]) for r in fit.table.rows()
    ]
    return spark.createDataFrame(
        rows,
        "term string, estimate double, std_error double, z_value double, p_value double, "
        "null_deviance double, residual_deviance double, aic double",
    )


def fit_redemption_model(balanced: DataFrame) -> LogisticFit:
    return fit_logistic(balanced, "redeem", FEATURES)


def score(rows: DataFrame, fit: LogisticFit, threshold: float = THRESHOLD) -> DataFrame:
    prob = logistic_probability(fit.coefficients)
    return rows.select("household_key", "split", "redeem", prob.alias("prob")).withColumn(
        "predicted", (F.col("prob") > F.lit(threshold)).cast("int")
    )


def redemption_propensity(tables: Tables, out_dir: str) -> DataFrame:
    """The whole redemption job; returns the scored test households.

    Writes under `out_dir`: model_table, balanced_training, coefficients,
    confusion_train, confusion_test, scored_test (Parquet) and
    scored_test_csv (CSV with a header and household_key).
    """
    spark = tables.spark
    rows = model_rows(tables)
    rows.write.mode("overwrite").parquet(f"{out_dir}/model_table")
    balanced = smote_balanced_training(rows)
    balanced.write.mode("overwrite").parquet(f"{out_dir}/balanced_training")
    balanced = spark.read.parquet(f"{out_dir}/balanced_training")
    fit = fit_redemption_model(balanced)
    coefficient_table(fit, spark).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    scored = materialize(score(rows, fit))
    for part in ("train", "test"):
        binary_report(
            spark, scored.filter(F.col("split") == part), "redeem", "predicted"
        ).write.mode("overwrite").parquet(f"{out_dir}/confusion_{part}")
    test = scored.filter(F.col("split") == "test").select(
        "household_key", "redeem", "prob", "predicted"
    )
    test.write.mode("overwrite").parquet(f"{out_dir}/scored_test")
    write_csv(test, f"{out_dir}/scored_test_csv")
    return spark.read.parquet(f"{out_dir}/scored_test")


def redemption_confusion_report(scored_test: DataFrame) -> DataFrame:
    """Confusion counts and accuracy statistics of the scored test households."""
    return binary_report(scored_test.sparkSession, scored_test, "redeem", "predicted")


def redemption_gain_table(scored_test: DataFrame, parts: int = 10) -> DataFrame:
    """How many redeemers are reached by mailing the most promising tenth, fifth and so on of the scored households.

    reached is the share of all redeemers in this and earlier tenths, lift
    that share against the share of households mailed.
    """
    ranked = with_row_id(scored_test.withColumn("_order", -F.col("prob")), ["_order", "household_key"], name="_rank")
    total = scored_test.count()
    tenth = F.expr(f"int((_rank * {parts} + {total} - 1) div {max(total, 1)})")
    table = ranked.groupBy(tenth.alias("tenth")).agg(
        F.count("*").alias("households"), F.sum("redeem").cast("bigint").alias("redeemers"), F.min("prob").alias("min_prob")
    )
    # One row a tenth.
    so_far = Window.orderBy("tenth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.partitionBy()
    reached = F.try_divide(F.sum("redeemers").over(so_far).cast("double"), F.sum("redeemers").over(everyone))
    mailed = F.sum("households").over(so_far) / F.sum("households").over(everyone)
    return table.select("*", reached.alias("reached"), (reached / mailed).alias("lift"))


def latest_behaviour(tables: Tables) -> DataFrame:
    """The cohort's features during the performance campaigns, as the model's during the observation campaigns."""
    return propensity_dataset(
        tables.basket_lines,
        tables.campaign_targets,
        tables.products,
        tables.promotions,
        tables.redemptions,
        windows=LATEST_WINDOWS,
        past=PERF_CAMPAIGNS,
    )


def propensity_feature_drift(tables: Tables) -> DataFrame:
    """How far each feature of the latest campaigns lies from those that the redemption model learned from."""
    then = propensity_dataset(tables.basket_lines, tables.campaign_targets, tables.products, tables.promotions, tables.redemptions)
    return distribution_distance(then, latest_behaviour(tables), FEATURES)


def next_campaign_propensity(tables: Tables, out_dir: str) -> DataFrame:
    """The campaign cohort ranked by its chance of redeeming in the next campaign.

    The model learns from the observation campaigns who redeems later; it is
    applied to the same households' behaviour in the later campaigns. Writes
    under `out_dir`: coefficients, ranked (Parquet) and ranked_csv (CSV with
    household_key).
    """
    spark = tables.spark
    fit = fit_redemption_model(materialize(smote_balanced_training(model_rows(tables))))
    coefficient_table(fit, spark).write.parquet(f"{out_dir}/coefficients")
    latest = latest_behaviour(tables)
    scored = latest.select("household_key", *FEATURES, logistic_probability(fit.coefficients).alias("prob"))
    ranked = with_row_id(scored.withColumn("_order", -F.col("prob")), ["_order", "household_key"], name="rank")
    ranked.select("household_key", *FEATURES, "prob", F.col("rank").cast("bigint").alias("rank")).write.parquet(f"{out_dir}/ranked")
    ranked = spark.read.parquet(f"{out_dir}/ranked")
    write_csv(ranked, f"{out_dir}/ranked_csv")
    return ranked


def model_accuracy_tests(ltv_test: DataFrame, redemption_test: DataFrame) -> DataFrame:
    """How sure the accuracy of the three LTV models and the redemption model is, on their test households."""
    tests = [(name, ltv_test, "ltv_seg", column, TIERS) for name, column in PREDICTIONS.items()]
    tests.append(("redemption", redemption_test, "redeem", "predicted", (1, 0)))
    rows = []
    for name, scored, actual, predicted, levels in tests:
        cells = confusion_cells(scored, actual, predicted, levels)
        matrix = [[cells.get((a, p), 0) for p in levels] for a in levels]
        rows.append((name, *accuracy_tests(matrix, corrected=len(levels) == 2)))
    return ltv_test.sparkSession.createDataFrame(
        rows,
        "model string, n bigint, accuracy double, ci_low double, ci_high double, "
        "no_information_rate double, p_accuracy double, mcnemar_p double",
    )


# --- runners -----------------------------------------------------------------


def run_smote_balanced_training(spark: SparkSession, base_dir: str) -> DataFrame:
    return smote_balanced_training(model_rows(Tables(spark, base_dir)))


def run_redemption_logistic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    balanced = materialize(run_smote_balanced_training(spark, base_dir))
    return coefficient_table(fit_redemption_model(balanced), spark)


def run_redemption_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    out = output_dir(spark, "redemption_propensity")
    return redemption_propensity(Tables(spark, base_dir), out)


def run_redemption_confusion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return redemption_confusion_report(run_redemption_propensity(spark, base_dir))


def run_next_campaign_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_campaign_propensity(Tables(spark, base_dir), output_dir(spark, "next_campaign_propensity"))


def run_model_accuracy_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_accuracy_tests(run_ltv_tier_prediction(spark, base_dir), run_redemption_propensity(spark, base_dir))


def run_redemption_gain_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return redemption_gain_table(run_redemption_propensity(spark, base_dir))


def run_propensity_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return propensity_feature_drift(Tables(spark, base_dir))
