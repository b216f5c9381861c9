"""Predicting a household's later LTV tier from its early RFM scores.

The LTV model table is split once (seeded, 75/25, exact in size) and three
model families are fitted on the training households only, each from the
three feature-period scores:

* a proportional-odds model (`basketry.ml.ordinal`);
* a random forest classifier, 500 unpruned trees trying one feature per
  split on bootstrap samples (`basketry.ml.forest`);
* two rounds of squared-error gradient-boosted regression trees on the tier
  coded 1-3, learning rate 0.3, depth 6 (MLlib), rounded back to a tier.

`ltv_tier_prediction` is the whole job: it writes the model table, the
coefficient summaries, a confusion report per model for training and test
households, and the scored test households as CSV.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.ml.evaluation import binary_metrics, multiclass_report
from basketry.ml.forest import forest_answers
from basketry.ml.linear import fit_ols
from basketry.ml.ordinal import OrdinalFit, fit_ordinal
from basketry.plans.households import lines_in_weeks
from basketry.plans.ltv import SCORES, TIERS, ltv_dataset, ltv_train_test_split
from basketry.plans.rfm import household_rfm_scores
from basketry.session import materialize, output_dir
from basketry.sources.readers import Tables, write_csv

FOREST_TREES = 500
BOOST_ROUNDS = 2
BOOST_RATE = 0.3
BOOST_DEPTH = 6
SEED = 234
# Order of the scores in the ordinal model: of two collinear ones, the earlier is kept.
ORDINAL_SCORES = ("freq_score", "rec_score", "mon_score")
LATEST_WEEKS = (53, 102)
CLASS_RATES = (
    "sensitivity",
    "specificity",
    "pos_pred_value",
    "neg_pred_value",
    "f1",
    "prevalence",
    "detection_rate",
    "detection_prevalence",
    "balanced_accuracy",
)
PREDICTIONS = {"ordinal": "pred_ordinal", "forest": "pred_forest", "boosted": "pred_boosted"}


def _tier_code(col):
    """'Low LTV' -> 1, 'Med LTV' -> 2, 'High LTV' -> 3."""
    return F.array_position(F.array(*[F.lit(t) for t in TIERS]), col).cast("int")


def _tier_name(code_col):
    return F.element_at(F.array(*[F.lit(t) for t in TIERS]), code_col.cast("int"))


def model_rows(lines: DataFrame) -> DataFrame:
    """The LTV model table with each household's split, computed once."""
    data = ltv_dataset(lines)
    split = ltv_train_test_split(data)
    return materialize(
        data.join(split, "household_key").select(
            "household_key", "split", *SCORES, "ltv", "ltv_seg"
        )
    )


def ordinal_predictions(rows: DataFrame) -> tuple[DataFrame, OrdinalFit]:
    fit = fit_ordinal(rows.filter(F.col("split") == "train"), "ltv_seg", ORDINAL_SCORES, TIERS)
    return _with_tier_odds(rows, fit, "household_key", "split", "ltv_seg"), fit


def _with_tier_odds(rows: DataFrame, fit: OrdinalFit, *keep: str) -> DataFrame:
    """The kept columns, each tier's probability and the most probable tier."""
    names = ("p_low", "p_med", "p_high")
    scored = rows.select(*keep, *[p.alias(n) for p, n in zip(fit.probabilities(), names)])
    return scored.withColumn("predicted", fit.predicted_level([F.col(n) for n in names]))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(SCORES), outputCol="features").transform(
        rows.select("household_key", "split", "ltv_seg", *[F.col(s).cast("double").alias(s) for s in SCORES])
    ).withColumn("label", (_tier_code(F.col("ltv_seg")) - 1).cast("double"))


def forest_predictions(rows: DataFrame, num_trees: int = FOREST_TREES, seed: int = SEED) -> DataFrame:
    """Every household's tier by a forest fitted on all training households."""
    train = rows.filter(F.col("split") == "train")
    answers = forest_answers(train, rows, SCORES, "ltv_seg", TIERS, num_trees, seed)
    # At most one row for each combination of scores.
    return rows.join(F.broadcast(answers), list(SCORES)).select("household_key", "split", "ltv_seg", "predicted")


def boosted_predictions(
    rows: DataFrame,
    rounds: int = BOOST_ROUNDS,
    rate: float = BOOST_RATE,
    depth: int = BOOST_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Squared-error boosting from the training mean: each tree fits what is left and adds `rate` of it."""
    data = _assembled(rows).withColumn("target", _tier_code(F.col("ltv_seg")).cast("double"))
    start = data.filter(F.col("split") == "train").agg(F.avg("target")).first()[0] or 0.0
    scored = data.withColumn("score", F.lit(float(start)))
    for _ in range(rounds):
        scored = scored.withColumn("residual", F.col("target") - F.col("score"))
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="residual", maxDepth=depth, seed=seed)
        fitted = tree.fit(scored.filter(F.col("split") == "train"))
        scored = fitted.transform(scored).withColumn("score", F.col("score") + rate * F.col("prediction"))
        scored = scored.drop("residual", "prediction")
    code = F.least(F.greatest(F.bround(F.col("score"), 0), F.lit(1.0)), F.lit(3.0))
    return scored.select(
        "household_key", "split", "ltv_seg", "score", _tier_name(code).alias("predicted")
    )


def ltv_tier_ordinal_logit(lines: DataFrame) -> DataFrame:
    return ordinal_predictions(model_rows(lines))[0]


def ltv_tier_random_forest(lines: DataFrame) -> DataFrame:
    return forest_predictions(model_rows(lines))


def ltv_tier_boosted_trees(lines: DataFrame) -> DataFrame:
    return boosted_predictions(model_rows(lines))


def ltv_linear_regression(dataset: DataFrame) -> DataFrame:
    """OLS of ltv on the three scores over the whole model table, with fit statistics."""
    table, _ = fit_ols(dataset, "ltv", ["rec_score", "freq_score", "mon_score"])
    r2, adj = table.extra["r_squared"], table.extra["adj_r_squared"]
    rows = [(*r, r2, adj) for r in table.rows()]
    return dataset.sparkSession.createDataFrame(
        rows,
        "term string, estimate double, std_error double, t_value double, p_value double, "
        "r_squared double, adj_r_squared double",
    )


def ordinal_coefficients(spark: SparkSession, fit: OrdinalFit) -> DataFrame:
    """Coefficients and cut points with standard errors, and the fit's deviance and AIC on every row.

    Scores that could not be estimated have nulls.
    """
    cuts = [f"{low}|{high}" for low, high in zip(TIERS, TIERS[1:])]
    found = dict(zip([*cuts, *fit.features], zip([*fit.cuts, *fit.beta], fit.std_errors)))
    deviance = -2 * float(fit.loglik)
    rows = []
    for term in (*ORDINAL_SCORES, *cuts):
        value, error = map(float, found.get(term, (math.nan, math.nan)))
        figures = [None if math.isnan(v) else v for v in (value, error, value / error if error else math.nan)]
        rows.append((term, *figures, deviance, deviance + 2 * len(found)))
    return spark.createDataFrame(
        rows,
        "term string, estimate double, std_error double, t_value double, residual_deviance double, aic double",
    )


def all_predictions(rows: DataFrame) -> tuple[DataFrame, OrdinalFit]:
    """Each household's tier by all three models, written once, and the ordinal fit."""
    ordinal, fit = ordinal_predictions(rows)
    combined = ordinal.select("household_key", "split", "ltv_seg", F.col("predicted").alias("pred_ordinal"))
    for name, made in (("forest", forest_predictions(rows)), ("boosted", boosted_predictions(rows))):
        combined = combined.join(made.select("household_key", F.col("predicted").alias(PREDICTIONS[name])), "household_key")
    return materialize(combined), fit


def ltv_tier_prediction(lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole LTV job; returns the test households with each model's predicted tier.

    Writes under `out_dir`: model_table, ordinal_summary, linear_summary,
    confusion_train and confusion_test (one report per model), scored_test
    (Parquet) and scored_test_csv (CSV with household_key).
    """
    spark = lines.sparkSession
    rows = model_rows(lines)
    rows.write.mode("overwrite").parquet(f"{out_dir}/model_table")
    combined, fit = all_predictions(rows)
    ordinal_coefficients(spark, fit).write.mode("overwrite").parquet(f"{out_dir}/ordinal_summary")
    ltv_linear_regression(ltv_dataset_from_rows(rows)).write.mode("overwrite").parquet(
        f"{out_dir}/linear_summary"
    )
    for part in ("train", "test"):
        multiclass_report(
            spark, combined.filter(F.col("split") == part), "ltv_seg", PREDICTIONS, TIERS
        ).write.mode("overwrite").parquet(f"{out_dir}/confusion_{part}")
    test = combined.filter(F.col("split") == "test").select(
        "household_key", "ltv_seg", "pred_ordinal", "pred_forest", "pred_boosted"
    )
    test.write.mode("overwrite").parquet(f"{out_dir}/scored_test")
    write_csv(test, f"{out_dir}/scored_test_csv")
    return spark.read.parquet(f"{out_dir}/scored_test")


def ltv_dataset_from_rows(rows: DataFrame) -> DataFrame:
    return rows.select("household_key", *SCORES, "ltv")


def ltv_confusion_report(predictions: DataFrame) -> DataFrame:
    """Three-class confusion table, accuracy and kappa of each model on the given rows."""
    return multiclass_report(predictions.sparkSession, predictions, "ltv_seg", PREDICTIONS, TIERS)


def ltv_class_statistics(predictions: DataFrame) -> DataFrame:
    """Per model, split and tier: the tier against the other two, in counts and rates."""
    counted = predictions.groupBy("split", "ltv_seg", *PREDICTIONS.values()).agg(F.count("*").alias("n")).collect()
    rows = []
    for model, column in PREDICTIONS.items():
        for split in ("train", "test"):
            own = [r for r in counted if r["split"] == split]
            for tier in TIERS:
                cell = {
                    (a, p): sum(r["n"] for r in own if ((r["ltv_seg"] == tier), (r[column] == tier)) == (a, p))
                    for a in (True, False)
                    for p in (True, False)
                }
                stats = binary_metrics(cell[True, True], cell[True, False], cell[False, True], cell[False, False])
                rows.append((model, split, tier, *[int(stats[c]) for c in ("tp", "fn", "fp", "tn")], *[stats[c] for c in CLASS_RATES]))
    counts = "tp bigint, fn bigint, fp bigint, tn bigint"
    rates = ", ".join(f"{c} double" for c in CLASS_RATES)
    return predictions.sparkSession.createDataFrame(rows, f"model string, split string, level string, {counts}, {rates}")


def ltv_tier_forecast(lines: DataFrame, out_dir: str) -> DataFrame:
    """Each current household's next LTV tier, from the scores of its latest 50 weeks.

    The ordinal model learns from every past household how early scores lead
    to later value. Writes under `out_dir`: coefficients, forecast (Parquet)
    and forecast_csv (CSV with household_key).
    """
    spark = lines.sparkSession
    fit = fit_ordinal(ltv_dataset(lines), "ltv_seg", ORDINAL_SCORES, TIERS)
    ordinal_coefficients(spark, fit).write.parquet(f"{out_dir}/coefficients")
    latest = household_rfm_scores(lines_in_weeks(lines, LATEST_WEEKS))
    _with_tier_odds(latest, fit, "household_key", *SCORES).write.parquet(f"{out_dir}/forecast")
    forecast = spark.read.parquet(f"{out_dir}/forecast")
    write_csv(forecast, f"{out_dir}/forecast_csv")
    return forecast


# --- runners -----------------------------------------------------------------


def run_ltv_tier_ordinal_logit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_tier_ordinal_logit(Tables(spark, base_dir).basket_lines)


def run_ltv_tier_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_tier_random_forest(Tables(spark, base_dir).basket_lines)


def run_ltv_tier_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_tier_boosted_trees(Tables(spark, base_dir).basket_lines)


def run_ltv_linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_linear_regression(ltv_dataset(Tables(spark, base_dir).basket_lines))


def run_ltv_tier_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    out = output_dir(spark, "ltv_tier_prediction")
    return ltv_tier_prediction(Tables(spark, base_dir).basket_lines, out)


def run_ltv_confusion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_confusion_report(run_ltv_tier_prediction(spark, base_dir))


def run_ltv_class_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_class_statistics(all_predictions(model_rows(Tables(spark, base_dir).basket_lines))[0])


def run_ltv_ordinal_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordinal_coefficients(spark, ordinal_predictions(model_rows(Tables(spark, base_dir).basket_lines))[1])


def run_ltv_tier_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_tier_forecast(Tables(spark, base_dir).basket_lines, output_dir(spark, "ltv_tier_forecast"))
