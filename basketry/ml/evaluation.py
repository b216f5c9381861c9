"""Confusion matrices and accuracy statistics.

Counts are aggregated on Spark; the statistics are arithmetic on the few
resulting cells. Orientation: `actual` is the reference, `predicted` the
prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion_cells(
    df: DataFrame, actual: str, predicted: str, levels: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, int]:
    """{(*by, actual, predicted): count} over every level pair, zeros included."""
    rows = df.groupBy(*by, actual, predicted).agg(F.count("*").alias("n")).collect()
    cells = {tuple(r[c] for c in (*by, actual, predicted)): int(r["n"]) for r in rows}
    return cells


def kappa_accuracy(matrix: list[list[int]]) -> tuple[float | None, float | None]:
    """(accuracy, Cohen's kappa) of a square matrix indexed [actual][predicted]."""
    n = sum(sum(r) for r in matrix)
    if n == 0:
        return None, None
    k = len(matrix)
    po = sum(matrix[i][i] for i in range(k)) / n
    rows = [sum(matrix[i]) for i in range(k)]
    cols = [sum(matrix[i][j] for i in range(k)) for j in range(k)]
    pe = sum(rows[i] * cols[i] for i in range(k)) / (n * n)
    kappa = (po - pe) / (1 - pe) if pe != 1 else None
    return po, kappa


def multiclass_report(
    spark: SparkSession,
    df: DataFrame,
    actual: str,
    predicted_cols: dict[str, str],
    levels: Sequence[str],
) -> DataFrame:
    """Long confusion table per model: (model, actual, predicted, n, accuracy, kappa).

    All level pairs are present for each model, zero cells kept.
    """
    stacked = df.select(
        actual,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("model"), F.col(c).alias("predicted"))
                    for m, c in predicted_cols.items()
                ]
            )
        ).alias("r"),
    ).select(F.col(actual).alias("actual"), "r.model", "r.predicted")
    cells = confusion_cells(stacked, "actual", "predicted", levels, by=("model",))
    rows = []
    for model in predicted_cols:
        matrix = [[cells.get((model, a, p), 0) for p in levels] for a in levels]
        acc, kappa = kappa_accuracy(matrix)
        for i, a in enumerate(levels):
            for j, p in enumerate(levels):
                rows.append((model, a, p, matrix[i][j], acc, kappa))
    return spark.createDataFrame(
        rows,
        "model string, actual string, predicted string, n bigint, accuracy double, kappa double",
    )


BINARY_METRICS = (
    "tp",
    "fn",
    "fp",
    "tn",
    "accuracy",
    "kappa",
    "sensitivity",
    "specificity",
    "pos_pred_value",
    "neg_pred_value",
    "prevalence",
    "detection_rate",
    "detection_prevalence",
    "balanced_accuracy",
    "f1",
    "no_information_rate",
)


def _div(a: float, b: float) -> float | None:
    return a / b if b else None


def binary_metrics(tp: int, fn: int, fp: int, tn: int) -> dict[str, float | None]:
    """Standard statistics of a 2x2 confusion matrix, positive class first."""
    n = tp + fn + fp + tn
    sens = _div(tp, tp + fn)
    spec = _div(tn, tn + fp)
    ppv = _div(tp, tp + fp)
    npv = _div(tn, tn + fn)
    acc, kappa = kappa_accuracy([[tp, fn], [fp, tn]])
    f1 = _div(2 * ppv * sens, ppv + sens) if ppv is not None and sens is not None else None
    bal = (sens + spec) / 2 if sens is not None and spec is not None else None
    return {
        "tp": float(tp),
        "fn": float(fn),
        "fp": float(fp),
        "tn": float(tn),
        "accuracy": acc,
        "kappa": kappa,
        "sensitivity": sens,
        "specificity": spec,
        "pos_pred_value": ppv,
        "neg_pred_value": npv,
        "prevalence": _div(tp + fn, n),
        "detection_rate": _div(tp, n),
        "detection_prevalence": _div(tp + fp, n),
        "balanced_accuracy": bal,
        "f1": f1,
        "no_information_rate": _div(max(tp + fn, fp + tn), n),
    }


def binary_report(
    spark: SparkSession, df: DataFrame, actual: str, predicted: str, positive=1
) -> DataFrame:
    """(metric, value) rows for a binary classifier, counted in one aggregation."""
    a = F.col(actual) == F.lit(positive)
    p = F.col(predicted) == F.lit(positive)
    row = df.agg(
        F.count_if(a & p).alias("tp"),
        F.count_if(a & ~p).alias("fn"),
        F.count_if(~a & p).alias("fp"),
        F.count_if(~a & ~p).alias("tn"),
    ).first()
    stats = binary_metrics(row["tp"], row["fn"], row["fp"], row["tn"])
    return spark.createDataFrame([(m, stats[m]) for m in BINARY_METRICS], "metric string, value double")
