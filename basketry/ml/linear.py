"""Least-squares and logistic regression with coefficient tables.

Both fit on Spark with MLlib (normal-equation least squares and
iteratively reweighted least squares for the binomial model); only the
coefficient table returns to the driver.

Features that are constant, or exact linear combinations of earlier ones,
cannot be estimated. As in the usual statistical packages they are
reported with null coefficients and left out of the fit; they are found
from the feature covariance matrix, which is one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALIAS_TOL = 1e-7
INTERCEPT = "(Intercept)"


def covariance(df: DataFrame, names: Sequence[str]) -> np.ndarray:
    """Sample covariance matrix of `names`, one aggregation."""
    names = list(names)
    aggs = []
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            aggs.append(
                F.covar_samp(F.col(a).cast("double"), F.col(names[j]).cast("double")).alias(
                    f"c_{i}_{j}"
                )
            )
    row = df.agg(*aggs).first() if aggs else None
    cov = np.zeros((len(names), len(names)))
    for i in range(len(names)):
        for j in range(i, len(names)):
            v = row[f"c_{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None or np.isnan(v) else v
    return cov


def estimable(df: DataFrame, features: Sequence[str], tol: float = ALIAS_TOL) -> list[str]:
    """Features in order, dropping each that is constant or collinear with those kept."""
    features = list(features)
    cov = covariance(df, features)
    kept: list[int] = []
    for j in range(len(features)):
        var = cov[j, j]
        if var <= 0:
            continue
        if kept:
            sub = cov[np.ix_(kept, kept)]
            cross = cov[kept, j]
            resid = var - cross @ np.linalg.solve(sub, cross)
        else:
            resid = var
        if resid > tol * var:
            kept.append(j)
    return [features[i] for i in kept]


@dataclass
class CoefficientTable:
    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    statistic: list[float | None]
    p_value: list[float | None]
    extra: dict[str, float]

    def rows(self) -> list[tuple]:
        return [
            (t, e, s, z, p)
            for t, e, s, z, p in zip(
                self.terms, self.estimate, self.std_error, self.statistic, self.p_value
            )
        ]


def _as_float(v) -> float | None:
    return None if v is None or not np.isfinite(v) else float(v)


def _table(
    features: list[str], kept: list[str], coefs, ses, stats, pvals, extra
) -> CoefficientTable:
    """Map MLlib's arrays (features first, intercept last) to a table in term order."""
    by_name = {INTERCEPT: (coefs[-1], ses[-1], stats[-1], pvals[-1])}
    for i, name in enumerate(kept):
        by_name[name] = (coefs[i], ses[i], stats[i], pvals[i])
    terms = [INTERCEPT, *features]
    cols = [by_name.get(t, (None, None, None, None)) for t in terms]
    return CoefficientTable(
        terms,
        [_as_float(c[0]) for c in cols],
        [_as_float(c[1]) for c in cols],
        [_as_float(c[2]) for c in cols],
        [_as_float(c[3]) for c in cols],
        extra,
    )


def fit_ols(df: DataFrame, label: str, features: Sequence[str]) -> tuple[CoefficientTable, object]:
    """Ordinary least squares with intercept; classical standard errors, t and p values."""
    features = list(features)
    kept = estimable(df, features)
    data = df.select(F.col(label).cast("double").alias("_y"), *[F.col(f).cast("double") for f in features])
    if not kept:
        row = data.agg(F.count("_y").alias("n"), F.avg("_y").alias("m"), F.stddev_samp("_y").alias("s")).first()
        se = row["s"] / np.sqrt(row["n"]) if row["s"] is not None else None
        t = row["m"] / se if se else None
        table = _table(features, [], [row["m"]], [se], [t], [None], {"r_squared": 0.0, "adj_r_squared": 0.0})
        return table, None
    assembled = VectorAssembler(inputCols=kept, outputCol="_x").transform(data)
    model = LinearRegression(
        featuresCol="_x", labelCol="_y", solver="normal", regParam=0.0, fitIntercept=True,
        standardization=False,
    ).fit(assembled)
    s = model.summary
    coefs = [*model.coefficients.toArray().tolist(), model.intercept]
    table = _table(
        features, kept, coefs, s.coefficientStandardErrors, s.tValues, s.pValues,
        {"r_squared": s.r2, "adj_r_squared": s.r2adj},
    )
    return table, model


@dataclass
class LogisticFit:
    table: CoefficientTable
    kept: list[str]
    coefficients: dict[str, float]  # includes INTERCEPT


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str], max_iter: int = 100, tol: float = 1e-10
) -> LogisticFit:
    """Unpenalised binomial regression with a logit link and an intercept."""
    features = list(features)
    kept = estimable(df, features)
    data = df.select(F.col(label).cast("double").alias("_y"), *[F.col(f).cast("double") for f in features])
    if kept:
        data = VectorAssembler(inputCols=kept, outputCol="_x").transform(data)
    else:
        data = data.withColumn("_x", F.lit(None))
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_x", labelCol="_y", maxIter=max_iter,
        tol=tol, regParam=0.0, fitIntercept=True,
    )
    model = glr.fit(data)
    s = model.summary
    coefs = [*model.coefficients.toArray().tolist(), model.intercept]
    table = _table(
        features, kept, coefs, s.coefficientStandardErrors, s.tValues, s.pValues,
        {"null_deviance": s.nullDeviance, "residual_deviance": s.deviance, "aic": s.aic},
    )
    coef_map = {INTERCEPT: float(model.intercept)}
    coef_map.update({f: float(c) for f, c in zip(kept, model.coefficients.toArray())})
    return LogisticFit(table, kept, coef_map)


def logistic_probability(coefficients: dict[str, float]):
    """Column expression of the fitted probability, for scoring on Spark."""
    eta = F.lit(coefficients[INTERCEPT])
    for name, b in coefficients.items():
        if name != INTERCEPT:
            eta = eta + F.lit(b) * F.col(name).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
