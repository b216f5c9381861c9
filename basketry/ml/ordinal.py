"""Proportional-odds (ordinal logistic) regression.

    logit P(Y <= j | x) = zeta_j - x . beta,   j = 1 .. J-1,

with increasing cut points zeta and no intercept (McCullagh, "Regression
models for ordinal data", JRSS B 42(2), 1980). MLlib has no ordinal model.

Maximum likelihood by Newton's method. The training rows are first reduced
on Spark to their distinct (features, level) combinations with counts. Each
Newton step sums the likelihood, its gradient and its Hessian over that table
in one Spark job, so only these sums reach the driver, however many
combinations there are. Steps that lower the likelihood or disorder the cut
points are halved. Scoring is a column expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.ml.linear import estimable
from basketry.session import materialize


def _cdf(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


@dataclass
class OrdinalFit:
    """A fitted model; `features` leaves out those that are constant or collinear with earlier ones."""

    features: list[str]
    levels: list[str]
    cuts: np.ndarray
    beta: np.ndarray
    loglik: float
    gradient: np.ndarray
    std_errors: np.ndarray  # of the cut points, then of beta; from the observed information
    iterations: int
    converged: bool

    def probabilities(self) -> list[Column]:
        """One column per level: the fitted probability of that level."""
        eta = F.lit(0.0)
        for name, b in zip(self.features, self.beta):
            eta = eta + F.lit(float(b)) * F.col(name).cast("double")
        cum = [F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(float(z)) - eta))) for z in self.cuts]
        probs = [cum[0]]
        for j in range(1, len(cum)):
            probs.append(cum[j] - cum[j - 1])
        probs.append(F.lit(1.0) - cum[-1])
        return probs

    def predicted_level(self, probs: Sequence[Column]) -> Column:
        """The most probable level, ties to the lower level."""
        out = None
        for j, level in enumerate(self.levels):
            cond = None
            for i in range(len(self.levels)):
                if i == j:
                    continue
                term = probs[j] >= probs[i] if i > j else probs[j] > probs[i]
                cond = term if cond is None else (cond & term)
            cond = cond if cond is not None else F.lit(True)
            out = F.when(cond, F.lit(level)) if out is None else out.when(cond, F.lit(level))
        return out.otherwise(F.lit(self.levels[-1]))


def _loglik_parts(theta, x, y, w, n_cuts):
    n, p = x.shape
    cuts, beta = theta[:n_cuts], theta[n_cuts:]
    eta = x @ beta
    big = 1e300
    ext = np.concatenate([[-np.inf], cuts, [np.inf]])
    upper = ext[y + 1] - eta
    lower = ext[y] - eta
    fu = np.where(np.isinf(upper), np.where(upper > 0, 1.0, 0.0), _cdf(np.clip(upper, -big, big)))
    fl = np.where(np.isinf(lower), np.where(lower > 0, 1.0, 0.0), _cdf(np.clip(lower, -big, big)))
    prob = np.maximum(fu - fl, 1e-300)
    ll = float(np.sum(w * np.log(prob)))
    du = np.where(np.isinf(upper), 0.0, fu * (1 - fu))
    dl = np.where(np.isinf(lower), 0.0, fl * (1 - fl))
    d2u = du * (1 - 2 * fu)
    d2l = dl * (1 - 2 * fl)
    k = n_cuts + p
    a_vec = np.zeros((n, k))
    b_vec = np.zeros((n, k))
    rows = np.arange(n)
    has_u = y < n_cuts
    has_l = y > 0
    a_vec[rows[has_u], y[has_u]] = 1.0
    b_vec[rows[has_l], y[has_l] - 1] = 1.0
    a_vec[:, n_cuts:] = -x
    b_vec[:, n_cuts:] = -x
    first = (du[:, None] * a_vec - dl[:, None] * b_vec) / prob[:, None]
    grad = (w[:, None] * first).sum(axis=0)
    hess = np.zeros((k, k))
    wa = w * d2u / prob
    wb = w * d2l / prob
    hess += (a_vec * wa[:, None]).T @ a_vec
    hess -= (b_vec * wb[:, None]).T @ b_vec
    hess -= (first * w[:, None]).T @ first
    return ll, grad, hess


def _summed_parts(grouped: DataFrame, features: list[str], theta: np.ndarray, n_cuts: int):
    """Log-likelihood, gradient and Hessian at `theta`, summed over all rows of `grouped`."""
    k = len(theta)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + k + k * k)
        for pdf in batches:
            ll, grad, hess = _loglik_parts(
                theta,
                pdf[features].to_numpy(dtype=float),
                pdf["_y"].to_numpy(dtype=np.int64),
                pdf["_w"].to_numpy(dtype=float),
                n_cuts,
            )
            total += np.concatenate([[ll], grad, hess.ravel()])
        yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

    total = np.zeros(1 + k + k * k)
    parts = grouped.mapInPandas(partial, "place long, part double").groupBy("place").agg(F.sum("part").alias("v"))
    for r in parts.collect():
        total[r["place"]] = r["v"]
    return total[0], total[1 : k + 1], total[k + 1 :].reshape(k, k)


def fit_ordinal(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    levels: Sequence[str],
    max_iter: int = 100,
    tol: float = 1e-9,
) -> OrdinalFit:
    """Fit the proportional-odds model of `label` (ordered `levels`) on `features`.

    Rows with another label or a null feature are left out.
    """
    levels = list(levels)
    level_idx = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(label)) - 1
    known = (
        df.select(*[F.col(f).cast("double").alias(f) for f in features], level_idx.alias("_y"))
        .filter(F.col("_y") >= 0)
        .dropna()
    )
    features = estimable(known, features)
    grouped = materialize(known.groupBy(*features, "_y").agg(F.count("*").cast("double").alias("_w")))
    n_cuts = len(levels) - 1
    counts = np.zeros(len(levels))
    for r in grouped.groupBy("_y").agg(F.sum("_w").alias("n")).collect():
        counts[r["_y"]] = r["n"]
    if not counts.any():
        raise ValueError("no row to fit the ordinal model on")
    cum = np.clip(np.cumsum(counts)[:-1] / counts.sum(), 1e-6, 1 - 1e-6)
    theta = np.concatenate([np.log(cum / (1 - cum)), np.zeros(len(features))])
    ll, grad, hess = _summed_parts(grouped, features, theta, n_cuts)
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        slack = 1e-12 * max(1.0, abs(ll))  # sums differ in their last digits from run to run
        scale, better = 1.0, None
        while better is None and scale >= 1e-10:
            cand = theta - scale * step
            if np.all(np.diff(cand[:n_cuts]) > 0):
                parts = _summed_parts(grouped, features, cand, n_cuts)
                better = parts if parts[0] >= ll - slack else None
            if better is None:
                scale /= 2
        if better is None:
            break
        theta, (ll, grad, hess) = cand, better
        if np.max(np.abs(grad)) < tol * max(1.0, counts.sum()) or np.max(np.abs(scale * step)) < 1e-12:
            converged = True
            break
    variances = np.diag(np.linalg.pinv(-hess))
    std_errors = np.sqrt(np.where(variances > 0, variances, np.nan))
    return OrdinalFit(
        features, levels, theta[:n_cuts], theta[n_cuts:], ll, grad, std_errors, it, converged
    )
