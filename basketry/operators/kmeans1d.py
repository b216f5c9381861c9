"""Exact one-dimensional k-means.

Households are scored by splitting one measure into k groups of contiguous
value ranges that minimise the total squared deviation from the group
means. In one dimension the optimum is found exactly by dynamic
programming over the sorted distinct values (Wang and Song, "Ckmeans.1d.dp:
optimal k-means clustering in one dimension by dynamic programming", The R
Journal 3(2), 2011): with D[j][i] the least cost of putting the first i+1
values into j groups,

    D[j][i] = min_t  D[j-1][t] + cost(t+1 .. i),

and the best split point t is non-decreasing in i, so each layer is solved
by divide and conquer in O(n log n). Equal values always share a group, and
with fewer than k distinct values each value is its own group.

On Spark, the measure is first reduced to a histogram of distinct values
and their weights (one shuffle, partial aggregation map-side). Each group's
histogram is then solved in one task as long as it has at most
`local_limit` distinct values; groups larger than that are solved layer by
layer across the cluster by `basketry.operators.kmeans1d_dist`. Only the
k-1 break values and per-group summaries return to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LOCAL_LIMIT = 2_000_000


# --- the exact solver on one sorted histogram ---------------------------------


class _Prefix:
    """Weighted prefix sums of centred values; cost(a..b) in O(1)."""

    def __init__(self, x: np.ndarray, w: np.ndarray):
        mu = float(np.sum(w * x) / np.sum(w))
        xc = x - mu
        self.p0 = np.concatenate([[0.0], np.cumsum(w)])
        self.p1 = np.concatenate([[0.0], np.cumsum(w * xc)])
        self.p2 = np.concatenate([[0.0], np.cumsum(w * xc * xc)])

    def cost(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Squared deviation of values a..b (inclusive) about their mean."""
        ww = self.p0[b + 1] - self.p0[a]
        s = self.p1[b + 1] - self.p1[a]
        q = self.p2[b + 1] - self.p2[a]
        return np.maximum(q - s * s / ww, 0.0)


def solve_layer(
    prev: np.ndarray, j: int, n: int, cost, queries: tuple[int, int] | None = None,
    candidates: tuple[int, int] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One dynamic-programming layer by divide and conquer, all segments of a
    recursion depth evaluated together with array operations.

    For each query i in `queries` (default j-1 .. n-1) finds
    min over t in `candidates` (default j-2 .. i-1) of prev[t] + cost(t+1, i),
    taking the smallest t on ties (which keeps the best t non-decreasing).
    Returns (query indices, minima, best t).
    """
    qa, qb = queries if queries is not None else (j - 1, n - 1)
    ca, cb = candidates if candidates is not None else (j - 2, n - 2)
    n_q = qb - qa + 1
    out_d = np.full(n_q, np.inf)
    out_t = np.full(n_q, -1, dtype=np.int64)
    if n_q <= 0:
        return np.arange(qa, qb + 1), out_d, out_t
    lo_q = np.array([qa], dtype=np.int64)
    hi_q = np.array([qb], dtype=np.int64)
    lo_t = np.array([ca], dtype=np.int64)
    hi_t = np.array([cb], dtype=np.int64)
    while lo_q.size:
        mid = (lo_q + hi_q) // 2
        top = np.minimum(hi_t, mid - 1)
        cnt = np.maximum(top - lo_t + 1, 0)
        if np.any(cnt == 0):
            raise ValueError("empty candidate range; inputs violate t < i")
        offs = np.concatenate([[0], np.cumsum(cnt)[:-1]])
        seg = np.repeat(np.arange(mid.size), cnt)
        t = lo_t[seg] + (np.arange(int(cnt.sum())) - offs[seg])
        val = prev[t] + cost(t + 1, mid[seg])
        seg_min = np.minimum.reduceat(val, offs)
        hits = np.flatnonzero(val == seg_min[seg])
        _, first = np.unique(seg[hits], return_index=True)
        best = t[hits[first]]
        out_d[mid - qa] = seg_min
        out_t[mid - qa] = best
        left = lo_q <= mid - 1
        right = mid + 1 <= hi_q
        lo_q, hi_q, lo_t, hi_t = (
            np.concatenate([lo_q[left], mid[right] + 1]),
            np.concatenate([mid[left] - 1, hi_q[right]]),
            np.concatenate([lo_t[left], best[right]]),
            np.concatenate([best[left], hi_t[right]]),
        )
    return np.arange(qa, qb + 1), out_d, out_t


@dataclass
class GroupFit:
    """The optimal k-group partition of one measure."""

    k: int
    uppers: list[float]  # largest value of groups 1..k-1, ascending
    centres: list[float]
    sizes: list[float]
    withinss: list[float]
    totss: float
    curve: dict[int, float] = field(default_factory=dict)  # k -> least total within-group SS


def solve_histogram(
    values: np.ndarray, weights: np.ndarray, k: int, curve_k: int | None = None
) -> GroupFit:
    """Exact optimal partition of a weighted histogram into at most k contiguous groups."""
    order = np.argsort(values, kind="stable")
    x = np.asarray(values, dtype=np.float64)[order]
    w = np.asarray(weights, dtype=np.float64)[order]
    if x.size == 0:
        return GroupFit(0, [], [], [], [], 0.0, {})
    if np.any(np.diff(x) <= 0):
        raise ValueError("histogram values must be distinct")
    n = x.size
    kmax = max(k, curve_k or 0)
    layers = min(kmax, n)
    pre = _Prefix(x, w)
    idx = np.arange(n)
    d = [None, pre.cost(np.zeros(n, dtype=np.int64), idx)]
    opt: list[np.ndarray | None] = [None, None]
    for j in range(2, layers + 1):
        q, dj, tj = solve_layer(d[j - 1], j, n, pre.cost)
        full_d = np.full(n, np.inf)
        full_t = np.full(n, -1, dtype=np.int64)
        full_d[q] = dj
        full_t[q] = tj
        d.append(full_d)
        opt.append(full_t)
    kk = min(k, n)
    ends = [n - 1]
    for j in range(kk, 1, -1):
        ends.append(int(opt[j][ends[-1]]))
    ends = ends[::-1]  # last index of each group, ascending
    starts = [0] + [e + 1 for e in ends[:-1]]
    centres, sizes, withinss = [], [], []
    for a, b in zip(starts, ends):
        xs, ws = x[a : b + 1], w[a : b + 1]
        c = float(np.sum(ws * xs) / np.sum(ws))
        centres.append(c)
        sizes.append(float(np.sum(ws)))
        withinss.append(float(np.sum(ws * (xs - c) ** 2)))
    mean = float(np.sum(w * x) / np.sum(w))
    totss = float(np.sum(w * (x - mean) ** 2))
    curve = {}
    if curve_k:
        for kc in range(1, curve_k + 1):
            curve[kc] = float(d[kc][n - 1]) if kc <= n else 0.0
        curve[1] = totss
    return GroupFit(kk, [float(x[e]) for e in ends[:-1]], centres, sizes, withinss, totss, curve)


# --- Spark front end ------------------------------------------------------------

_RESULT_SCHEMA = (
    "grp string, kind string, idx int, upper double, centre double, size double, ss double"
)


def _fit_to_rows(grp: str, fit: GroupFit) -> list[tuple]:
    rows = []
    for i in range(fit.k):
        upper = fit.uppers[i] if i < fit.k - 1 else None
        rows.append((grp, "group", i + 1, upper, fit.centres[i], fit.sizes[i], fit.withinss[i]))
    rows.append((grp, "total", 0, None, None, float(sum(fit.sizes)), fit.totss))
    for kc, wss in fit.curve.items():
        rows.append((grp, "curve", kc, None, None, None, wss))
    return rows


def _rows_to_fits(rows) -> dict[str, GroupFit]:
    fits: dict[str, GroupFit] = {}
    by_grp: dict[str, list] = {}
    for r in rows:
        by_grp.setdefault(r["grp"], []).append(r)
    for grp, rs in by_grp.items():
        groups = sorted((r for r in rs if r["kind"] == "group"), key=lambda r: r["idx"])
        total = [r for r in rs if r["kind"] == "total"]
        curve = {r["idx"]: r["ss"] for r in rs if r["kind"] == "curve"}
        fits[grp] = GroupFit(
            k=len(groups),
            uppers=[r["upper"] for r in groups[:-1]],
            centres=[r["centre"] for r in groups],
            sizes=[r["size"] for r in groups],
            withinss=[r["ss"] for r in groups],
            totss=total[0]["ss"] if total else 0.0,
            curve=curve,
        )
    return fits


def histogram(df: DataFrame, value_col: str, group_col: str | None = None) -> DataFrame:
    """(grp, value, weight): distinct values of `value_col` (as double) and their counts."""
    grp = F.col(group_col).cast("string") if group_col else F.lit("all")
    return (
        df.select(grp.alias("grp"), F.col(value_col).cast("double").alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("grp", "value")
        .agg(F.count("*").cast("double").alias("weight"))
    )


def fit_kmeans_1d(
    df: DataFrame,
    value_col: str,
    group_col: str | None = None,
    k: int = 4,
    curve_k: int | None = None,
    local_limit: int = DEFAULT_LOCAL_LIMIT,
) -> dict[str, GroupFit]:
    """Optimal k-group partition of `value_col`, separately for each `group_col` value.

    Returns, per group, the break values, group centres, sizes and
    within-group sums of squares, plus the least total within-group sum of
    squares for every k up to `curve_k` (the elbow curve) when asked.
    """
    hist = histogram(df, value_col, group_col)
    counts = {r["grp"]: r["n"] for r in hist.groupBy("grp").agg(F.count("*").alias("n")).collect()}
    small = [g for g, n in counts.items() if n <= local_limit]
    large = [g for g, n in counts.items() if n > local_limit]
    fits: dict[str, GroupFit] = {}
    if small:

        def solve(pdf: pd.DataFrame) -> pd.DataFrame:
            grp = str(pdf["grp"].iloc[0])
            fit = solve_histogram(pdf["value"].to_numpy(), pdf["weight"].to_numpy(), k, curve_k)
            return pd.DataFrame(
                _fit_to_rows(grp, fit),
                columns=["grp", "kind", "idx", "upper", "centre", "size", "ss"],
            )

        solved = (
            hist.filter(F.col("grp").isin(small)).groupBy("grp").applyInPandas(solve, _RESULT_SCHEMA)
        )
        fits.update(_rows_to_fits([r.asDict() for r in solved.collect()]))
    if large:
        from basketry.operators.kmeans1d_dist import fit_large_group

        for g in large:
            fits[g] = fit_large_group(hist.filter(F.col("grp") == g), k, curve_k, local_limit)
    return fits


def group_index(col: Column, fit: GroupFit) -> Column:
    """1-based index of the group (ascending by value) that each value falls in."""
    if fit.k <= 1:
        return F.lit(1)
    v = col.cast("double")
    out = F.when(v <= F.lit(fit.uppers[0]), F.lit(1))
    for i, upper in enumerate(fit.uppers[1:], start=2):
        out = out.when(v <= F.lit(upper), F.lit(i))
    return out.otherwise(F.lit(fit.k))


def ranked_score(col: Column, fit: GroupFit, reverse: bool = False) -> Column:
    """Score 1..k by group mean; `reverse` gives the lowest values the highest score."""
    idx = group_index(col, fit)
    return (F.lit(fit.k + 1) - idx) if reverse else idx
