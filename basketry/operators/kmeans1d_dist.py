"""Exact one-dimensional k-means for measures with too many distinct values for one task.

Same optimum as `basketry.operators.kmeans1d.solve_histogram`, computed
layer by layer on the cluster. The sorted histogram is numbered 0..n-1
without a single partition and carries weighted prefix sums c0, c1, c2 (of
the weight, the centred value and its square), so the cost of any run of
values is an O(1) expression of two rows.

Each dynamic-programming layer D[j][i] = min_t D[j-1][t] + cost(t+1 .. i) is
solved by the same divide and conquer as the in-task solver: the best split
point of a middle query bounds the candidates of the queries on either side.
While a query interval plus its candidate range holds more than
`local_limit` rows, the split point of its middle query is found by one
Spark aggregate (all such intervals of a round in the same pass). Once an
interval is small enough it is solved in one pandas task, many intervals in
parallel. Every layer is written to the checkpoint folder, so a lost
executor costs at most one layer.

Rows reach an interval through an equi-join on fixed-width index buckets
(each interval lists the few buckets its range touches), never through a
nested-loop range join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.kmeans1d import GroupFit, solve_layer
from basketry.operators.ordering import with_row_id
from basketry.session import materialize

_LAYER_SCHEMA = "idx long, c0 double, c1 double, c2 double, d double, t long"


def _cost(c0a, c1a, c2a, c0b, c1b, c2b):
    """Squared deviation of values t+1..i about their mean, from inclusive prefix sums at t and i."""
    ww = c0b - c0a
    s = c1b - c1a
    return F.greatest(c2b - c2a - s * s / ww, F.lit(0.0))


def prefix_table(hist: DataFrame, width: int) -> tuple[DataFrame, int, float]:
    """(idx, bucket, x, w, c0, c1, c2), its row count and the weighted mean.

    The sorted histogram with inclusive prefix sums. Values are centred on
    the weighted mean first, as the in-task solver does, to keep the sums of
    squares accurate.
    """
    tot = hist.agg(F.sum("weight").alias("sw"), F.sum(F.col("weight") * F.col("value")).alias("swx")).first()
    mu = float(tot["swx"] / tot["sw"]) if tot["sw"] else 0.0
    numbered = with_row_id(hist.select("value", "weight"), ["value"], name="_rid")
    base = (
        numbered.select(
            (F.col("_rid") - 1).alias("idx"),
            F.col("value").alias("x"),
            F.col("weight").alias("w"),
            (F.col("value") - F.lit(mu)).alias("xc"),
        )
        .withColumn("bucket", F.floor(F.col("idx") / F.lit(width)).cast("long"))
    )
    base = materialize(base)  # numbered once, read by both passes below
    running = Window.partitionBy("bucket").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    within = base.select(
        "idx", "bucket", "x", "w",
        F.sum("w").over(running).alias("r0"),
        F.sum(F.col("w") * F.col("xc")).over(running).alias("r1"),
        F.sum(F.col("w") * F.col("xc") * F.col("xc")).over(running).alias("r2"),
    )
    # One row per bucket (n / width of them), so the ordered window and the
    # broadcast below stay small.
    totals = base.groupBy("bucket").agg(
        F.sum("w").alias("b0"),
        F.sum(F.col("w") * F.col("xc")).alias("b1"),
        F.sum(F.col("w") * F.col("xc") * F.col("xc")).alias("b2"),
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "bucket",
        *[F.coalesce(F.sum(f"b{i}").over(before), F.lit(0.0)).alias(f"o{i}") for i in range(3)],
    )
    table = within.join(F.broadcast(offsets), "bucket").select(
        "idx", "bucket", "x", "w",
        *[(F.col(f"o{i}") + F.col(f"r{i}")).alias(f"c{i}") for i in range(3)],
    )
    table = materialize(table)
    return table, table.count(), mu


def _bucketed(layer: DataFrame, width: int) -> DataFrame:
    return layer.withColumn("bucket", F.floor(F.col("idx") / F.lit(width)).cast("long"))


def _ranges(spark, ranges: list[tuple[int, int, int]], width: int, extra: dict[str, list] | None = None):
    """Broadcastable (rid, lo, hi, bucket, ...) rows: each inclusive index range and the buckets it touches."""
    rows = []
    for pos, (rid, lo, hi) in enumerate(ranges):
        more = tuple(v[pos] for v in extra.values()) if extra else ()
        for b in range(lo // width, hi // width + 1):
            rows.append((rid, lo, hi, b) + more)
    cols = ["rid", "lo", "hi", "bucket"] + (list(extra) if extra else [])
    return F.broadcast(spark.createDataFrame(rows, cols))


def _in_ranges(layer: DataFrame, spark, ranges, width: int, extra=None) -> DataFrame:
    """Rows of `layer` inside each range, tagged with the range id."""
    tab = _ranges(spark, ranges, width, extra)
    return (
        _bucketed(layer, width)
        .join(tab, "bucket")
        .filter(F.col("idx").between(F.col("lo"), F.col("hi")))
        .drop("bucket", "lo", "hi")
    )


def _split_points(prev: DataFrame, mids: list[tuple[int, int, int, int]], width: int) -> dict[int, tuple[float, int]]:
    """For each (rid, mid, tlo, thi): min over t in tlo..thi of D[t] + cost(t+1 .. mid), smallest t on ties."""
    spark = prev.sparkSession
    at_mid = {
        r["idx"]: (r["c0"], r["c1"], r["c2"])
        for r in prev.filter(F.col("idx").isin([m[1] for m in mids])).select("idx", "c0", "c1", "c2").collect()
    }
    extra = {
        "m0": [at_mid[m[1]][0] for m in mids],
        "m1": [at_mid[m[1]][1] for m in mids],
        "m2": [at_mid[m[1]][2] for m in mids],
    }
    rows = _in_ranges(prev, spark, [(m[0], m[2], m[3]) for m in mids], width, extra)
    val = F.col("d") + _cost(F.col("c0"), F.col("c1"), F.col("c2"), F.col("m0"), F.col("m1"), F.col("m2"))
    best = rows.groupBy("rid").agg(F.min(F.struct(val.alias("v"), F.col("idx").alias("t"))).alias("b"))
    return {r["rid"]: (r["b"]["v"], r["b"]["t"]) for r in best.collect()}


def _solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """One query interval and its candidate range, solved in this task."""
    cand = pdf[pdf["role"] == "c"].sort_values("idx")
    qry = pdf[pdf["role"] == "q"].sort_values("idx")
    s = int(cand["idx"].iloc[0])
    qlo = int(qry["idx"].iloc[0])
    cc = [cand[f"c{i}"].to_numpy() for i in range(3)]
    qc = [qry[f"c{i}"].to_numpy() for i in range(3)]
    prev = cand["d"].to_numpy()

    def cost(a, b):
        ta = a - 1
        ib = b + s - qlo
        ww = qc[0][ib] - cc[0][ta]
        sm = qc[1][ib] - cc[1][ta]
        return np.maximum(qc[2][ib] - cc[2][ta] - sm * sm / ww, 0.0)

    q, d, t = solve_layer(
        prev, 0, 0, cost,
        queries=(qlo - s, int(qry["idx"].iloc[-1]) - s),
        candidates=(0, int(cand["idx"].iloc[-1]) - s),
    )
    return pd.DataFrame(
        {
            "idx": q + s,
            "c0": qc[0],
            "c1": qc[1],
            "c2": qc[2],
            "d": d,
            "t": t + s,
        }
    )


def solve_layer_distributed(prev: DataFrame, j: int, n: int, local_limit: int, width: int) -> DataFrame:
    """Layer j from layer j-1 (`prev`: idx, c0, c1, c2, d). Returns rows idx = j-1 .. n-1 with d and t."""
    spark = prev.sparkSession
    pending = [(j - 1, n - 1, j - 2, n - 2)]
    local: list[tuple[int, int, int, int]] = []
    mids: dict[int, tuple[float, int]] = {}
    while pending:
        wide = []
        for iv in pending:
            qlo, qhi, tlo, thi = iv
            if (qhi - qlo + 1) + (thi - tlo + 1) <= local_limit:
                local.append(iv)
            else:
                wide.append(iv)
        if not wide:
            break
        asks = []
        for rid, (qlo, qhi, tlo, thi) in enumerate(wide):
            mid = (qlo + qhi) // 2
            asks.append((rid, mid, tlo, min(thi, mid - 1)))
        found = _split_points(prev, asks, width)
        pending = []
        for rid, (qlo, qhi, tlo, thi) in enumerate(wide):
            mid = asks[rid][1]
            v, t = found[rid]
            mids[mid] = (v, t)
            if qlo <= mid - 1:
                pending.append((qlo, mid - 1, tlo, t))
            if mid + 1 <= qhi:
                pending.append((mid + 1, qhi, t, thi))
    parts = []
    if local:
        cand = _in_ranges(prev, spark, [(r, iv[2], iv[3]) for r, iv in enumerate(local)], width)
        qry = _in_ranges(prev, spark, [(r, iv[0], iv[1]) for r, iv in enumerate(local)], width)
        tagged = cand.select("rid", F.lit("c").alias("role"), "idx", "c0", "c1", "c2", "d").unionByName(
            qry.select("rid", F.lit("q").alias("role"), "idx", "c0", "c1", "c2", F.lit(None).cast("double").alias("d"))
        )
        parts.append(tagged.groupBy("rid").applyInPandas(_solve_block, _LAYER_SCHEMA))
    if mids:
        mid_tab = spark.createDataFrame(
            [(int(m), float(v), int(t)) for m, (v, t) in mids.items()], "idx long, d double, t long"
        )
        parts.append(
            prev.select("idx", "c0", "c1", "c2").join(F.broadcast(mid_tab), "idx").select(
                "idx", "c0", "c1", "c2", "d", "t"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return materialize(out)


def fit_large_group(
    hist: DataFrame, k: int, curve_k: int | None, local_limit: int
) -> GroupFit:
    """Exact optimal partition of one group's histogram (grp, value, weight) into k contiguous groups."""
    width = max(1, local_limit // 2)
    base, n, mu = prefix_table(hist, width)
    if n == 0:
        return GroupFit(0, [], [], [], [], 0.0, {})
    layers = min(max(k, curve_k or 0), n)
    layer = base.select(
        "idx", "c0", "c1", "c2",
        (F.col("c2") - F.col("c1") * F.col("c1") / F.col("c0")).alias("d"),
    )
    tables: dict[int, DataFrame] = {}
    last: dict[int, float] = {}
    for j in range(2, layers + 1):
        tables[j] = solve_layer_distributed(layer.select("idx", "c0", "c1", "c2", "d"), j, n, local_limit, width)
        layer = tables[j]
        last[j] = layer.filter(F.col("idx") == n - 1).select("d").first()["d"]

    kk = min(k, n)
    ends = [n - 1]
    for j in range(kk, 1, -1):
        ends.append(int(tables[j].filter(F.col("idx") == ends[-1]).select("t").first()["t"]))
    ends = ends[::-1]
    starts = [0] + [e + 1 for e in ends[:-1]]
    wanted = sorted(set(ends) | {s - 1 for s in starts if s > 0})
    at = {r["idx"]: r for r in base.filter(F.col("idx").isin(wanted)).select("idx", "x", "c0", "c1", "c2").collect()}
    top = at[n - 1]
    centres, sizes, withinss = [], [], []
    for a, b in zip(starts, ends):
        lo = at[a - 1] if a > 0 else None
        s0 = at[b]["c0"] - (lo["c0"] if lo else 0.0)
        s1 = at[b]["c1"] - (lo["c1"] if lo else 0.0)
        s2 = at[b]["c2"] - (lo["c2"] if lo else 0.0)
        sizes.append(float(s0))
        withinss.append(float(max(s2 - s1 * s1 / s0, 0.0)))
        centres.append(float(mu + s1 / s0))  # prefix sums are of centred values
    totss = float(max(top["c2"] - top["c1"] * top["c1"] / top["c0"], 0.0))
    curve = {}
    if curve_k:
        for kc in range(1, curve_k + 1):
            curve[kc] = float(last[kc]) if 2 <= kc <= n else (totss if kc == 1 else 0.0)
    return GroupFit(kk, [float(at[e]["x"]) for e in ends[:-1]], centres, sizes, withinss, totss, curve)
