"""SMOTE class balancing (Chawla et al., "SMOTE: Synthetic Minority
Over-sampling Technique", JAIR 16, 2002), as a Spark job.

With m minority rows, `over` = 400 and `under` = 100 the output holds the m
minority rows, 4m synthetic minority rows and 4m majority rows drawn with
replacement: 9m rows. Each synthetic row lies on the segment between a
minority row and one of its k nearest minority neighbours, at one uniform
random position. Distances are Euclidean on features divided by their
range among minority rows; constant features are ignored.

Nearest neighbours are exact but never compare all pairs. Rows with equal
features are one point, of which only the k + 1 smallest keys can be
anyone's neighbours, so a point that very many rows share costs no more than
another. Points are cut into cells of about `cell_size` rows, always across
the feature with the widest spread (a k-d tree). The cuts are placed by a
sample; cells that turn out too large are sampled and cut again, level by
level, so they keep their size however many rows there are. Pass 1 finds each
point's nearest inside its own cell; the distance of the last one bounds the
search, so pass 2 sends the point only to the cells whose box of rows lies
within that distance, which it finds by descending the tree.

All draws come from seeded hashes of keys, so the result does not depend
on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ordering import seeded_uniform, with_row_id
from basketry.session import materialize

CELL_SIZE = 2048
#: Rows that reach the driver to place the cuts between cells, at most about this many.
SAMPLE_ROWS = 100_000
#: Distances held in memory at a time.
_DISTANCES = 2_000_000
#: Points that search the tree together.
_SEARCHED = 10_000
#: Sampled rows that a cell holds at least, so that its size is known well enough.
SAMPLED_IN_CELL = 16

_FOUND = "qkey long, nkey long, dist double"


class Cells:
    """A k-d tree that grows; every point of space falls in one of its cells.

    Holds a few numbers for each cell, not for each row.
    """

    def __init__(self, sample: np.ndarray, most: int) -> None:
        """`most`: sampled points a cell may hold before it is cut again."""
        self._axis: list[int] = []
        self._cut: list[float] = []
        self._next: list[tuple[int, int]] = []
        self.count = 0
        self._root = self._build(sample, most)
        self._freeze()

    def _freeze(self) -> None:
        self._arrays = np.array(self._axis, np.int64), np.array(self._cut, float), np.array(self._next, np.int64).reshape(-1, 2)

    def _build(self, x: np.ndarray, most: int) -> int:
        """Number of the new node, or -1 - number of the new cell."""
        spread = np.ptp(x, axis=0) if len(x) > most else np.zeros(1)
        if not spread.max() > 0:
            self.count += 1
            return -self.count
        axis, node = int(spread.argmax()), len(self._axis)
        values = x[:, axis]
        cut = np.median(values)
        if cut == values.max():  # many equal values; the others still go left
            cut = values[values < cut].max()
        self._axis.append(axis)
        self._cut.append(cut)
        self._next.append((0, 0))
        left = values <= cut
        self._next[node] = (self._build(x[left], most), self._build(x[~left], most))
        return node

    def refine(self, samples: dict[int, np.ndarray], most: dict[int, int]) -> None:
        """Cut these cells again by samples of their rows; their numbers are no longer used."""
        new = {-1 - cell: self._build(x, most[cell]) for cell, x in samples.items()}
        self._root = new.get(self._root, self._root)
        self._next = [(new.get(a, a), new.get(b, b)) for a, b in self._next]
        self._freeze()

    def of(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row of `x`."""
        axis, cut, following = self._arrays
        at = np.full(len(x), self._root)
        while len(inner := np.flatnonzero(at >= 0)):
            node = at[inner]
            at[inner] = following[node, (x[inner, axis[node]] > cut[node]).astype(int)]
        return -1 - at

    def enclose(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Learn the box low..high of the rows in each of `cells`; other cells are empty."""
        nodes, width = len(self._axis), low.shape[1]
        self._low, self._high = np.full((nodes + self.count, width), np.inf), np.full((nodes + self.count, width), -np.inf)
        self._low[nodes + cells], self._high[nodes + cells] = low, high
        # A node's box holds those of the two below it, the deepest nodes first.
        order, seen = [self._root] if self._root >= 0 else [], 0
        while seen < len(order):
            order += [n for n in self._next[order[seen]] if n >= 0]
            seen += 1
        for node in reversed(order):
            below = [n if n >= 0 else nodes - 1 - n for n in self._next[node]]
            self._low[node], self._high[node] = self._low[below].min(0), self._high[below].max(0)

    def within(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) wherever the cell's box has a point within `radius` of that row of `x`."""
        following, nodes = self._arrays[2], len(self._axis)
        row, at, found = np.arange(len(x)), np.full(len(x), self._root), []
        while len(row):
            box = np.where(at >= 0, at, nodes - 1 - at)
            gap = np.maximum(np.maximum(self._low[box] - x[row], x[row] - self._high[box]), 0.0)
            near = np.sqrt((gap**2).sum(1)) <= radius[row] * (1 + 1e-9)
            near &= np.isfinite(self._low[box, 0])
            row, at = row[near], at[near]
            found.append((row[at < 0], -1 - at[at < 0]))
            row, at = row[at >= 0], at[at >= 0]
            row, at = np.repeat(row, 2), following[at].ravel()
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def nearest_of(qx: np.ndarray, mx: np.ndarray, mkeys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of qx, key, distance) of the n nearest rows of `mx`, ties by key; fewer if `mx` has fewer."""
    order = np.argsort(mkeys)
    mx, mkeys, n = mx[order], mkeys[order], min(n, len(mkeys))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    step = max(1, _DISTANCES // max(1, len(mkeys)))
    for start in range(0, len(qx) if n else 0, step):
        d = np.zeros((len(qx[start : start + step]), len(mkeys)))
        for k in range(mx.shape[1]):
            d += (qx[start : start + step, k, None] - mx[:, k]) ** 2
        d = np.sqrt(d)
        last = np.partition(d, n - 1, axis=1)[:, n - 1 : n]
        row, col = np.nonzero(d <= last)
        order = np.lexsort((col, d[row, col], row))
        row, col = row[order], col[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < n
        row, col = row[keep], col[keep]
        found.append((row + start, mkeys[col], d[row, col]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(part) for part in zip(*found))


def _cut_large_cells(cells: Cells, located: DataFrame, features: Sequence[str], cell_size: int) -> bool:
    """Cut cells of over twice `cell_size` distinct points again; whether any was cut.

    At most about SAMPLE_ROWS rows reach the driver, the same share of each cell.
    """
    spread = [F.max(f) > F.min(f) for f in features]
    sizes = located.filter("_copy = 1").groupBy("_cell").agg(F.count("*").alias("n"), reduce(or_, spread).alias("wide"))
    large = {r["_cell"]: r["n"] for r in sizes.filter(F.col("wide") & (F.col("n") > 2 * cell_size)).collect()}
    if not large:
        return False
    share = min(1.0, SAMPLE_ROWS / sum(large.values()))
    rows = located.filter((F.col("_copy") == 1) & F.col("_cell").isin(list(large)))
    sample = rows.select("_cell", *features).sample(share, seed=cells.count).toPandas()
    most = max(SAMPLED_IN_CELL, math.ceil(cell_size * share))
    samples = {cell: part[list(features)].to_numpy() for cell, part in sample.groupby("_cell") if len(part) > 1}
    # A cell with few sampled rows is still halved, so every round shrinks it.
    cells.refine(samples, {cell: min(most, len(x) - 1) for cell, x in samples.items()})
    return bool(samples)


def nearest_neighbours(
    points: DataFrame, key: str, scaled: Sequence[str], k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """(key, nn_rank 1..k, nn_key, dist): exact k nearest other points, ties by key. Keys are unique."""
    features = [f"_s{i}" for i in range(max(1, len(scaled)))]
    values = [F.col(c).cast("double") for c in scaled] or [F.lit(0.0)]
    rows = materialize(points.select(F.col(key).cast("long").alias("_key"), *[v.alias(f) for v, f in zip(values, features)]))
    copy = F.row_number().over(Window.partitionBy(*features).orderBy("_key"))
    members = rows.withColumn("_copy", copy).filter(F.col("_copy") <= k + 1)

    kinds = ", ".join(f"{f} double" for f in features)
    share = min(1.0, SAMPLE_ROWS / max(rows.count(), 1))
    sample = rows.select(*features).sample(share, seed=1).toPandas().to_numpy()
    cells = Cells(sample, max(SAMPLED_IN_CELL, math.ceil(cell_size * share)))
    members = materialize(members)
    while True:

        def placed(batches: Iterator[pd.DataFrame], cells: Cells = cells) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(_cell=cells.of(batch[features].to_numpy()))

        located = materialize(members.mapInPandas(placed, f"_key long, {kinds}, _copy int, _cell long"))
        if not _cut_large_cells(cells, located, features, cell_size):
            break
    members = located

    def near(queries: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        row, nkey, dist = nearest_of(queries[features].to_numpy(), among[features].to_numpy(), among["_key"].to_numpy(), k + 1)
        return pd.DataFrame({"qkey": queries["_key"].to_numpy()[row], "nkey": nkey, "dist": dist})

    first = materialize(members.groupBy("_cell").applyInPandas(lambda cell: near(cell[cell["_copy"] == 1], cell), _FOUND))
    found = first
    boxes = members.groupBy("_cell").agg(*[F.min(f).alias(f"lo{f}") for f in features], *[F.max(f).alias(f"hi{f}") for f in features]).toPandas()
    if len(boxes) > 1:
        cells.enclose(boxes["_cell"].to_numpy(), *(boxes[[f"{end}{f}" for f in features]].to_numpy() for end in ("lo", "hi")))

        def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), _SEARCHED):
                    part = batch.iloc[start : start + _SEARCHED]
                    row, cell = cells.within(part[features].to_numpy(), part["_r"].to_numpy())
                    other = cell != part["_cell"].to_numpy()[row]
                    yield part.iloc[row[other]][["_key", *features]].assign(_cell=cell[other])

        # A point with too few neighbours in its cell looks everywhere.
        radius = F.when(F.count("*") > k, F.max("dist")).otherwise(math.inf).alias("_r")
        radii = first.groupBy(F.col("qkey").alias("_key")).agg(radius)
        queries = members.filter("_copy = 1").join(radii, "_key").select("_key", *features, "_cell", "_r")
        queries = queries.mapInPandas(reached, f"_key long, {kinds}, _cell long")
        found = first.union(queries.groupBy("_cell").cogroup(members.groupBy("_cell")).applyInPandas(near, _FOUND))
    place = F.row_number().over(Window.partitionBy("qkey").orderBy("dist", "nkey"))
    nearest = (
        found.withColumn("_place", place)
        .filter(F.col("_place") <= k + 1)
        .groupBy("qkey")
        .agg(F.sort_array(F.collect_list(F.struct("dist", "nkey"))).alias("_near"))
    )
    # Every row has its point's list, without itself.
    lists = members.filter("_copy = 1").join(nearest, F.col("_key") == F.col("qkey")).select(*features, "_near")
    others = F.slice(F.filter("_near", lambda n: n["nkey"] != F.col("_key")), 1, k)
    return (
        rows.join(lists, features)
        .select(F.col("_key").alias(key), F.posexplode(others).alias("_place", "_n"))
        .select(key, (F.col("_place") + 1).alias("nn_rank"), F.col("_n.nkey").alias("nn_key"), F.col("_n.dist").alias("dist"))
    )


def smote(
    train: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    over: int = 400,
    k: int = 8,
    under: int = 100,
    seed: int = 234,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Balance `train` by synthesising minority rows and resampling the majority.

    Returns key, the features as doubles, the label and `synthetic` (1 for
    generated rows, whose key is null).
    """
    features = list(features)
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if len(counts) != 2:
        raise ValueError(f"SMOTE needs two classes, found {sorted(counts)}")
    minority = min(counts, key=lambda v: (counts[v], -v))
    majority = next(v for v in counts if v != minority)
    m = counts[minority]
    if m < 2:
        raise ValueError("SMOTE needs at least two minority rows")
    per_row = over // 100
    n_synth = per_row * m
    n_major = (under * n_synth) // 100
    k_eff = min(k, m - 1)

    mino = train.filter(F.col(label) == minority).select(
        F.col(key).cast("long").alias(key), *[F.col(f).cast("double").alias(f) for f in features]
    )
    bounds = mino.agg(
        *[F.min(f).alias(f"lo_{i}") for i, f in enumerate(features)],
        *[F.max(f).alias(f"hi_{i}") for i, f in enumerate(features)],
    ).first()
    scaled_cols = []
    scaled = mino
    for i, f in enumerate(features):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        if lo is None or hi is None or hi <= lo:
            continue
        name = f"_scaled_{i}"
        scaled = scaled.withColumn(name, (F.col(f) - F.lit(lo)) / F.lit(hi - lo))
        scaled_cols.append(name)
    nn = nearest_neighbours(scaled, key, scaled_cols, k_eff, cell_size)

    draws = mino.select(key, F.explode(F.sequence(F.lit(0), F.lit(per_row - 1))).alias("_j"))
    draws = draws.withColumn(
        "nn_rank",
        (F.floor(seeded_uniform(seed, F.lit("neighbour"), key, "_j") * k_eff) + 1).cast("int"),
    ).withColumn("_gap", seeded_uniform(seed, F.lit("gap"), key, "_j"))
    pairs = draws.join(nn.select(key, "nn_rank", "nn_key"), [key, "nn_rank"])
    base = mino.select(key, *[F.col(f).alias(f"_a_{i}") for i, f in enumerate(features)])
    other = mino.select(
        F.col(key).alias("nn_key"), *[F.col(f).alias(f"_b_{i}") for i, f in enumerate(features)]
    )
    synth = pairs.join(base, key).join(other, "nn_key").select(
        F.lit(None).cast("long").alias(key),
        *[
            (F.col(f"_a_{i}") + F.col("_gap") * (F.col(f"_b_{i}") - F.col(f"_a_{i}"))).alias(f)
            for i, f in enumerate(features)
        ],
        F.lit(minority).cast("int").alias(label),
        F.lit(1).alias("synthetic"),
    )

    majo = train.filter(F.col(label) == majority).select(
        F.col(key).cast("long").alias(key), *[F.col(f).cast("double").alias(f) for f in features]
    )
    n_majority = counts[majority]
    numbered = with_row_id(majo, [key], name="_row")
    picks = (
        train.sparkSession.range(n_major)
        .select(
            (F.floor(seeded_uniform(seed, F.lit("majority"), "id") * n_majority) + 1)
            .cast("long")
            .alias("_row")
        )
    )
    resampled = picks.join(numbered, "_row").select(
        key, *features, F.lit(majority).cast("int").alias(label), F.lit(0).alias("synthetic")
    )
    originals = mino.select(
        key, *features, F.lit(minority).cast("int").alias(label), F.lit(0).alias("synthetic")
    )
    return originals.unionByName(synth).unionByName(resampled)
