"""Random forest classification of rows whose features have few levels, at any number of rows.

Rows with equal features and class are alike to a tree, so it learns from
their counts: a bootstrap sample of all rows is one multinomial draw of
counts. Spark counts the rows and deals the trees to its tasks; each tree
sends back its class for every combination of features, and the majority
decides. Nothing but these counts grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Combinations of features that a forest may learn from and answer for.
MOST_COMBINATIONS = 10_000


def grow_tree(features: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The class of each row of `features` by one unpruned tree; counts[i, c]: drawn rows like row i of class c.

    Each node is cut where the classes get purest, on one feature drawn from
    those that differ within it. Of equally common classes the first wins.
    """
    answer = np.zeros(len(features), np.int64)
    nodes = [np.arange(len(features))]
    while nodes:
        node = nodes.pop()
        drawn = node[counts[node].sum(1) > 0]
        total = counts[drawn].sum(0)
        differ = np.flatnonzero(np.ptp(features[drawn], axis=0) > 0)
        if np.count_nonzero(total) < 2 or not len(differ):
            answer[node] = total.argmax()
            continue
        values = features[:, rng.choice(differ)]
        levels, level = np.unique(values[drawn], return_inverse=True)
        below = np.zeros((len(levels), counts.shape[1]))
        np.add.at(below, level, counts[drawn])
        below = below.cumsum(0)[:-1]
        above = total - below
        purity = (below**2).sum(1) / below.sum(1) + (above**2).sum(1) / above.sum(1)
        cut = purity.argmax()
        left = values[node] <= (levels[cut] + levels[cut + 1]) / 2
        nodes += [node[left], node[~left]]
    return answer


def forest_answers(
    train: DataFrame, rows: DataFrame, features: Sequence[str], label: str, levels: Sequence[str], trees: int, seed: int, name: str = "predicted"
) -> DataFrame:
    """(features..., name) for every combination of features in `rows`, learnt from `train`."""
    features = list(features)
    spark = rows.sparkSession
    groups = rows.select(features).distinct().limit(MOST_COMBINATIONS + 1).toPandas()
    if len(groups) > MOST_COMBINATIONS:
        raise ValueError(f"{features} have over {MOST_COMBINATIONS} combinations")
    counted = train.filter(F.col(label).isin(list(levels))).groupBy(*features, label).agg(F.count("*").alias("n"))
    counted = counted.limit(MOST_COMBINATIONS * len(levels) + 1).toPandas()
    if len(counted) > MOST_COMBINATIONS * len(levels):
        raise ValueError(f"{features} have over {MOST_COMBINATIONS} combinations")
    combinations = pd.concat([groups, counted[features]]).drop_duplicates().sort_values(features).reset_index(drop=True)
    at = counted.merge(combinations.reset_index(names="row"), on=features)
    seen = np.zeros((len(combinations), len(levels)), np.int64)
    seen[at["row"], [list(levels).index(v) for v in at[label]]] = at["n"]
    x, n = combinations.to_numpy(float), int(seen.sum())

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ballots = np.zeros_like(seen)
        for batch in batches:
            for tree in batch["id"]:
                rng = np.random.default_rng([seed, tree])
                sample = rng.multinomial(n, seen.ravel() / n).reshape(seen.shape) if n else seen
                ballots[np.arange(len(x)), grow_tree(x, sample, rng)] += 1
        row, level = np.nonzero(ballots)
        yield pd.DataFrame({"row": row, "level": level, "votes": ballots[row, level]})

    cast = spark.range(trees).mapInPandas(votes, "row long, level int, votes long").groupBy("row", "level").agg(F.sum("votes").alias("votes"))
    most = cast.groupBy("row").agg(F.max_by("level", F.struct("votes", -F.col("level"))).alias("level")).toPandas()
    found = combinations.iloc[most["row"]].assign(**{name: [levels[k] for k in most["level"]]})
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(features).schema)
    return spark.createDataFrame(list(found.itertuples(index=False, name=None)), f"{kinds}, `{name}` string")
