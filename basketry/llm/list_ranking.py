"""Prefix sums along a linked list whose elements lie all over the cluster.

Elements are dealt to partitions. Within each, links between neighbours that
both lie there are followed at once, so a chain of them shrinks to one
element with the chain's sums. What is left is dealt anew, until it fits one
partition. Each shrunken element then learns its sums from the head of its
chain, last round first. Rounds get smaller geometrically, so the work stays
in proportion to the list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import shuffle_partitions, written

#: At most so many elements are ranked in one task; longer lists are shortened first.
ONE_TASK = 100_000
#: Partitions hold about this many elements at most.
PARTITION_ELEMENTS = 1_000_000


def _shortened(rows: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Each element's head within its partition and its `sums` since there; heads also get the chain's `next` and `total_*`."""
    columns = ["id", "next", *sums]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=pa.schema([(c, pa.int64()) for c in columns]))
        ids = table["id"].to_numpy()
        n = len(ids)
        if not n:
            return
        order = np.argsort(ids)
        ids = ids[order]
        ahead = table["next"].fill_null(-1).to_numpy()[order]
        values = np.stack([table[c].to_numpy()[order] for c in sums])
        at = np.minimum(np.searchsorted(ids, ahead), n - 1)
        here = np.flatnonzero(ids[at] == ahead)
        head = np.arange(n)
        head[at[here]] = here
        before = np.zeros_like(values)
        before[:, at[here]] = values[:, here]
        # Each round doubles how far every element looks back.
        while (head[head] != head).any():
            before += before[:, head]
            head = head[head]
        last = np.ones(n, bool)
        last[here] = False
        tail = np.flatnonzero(last)
        heads = head[tail]
        is_head = np.zeros(n, bool)
        is_head[heads] = True
        follows, total = np.full(n, -1), np.zeros_like(values)
        follows[heads] = ahead[tail]
        total[:, heads] = before[:, tail] + values[:, tail]
        arrays = [pa.array(ids), pa.array(ids[head]), *map(pa.array, before), pa.array(follows), *map(pa.array, total), pa.array(is_head)]
        out = pa.Table.from_arrays(arrays, names=["id", "head", *sums, "next", *(f"total_{c}" for c in sums), "is_head"])
        yield from out.to_batches(65_536)

    kinds = ", ".join(f"{c} long" for c in ("id", "head", *sums, "next", *(f"total_{c}" for c in sums)))
    return rows.select(columns).mapInArrow(follow, f"{kinds}, is_head boolean")


def list_prefix_sums(links: DataFrame, sums: Sequence[str], one_task: int = ONE_TASK) -> DataFrame:
    """(id, sums...) with, for each element, the sums over all elements before it in its list.

    `links` has unique ids from 0, the id that follows (-1 at the end of a
    list), and long columns to add up. Elements with neighbouring ids start
    in the same partition, which saves rounds where neighbours in the list
    have them.
    """
    spark = links.sparkSession
    left = written(links.select("id", "next", *sums), "links")
    rounds: list[DataFrame] = []
    while (n := left.count()) > one_task:
        parts = max(shuffle_partitions(spark), n // PARTITION_ELEMENTS + 1)
        if not rounds:
            dealt = left.repartitionByRange(parts, "id")
        else:
            # Half of all elements, drawn anew each round, go where the element after them would stay.
            stays = (F.xxhash64(F.lit(len(rounds)), "id") % 2 == 0) | (F.col("next") < 0)
            dealt = left.repartition(parts, F.when(stays, F.col("id")).otherwise(F.col("next")))
        rounds.append(written(_shortened(dealt, sums), "chains"))
        left = rounds[-1].filter("is_head").select("id", "next", *(F.col(f"total_{c}").alias(c) for c in sums))
    found = _shortened(left.coalesce(1), sums).select("id", *sums)
    for chains in reversed(rounds):
        heads = found.select(F.col("id").alias("head"), *(F.col(c).alias(f"to_{c}") for c in sums))
        found = chains.join(heads, "head").select("id", *((F.col(c) + F.col(f"to_{c}")).alias(c) for c in sums))
    return found
