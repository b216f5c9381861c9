"""The prefix trie of conversations, with what sharing the common beginnings would save.

Conversations that start with the same turns share a node for each of these
turns. A node's subtree is measured by the Euler tour of the trie: entering
and leaving a node are two arcs, every arc points to the next one of the
tour, and prefix sums along that list (`list_ranking`) hold a subtree's
leaves and savings as a difference between the node's two arcs.

A node is known by two 64-bit sums over the hashes of its turns and their
places, so texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .list_ranking import ONE_TASK, list_prefix_sums
from .tables import shuffle_partitions, written

WORD = r"[^\x20\x09-\x0D]+"


def turn_order(order_by: Sequence[str] = ("turn",)) -> list[Column]:
    """The order of a conversation's turns, nulls first; ties go by role, then by the text's first 32 characters, then by hashes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return [*(F.col(c).asc_nulls_first() for c in order_by), role, F.substring(text, 1, 32), F.xxhash64(role, text)]


def _numbered_prefixes(turns: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """(conv_id, depth, k1, k2, p1, p2, words) for every turn: the keys of the prefix that it ends and of the one before.

    A conversation may reach over many partitions of the ordered turns; what
    its earlier ones hold is then added to the later ones.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = [c.alias(f"o{k}") if k >= len(order_by) else F.col(order_by[k]).alias(f"o{k}") for k, c in enumerate(turn_order(order_by))]
    hashed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), *order,
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    by = [F.col("conv_id"), *(F.col(f"o{k}").asc_nulls_first() for k in range(len(order)))]
    # Written, as sampling for the ranges would otherwise prepare all turns a second time.
    ordered = written(hashed, "hashes").repartitionByRange(shuffle_partitions(spark), *by).sortWithinPartitions(*by)
    at = F.monotonically_increasing_id()
    rows = written(ordered.select("conv_id", at.alias("at"), "h1", "h2", "words"), "turns").withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("conv_id", "part").orderBy("at")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Only a part's first conversation can have begun in an earlier part, so both of these tables have at most a row a part.
    sizes = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    went_before = written(sizes.withColumn("n_before", F.sum("n").over(before)).filter("n_before > 0").drop("n"), "continued")
    rows = rows.join(F.broadcast(went_before), ["conv_id", "part"], "left")
    rows = rows.withColumn("depth", F.row_number().over(own) + F.coalesce("n_before", F.lit(0)))
    rows = rows.withColumns({"g1": F.xxhash64("depth", "h1"), "g2": F.xxhash64("depth", "h2")})
    split = rows.join(F.broadcast(went_before.select("conv_id").distinct()), "conv_id", "left_semi")
    keys = split.groupBy("conv_id", "part").agg(F.bit_xor("g1").alias("g1"), F.bit_xor("g2").alias("g2"))
    keys = keys.select("conv_id", "part", F.bit_xor("g1").over(before).alias("b1"), F.bit_xor("g2").over(before).alias("b2"))
    rows = rows.join(F.broadcast(keys.filter("b1 IS NOT NULL")), ["conv_id", "part"], "left")
    rows = rows.select(
        "conv_id", "depth", "words", "g1", "g2",
        *(F.bit_xor(f"g{k}").over(so_far).bitwiseXOR(F.coalesce(f"b{k}", F.lit(0))).alias(f"k{k}") for k in (1, 2)),
    )
    return rows.select("conv_id", "depth", "words", "k1", "k2", *(F.col(f"k{k}").bitwiseXOR(F.col(f"g{k}")).alias(f"p{k}") for k in (1, 2)))


def _linked(nodes: DataFrame) -> DataFrame:
    """`nodes` with their parent's id and conv_id, number of children, first child and next sibling.

    A parent may have most nodes as children. They are linked within each
    block of ids, and the blocks, of which there are as many as partitions,
    one after the other.
    """
    nodes = nodes.withColumn("block", F.shiftright("id", 33))
    families = nodes.filter("depth > 0").groupBy("p1", "p2", "block").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    blocks = families.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.array_sort(F.collect_list(F.struct("block", "first", "n"))).alias("blocks"))
    parents = written(nodes.join(blocks, ["k1", "k2"], "left"), "parents")
    following = F.transform("blocks", lambda b, i: F.struct(b["block"].alias("block"), F.get("blocks", i + 1)["first"].alias("after")))
    families = parents.filter("blocks IS NOT NULL").select(
        F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.inline(following)
    )
    siblings = Window.partitionBy("p1", "p2", "block").orderBy("id")
    return parents.join(families, ["p1", "p2", "block"], "left").select(
        "id", "conv_id", "depth", "k1", "k2", "n_convs", "saved", "parent", "parent_conv_id",
        F.coalesce(F.aggregate("blocks", F.lit(0).cast("long"), lambda n, b: n + b["n"]), F.lit(0)).alias("n_children"),
        F.get("blocks", F.lit(0))["first"].alias("child"),
        F.coalesce(F.lead("id").over(siblings), "after").alias("sibling"),
    )


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour: arcs 2 * id for entering and 2 * id + 1 for leaving a node, each with the next one."""
    enter = F.struct(
        (F.col("id") * 2).alias("id"),
        F.coalesce(F.col("child") * 2, F.col("id") * 2 + 1).alias("next"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
        F.col("saved"),
    )
    leave = F.struct(
        (F.col("id") * 2 + 1).alias("id"),
        F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1)).alias("next"),
        F.lit(0).cast("long").alias("leaves"),
        F.lit(0).cast("long").alias("saved"),
    )
    return nodes.select(F.inline(F.array(enter, leave))).withColumn("arcs", F.lit(1).cast("long"))


def prefix_trie(turns: DataFrame, order_by: Sequence[str] = ("turn",), conversations: DataFrame | None = None, one_task: int = ONE_TASK) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and (conv_id, k1, k2) with the node where each conversation ends.

    `turns` has conv_id, role, text and the columns of `order_by`; others are
    ignored. `conversations` adds the conv_ids of conversations that may have no
    turns. A null role or text counts as empty, and rows without a
    conv_id belong to no conversation. Without conversations there are no
    nodes.

    Columns of a node: conv_id, the smallest of those that start with it, which
    with its depth names it; parent_conv_id; n_convs; n_children; n_leaves and
    saved_tokens over its subtree, itself included; tour, its place in the
    Euler tour, where its subtree follows it without gaps; k1 and k2.
    """
    turns = turns.filter("conv_id IS NOT NULL")
    steps = written(_numbered_prefixes(turns, order_by), "prefixes")
    lasts = steps.groupBy("conv_id").agg(F.max_by(F.struct("k1", "k2"), "depth").alias("k"))
    ends = lasts.select("conv_id", "k.k1", "k.k2")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
        ends = ids.join(ends, "conv_id", "full").select("conv_id", *(F.coalesce(k, F.lit(0)).alias(k) for k in ("k1", "k2")))
    ends = written(ends, "ends")
    smallest, count = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    inner = steps.groupBy("depth", "k1", "k2").agg(smallest, count, F.min("words").alias("words"), F.min("p1").alias("p1"), F.min("p2").alias("p2"))
    root = ends.agg(smallest, count).filter("n_convs > 0").selectExpr("0 AS depth", "0L AS k1", "0L AS k2", "conv_id", "n_convs", "0L AS words", "NULL AS p1", "NULL AS p2")
    nodes = inner.union(root).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).drop("words")
    # A conversation's own nodes follow each other, and siblings lie in the order of their conversations.
    parts = shuffle_partitions(turns.sparkSession)
    nodes = nodes.repartitionByRange(parts, "conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    nodes = written(_linked(written(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")), "linked")
    places = list_prefix_sums(_tour(nodes), ["arcs", "leaves", "saved"], one_task)
    # Sums never fall along the tour, so a node's two arcs hold its subtree between them.
    subtrees = places.groupBy(F.shiftright("id", 1).alias("id")).agg(
        F.min("arcs").alias("tour"),
        (F.max("leaves") - F.min("leaves")).alias("n_leaves"),
        (F.max("saved") - F.min("saved")).alias("saved_tokens"),
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "tour", "k1", "k2"]
    return nodes.drop("saved").join(subtrees, "id").select(columns), ends


def list_digests(rows: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """(keys, name): SHA-256 of the values that share the keys, ascending and joined by commas.

    All values of a key go through one hash, one after the other by
    definition; they come as ready-made texts of thousands of values, written
    beforehand by many tasks, and are never held together.
    """
    parts = shuffle_partitions(rows.sparkSession)
    columns = [*keys, value]

    def runs(batch: pa.RecordBatch) -> np.ndarray:
        """Where rows with new keys begin, with the end."""
        new = np.zeros(batch.num_rows, bool)
        new[:1] = True
        for key in keys:
            k = batch.column(key).to_numpy()
            new[1:] |= k[1:] != k[:-1]
        return np.append(np.flatnonzero(new), batch.num_rows)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = runs(batch)
            values = list(map(str, batch.column(value).to_pylist()))
            texts = [",".join(values[a:b]) for a, b in zip(edges, edges[1:])]
            at = pa.array(edges[:-1])
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(at) for c in columns), pa.array(texts, pa.string())], [*columns, "listed"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        types = [*(pa.int64() for _ in keys), pa.string()]
        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(k).to_pylist() for k in keys), batch.column("listed").to_pylist()):
                if key == now:
                    sha.update(b"," + text.encode())
                else:
                    if sha:
                        done.append((*now, sha.hexdigest()))
                    now, sha = key, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], [*keys, name])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*now, sha.hexdigest()), types)], [*keys, name])

    kinds = ", ".join(f"{c} long" for c in columns)
    ordered = rows.select(columns).repartitionByRange(parts, *columns).sortWithinPartitions(*columns)
    texts = ordered.mapInArrow(listed, f"{kinds}, listed string").repartition(parts, *keys).sortWithinPartitions(*columns)
    return texts.mapInArrow(digests, f"{', '.join(f'{k} long' for k in keys)}, {name} string")


def trie_report(trie: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The nodes, each with a digest of the conversations that end there (none: the empty text's)."""
    nodes, ends = trie
    digests = list_digests(ends, ["k1", "k2"], "conv_id", "ends_sha256")
    columns = [c for c in nodes.columns if c not in ("k1", "k2", "tour")]
    return nodes.join(digests, ["k1", "k2"], "left").select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
