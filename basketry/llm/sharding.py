"""Dealing records to weighted shards by rendezvous hashing.

Every shard draws a score for a record's key, and the highest score takes the
record. A shard's scores depend on the key and the shard alone, so another
shard takes records only into itself, about its share of the total weight,
and a removed one gives away only its own. Records with the same key always
stay together. A null key counts as a key of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import output_dir

from .tables import read_table, shuffle_partitions, written

SHARDS = 24


def _score(keys: Sequence[str], shard: int, weight: float) -> Column:
    """weight / Exp(1) draw: the largest of several is a shard's with probability weight / total weight."""
    if weight <= 0:
        raise ValueError("weights must be above 0")
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), *keys), 11)
    return F.lit(-float(weight)) / F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53)))


def best_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard, 0 to len(weights) - 1, for the record with these key columns."""
    scores = [F.struct(_score(keys, k, w).alias("score"), F.lit(k).alias("shard")) for k, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame) -> DataFrame:
    """`rows` with `slot`, their numbers from 0 within their `shard`, without gaps, in no special order.

    The rows are written once. Each shard's are numbered in many groups, which
    are then put one behind the other, so no task holds a whole shard, however
    many rows share a key.
    """
    groups = shuffle_partitions(rows.sparkSession)
    # Row numbers of the first run are kept with the rows, so a repeated task deals them alike.
    rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "shards")
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", "_group").agg(F.count("*").alias("_n"))
    first = sizes.select("shard", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("_row")) - 1
    return (
        rows.withColumn("_within", within)
        .join(first, ["shard", "_group"])
        .withColumn("slot", F.col("_first") + F.col("_within"))
        .select(*(c for c in rows.columns if c not in ("_row", "_group")), "slot")
    )


def write_shards(rows: DataFrame, keys: Sequence[str], weights: Sequence[float], path: str | None = None) -> str:
    """Write whole records as Parquet, a folder `shard=N` for each shard that has any; returns the path.

    `path` must not exist; without one, a new folder under the shared
    checkpoint folder is taken. A column named `shard` is replaced.
    """
    path = path or output_dir(rows.sparkSession, "sharded")
    rows.withColumn("shard", best_shard(keys, weights)).write.partitionBy("shard").parquet(path)
    return path


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, added: float = 1.0) -> DataFrame:
    """Every document's shard and slot, and the shard it would have if one of weight `added` joined.

    Returns (doc_id, size, text_crc32, shard, grown_shard, slot); size is the
    text's UTF-8 bytes and 8 for the id. A null text counts as empty. Other
    columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    key = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return with_slots(key.withColumns({"shard": best_shard(["doc_id"], weights), "grown_shard": best_shard(["doc_id"], [*weights, added])}))


def run_document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """`law` says what the placement keeps: here the key decides alone."""
    shards = shard_documents(read_table(spark, tables, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
