"""Near-duplicate documents by min-max hashing of word shingles.

Each of 64 hash functions gives two values of a document's shingle set, its
minimum and its maximum. Both agree between two documents with probability
equal to their Jaccard similarity, so 64 evaluations fill a signature of 128
values. Four values make a band, and documents that agree in any of the 32
bands are candidates: at a similarity of 0.75 a pair shares no band about
once in 200,000 pairs. Candidates are confirmed on their full shingle sets.

Work stays linear in large groups of copies. Documents with equal sets enter
the search once. In each band's bucket, members are first compared with the
most central document only, and linked documents are joined into components.
For members that are still apart, an exact filter on their rarest shingles
finds every other document they can be linked with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import numbered_rows, read_table, written
from .textbytes import chunks, lower_ascii, mix, shingles, utf8_buffer

SHINGLE_WORDS = 5
MIN_PERCENT = 75
FUNCTIONS = 64
BAND_VALUES = 4
#: Of 256 signature bits, unrelated documents differ in about 128 and documents of similarity 0.75 in about 32.
MOST_BITS_APART = 58

_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "doc_id long, n_shingles long, set_id long, bands array<long>, bits array<long>"
_SETS = "doc_id long, shingles array<long>"


def _sketch(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each non-empty set: an id of the whole set, its band keys and 256 bits for estimates."""
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    set_id = mix(np.add.reduceat(mix(values), starts) + counts.astype(np.uint64))
    signature = np.empty((len(counts), 2 * FUNCTIONS), np.uint32)
    for k, m in enumerate(_MULTIPLIERS):
        hashed = ((values * m) >> np.uint64(32)).astype(np.uint32)
        signature[:, 2 * k] = np.minimum.reduceat(hashed, starts)
        signature[:, 2 * k + 1] = np.maximum.reduceat(hashed, starts)
    bands = np.zeros((len(counts), signature.shape[1] // BAND_VALUES), np.uint64)
    bands += np.arange(bands.shape[1], dtype=np.uint64)
    for k in range(BAND_VALUES):
        bands = mix(bands + signature[:, k::BAND_VALUES])
    mixed = mix(signature.astype(np.uint64))
    two = np.stack([mixed & np.uint64(1), (mixed >> np.uint64(1)) & np.uint64(1)], 2).astype(np.uint8)
    bits = np.packbits(two.reshape(len(counts), -1), axis=1).view(np.int64)
    return set_id.view(np.int64), bands.view(np.int64), bits


def _lists(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.array(rows.ravel()))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8_buffer(batch.column("text"))
        for i, j in chunks(starts):
            part, at = lower_ascii(data[starts[i] : starts[j]]), starts[i : j + 1] - starts[i]
            values, counts = shingles(part, at, SHINGLE_WORDS)
            ids, full = batch.column("doc_id").slice(i, j - i), counts > 0
            if full.any():
                set_id, bands, bits = _sketch(values, counts[full])
                yield pa.RecordBatch.from_arrays(
                    [ids.filter(pa.array(full)), pa.array(counts[full]), pa.array(set_id), _lists(bands), _lists(bits)],
                    ["doc_id", "n_shingles", "set_id", "bands", "bits"],
                )
            if not full.all():
                none = int((~full).sum())
                yield pa.RecordBatch.from_arrays(
                    [ids.filter(pa.array(~full)), pa.array(np.zeros(none, np.int64)), pa.nulls(none, pa.int64())]
                    + [pa.nulls(none, pa.list_(pa.int64()))] * 2,
                    ["doc_id", "n_shingles", "set_id", "bands", "bits"],
                )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8_buffer(batch.column("text"))
        for i, j in chunks(starts):
            values, counts = shingles(lower_ascii(data[starts[i] : starts[j]]), starts[i : j + 1] - starts[i], SHINGLE_WORDS)
            ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), sets], ["doc_id", "shingles"])


def _alike() -> F.Column:
    """Whether two rows (bits_a, n_a), (bits_b, n_b) can be MIN_PERCENT similar, from set sizes and signature bits."""
    apart = sum(F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(4))
    sizes = 100 * F.least("n_a", "n_b") >= MIN_PERCENT * F.greatest("n_a", "n_b")
    return sizes & (apart <= MOST_BITS_APART)


def _side(df: DataFrame, name: str, *keep: str) -> DataFrame:
    return df.select(*keep, F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    joined = pairs.join(b, "b").join(a, "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return joined.filter(100 * common >= MIN_PERCENT * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _sharing_rare_shingles(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components, one of them outside, that can still be similar enough.

    Two sets of similarity t share a shingle among the n - ceil(t n) + 1
    rarest of each. A document with more shingles of its own than that has no
    partner, so copies that drifted too far apart give no pairs at all.
    """
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = each.join(held, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
    n = F.size("shingles")
    prefix = n - F.ceil(n * MIN_PERCENT / 100).cast("int") + 1 - (n - F.size("common"))
    rare = (
        sets.join(ranked, "doc_id")
        .select("doc_id", "component", "outside", n.alias("n"), F.size("common").alias("c"), F.slice("common", F.lit(1), F.greatest(prefix, F.lit(0))).alias("rare"))
        .select("doc_id", "component", "outside", "n", "c", F.posexplode("rare.shingle").alias("at", "shingle"))
    )
    a = rare.filter("outside").select("shingle", F.col("doc_id").alias("a"), F.col("component").alias("component_a"), F.col("n").alias("n_a"), (F.col("c") - F.col("at")).alias("left_a"))
    b = rare.select("shingle", F.col("doc_id").alias("b"), F.col("component").alias("component_b"), F.col("n").alias("n_b"), (F.col("c") - F.col("at")).alias("left_b"))
    # From the first shingle they share, no more can be common than the shorter rest of shingles that others hold.
    enough = (100 + MIN_PERCENT) * F.least("left_a", "left_b") >= MIN_PERCENT * (F.col("n_a") + F.col("n_b"))
    pairs = a.join(b, "shingle").filter((F.col("component_a") != F.col("component_b")) & enough)
    return written(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each row's near-duplicate component: (doc_id, n_shingles, component_id, kept).

    `docs` has doc_id (long) and text; other columns are ignored. Documents
    are linked when their sets of 5-word shingles, ASCII letters in lower
    case, have a Jaccard similarity of at least 0.75. component_id is the
    smallest doc_id reachable over links, and kept marks that document. A null
    or blank text has no shingles and stands alone; rows that repeat a doc_id
    each return a row; a null doc_id with text joins the component of equal
    texts but is never its representative.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(docs.mapInArrow(_sketches, _SKETCH), "sketches")
    # One document for each distinct set takes part in the search.
    classes = (
        sketches.filter("set_id is not null and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "bits")).alias("least"))
    )
    classes = written(classes.select("set_id", "least.*"), "sets")
    slots = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = slots.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = written(slots.join(shared, "band"), "buckets")
    # Whoever shares most bands with most documents is the likeliest centre of its copies.
    central = buckets.groupBy("doc_id").agg(F.sum("members").alias("central"))
    members = written(buckets.drop("members").join(central, "doc_id").join(classes.select("doc_id", "n_shingles", "bits"), "doc_id"), "buckets")

    def sets_of(wanted: DataFrame) -> DataFrame:
        # Written, so that Spark knows its size and can spare the texts a shuffle.
        wanted = written(wanted.distinct(), "candidates")
        sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets, _SETS)
        return written(sets.dropDuplicates(["doc_id"]), "shingle_sets")

    centre = F.max_by(F.struct("doc_id", "n_shingles", "bits"), F.struct("central", -F.col("doc_id"))).alias("c")
    centres = members.groupBy("band").agg(centre).select("band", "c.*")
    pairs = _side(members, "b", "band").join(_side(centres, "a", "band"), "band").filter((F.col("a") != F.col("b")) & _alike())
    pairs = written(pairs.select("a", "b").distinct(), "candidates")
    links = written(_confirmed(pairs, sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))), "links")
    groups = connected_components(links)
    named = members.select("band", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
    named = named.select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    main = centres.select("band", F.col("doc_id").alias("node")).join(groups, "node", "left").select("band", F.coalesce("component", "node").alias("main"))
    apart = written(named.join(main, "band").withColumn("outside", F.col("component") != F.col("main")), "buckets")
    crowd = apart.join(apart.filter("outside").select("band").distinct(), "band", "left_semi")
    crowd = written(crowd.groupBy("doc_id", "component").agg(F.bool_or("outside").alias("outside")), "apart")
    if not crowd.isEmpty():
        sets = sets_of(crowd.select("doc_id"))
        more = written(_confirmed(_sharing_rare_shingles(sets.join(crowd, "doc_id")), sets), "links")
        if not more.isEmpty():
            groups = connected_components(links.union(more))
    found = classes.join(groups, F.col("doc_id") == F.col("node")).select("set_id", "component")
    found = classes.select("set_id", F.col("doc_id").alias("least_id")).join(found, "set_id", "left")
    component = F.coalesce("component", "least_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(found, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each component, whatever its doc_id; texts without words all stay."""
    rows = numbered_rows(docs)
    judged = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    repeated = written(judged.filter("not kept").select(F.col("doc_id").alias("row")), "repeated")
    return rows.join(repeated, "row", "left_anti").select("document.*")


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return near_duplicates(read_table(spark, tables, "documents"))
