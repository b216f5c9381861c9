"""Incremental ingestion of the purchase-line feed, as a stream or in date batches.

The feed arrives in loaded_at order. Each batch is merged into a line table
so that a line (every column but loaded_at, nulls equal) is stored once,
with its first arrival:

1. hashes that the batch holds twice, or that stored lines have too, are
   found. They cover only the few columns that nearly tell lines apart. A copy
   shares its week with the original, so only the stored partitions of the
   weeks in the batch are read, and of these only committed batches;
2. lines with such a hash are compared in full: copies within the batch
   leave the earliest loaded_at, and lines already stored are removed with a
   null-safe anti-join. All other lines are new, and are never shuffled;
3. the new lines are written to partitions (week_no, batch_id) with dynamic
   partition overwrite, so replaying a batch after a failure rewrites the
   same partitions instead of adding copies;
4. state updaters (weekly figures, household spend) consume the new lines;
5. the batch is recorded in the commit log. A batch already recorded is
   skipped when replayed; readers see committed batches only.

The same sink serves a Structured Streaming query (`foreachBatch`, progress
in the query checkpoint) and the date-batch upsert (`upsert_by_arrival_date`,
progress in the commit log alone).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import money_sum, revenue
from basketry.operators.joins import broadcast_if_small
from basketry.sources.schemas import BASKET_LINES, LINE_COLUMNS, LINE_IDENTITY

LINES = "lines"
COMMITS = "_commits"
#: A basket seldom holds a product twice at the same value, so these columns find nearly all lines without a copy.
TELLING_COLUMNS = ("basket_id", "product_id", "sales_value")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


def _read_partitions(
    spark: SparkSession, path: str, column: str, values: Sequence
) -> DataFrame | None:
    """Read only the partition folders `column=value` of a table that exist.

    Listing just these folders keeps the cost of a batch independent of how
    many partitions earlier batches wrote.
    """
    folders = [f"{path}/{column}={v}" for v in values]
    folders = [f for f in folders if _exists(spark, f)]
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders)


def _write_batch(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


class CommitLog:
    """One row per committed batch: id, arrival span and line counts."""

    SCHEMA = (
        "batch_id long, min_loaded timestamp, max_loaded timestamp, n_in long, n_new long, "
        "covers array<long>"
    )

    def __init__(self, state_dir: str):
        self.path = f"{state_dir}/{COMMITS}"

    def table(self, spark: SparkSession) -> DataFrame | None:
        return _read(spark, self.path)

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        return _exists(spark, f"{self.path}/batch_id={batch_id}")

    def record(
        self, spark: SparkSession, batch_id: int, lo, hi, n_in: int, n_new: int,
        covers: Sequence[int] | None = None,
    ) -> None:
        """Record one batch; `covers` lists every source batch it merged (default itself).

        The record is a single file, written once the batch's data is in place.
        """
        cover = [int(c) for c in (covers or [batch_id])]
        row = spark.createDataFrame([(batch_id, lo, hi, n_in, n_new, cover)], self.SCHEMA)
        _write_batch(row, self.path, ["batch_id"])

    def covered(self, spark: SparkSession) -> set[int]:
        log = self.table(spark)
        if log is None:
            return set()
        return {r.c for r in log.select(F.explode("covers").alias("c")).collect()}

    def merged_until(self, spark: SparkSession) -> int:
        """The latest arrival in any committed batch, in microseconds since 1970; 0 without any."""
        log = self.table(spark)
        return 0 if log is None else log.agg(F.max(F.unix_micros("max_loaded"))).first()[0] or 0

    def ids(self, spark: SparkSession) -> DataFrame | None:
        log = self.table(spark)
        return None if log is None else log.select("batch_id")


def _hashed(lines: DataFrame) -> DataFrame:
    """`lines` with a hash that copies of a line share, and hardly any other lines."""
    return lines.withColumn("_hash", F.xxhash64(*TELLING_COLUMNS))


def _repeated_hashes(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Hashes of `rows` that occur in them twice or more, or in `stored` too."""
    hashes = _hashed(rows).select("_hash", F.lit(True).alias("arrived"))
    if stored is not None:
        hashes = hashes.unionAll(_hashed(stored).select("_hash", F.lit(False)))
    counted = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("n"), F.max("arrived").alias("arrived"))
    return counted.filter("n > 1 AND arrived").select("_hash")


def _new_lines(rows: DataFrame, stored: DataFrame | None, repeated: DataFrame) -> DataFrame:
    """Each line of `rows` that `stored` lacks, once, with its first arrival.

    Different lines may share a hash, so those whose hash is in `repeated` are compared in full.
    """
    rows = _hashed(rows)
    alone = rows.join(repeated, "_hash", "left_anti").select(*LINE_COLUMNS)
    doubtful = rows.join(repeated, "_hash", "left_semi").groupBy(*LINE_IDENTITY).agg(F.min("loaded_at").alias("loaded_at"))
    if stored is not None:
        prior = _hashed(stored).join(repeated, "_hash", "left_semi").select(*[F.col(c).alias(f"_p_{c}") for c in LINE_IDENTITY])
        cond = [doubtful[c].eqNullSafe(prior[f"_p_{c}"]) for c in LINE_IDENTITY]
        doubtful = doubtful.join(prior, cond, "left_anti")
    return alone.unionByName(doubtful)


Updater = Callable[[DataFrame, int, list], None]


class LineTableSink:
    """Merge batches of feed rows into a de-duplicated line table under `state_dir`."""

    def __init__(
        self,
        state_dir: str,
        updaters: Sequence[Updater] = (),
    ):
        self.state_dir = state_dir
        self.updaters = list(updaters)
        self.log = CommitLog(state_dir)
        self.lines_path = f"{state_dir}/{LINES}"

    def __call__(self, batch: DataFrame, batch_id: int, covers: Sequence[int] | None = None) -> None:
        spark = batch.sparkSession
        if self.log.committed(spark, batch_id):
            return
        # Merging uses the batch four times. Its files are read once; a copy on disk takes no memory, however large it is.
        rows = batch.select(*LINE_COLUMNS).persist(StorageLevel.DISK_ONLY)
        try:
            span = self._write_new_lines(rows, batch_id)
        finally:
            rows.unpersist()
        if span is None:
            self.log.record(spark, batch_id, None, None, 0, 0, covers)
            return
        if self.updaters:
            weeks = list(span["weeks"])
            written = _read_partitions(spark, self.lines_path, "week_no", weeks)
            written = written.filter(F.col("batch_id") == batch_id) if written is not None else None
            if written is not None and not written.isEmpty():  # else every line was a copy
                for update in self.updaters:
                    update(written, batch_id, weeks)
        self.log.record(spark, batch_id, span["lo"], span["hi"], span["n"], None, covers)

    def _write_new_lines(self, rows: DataFrame, batch_id: int) -> Row | None:
        """Store the lines of a batch that committed batches lack; returns its arrival span, size and weeks, None if it is empty."""
        spark = rows.sparkSession
        span = rows.agg(
            F.min("loaded_at").alias("lo"),
            F.max("loaded_at").alias("hi"),
            F.count(F.lit(1)).alias("n"),
            F.array_sort(F.collect_set("week_no")).alias("weeks"),
        ).first()
        if span is None or span["n"] == 0:
            return None
        stored = _read_partitions(spark, self.lines_path, "week_no", list(span["weeks"]))
        if stored is not None:
            # What an interrupted batch left behind is not stored: readers ignore it too.
            ids = self.log.ids(spark)
            stored = stored.join(F.broadcast(ids), "batch_id", "left_semi") if ids is not None else None
        repeated = _repeated_hashes(rows, stored).persist()
        try:
            new = _new_lines(rows, stored, broadcast_if_small(repeated))
            new = new.select(*LINE_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long"))
            _write_batch(new, self.lines_path, ["week_no", "batch_id"])
        finally:
            repeated.unpersist()
        return span

    def last_batch(self, spark: SparkSession) -> int:
        """The largest batch id in storage, committed or not; 0 without any."""
        stored = [_read(spark, self.lines_path), self.log.table(spark)]
        return max([0, *(t.agg(F.max("batch_id")).first()[0] or 0 for t in stored if t is not None)])


def committed(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """Rows of a state table that belong to committed batches."""
    df = spark.read.parquet(f"{state_dir}/{table}")
    ids = CommitLog(state_dir).ids(spark)
    return df.join(ids, "batch_id", "left_semi") if ids is not None else df.limit(0)


def read_line_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The de-duplicated line table, in the feed's column order."""
    return committed(spark, state_dir, LINES).select(*LINE_COLUMNS)


def _new_keys(lines: DataFrame, state_dir: str, table: str, keys: Sequence[str], batch_id: int, weeks: Sequence) -> DataFrame:
    """Store and return the distinct (week_no, *keys) of `lines` that no committed batch holds."""
    spark, columns = lines.sparkSession, ["week_no", *keys]
    found = lines.select(*columns).distinct()
    path = f"{state_dir}/{table}"
    seen, ids = _read_partitions(spark, path, "week_no", weeks), CommitLog(state_dir).ids(spark)
    if seen is not None and ids is not None:
        found = found.join(seen.join(ids, "batch_id", "left_semi").select(*columns), columns, "left_anti")
    _write_batch(found.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["week_no", "batch_id"])
    return _read_partitions(spark, path, "week_no", weeks).filter(F.col("batch_id") == batch_id)


# --- weekly trading figures --------------------------------------------------------


class WeeklyKpiState:
    """Weekly revenue, distinct households and distinct baskets, kept up to date.

    Distinct counts grow only by (week, household) and (week, basket) pairs
    not seen before, so each batch stores its new pairs and per-week deltas.
    A line arriving weeks late updates its purchase week.
    """

    def __init__(self, state_dir: str):
        self.state_dir = state_dir

    def __call__(self, lines: DataFrame, batch_id: int, weeks: list) -> None:
        spark = lines.sparkSession
        # All three figures come from these columns of the new lines, which are read once.
        lines = lines.select("week_no", "household_key", "basket_id", revenue().alias("revenue")).persist(StorageLevel.DISK_ONLY)
        try:
            cust = _new_keys(lines, self.state_dir, "week_households", ["household_key"], batch_id, weeks)
            baskets = _new_keys(lines, self.state_dir, "week_baskets", ["basket_id"], batch_id, weeks)
            rev = lines.groupBy("week_no").agg(money_sum(F.col("revenue")).alias("rev"))
            new_cust = cust.groupBy("week_no").agg(F.count(F.lit(1)).alias("new_cust"))
            new_orders = baskets.groupBy("week_no").agg(F.count(F.lit(1)).alias("new_orders"))
            deltas = (
                rev.join(new_cust, "week_no", "full")
                .join(new_orders, "week_no", "full")
                .select(
                    "week_no",
                    F.coalesce("rev", F.lit(0).cast("decimal(38,2)")).alias("rev"),
                    F.coalesce("new_cust", F.lit(0)).cast("long").alias("new_cust"),
                    F.coalesce("new_orders", F.lit(0)).cast("long").alias("new_orders"),
                    F.lit(batch_id).cast("long").alias("batch_id"),
                )
            )
            _write_batch(deltas, f"{self.state_dir}/week_deltas", ["batch_id"])
        finally:
            lines.unpersist()
        history = spark.read.parquet(f"{self.state_dir}/week_deltas").filter(
            F.col("week_no").isin(weeks) & (F.col("batch_id") <= batch_id)
        )
        updates = history.groupBy("week_no").agg(
            money_sum(F.col("rev")).alias("rev"),
            F.sum("new_cust").alias("cust"),
            F.sum("new_orders").alias("orders"),
        ).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _write_batch(updates, f"{self.state_dir}/week_updates", ["batch_id"])


def read_weekly_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current weekly figures: the sum of every committed batch's deltas."""
    deltas = committed(spark, state_dir, "week_deltas")
    return (
        deltas.groupBy("week_no")
        .agg(
            money_sum(F.col("rev")).alias("rev"),
            F.sum("new_cust").cast("long").alias("cust"),
            F.sum("new_orders").cast("long").alias("orders"),
        )
        .select(F.col("week_no").cast("int").alias("week_no"), "rev", "cust", "orders")
    )


# --- household running spend ------------------------------------------------------


class HouseholdSpendState:
    """Each household's running spend, line count, shopping days and last day.

    A batch appends one row for each household it holds, with what its new
    lines add. Shopping days are counted once by (household, day) pairs not
    seen before. A household's lines are summed before any shuffle, however
    many they are. Every `merge_every` batches the additions are merged into
    the household table, so reading never sums more than these.
    """

    def __init__(self, state_dir: str, merge_every: int = 32):
        self.state_dir = state_dir
        self.merge_every = merge_every

    def __call__(self, lines: DataFrame, batch_id: int, weeks: list) -> None:
        merge_household_spend(lines.sparkSession, self.state_dir, self.merge_every)
        new_days = _new_keys(lines, self.state_dir, "household_days", ["household_key", "day"], batch_id, weeks)
        added = lines.groupBy("household_key").agg(
            F.max("day").alias("last_day"),
            money_sum(revenue()).alias("sls"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        added = added.join(new_days.groupBy("household_key").agg(F.count(F.lit(1)).alias("freq")), "household_key", "left")
        added = added.fillna(0, ["freq"]).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _write_batch(added, f"{self.state_dir}/household_deltas", ["batch_id"])


def _household_table(spark: SparkSession, state_dir: str) -> tuple[int, str | None]:
    """The last batch that the newest complete household table holds, and its folder; -1 and None without one."""
    path = f"{state_dir}/households"
    if not _exists(spark, path):
        return -1, None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in found]
    tables = sorted(((int(n.split("_")[1]), f"{path}/{n}") for n in names), reverse=True)
    # Spark marks a table as complete once all its files are in place.
    return next((t for t in tables if _exists(spark, f"{t[1]}/_SUCCESS")), (-1, None))


def _household_spend(spark: SparkSession, state_dir: str) -> tuple[DataFrame, list[int]]:
    """Current household rows, and the committed batches that the household table lacks."""
    until, table = _household_table(spark, state_dir)
    ids = CommitLog(state_dir).ids(spark)
    later = sorted(r["batch_id"] for r in ids.filter(F.col("batch_id") > until).collect()) if ids is not None else []
    columns = ["household_key", "last_day", "freq", "sls", "n_lines"]
    added = _read_partitions(spark, f"{state_dir}/household_deltas", "batch_id", later)
    parts = [p.select(*columns) for p in (spark.read.parquet(table) if table else None, added) if p is not None]
    if not parts:
        parts = [spark.createDataFrame([], "household_key long, last_day int, freq long, sls decimal(38,2), n_lines long")]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    merged = rows.groupBy("household_key").agg(
        F.max("last_day").alias("last_day"),
        F.sum("freq").alias("freq"),
        money_sum(F.col("sls")).alias("sls"),
        F.sum("n_lines").alias("n_lines"),
    )
    return merged, later


def merge_household_spend(spark: SparkSession, state_dir: str, least: int = 1) -> None:
    """Upsert the additions of all committed batches into the household table, if there are `least` such batches.

    The merged table is written beside the one before, which readers use until it is complete.
    """
    merged, later = _household_spend(spark, state_dir)
    if len(later) >= least:
        merged.write.parquet(f"{state_dir}/households/until_{later[-1]}_{uuid.uuid4().hex}")


def read_household_spend(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current household rows: the household table and the additions of the batches committed since."""
    return _household_spend(spark, state_dir)[0]


# --- drivers: a Structured Streaming query, or date batches -----------------------


def feed_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int = 64) -> DataFrame:
    """The files that arrive in the feed folder as a stream of their paths, oldest first.

    A batch of a stream is computed with all its columns each time it is used.
    Lines read from the batch's files take only the columns that a step needs.
    """
    return (
        spark.readStream.schema(BASKET_LINES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(feed_dir)
        .filter("_metadata.row_index = 0")
        .select("_metadata.file_path")
    )


def read_arrived(files: DataFrame, feed_dir: str) -> DataFrame:
    """The lines of one batch of `feed_stream`."""
    spark = files.sparkSession
    paths = [unquote(r["file_path"]) for r in files.collect()]
    if not paths:
        return spark.createDataFrame([], BASKET_LINES)
    return spark.read.schema(BASKET_LINES).option("basePath", feed_dir).parquet(*paths)


def run_stream(
    spark: SparkSession,
    feed_dir: str,
    state_dir: str,
    checkpoint: str,
    sink: LineTableSink,
    files_per_trigger: int = 64,
) -> None:
    """Process everything in the feed folder now, in order, then stop.

    Progress lives in `checkpoint`; running again resumes with files that
    arrived since.
    """
    query = (
        feed_stream(spark, feed_dir, files_per_trigger)
        .writeStream.foreachBatch(lambda files, batch_id: sink(read_arrived(files, feed_dir), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_by_arrival_date(
    feed: DataFrame,
    state_dir: str,
    dates_per_step: int = 64,
    updaters: Sequence[Updater] = (),
) -> DataFrame:
    """Merge the feed into the line table one arrival date (UTC) at a time, in date order.

    The commit log lists the dates that every step covers, as UTC day numbers
    since 1970-01-01, so a restart continues at the first date without a
    record. Each step takes a batch id that no stored line has yet; what an
    interrupted step wrote therefore never mixes with a later one, whatever
    dates that covers.
    Consecutive dates are merged together `dates_per_step` at a time: keeping
    the earliest arrival makes that identical to applying them one by one,
    and the step's single commit record lists every date it covers.
    A date may have been merged before it was over; lines that arrived on it
    since are merged by the next run.
    """
    spark = feed.sparkSession
    sink = LineTableSink(state_dir, updaters=updaters)
    utc_day = F.floor(F.unix_micros("loaded_at") / F.lit(86_400 * 1_000_000)).cast("long")
    dated = feed.withColumn("_day", utc_day)
    arrived = F.unix_micros("loaded_at")
    days = dated.groupBy("_day").agg(F.min(arrived).alias("first"), F.max(arrived).alias("last")).orderBy("_day").collect()
    done, until = sink.log.covered(spark), sink.log.merged_until(spark)
    pending = [r for r in days if r["_day"] not in done or r["last"] > until]
    dated = dated.filter(~F.col("_day").isin(done) | (arrived > until)) if done else dated
    batch_id = sink.last_batch(spark)
    for start in range(0, len(pending), dates_per_step):
        step = pending[start : start + dates_per_step]
        group = [r["_day"] for r in step]
        # The reader can't tell a computed date from a file's statistics, but skips files outside this span.
        span = [F.timestamp_micros(F.lit(t)) for t in (min(r["first"] for r in step), max(r["last"] for r in step))]
        batch = dated.filter(F.col("loaded_at").between(*span) & F.col("_day").isin(group)).drop("_day")
        batch_id += 1
        sink(batch, batch_id, covers=group)
    return read_line_table(spark, state_dir)
