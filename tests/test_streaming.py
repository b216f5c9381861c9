"""Incremental ingestion: stream and date-batch upsert, with a stop and a restart.

The feed here is made up for the test: a hot household, exact repeats,
re-sends arriving days or weeks later, same-day re-sends and null discounts.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.functions.columns import money_sum, revenue
from basketry.plans.quality import basket_lines_dedup
from basketry.plans.trends import weekly_kpis
from basketry.sources.schemas import BASKET_LINES
from basketry.streaming import jobs, lines
from basketry.streaming.lines import CommitLog, HouseholdSpendState, LineTableSink, WeeklyKpiState, merge_household_spend, read_household_spend, read_line_table

DAY_ONE = dt.datetime(2024, 1, 1)


def _feed_rows():
    rng = random.Random(5)
    rows = []
    for i in range(400):
        hh = 1 if i % 3 == 0 else rng.randint(2, 25)
        day = rng.randint(1, 120)
        tt = rng.randint(600, 2159)
        bought = DAY_ONE + dt.timedelta(days=day - 1, hours=tt // 100, minutes=tt % 100)
        late = dt.timedelta(days=rng.choice([0, 0, 0, 3, 30])) + dt.timedelta(hours=rng.randint(1, 9))
        row = (
            hh, 1000 + i // 3, day, (day - 1) // 7 + 1, rng.randint(1, 50), rng.randint(0, 3),
            Decimal(rng.randint(-100, 900)) / 100,
            None if i % 17 == 0 else rng.randint(1, 4),
            None if i % 13 == 0 else Decimal(-rng.randint(0, 50)) / 100,
            tt,
            None if i % 11 == 0 else Decimal("0.00"),
            Decimal("0.00"),
            bought + late,
        )
        rows.append(row)
        if i % 9 == 0:
            rows.append(row)
        if i % 10 == 0:
            rows.append(row[:-1] + (row[-1] + dt.timedelta(days=rng.choice([0, 2, 25])),))
    return rows


@pytest.fixture(scope="module")
def feed_rows():
    return _feed_rows()


def _write_feed(spark, rows, feed_dir, groups):
    """One Parquet file per arrival window, modification times in window order."""
    ordered = sorted(rows, key=lambda r: r[-1])
    first = ordered[0][-1]
    for g in groups:
        part = [r for r in ordered if (r[-1] - first).days // 15 == g]
        if not part:
            continue
        path = os.path.join(feed_dir, f"window={g:04d}")
        spark.createDataFrame(part, BASKET_LINES).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + g, 1_700_000_000 + g))


def _windows(rows):
    first = min(r[-1] for r in rows)
    return sorted({(r[-1] - first).days // 15 for r in rows})


def _as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("job", ["lines", "weekly", "households"])
def test_stream_resumes_exactly(spark, scratch, feed_rows, job):
    feed_dir = os.path.join(scratch, "feed")
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    windows = _windows(feed_rows)
    half = len(windows) // 2
    run = {
        "lines": jobs.basket_lines_stream_ingest,
        "weekly": jobs.weekly_kpis_stream,
        "households": jobs.household_spend_stream,
    }[job]
    _write_feed(spark, feed_rows, feed_dir, windows[:half])
    run(spark, feed_dir, state, ckpt, files_per_trigger=2)
    _write_feed(spark, feed_rows, feed_dir, windows[half:])
    got = run(spark, feed_dir, state, ckpt, files_per_trigger=2)
    dedup = basket_lines_dedup(spark.createDataFrame(feed_rows, BASKET_LINES))
    if job == "lines":
        want = dedup
    elif job == "weekly":
        want = weekly_kpis(dedup)
    else:
        want = dedup.groupBy("household_key").agg(
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("freq"),
            money_sum(revenue()).alias("sls"),
            F.count("*").alias("n_lines"),
        )
    assert _as_set(got) == _as_set(want)


class _Stopped(Exception):
    pass


@pytest.mark.parametrize("dates_after", [5, 8])
def test_upsert_restarts_after_a_stop_between_write_and_commit(spark, scratch, feed_rows, monkeypatch, dates_after):
    feed = spark.createDataFrame(feed_rows, BASKET_LINES)
    early = feed.filter("loaded_at < '2024-03-01'")
    state = os.path.join(scratch, "upsert")
    record, calls = CommitLog.record, []

    def stops(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise _Stopped
        return record(self, *args, **kwargs)

    monkeypatch.setattr(CommitLog, "record", stops)
    with pytest.raises(_Stopped):
        jobs.basket_lines_upsert(early, state, dates_per_step=5)
    monkeypatch.undo()
    # New dates have arrived before the restart.
    final = jobs.basket_lines_upsert(feed, state, dates_per_step=dates_after)
    want = basket_lines_dedup(feed)
    assert final.count() == want.count()
    assert _as_set(final) == _as_set(want)
    days = [r.d for r in CommitLog(state).table(spark).select(F.explode("covers").alias("d")).collect()]
    assert len(days) == len(set(days)) == feed.select(F.to_date("loaded_at")).distinct().count()


def test_upsert_takes_later_lines_of_a_day_merged_before_it_was_over(spark, scratch, feed_rows):
    feed = spark.createDataFrame(feed_rows, BASKET_LINES)
    state = os.path.join(scratch, "unfinished")
    noon = sorted(r[-1] for r in feed_rows)[len(feed_rows) // 2]
    jobs.basket_lines_upsert(feed.filter(F.col("loaded_at") <= F.lit(noon)), state)
    assert _as_set(jobs.basket_lines_upsert(feed, state)) == _as_set(basket_lines_dedup(feed))
    batches = CommitLog(state).table(spark).count()
    jobs.basket_lines_upsert(feed, state)
    assert CommitLog(state).table(spark).count() == batches


def test_upsert_steps_skip_files_of_other_dates(spark, scratch, feed_rows, monkeypatch):
    # A line without a real arrival time, made up for the test, comes after all others.
    rows = [*feed_rows, feed_rows[0][:1] + (9,) + feed_rows[0][2:-1] + (dt.datetime(9999, 12, 31, 23, 59, 59, 999999),)]
    path = os.path.join(scratch, "feed")
    spark.createDataFrame(rows, BASKET_LINES).write.parquet(path)
    feed, merge, plans = spark.read.parquet(path), LineTableSink.__call__, []

    def merges(self, batch, *args, **kwargs):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        merge(self, batch, *args, **kwargs)

    monkeypatch.setattr(LineTableSink, "__call__", merges)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        final = jobs.basket_lines_upsert(feed, os.path.join(scratch, "state"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert _as_set(final) == _as_set(basket_lines_dedup(feed))
    assert len(plans) > 1
    for plan in plans:
        pushed = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
        assert "GreaterThanOrEqual(loaded_at," in pushed and "LessThanOrEqual(loaded_at," in pushed


def test_household_table_takes_in_additions(spark, scratch, feed_rows):
    state = os.path.join(scratch, "merged")
    sink = LineTableSink(state, updaters=[HouseholdSpendState(state, merge_every=2)])
    for k in range(5):
        sink(spark.createDataFrame(feed_rows[k::5], BASKET_LINES), k)
    assert sorted(name[:7] for name in os.listdir(f"{state}/households")) == ["until_1", "until_3"]
    now = _as_set(read_household_spend(spark, state))
    os.makedirs(f"{state}/households/until_4_ended")  # a merge that was interrupted
    assert _as_set(read_household_spend(spark, state)) == now
    merge_household_spend(spark, state)
    last = next(name for name in os.listdir(f"{state}/households") if name.startswith("until_4_") and name != "until_4_ended")
    assert _as_set(spark.read.parquet(f"{state}/households/{last}").select("household_key", "last_day", "freq", "sls", "n_lines")) == now
    assert _as_set(read_household_spend(spark, state)) == now


def test_lines_of_one_hash_are_compared_in_full(spark, scratch, feed_rows, monkeypatch):
    feed = spark.createDataFrame(feed_rows, BASKET_LINES)
    dedup = basket_lines_dedup(feed)
    # Only hashes of lines that come again are kept for comparison.
    assert lines._repeated_hashes(feed, None).count() == len({r[:-1] for r in feed_rows if [q[:-1] for q in feed_rows].count(r[:-1]) > 1})
    assert lines._repeated_hashes(dedup, None).count() == 0
    monkeypatch.setattr(lines, "_hashed", lambda df: df.withColumn("_hash", F.lit(1).cast("long")))
    sink = LineTableSink(os.path.join(scratch, "alike"))
    for k, part in enumerate((feed.filter("loaded_at < '2024-03-01'"), feed.filter("loaded_at >= '2024-03-01'"))):
        sink(part, k)
    assert _as_set(read_line_table(spark, sink.state_dir)) == _as_set(dedup)
    assert read_line_table(spark, sink.state_dir).count() == dedup.count()


def test_batch_of_copies_only_changes_nothing(spark, scratch, feed_rows):
    state = os.path.join(scratch, "copies")
    sink = LineTableSink(state, updaters=[HouseholdSpendState(state)])
    rows = spark.createDataFrame(feed_rows[:40], BASKET_LINES)
    sink(rows, 0)
    before = _as_set(read_household_spend(spark, state))
    sink(rows, 1)
    assert _as_set(read_household_spend(spark, state)) == before


def test_batch_writes_state_of_its_own_households_only(spark, scratch, feed_rows):
    state = os.path.join(scratch, "deltas")
    sink = LineTableSink(state, updaters=[HouseholdSpendState(state)])
    sink(spark.createDataFrame([r for r in feed_rows if r[0] != 7], BASKET_LINES), 0)
    sink(spark.createDataFrame(feed_rows, BASKET_LINES), 1)
    deltas = spark.read.parquet(f"{state}/household_deltas")
    assert [r.household_key for r in deltas.filter("batch_id = 1").collect()] == [7]


def test_batches_of_the_stream_read_only_the_columns_used(spark, scratch, feed_rows):
    feed_dir = os.path.join(scratch, "feed of lines")
    _write_feed(spark, feed_rows, feed_dir, _windows(feed_rows))
    plans, days = [], []

    def sink(batch, batch_id):
        used = batch.select("day")
        plans.append(used._jdf.queryExecution().executedPlan().toString())
        days.extend(r.day for r in used.collect())

    lines.run_stream(spark, feed_dir, scratch, os.path.join(scratch, "progress"), sink, files_per_trigger=4)
    assert len(plans) > 1
    assert all("ReadSchema: struct<day:int>" in p for p in plans)
    assert sorted(days) == sorted(r[2] for r in feed_rows)


def _counted(spark, rows, read):
    """`rows` as lines, each of which adds 1 to `read` whenever it is read."""

    def counts(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 4).map(counts), BASKET_LINES, verifySchema=False)


def test_merge_reads_each_line_of_a_batch_once(spark, scratch, feed_rows):
    read = spark.sparkContext.accumulator(0)
    odd = [feed_rows[0][:3] + (None,) + feed_rows[0][4:]] * 2  # without a week, and twice
    rows = sorted([*feed_rows, *odd], key=lambda r: r[-1])
    half = len(rows) // 2
    sink = LineTableSink(os.path.join(scratch, "once"))
    for k, part in enumerate((rows[:half], rows[half:], [])):
        sink(_counted(spark, part, read), k)
    assert read.value == len(rows)
    want = basket_lines_dedup(spark.createDataFrame(feed_rows, BASKET_LINES))
    got = read_line_table(spark, sink.state_dir)
    assert _as_set(got.filter("week_no IS NOT NULL")) == _as_set(want)
    assert CommitLog(sink.state_dir).table(spark).count() == 3


def test_weekly_figures_read_each_new_line_once(spark, scratch, feed_rows):
    read = spark.sparkContext.accumulator(0)
    weeks = sorted({r[3] for r in feed_rows})
    WeeklyKpiState(scratch)(_counted(spark, feed_rows, read), 0, weeks)
    assert read.value == len(feed_rows)
    got = spark.read.parquet(f"{scratch}/week_updates").select("week_no", "rev", "cust", "orders")
    assert _as_set(got) == _as_set(weekly_kpis(spark.createDataFrame(feed_rows, BASKET_LINES)))


def test_search_for_copies_reads_few_columns(spark, scratch, feed_rows):
    path = os.path.join(scratch, "narrow")
    spark.createDataFrame(feed_rows, BASKET_LINES).write.parquet(path)
    feed = spark.read.parquet(path)
    plan = lines._repeated_hashes(feed, feed)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert schemas
    assert {c for found in schemas for c in re.findall(r"(\w+):", found)} == {"basket_id", "product_id", "sales_value"}
