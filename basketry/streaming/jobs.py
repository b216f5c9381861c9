"""Streaming and batch-incremental jobs over the purchase-line feed.

* `basket_lines_stream_ingest`: the feed folder streamed in arrival order
  into the de-duplicated line table. Copies of a line share its purchase
  week, so each batch is compared with the stored lines of its weeks only;
  no line is dropped for lateness, and identical lines collapse however far
  apart they arrive.
* `weekly_kpis_stream`: the same stream keeping weekly revenue, distinct
  households and distinct baskets up to date, by purchase week.
* `household_spend_stream`: the same stream keeping each household's
  running spend, line count, shopping days and last purchase day.
* `basket_lines_upsert`: the feed table merged into the line table one
  arrival date at a time, resumable at the first uncommitted date.

Each job writes its state and output under `state_dir` and its stream
progress under `checkpoint`; running it again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.session import output_dir
from basketry.sources.readers import Tables
from basketry.streaming.lines import (
    HouseholdSpendState,
    LineTableSink,
    WeeklyKpiState,
    merge_household_spend,
    read_household_spend,
    read_line_table,
    read_weekly_kpis,
    run_stream,
    upsert_by_arrival_date,
)

FILES_PER_TRIGGER = 64


def basket_lines_stream_ingest(
    spark: SparkSession, feed_dir: str, state_dir: str, checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    sink = LineTableSink(state_dir)
    run_stream(spark, feed_dir, state_dir, checkpoint, sink, files_per_trigger)
    return read_line_table(spark, state_dir)


def weekly_kpis_stream(
    spark: SparkSession, feed_dir: str, state_dir: str, checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    sink = LineTableSink(state_dir, updaters=[WeeklyKpiState(state_dir)])
    run_stream(spark, feed_dir, state_dir, checkpoint, sink, files_per_trigger)
    return read_weekly_kpis(spark, state_dir)


def household_spend_stream(
    spark: SparkSession, feed_dir: str, state_dir: str, checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    sink = LineTableSink(
        state_dir, updaters=[HouseholdSpendState(state_dir)]
    )
    run_stream(spark, feed_dir, state_dir, checkpoint, sink, files_per_trigger)
    merge_household_spend(spark, state_dir)
    return read_household_spend(spark, state_dir)


def basket_lines_upsert(feed: DataFrame, state_dir: str, dates_per_step: int = 64) -> DataFrame:
    return upsert_by_arrival_date(feed, state_dir, dates_per_step)


def run_basket_lines_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_lines_upsert(
        Tables(spark, base_dir).basket_lines, output_dir(spark, "basket_lines_upsert")
    )
