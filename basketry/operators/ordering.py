"""Global order without a single partition: dense row ids and exact seeded splits.

A window ordered over the whole table would pull every row into one task.
Instead rows are range-partitioned on the ordering key, numbered inside
each partition, and shifted by the row counts of the partitions before
them. Only one small count per partition reaches the driver.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

_POS_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def _target_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return max(1, int(conf.get("spark.sql.shuffle.partitions", "200")))


def with_row_id(
    df: DataFrame,
    order_by: list[str | Column],
    name: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Append a dense 1..n row number in the order of `order_by`.

    `order_by` must be a total order (break ties with a unique key), so the
    numbering does not depend on partitioning. Cost: one range shuffle,
    written once, and one pass over it to count each partition. The write
    matters: range boundaries come from samples, so counting and numbering
    must see the same partitions.
    """
    n_parts = partitions or _target_partitions(df)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), _POS_BITS).alias("_pid"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _POS_BITS), _POS_BITS)).alias(
            "_pos"
        ),
    )
    tagged = materialize(tagged)
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    # One row per partition: a tiny, bounded table, so the window over it and
    # the broadcast below are both cheap.
    offsets = counts.select(
        "_pid",
        (
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_off"),
    ).fillna(0, ["_off"])
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_pos") + F.lit(1)).cast("bigint"))
        .drop("_mid", "_pid", "_pos", "_off")
    )


def round_half_even(x: float) -> int:
    return int(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def train_size(n: int, frac: float) -> int:
    """round(frac * n) with ties to even: 6 rows give 4 and 10 give 8 at 0.75."""
    exact = Decimal(str(frac)) * Decimal(n)
    return int(exact.quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform draw in [0, 1) that depends only on the seed and the given values.

    Unlike rand(), it does not change with partitioning or task order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    # 53 low bits of the 64-bit hash, scaled to [0, 1).
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def with_sums_before(df: DataFrame, group: str, value: str, sums: dict[str, str]) -> DataFrame:
    """Append the sum of each column over the rows of the same group with smaller values; `sums` maps columns to new names.

    Values are unique within a group.

    No task holds a group: rows are range-partitioned by group and value,
    summed within each partition, and shifted by the partitions before.
    """
    ordered = df.repartitionByRange(_target_partitions(df), group, value).sortWithinPartitions(group, value)
    rows = materialize(ordered.withColumn("_at", F.monotonically_increasing_id())).withColumn("_pid", F.shiftright("_at", _POS_BITS))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each group and partition that meet: at most groups + partitions.
    parts = rows.groupBy(group, "_pid").agg(*[F.sum(c).alias(c) for c in sums])
    parts = parts.select(group, "_pid", *[F.sum(c).over(earlier).alias(f"_off_{c}") for c in sums])
    within = Window.partitionBy(group, "_pid").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"_in_{c}": F.sum(c).over(within) for c in sums}
    both = {name: F.coalesce(f"_in_{c}", F.lit(0)) + F.coalesce(f"_off_{c}", F.lit(0)) for c, name in sums.items()}
    return rows.withColumns(totals).join(F.broadcast(parts), [group, "_pid"]).select(*df.columns, *[v.alias(name) for name, v in both.items()])


def seeded_split(
    df: DataFrame,
    key: str,
    frac: float = 0.75,
    seed: int = 234,
    name: str = "split",
    train_label: str = "train",
    test_label: str = "test",
) -> DataFrame:
    """Label exactly round(frac * n) rows train and the rest test, at random.

    Each row draws a seeded hash of its key; the rows with the smallest draws
    (ties broken by key) are the training set. The result is the same under
    any partitioning, every row is equally likely to be chosen, and a
    different seed gives a different split. Not stratified. `key` must be
    unique.
    """
    draw = F.xxhash64(F.lit(int(seed)), F.col(key))
    drawn = materialize(df.withColumn("_draw", draw))
    last = nth_smallest(drawn, "_draw", key, train_size(drawn.count(), frac))
    if last is None:
        return drawn.withColumn(name, F.lit(test_label)).drop("_draw")
    chosen = (F.col("_draw") < last[0]) | ((F.col("_draw") == last[0]) & (F.col(key) <= F.lit(last[1])))
    return drawn.withColumn(name, F.when(chosen, F.lit(train_label)).otherwise(F.lit(test_label))).drop("_draw")


def nth_smallest(df: DataFrame, value: str, tie: str, n: int, few: int = 50_000) -> tuple | None:
    """The n-th smallest (value, tie) of `df`, from 1; None for n = 0. `value` is a long, `tie` a unique column.

    Rows are counted in 65,536 ranges of values; the range that holds the
    n-th is counted again in finer ones, until at most `few` rows are left
    to be sorted. Nothing is shuffled but counts.
    """
    if n <= 0:
        return None
    rows, shift = df.select(value, tie), 64
    while shift > 0:
        shift -= 16
        part = F.shiftright(value, shift) if shift else F.col(value)
        counts = sorted(map(tuple, rows.groupBy(part.alias("part")).agg(F.count("*")).collect()))
        for where, size in counts:
            if n <= size:
                break
            n -= size
        rows = rows.filter(part == where)
        if size <= few:
            break
    return tuple(rows.orderBy(value, tie).limit(n).collect()[-1])
