"""Column profiles: missing-value percentages and descriptive summaries.

Each profile is one aggregation pass over the table; results are reshaped
to one row per column with `unpivot`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.ordering import with_sums_before
from basketry.session import materialize

PROFILE_QUANTILES = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)


def null_percent(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: null count / row count, rounded to 5 places (half to even), times 100.

    So one null in three rows gives 33.333. Columns keep the given order in
    a `position` column (dropped by callers that do not need it).
    """
    cols = list(columns or df.columns)
    n = F.count(F.lit(1))
    aggs = [
        (F.bround(F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), n.cast("double")), 5)
         * F.lit(100.0)).alias(f"_c{i}")
        for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                             F.col(f"_c{i}").alias("na_pct"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("r")
    )
    return stacked.select("r.column_name", "r.na_pct", "r.position").orderBy("position").drop(
        "position"
    )


def null_percent_sql(table_sql: str, columns: Sequence[str]) -> str:
    """The same profile in DuckDB SQL, for reference checks."""
    parts = [
        f"SELECT '{c}' AS column_name, "
        f"round_even(CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / COUNT(*), 5) * 100 "
        f"AS na_pct FROM ({table_sql})"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def measure_spread(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = PROFILE_QUANTILES) -> DataFrame:
    """How each numeric column's values spread, one row per column with a value; nulls are left out.

    n, distinct_n, mean; gmd, the mean absolute difference over all pairs of
    rows; info, (1 - sum of p**3) / (1 - 1/n**2) over the values' shares p,
    which is 1 without ties and 0 for a constant; q05 and so on, exact
    quantiles, interpolated linearly between neighbours. gmd and info are
    null for a single row.

    Everything follows from how often each value occurs and how many rows
    have smaller ones, so the rows are aggregated once and never paired.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    stacked = df.select(F.inline(F.array(*cells))).filter("value IS NOT NULL")
    counted = with_sums_before(stacked.groupBy("column_name", "value").agg(F.count("*").alias("c")), "column_name", "value", {"c": "before"})
    totals = counted.groupBy("column_name").agg(
        F.sum("c").alias("n"), F.count("*").alias("distinct_n"), (F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("mean")
    )
    # One row a column.
    rows = counted.join(F.broadcast(totals), "column_name")
    n, c, before, value = F.col("n").cast("double"), F.col("c").cast("double"), F.col("before"), F.col("value")
    # A row's value is added for every smaller row and taken away for every larger one.
    lead = (value - F.col("mean")) * c * (2.0 * before + c - n)
    ends = []
    for k, q in enumerate(quantiles):
        below = F.floor(F.lit(q) * (n - 1))
        for name, place in ((f"_low{k}", below), (f"_high{k}", F.least(below + 1, n - 1))):
            ends.append(F.max(F.when((before <= place) & (place < before + c), value)).alias(name))
    found = rows.groupBy("column_name", "n", "distinct_n", "mean").agg(F.sum(lead).alias("lead"), F.sum((c / n) ** 3).alias("cubes"), *ends)
    part = [F.lit(q) * (n - 1) - F.floor(F.lit(q) * (n - 1)) for q in quantiles]
    return found.select(
        "column_name",
        "n",
        "distinct_n",
        "mean",
        F.when(n > 1, F.col("lead") * 2.0 / (n * (n - 1))).alias("gmd"),
        F.when(n > 1, F.when(F.col("distinct_n") == 1, 0.0).otherwise((1 - F.col("cubes")) / (1 - 1 / (n * n)))).alias("info"),
        *[(F.col(f"_low{k}") + part[k] * (F.col(f"_high{k}") - F.col(f"_low{k}"))).alias(f"q{round(q * 100):02d}") for k, q in enumerate(quantiles)],
    )


def distribution_distance(then: DataFrame, now: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: how far its distributions in two tables lie apart, from 0 (the same) to 1 (no overlap).

    The greatest difference between the shares of rows with at most some
    value (the Kolmogorov-Smirnov distance); null if a table has no rows.
    Returns (feature, n_then, n_now, mean_then, mean_now, distance), a row for
    every column. Nulls are left out.
    """
    sides = {"then": then, "now": now}
    parts = []
    for side, df in sides.items():
        cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
        marks = [F.lit(int(side == s)).cast("long").alias(s) for s in sides]
        parts.append(df.select(F.inline(F.array(*cells))).filter("value IS NOT NULL").select("*", *marks))
    counted = parts[0].union(parts[1]).groupBy("feature", "value").agg(*[F.sum(s).alias(s) for s in sides])
    rows = with_sums_before(counted, "feature", "value", {s: f"before_{s}" for s in sides})
    totals = rows.groupBy("feature").agg(
        *[F.sum(s).alias(f"n_{s}") for s in sides], *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"mean_{s}") for s in sides]
    )
    share = {s: F.try_divide((F.col(f"before_{s}") + F.col(s)).cast("double"), F.col(f"n_{s}")) for s in sides}
    # One row a column.
    apart = rows.join(F.broadcast(totals), "feature").groupBy("feature", *totals.columns[1:]).agg(F.max(F.abs(share["then"] - share["now"])).alias("distance"))
    every = then.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    found = every.join(F.broadcast(apart), "feature", "left")
    counts = [F.coalesce(f"n_{s}", F.lit(0)).cast("bigint").alias(f"n_{s}") for s in sides]
    return found.select("feature", *counts, "mean_then", "mean_now", "distance")


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Descriptive profile, one row per (column, statistic).

    Every column: n (non-null), missing, distinct. Numeric columns add mean,
    standard deviation, minimum, maximum and the figures of `measure_spread`.
    All of them are exact.
    """
    cols = list(columns or df.columns)
    numeric = [f.name for f in df.select(*cols).schema.fields if _is_numeric(f.dataType)]
    aggs = {}
    for c in cols:
        col = F.col(c)
        aggs[c, "n"] = F.count(col)
        aggs[c, "missing"] = F.count_if(col.isNull())
        aggs[c, "distinct"] = F.count_distinct(col)
        if c in numeric:
            d = col.cast("double")
            aggs |= {(c, "mean"): F.avg(d), (c, "sd"): F.stddev_samp(d), (c, "min"): F.min(d), (c, "max"): F.max(d)}
    wide = df.agg(*[a.cast("double").alias(f"_{i}") for i, a in enumerate(aggs.values())])
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("statistic"), F.col(f"_{i}").alias("value")) for i, (c, s) in enumerate(aggs)]
    profile = wide.select(F.inline(F.array(*cells)))
    if not numeric:
        return profile
    spread = measure_spread(df, numeric)
    own = [c for c in spread.columns if c not in ("column_name", "n", "distinct_n", "mean")]
    return profile.union(spread.unpivot("column_name", own, "statistic", "value"))


def value_frequencies(df: DataFrame, columns: Sequence[str], few: int = 20, ends: int = 5) -> DataFrame:
    """(column_name, value, n, share): how often each value of a column occurs.

    Columns with more than `few` distinct values give only their `ends`
    lowest and highest ones. Values are text; numbers are ordered as numbers.
    """
    numeric = {f.name for f in df.schema.fields if _is_numeric(f.dataType)}
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c) if c in numeric else F.lit(None)).cast("decimal(38,2)").alias("number"),
            F.col(c).cast("string").alias("value"),
        )
        for c in columns
    ]
    counted = materialize(
        df.select(F.inline(F.array(*cells))).groupBy("column_name", "number", "value").agg(F.count("*").alias("n"))
    )
    sizes = counted.groupBy("column_name").agg(F.count("*").alias("levels"), F.sum("n").alias("rows")).collect()
    if not sizes:
        return counted.select("column_name", "value", "n", F.lit(0.0).alias("share"))
    out = counted.filter(F.col("column_name").isin([r["column_name"] for r in sizes if r["levels"] <= few]))
    for r in sizes:
        if r["levels"] > few:
            own = counted.filter(F.col("column_name") == r["column_name"])
            for order in (("number", "value"), (F.desc("number"), F.desc("value"))):
                out = out.union(own.orderBy(*order).limit(ends))
    return out.select("column_name", "value", "n", (F.col("n") / F.lit(sizes[0]["rows"])).alias("share"))


def crosstab_long(
    df: DataFrame, row_cols: Sequence[str], col: str, levels: Sequence[str], name: str = "n"
) -> DataFrame:
    """Counts of every (row key, level) pair, zeros kept for the given levels.

    A pivot on `col` over the known `levels` fills the grid; absent cells
    become 0, so no cross join of the row keys with the levels is needed.
    """
    wide = df.groupBy(*row_cols).pivot(col, list(levels)).agg(F.count(F.lit(1)))
    long = wide.unpivot(list(row_cols), list(levels), col, name)
    return long.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
