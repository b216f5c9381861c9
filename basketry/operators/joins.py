"""Join helpers: broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, larger: str | None = None) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows, else unchanged or with the join hint `larger`.

    Counting stops after max_rows + 1 rows, so the check is cheap even when
    the side turns out large. A side over the bound is joined by shuffle,
    and adaptive execution may still pick a broadcast at run time from the
    measured size.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    return df.hint(larger) if larger else df
