"""Column expressions shared by the analytics jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.sources.schemas import MONEY_SUM

# Campaign types as the campaign tables spell them.
CAMPAIGN_TYPES = ("TypeA", "TypeB", "TypeC")


def revenue() -> Column:
    """Net revenue of a purchase line.

    sales_value - (retail_disc + coupon_match_disc), with a missing loyalty
    discount counting as 0. Discounts are stored as negative amounts, so this
    adds them back: revenue is what the line was worth before discounts.
    """
    return F.col("sales_value") - (
        F.coalesce(F.col("retail_disc"), F.lit(0).cast("decimal(18,2)"))
        + F.col("coupon_match_disc")
    )


def money_sum(col: Column) -> Column:
    """Exact decimal sum, typed DECIMAL(38,2)."""
    return F.sum(col).cast(MONEY_SUM)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """Floating-point num / den * scale; null when den is 0 or null."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out * F.lit(float(scale)) if scale != 1.0 else out


def flag(cond: Column) -> Column:
    """0/1 integer indicator of a condition (null counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def campaign_type(col: Column) -> Column:
    """Campaign description normalised to 'TypeA', 'TypeB' or 'TypeC'.

    Surrounding spaces are dropped and case is ignored; any other text is
    returned trimmed.
    """
    cleaned = F.trim(col)
    lowered = F.lower(cleaned)
    out = F.when(lowered == F.lit(CAMPAIGN_TYPES[0].lower()), F.lit(CAMPAIGN_TYPES[0]))
    for name in CAMPAIGN_TYPES[1:]:
        out = out.when(lowered == F.lit(name.lower()), F.lit(name))
    return out.otherwise(cleaned)


def in_day_windows(col: Column, windows: Sequence[tuple[int, int]]) -> Column:
    """True when the day lies in any of the inclusive (start, end) windows."""
    cond = None
    for start, end in windows:
        term = col.between(int(start), int(end))
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def in_weeks(col: Column, weeks: tuple[int, int] | None) -> Column | None:
    """Inclusive week-range predicate, or None for no restriction."""
    if weeks is None:
        return None
    lo, hi = weeks
    return col.between(int(lo), int(hi))


def isin(col: Column, values: Iterable) -> Column:
    return col.isin([v for v in values])
