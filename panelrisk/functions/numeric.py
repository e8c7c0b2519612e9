"""Arithmetic that keeps nulls and never raises under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """`value` limited to low..high. Unlike `greatest` and `least`, it leaves a null null."""
    clipped = value
    if high is not None:
        clipped = F.when(value > high, high).otherwise(clipped)
    if low is not None:
        clipped = F.when(value < low, low).otherwise(clipped)
    return clipped


def percent(part: str, whole: str) -> Column:
    """The SQL expression `part` as a percent of `whole`; null if there is nothing to divide by."""
    return F.expr(f"try_divide(100D * ({part}), {whole})")


def percent_where(condition: str) -> Column:
    """Aggregate: the percent of a group's rows that meet an SQL condition."""
    return percent(f"count_if({condition})", "count(*)")


def sigmoid(margin: Column) -> Column:
    """Log-odds as a probability."""
    return 1 / (1 + F.exp(-margin))


def round_to(value: Column, decimals: int) -> Column:
    """`value` rounded in floating point, which spares `round`'s detour through BigDecimal."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def round_for_ranking(value: Column) -> Column:
    """`value` to nine decimals, so that the order of a summation cannot decide a ranking."""
    return round_to(value, 9)
