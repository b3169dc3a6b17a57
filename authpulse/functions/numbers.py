"""Rate and rounding helpers. Ties round away from zero, and division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits beyond this precision are floating-point noise that depends on partition summation order.
_STABLE_DECIMALS = 9


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int | None = None
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded only if ``decimals`` is given."""
    rate = F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)
    return rate if decimals is None else F.round(rate, decimals)


def round_mean(mean: Column, decimals: int) -> Column:
    """Round a mean so that ties resolve the same way regardless of partitioning."""
    return F.round(F.round(mean, _STABLE_DECIMALS), decimals)


def truncated_percent(probability: Column) -> Column:
    """Convert a probability to a truncated integer percentage. Uses floating-point arithmetic, so 0.29 yields 28."""
    return (probability * 100).cast("int")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def is_true(condition: Column | str) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column | str) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return is_true(condition).cast("int")
