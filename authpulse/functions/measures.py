"""Measures shared across reports, each defined once with a consistent column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from authpulse.functions.status import is_approved, is_decided, is_denied, is_pending

# Multiplier and cap applied to the payer's benchmark denial rate for high-denial procedures.
HIGH_DENIAL_FACTOR = 1.8
HIGH_DENIAL_CEILING = 0.55

# A null breach flag counts as neither within SLA nor breached, so these counts cannot be derived by subtraction.
_COUNT_CONDITIONS = {
    "total_requests": lambda: F.lit(True),
    "total_approved": is_approved,
    "total_denied": is_denied,
    "total_pending": is_pending,
    "total_decided": is_decided,
    "total_sla_breaches": lambda: F.col("sla_breach_flag"),
    "breached_sla": lambda: F.col("sla_breach_flag"),
    "within_sla": lambda: ~F.col("sla_breach_flag"),
    "requests_approaching_breach": lambda: F.col("approaching_breach"),
}


def counts(*names: str) -> list[Column]:
    """Return the named count aggregates over staged requests, e.g. ``counts("total_requests", "total_denied")``."""
    return [F.count_if(_COUNT_CONDITIONS[name]()).alias(name) for name in names]


def sum_columns(*names: str) -> list[Column]:
    """Return sum aggregates that roll counts up to a coarser grain, preserving the column names."""
    return [F.sum(name).alias(name) for name in names]


def decision_turnaround_hours() -> Column:
    """Return the hours to a decision, including denials. Hours stored on pending requests are ignored."""
    return F.when(is_decided(), F.col("elapsed_hours"))


def expected_denial_rate(base_rate: Column, is_high_denial: Column) -> Column:
    """Return a procedure's expected denial rate from the payer's benchmark, or null if there is no benchmark."""
    adjusted_rate = F.least(F.lit(HIGH_DENIAL_CEILING), base_rate * HIGH_DENIAL_FACTOR)
    return F.when(is_high_denial & base_rate.isNotNull(), adjusted_rate).otherwise(
        base_rate
    )
