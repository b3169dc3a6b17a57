"""Queries for payer turnaround times and trends."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from authpulse.functions.deadlines import DEFAULT_POLICY, SlaPolicy
from authpulse.ml import adjustment
from authpulse.operators import sla, trends, turnaround
from authpulse.queries.inputs import Inputs

POLICIES = {
    "current": DEFAULT_POLICY,
    "tight": SlaPolicy(48, 12),
    "loose": SlaPolicy(168, 72),
}


def compliance_trend_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's weekly SLA compliance, with the previous week's rate and a four-week rolling rate."""
    return trends.compliance_trend_by_payer(Inputs(spark, folder).requests)


def approval_trend_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's monthly and weekly approval rates."""
    inputs = Inputs(spark, folder)
    return trends.approval_trend_by_payer(inputs.requests, inputs.payers)


def payer_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's weekly denial and breach rates, flagging spikes above its recent baseline."""
    return trends.payer_rate_shifts(Inputs(spark, folder).requests)


def sla_policy_comparison(
    spark: SparkSession, folder: str, policies: Mapping[str, SlaPolicy] = POLICIES
) -> DataFrame:
    """Compare each payer's breaches and overdue backlog under the current, tighter and looser SLA policies."""
    return sla.compare_policies(Inputs(spark, folder).requests, policies)


def daily_open_backlog(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 9, 2),
    last_day: date = date(2025, 3, 1),
) -> DataFrame:
    """Count each payer's open and overdue requests at the start of each day."""
    return trends.daily_open_backlog(
        Inputs(spark, folder).requests, first_day, last_day
    )


def submission_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume, denials, breaches and wait time by weekday and hour of submission."""
    return trends.submission_time_profile(Inputs(spark, folder).requests)


def time_to_decision_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's cumulative share of requests decided by elapsed hours, accounting for pending requests."""
    return turnaround.time_to_decision_curve(Inputs(spark, folder).requests)


def turnaround_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of turnaround time per payer and urgency type."""
    return turnaround.estimate_turnaround_percentiles(Inputs(spark, folder).requests)


def affected_patients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of patients served, denied and delayed, per payer and month and in total."""
    return turnaround.estimate_affected_patients(Inputs(spark, folder).requests)


def case_mix_adjusted_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's turnaround time, adjusted for its case mix of procedures, providers and urgency types."""
    return adjustment.case_mix_adjusted_turnaround(Inputs(spark, folder).requests)
