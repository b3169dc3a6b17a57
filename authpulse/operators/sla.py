"""Table-level SLA rules. The marts use the stored SLA columns as is; these operators recompute and audit them."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.functions import deadlines
from authpulse.functions.deadlines import (
    DEFAULT_POLICY,
    SlaPolicy,
    hours_since_submission,
)
from authpulse.functions.measures import decision_turnaround_hours
from authpulse.functions.numbers import percent
from authpulse.functions.records import explode_records, make_struct
from authpulse.functions.status import PENDING, normalize_status, is_decided, is_pending
from authpulse.functions.times import hours_between, timestamp_ntz_literal
from authpulse.operators.enrichment import with_standing

SLA_COLUMNS = (
    "sla_limit_hours",
    "elapsed_hours",
    "sla_breach_flag",
    "days_pending",
    "approaching_breach",
)

# Stored hours have two decimal places, so allow for a rounding error of up to 0.005.
_AUDIT_TOLERANCE = 0.0051


def with_deadline_columns(
    requests: DataFrame, as_of: datetime, policy: SlaPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Derive the five SLA columns from timestamps, status and urgency. A raw status is accepted and left unchanged.

    A null timestamp propagates to the derived hours and flag. A null status makes all but ``sla_limit_hours`` null.
    """
    pending = normalize_status() == PENDING
    limit_hours = policy.limit_hours()
    elapsed_hours = F.col("elapsed_hours")
    age_hours = F.col("days_pending")
    with_durations = requests.withColumns(
        {
            "sla_limit_hours": limit_hours,
            "elapsed_hours": F.when(~pending, hours_since_submission("decided_at")),
            "days_pending": F.when(
                pending, hours_since_submission(timestamp_ntz_literal(as_of))
            ),
        }
    )
    return with_durations.withColumns(
        {
            "sla_breach_flag": F.when(pending, False).otherwise(
                elapsed_hours > limit_hours
            ),
            "approaching_breach": F.when(~pending, False).otherwise(
                policy.is_approaching(age_hours, limit_hours)
            ),
        }
    )


def refresh_pending_age(
    requests: DataFrame, as_of: datetime, policy: SlaPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Recompute the age and ``approaching_breach`` flag of pending requests at ``as_of``, using stored SLA limits."""
    age_hours = hours_since_submission(timestamp_ntz_literal(as_of))
    approaching_breach = policy.is_approaching(age_hours, F.col("sla_limit_hours"))
    return requests.withColumns(
        {
            "days_pending": F.when(is_pending(), age_hours).otherwise(
                F.col("days_pending")
            ),
            "approaching_breach": F.when(is_pending(), approaching_breach).otherwise(
                F.col("approaching_breach")
            ),
        }
    )


def recompute_sla_status(
    requests: DataFrame, as_of: datetime, policy: SlaPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each pending request's SLA status at ``as_of`` and the previous status derived from its stored age."""
    pending = requests.filter(is_pending()).withColumn(
        "previous_sla_status", deadlines.sla_status()
    )
    return with_standing(refresh_pending_age(pending, as_of, policy)).select(
        "request_id",
        "payer_id",
        "days_pending",
        "approaching_breach",
        "hours_until_breach",
        "sla_status",
        "previous_sla_status",
    )


def audit_stored_columns(
    requests: DataFrame, policy: SlaPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per request and SLA column whose stored value differs from the value recomputed from the row.

    Flags are reported as 1 and 0. Requests with a null status are skipped because no rule applies to them.
    """
    limit_hours = F.col("sla_limit_hours")
    expected_exprs = {
        "sla_limit_hours": policy.limit_hours(),
        "elapsed_hours": F.when(
            is_decided(), hours_between("submitted_at", "decided_at")
        ),
        "days_pending": F.when(
            is_pending(), hours_between("submitted_at", "created_at")
        ),
        "sla_breach_flag": is_decided() & (F.col("elapsed_hours") > limit_hours),
        "approaching_breach": is_pending()
        & policy.is_approaching(F.col("days_pending"), limit_hours),
    }
    mismatches = []
    for name, expr in expected_exprs.items():
        stored = F.col(name).cast("double")
        expected = expr.cast("double")
        differs = (stored.isNull() != expected.isNull()) | (
            F.abs(stored - expected) > _AUDIT_TOLERANCE
        )
        mismatches.append(
            F.when(
                differs,
                make_struct(
                    column_name=name, stored_value=stored, expected_value=expected
                ),
            )
        )
    audited = requests.filter(F.col("status").isNotNull()).select(
        "request_id", "payer_id", explode_records(mismatches)
    )
    return audited.filter(F.col("column_name").isNotNull())


def pending_by_urgency(requests: DataFrame) -> DataFrame:
    """Count pending requests per urgency type, broken down by SLA status."""
    return (
        with_standing(requests.filter(is_pending()))
        .groupBy("urgency_type")
        .agg(
            F.count("*").alias("pending_requests"),
            deadlines.count_with_sla_status(deadlines.BREACHED).alias("breached"),
            deadlines.count_with_sla_status(deadlines.AT_RISK).alias("at_risk"),
            deadlines.count_with_sla_status(deadlines.ON_TRACK).alias("on_track"),
        )
    )


def compare_policies(
    requests: DataFrame, policies: Mapping[str, SlaPolicy]
) -> DataFrame:
    """Compute each payer's SLA breaches and overdue backlog under each named policy in a single scan."""
    policy_metrics = [
        make_struct(
            policy_name=name,
            timed_decisions=F.count(decision_turnaround_hours()),
            breaches=F.count_if(decision_turnaround_hours() > policy.limit_hours()),
            pending_overdue=F.count_if(
                is_pending() & (F.col("days_pending") >= policy.limit_hours())
            ),
        )
        for name, policy in policies.items()
    ]
    by_payer = requests.groupBy("payer_id").agg(
        F.array(*policy_metrics).alias("outcomes")
    )
    return by_payer.select("payer_id", F.inline("outcomes")).select(
        "policy_name",
        "payer_id",
        "timed_decisions",
        "breaches",
        percent("breaches", "timed_decisions").alias("breach_rate_pct"),
        "pending_overdue",
    )
