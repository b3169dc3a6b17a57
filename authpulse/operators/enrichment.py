"""Enrich requests with lookup, calendar and SLA columns. Unmatched join keys produce nulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.functions import deadlines
from authpulse.functions.times import month_start, week_start, weekday_from_sunday
from authpulse.scaling.joins import join_lookup

PAYER_COLUMNS = ("payer_name", "payer_avg_response_hrs", "payer_base_denial_rate")
PROCEDURE_COLUMNS = ("procedure_description", "procedure_specialty", "high_denial_flag")
PROVIDER_COLUMNS = (
    "provider_name",
    "provider_specialty",
    "provider_state",
    "organization",
)
CALENDAR_COLUMNS = ("submission_week", "submission_month", "submission_dow")
SLA_STATUS_COLUMNS = ("urgency_type", "sla_status", "hours_until_breach")

# This many full request rows take a few hundred megabytes, so a task can sort them in memory.
_TASK_REQUESTS = 500_000


def join_payers(rows: DataFrame, payers: DataFrame) -> DataFrame:
    """Add the payer's name and its response time and denial rate benchmarks."""
    payer_lookup = payers.select(
        "payer_id",
        "payer_name",
        F.col("avg_response_hrs").alias("payer_avg_response_hrs"),
        F.col("base_denial_rate").alias("payer_base_denial_rate"),
    )
    return join_lookup(rows, payer_lookup, ["payer_id"])


def join_procedures(rows: DataFrame, procedures: DataFrame) -> DataFrame:
    """Add the procedure's description, specialty and high-denial flag."""
    return join_lookup(
        rows,
        procedures.select("procedure_code", *PROCEDURE_COLUMNS),
        ["procedure_code"],
    )


def join_providers(rows: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the provider's name, specialty, state and organization."""
    provider_lookup = providers.select("provider_npi", *PROVIDER_COLUMNS)
    return join_lookup(
        rows, provider_lookup, ["provider_npi"], task_rows=_TASK_REQUESTS
    )


def with_calendar(requests: DataFrame) -> DataFrame:
    """Add the week, month and weekday of submission."""
    return requests.withColumns(
        {
            "submission_week": week_start("submitted_at"),
            "submission_month": month_start("submitted_at"),
            "submission_dow": weekday_from_sunday("submitted_at"),
        }
    )


def with_standing(requests: DataFrame) -> DataFrame:
    """Add the urgency type, SLA status and hours until breach, using the stored SLA columns as is."""
    return requests.withColumns(
        {
            "urgency_type": deadlines.urgency_type(),
            "sla_status": deadlines.sla_status(),
            "hours_until_breach": deadlines.hours_until_breach(),
        }
    )
