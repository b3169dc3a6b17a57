"""Build the five data marts. Summaries aggregate before joining their lookup, so only aggregates are shuffled."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.deadlines import (
    BREACHED,
    count_with_sla_status,
    is_at_risk_or_overdue,
)
from authpulse.functions.measures import counts, decision_turnaround_hours, sum_columns
from authpulse.functions.numbers import percent, round_mean, sum_or_zero
from authpulse.functions.status import is_decided, is_denied
from authpulse.functions.times import week_start
from authpulse.operators import enrichment
from authpulse.operators.denials import most_common_reason
from authpulse.sources.schemas import REQUEST_COLUMNS
from authpulse.sources.tables import CoreTables

FACT = "fct_pa_requests"
PAYER_SUMMARY = "dim_payer_summary"
PROCEDURE_SUMMARY = "dim_procedure_summary"
SLA_WATCH = "mart_sla_watch"
WEEKLY_COMPLIANCE = "mart_weekly_compliance"
MART_NAMES = (FACT, PAYER_SUMMARY, PROCEDURE_SUMMARY, SLA_WATCH, WEEKLY_COMPLIANCE)

FACT_PARTITION = "submission_month"
FACT_COLUMNS = (
    *REQUEST_COLUMNS,
    *enrichment.PAYER_COLUMNS,
    *enrichment.PROCEDURE_COLUMNS,
    *enrichment.PROVIDER_COLUMNS,
    *enrichment.CALENDAR_COLUMNS,
    *enrichment.SLA_STATUS_COLUMNS,
)

# The published columns of the watch list, in order.
SLA_WATCH_COLUMNS = (
    "request_id",
    "patient_id",
    "provider_npi",
    "provider_name",
    "provider_specialty",
    "payer_id",
    "payer_name",
    "procedure_code",
    "procedure_description",
    "submitted_at",
    "urgency_type",
    "sla_limit_hours",
    "days_pending",
    "hours_until_breach",
    "sla_status",
    "approaching_breach",
    "auto_approve_score",
)

WEEKLY_TOTAL_COLUMNS = (
    "total_decided",
    "within_sla",
    "breached_sla",
    "total_denied",
    "hours_sum",
    "timed_decisions",
)


def build_request_fact(staged: CoreTables) -> DataFrame:
    """Build the request fact table, enriched with payer, procedure, provider, calendar and SLA status columns."""
    # Join providers first, while rows are narrowest, because it is the only join that may need a shuffle.
    return (
        staged.requests.transform(enrichment.join_providers, staged.providers)
        .transform(enrichment.join_payers, staged.payers)
        .transform(enrichment.join_procedures, staged.procedures)
        .transform(enrichment.with_calendar)
        .transform(enrichment.with_standing)
        .select(*FACT_COLUMNS)
    )


def build_sla_watch_from_fact(fact: DataFrame) -> DataFrame:
    """The watch list, cut from a fact table that already exists."""
    return fact.filter(is_at_risk_or_overdue()).select(*SLA_WATCH_COLUMNS)


def build_sla_watch(staged: CoreTables) -> DataFrame:
    """Build the SLA watch list of at-risk or overdue open requests, filtering before the lookup joins."""
    filtered_tables = staged._replace(
        requests=staged.requests.filter(is_at_risk_or_overdue())
    )
    return build_request_fact(filtered_tables).select(*SLA_WATCH_COLUMNS)


def payer_summary(requests: DataFrame, payers: DataFrame) -> DataFrame:
    """Summarize volume, outcomes, turnaround and SLA breaches per payer ID.

    The denial rate is computed over all requests and the breach rate over decided requests. The "approval"
    hours cover every decision, including denials.
    """
    totals = requests.groupBy("payer_id").agg(
        *counts(
            "total_requests",
            "total_approved",
            "total_denied",
            "total_pending",
            "total_decided",
        ),
        *counts("total_sla_breaches", "requests_approaching_breach"),
        round_mean(F.avg(decision_turnaround_hours()), 2).alias("avg_approval_hrs"),
        F.round(F.min(decision_turnaround_hours()), 2).alias("min_approval_hrs"),
        F.round(F.max(decision_turnaround_hours()), 2).alias("max_approval_hrs"),
    )
    return enrichment.join_payers(totals, payers).select(
        "payer_id",
        *enrichment.PAYER_COLUMNS,
        "total_requests",
        "total_approved",
        "total_denied",
        "total_pending",
        percent("total_denied", "total_requests", 2).alias("denial_rate_pct"),
        "avg_approval_hrs",
        "min_approval_hrs",
        "max_approval_hrs",
        "total_sla_breaches",
        percent("total_sla_breaches", "total_decided", 2).alias("sla_breach_rate_pct"),
        "requests_approaching_breach",
    )


def build_procedure_summary(requests: DataFrame, procedures: DataFrame) -> DataFrame:
    """Summarize volume, denial rate, turnaround, SLA breaches and the top denial reason per procedure code.

    Aggregating by procedure and reason first yields both the totals and the top reason in a single scan.
    """
    count_cols = ("total_requests", "total_denied", "total_sla_breaches")
    by_reason = requests.groupBy("procedure_code", "denial_reason_code").agg(
        *counts(*count_cols), *_decision_hours_aggs()
    )
    totals = by_reason.groupBy("procedure_code").agg(
        *sum_columns(*count_cols, "hours_sum", "timed_decisions"),
        most_common_reason("total_requests").alias("top_reason"),
    )
    return enrichment.join_procedures(totals, procedures).select(
        "procedure_code",
        *enrichment.PROCEDURE_COLUMNS,
        "total_requests",
        "total_denied",
        percent("total_denied", "total_requests", 2).alias("denial_rate_pct"),
        _mean_hours().alias("avg_approval_hrs"),
        "total_sla_breaches",
        F.when(F.col("procedure_code").isNotNull(), F.col("top_reason")).alias(
            "top_denial_reason"
        ),
    )


def compute_weekly_totals(requests: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the counts and sums for the weekly mart. Unlike rates, these are additive across loads."""
    decided = requests.filter(is_decided())
    return decided.groupBy(
        *group_cols, week_start("submitted_at").alias("submission_week")
    ).agg(
        *counts("total_decided", "within_sla", "breached_sla", "total_denied"),
        *_decision_hours_aggs(),
    )


def compute_weekly_rates(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the weekly mart's columns from ``compute_weekly_totals`` output and append any ``extra_cols``."""
    return totals.select(
        "submission_week",
        "total_decided",
        "within_sla",
        "breached_sla",
        percent("within_sla", "total_decided", 2).alias("sla_compliance_pct"),
        _mean_hours().alias("avg_elapsed_hrs"),
        "total_denied",
        percent("total_denied", "total_decided", 2).alias("denial_rate_pct"),
        *extra_cols,
    )


def build_weekly_compliance(requests: DataFrame) -> DataFrame:
    """Summarize SLA compliance, turnaround and denial rate of decided requests by submission week."""
    return compute_weekly_rates(compute_weekly_totals(requests))


def _decision_hours_aggs() -> list[Column]:
    return [
        F.sum(decision_turnaround_hours()).alias("hours_sum"),
        F.count(decision_turnaround_hours()).alias("timed_decisions"),
    ]


def _mean_hours() -> Column:
    return round_mean(F.try_divide("hours_sum", "timed_decisions"), 2)


def sort_for_serving(mart_name: str, mart: DataFrame) -> DataFrame:
    """Sort a mart into display order, breaking ties by key. Stored files do not preserve row order."""
    sort_orders = {
        PAYER_SUMMARY: lambda: [
            F.desc_nulls_last("avg_approval_hrs"),
            F.asc_nulls_last("payer_id"),
        ],
        PROCEDURE_SUMMARY: lambda: [
            F.desc_nulls_last("denial_rate_pct"),
            F.asc_nulls_last("procedure_code"),
        ],
        SLA_WATCH: _sla_watch_sort_order,
        WEEKLY_COMPLIANCE: lambda: [F.asc_nulls_last("submission_week")],
    }
    return mart.orderBy(sort_orders[mart_name]()) if mart_name in sort_orders else mart


def _sla_watch_sort_order() -> list[Column]:
    # The partition ID lets the sort spread many identical rows across several tasks, avoiding skew.
    tiebreakers = [F.col("request_id"), F.spark_partition_id()]
    return [
        F.asc_nulls_last("hours_until_breach"),
        F.desc_nulls_last("days_pending"),
        *tiebreakers,
    ]


def reconcile_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart with its row and column counts and its request, denial and breach totals.

    The fact, payer and procedure marts must agree on all three totals.
    """
    summary_aggs = [
        sum_or_zero(name)
        for name in ("total_requests", "total_denied", "total_sla_breaches")
    ]
    aggs_by_mart = {
        FACT: [F.count("*"), F.count_if(is_denied()), F.count_if("sla_breach_flag")],
        PAYER_SUMMARY: summary_aggs,
        PROCEDURE_SUMMARY: summary_aggs,
        SLA_WATCH: [
            F.count("*"),
            F.lit(0).cast("long"),
            count_with_sla_status(BREACHED),
        ],
        WEEKLY_COMPLIANCE: [
            sum_or_zero(name)
            for name in ("total_decided", "total_denied", "breached_sla")
        ],
    }
    columns = (
        "mart_name",
        "row_count",
        "column_count",
        "requests",
        "denied",
        "breaches",
    )
    mart_totals = [
        mart.agg(
            F.lit(name), F.count("*"), F.lit(len(mart.columns)), *aggs_by_mart[name]
        ).toDF(*columns)
        for name, mart in marts.items()
    ]
    return reduce(DataFrame.unionByName, mart_totals)
