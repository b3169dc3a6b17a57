"""Queries for denial rates, denial reasons and follow-up outcomes."""

from pyspark.sql import DataFrame, SparkSession

from authpulse.ml import adjustment
from authpulse.operators import cases, denials, histories
from authpulse.queries.inputs import Inputs


def denial_reason_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reason's share of all denials, with its display text."""
    inputs = Inputs(spark, folder)
    return denials.denial_reason_share(inputs.requests, inputs.table("denial_reasons"))


def denial_reasons_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's denials broken down by reason."""
    inputs = Inputs(spark, folder)
    return denials.denial_reasons_by_payer(inputs.requests, inputs.payers)


def procedure_reason_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all denial reasons for each procedure, as a drill-down for the procedure mart's top reason."""
    return denials.procedure_reason_ranking(Inputs(spark, folder).requests)


def denial_rate_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Return denial rates by procedure specialty and by requesting provider specialty."""
    inputs = Inputs(spark, folder)
    procedure_rates = denials.denial_rate_by_specialty(
        inputs.requests, inputs.procedures, "procedure"
    )
    return procedure_rates.unionByName(
        denials.denial_rate_by_specialty(inputs.requests, inputs.providers, "provider")
    )


def expected_vs_actual_denials(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each payer's actual denials per procedure with the number expected from the benchmark rate."""
    inputs = Inputs(spark, folder)
    return denials.expected_vs_actual_denials(
        inputs.requests, inputs.payers, inputs.procedures
    )


def frequent_denial_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the provider and procedure pairs that each account for at least 0.1% of all denials."""
    return denials.frequent_denial_sources(Inputs(spark, folder).requests)


def denial_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return adjusted odds ratios of denial for each payer, procedure, urgency and weekend submission."""
    return adjustment.denial_odds_ratios(Inputs(spark, folder).requests)


def resubmission_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return how often denied requests are resubmitted and then approved, per payer and denial reason."""
    return cases.compute_resubmission_outcomes(Inputs(spark, folder).requests)


def overlapping_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests submitted while another for the same patient, payer and procedure was still open."""
    return cases.find_overlapping_requests(Inputs(spark, folder).requests)


def authorization_episodes(
    spark: SparkSession, folder: str, gap_days: int = 30
) -> DataFrame:
    """Sessionize requests into episodes per patient and procedure, with attempt counts and total time to approval."""
    return histories.authorization_episodes(Inputs(spark, folder).requests, gap_days)


def denial_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's denial reversal rate and time to reversal, which current request statuses do not show."""
    inputs = Inputs(spark, folder)
    return histories.denial_reversals(inputs.requests, inputs.table("request_updates"))


def track_record_at_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request with the denial history of its provider and payer-procedure pair as of submission."""
    return histories.track_record_at_submission(Inputs(spark, folder).requests)
