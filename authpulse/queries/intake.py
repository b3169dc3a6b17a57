"""Queries for ingesting, staging and profiling the raw data."""

from pyspark.sql import DataFrame, Observation, SparkSession

from authpulse.operators import profiling
from authpulse.plans.load import REJECTED_LINES
from authpulse.queries.inputs import Inputs, create_scratch_warehouse
from authpulse.sources import csv_lines


def read_request_csv(
    spark: SparkSession, folder: str, tally: Observation | str = "request_lines"
) -> DataFrame:
    """Parse valid CSV lines into typed requests, counting rejected lines in the ``tally`` observation."""
    return csv_lines.parse_valid_requests(
        Inputs(spark, folder).table("request_csv_lines"), tally
    )


def rejected_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine CSV lines that cannot be loaded, with their location and rejection reason for the sender to fix."""
    rejected_df = csv_lines.rejected_lines(
        Inputs(spark, folder).table("request_csv_lines")
    )
    return create_scratch_warehouse(spark).publish(REJECTED_LINES, rejected_df)


def infer_csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type that schema inference would assign to each request column and the values that determine it."""
    return csv_lines.infer_column_types(
        Inputs(spark, folder).table("request_csv_lines")
    )


def stage_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed requests with a normalized status, as used by quality checks, marts and training."""
    return Inputs(spark, folder).requests.drop("loaded_at")


def stage_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Return payers with trimmed names."""
    return Inputs(spark, folder).payers.drop("loaded_at")


def stage_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Return procedures with strings trimmed and columns renamed to match the marts."""
    return Inputs(spark, folder).procedures.drop("loaded_at")


def stage_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Return providers with strings trimmed and columns renamed to match the marts."""
    return Inputs(spark, folder).providers.drop("loaded_at")


def raw_table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact row count and the columns of each raw table."""
    return profiling.compute_table_sizes(Inputs(spark, folder).raw().by_name())


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, nulls, distinct values and badly formatted strings for every column of the four raw tables."""
    return profiling.profile_columns(Inputs(spark, folder).raw().by_name())


def load_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of sanity-check metrics for a request load."""
    return profiling.compute_validation_metrics(
        Inputs(spark, folder).table("pa_requests")
    )


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of raw status values, including nonstandard spellings, most frequent first."""
    return profiling.status_breakdown(Inputs(spark, folder).table("pa_requests"))
