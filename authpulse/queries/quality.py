"""Queries for data quality checks, deduplication and quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession

from authpulse.operators import quality, repairs, sla
from authpulse.plans import checks
from authpulse.queries.inputs import Inputs, create_scratch_warehouse


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all data quality checks on the staged tables and return the failure count for each."""
    return checks.run_checks(Inputs(spark, folder).staged()).report


def duplicate_request_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate request IDs and whether their rows conflict."""
    return repairs.duplicate_request_ids(Inputs(spark, folder).requests)


def resolve_repeated_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate requests and return each retained row with the number of duplicates dropped."""
    warehouse = create_scratch_warehouse(spark)
    checks.resolve_repeated_requests(Inputs(spark, folder).requests, warehouse)
    return warehouse.read(checks.UNIQUE_REQUESTS).select(
        "request_id", "created_at", "status", "dropped_rows"
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payer, procedure and provider foreign keys in requests that have no match in the lookup tables."""
    return quality.find_orphan_keys(Inputs(spark, folder).staged())


def quarantine_invalid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid requests and return them with their failed checks."""
    warehouse = create_scratch_warehouse(spark)
    checks.quarantine_invalid_requests(Inputs(spark, folder).staged(), warehouse)
    return warehouse.read(checks.QUARANTINED_REQUESTS).select(
        "request_id",
        "payer_id",
        "procedure_code",
        "provider_npi",
        "submitted_at",
        "status",
        "failed_checks",
    )


def stored_sla_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored SLA values that are inconsistent with the SLA rules, since the marts use those values as is."""
    return sla.audit_stored_columns(Inputs(spark, folder).requests)
