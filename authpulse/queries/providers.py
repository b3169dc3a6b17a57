"""Queries for provider and organization performance metrics."""

from pyspark.sql import DataFrame, SparkSession

from authpulse.operators import providers
from authpulse.queries.inputs import Inputs


def provider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider's volume, denials and wait time, ranked within its specialty."""
    inputs = Inputs(spark, folder)
    return providers.provider_scorecard(inputs.requests, inputs.providers)


def organization_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up requests, patients, denials and breaches by organization, by state and overall."""
    inputs = Inputs(spark, folder)
    return providers.organization_rollup(inputs.requests, inputs.providers)
