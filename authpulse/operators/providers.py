"""Provider-level reports. The provider key has high cardinality and can be heavily skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authpulse.functions.measures import counts, decision_turnaround_hours
from authpulse.functions.numbers import percent
from authpulse.operators.enrichment import join_providers
from authpulse.operators.rollups import rollup
from authpulse.scaling.joins import join_lookup
from authpulse.scaling.running import compute_exact_medians
from authpulse.scaling.scratch import materialize


def median_hours_by_provider(requests: DataFrame) -> DataFrame:
    """Compute the exact median decision turnaround in hours for each provider."""
    turnaround = requests.select(
        "provider_npi", decision_turnaround_hours().alias("hours")
    ).dropna()
    value_counts = materialize(turnaround.groupBy("provider_npi", "hours").count())
    return compute_exact_medians(
        value_counts, ["provider_npi"], "hours"
    ).withColumnRenamed("median", "median_hours")


def provider_scorecard(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Summarize volume, denials and turnaround per provider, ranked by denial rate within each specialty.

    Providers with no requests have zero counts and a null rate, median and rank.
    """
    count_columns = ["total_requests", "total_denied", "total_sla_breaches"]
    activity = requests.groupBy("provider_npi").agg(
        *counts(*count_columns),
        F.count_distinct("patient_id").alias("distinct_patients"),
    )
    scorecards = materialize(
        providers.select("provider_npi", "provider_name", "provider_specialty")
        .join(activity, "provider_npi", "left")
        .fillna(0, [*count_columns, "distinct_patients"])
        .withColumn("denial_rate_pct", percent("total_denied", "total_requests", 2))
        .join(median_hours_by_provider(requests), "provider_npi", "left")
    )

    # A two-decimal percentage has 10,001 possible values, which bounds the window partition size for any specialty.
    rank_key = F.struct("provider_specialty", "denial_rate_pct").alias("standing")
    rank_window = Window.partitionBy("provider_specialty").orderBy(
        F.desc("denial_rate_pct")
    )
    ranks = (
        scorecards.dropna(subset=["denial_rate_pct"])
        .groupBy("provider_specialty", "denial_rate_pct")
        .count()
        .select(
            rank_key,
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias(
                "specialty_rank"
            ),
        )
    )
    return join_lookup(scorecards.select("*", rank_key), ranks, ["standing"]).drop(
        "standing"
    )


def organization_rollup(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Count requests, outcomes and exact distinct patients by state and organization, by state, and overall."""
    projected = requests.select(
        "provider_npi", "patient_id", "status", "sla_breach_flag"
    )
    return rollup(
        join_providers(projected, providers),
        {"state": "provider_state", "organization": "organization"},
        *counts(
            "total_requests", "total_denied", "total_pending", "total_sla_breaches"
        ),
        F.count_distinct("patient_id").alias("distinct_patients"),
    )
