"""Denial reports by payer, procedure, provider and reason."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authpulse.functions.measures import counts, expected_denial_rate, sum_columns
from authpulse.functions.numbers import percent
from authpulse.functions.status import is_denied
from authpulse.operators import enrichment
from authpulse.scaling.joins import join_lookup


def most_common_reason(count_col: str) -> Column:
    """Return an aggregate for the non-null reason code with the highest ``count_col``. Ties go to the smallest code."""
    reason_code = F.col("denial_reason_code")
    return F.min_by(
        reason_code,
        F.when(reason_code.isNotNull(), F.struct(-F.col(count_col), reason_code)),
    )


def with_reason_label(
    rows: DataFrame, reasons: DataFrame, code_col: str = "denial_reason_code"
) -> DataFrame:
    """Add ``reason_label``, the reason code's display label. Unknown codes fall back to the code itself."""
    labels = reasons.select(F.col("denial_reason_code").alias(code_col), "reason_label")
    return join_lookup(rows, labels, [code_col]).withColumn(
        "reason_label", F.coalesce("reason_label", code_col)
    )


def count_denials(requests: DataFrame, *group_cols: str) -> DataFrame:
    """Count denied requests per group as ``denials``."""
    return (
        requests.filter(is_denied())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("denials"))
    )


def procedure_reason_ranking(requests: DataFrame) -> DataFrame:
    """Rank each procedure's denial reasons by descending frequency, regardless of request status."""
    with_reason = requests.filter(F.col("denial_reason_code").isNotNull())
    reason_counts = with_reason.groupBy("procedure_code", "denial_reason_code").agg(
        F.count("*").alias("reason_count")
    )
    rank_window = Window.partitionBy("procedure_code").orderBy(
        F.desc("reason_count"), "denial_reason_code"
    )
    return reason_counts.withColumn("reason_rank", F.row_number().over(rank_window))


def denial_reasons_by_payer(requests: DataFrame, payers: DataFrame) -> DataFrame:
    """Count denials per payer and reason, with each reason's share of that payer's denials."""
    reason_counts = enrichment.join_payers(
        count_denials(requests, "payer_id", "denial_reason_code"), payers
    )
    share = percent("denials", F.sum("denials").over(Window.partitionBy("payer_id")), 2)
    return reason_counts.select(
        "payer_id",
        "denial_reason_code",
        "payer_name",
        "denials",
        share.alias("share_pct"),
    )


def denial_reason_share(requests: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return each reason's display label and share of all denials, most frequent first."""
    reason_counts = count_denials(requests, "denial_reason_code")
    share = percent("denials", reason_counts.agg(F.sum("denials")).scalar(), 1)
    return (
        with_reason_label(reason_counts, reasons)
        .select(
            "denial_reason_code", "reason_label", "denials", share.alias("share_pct")
        )
        .orderBy(F.desc("denials"), "denial_reason_code")
    )


def denial_rate_by_specialty(
    requests: DataFrame, lookup: DataFrame, dimension: str
) -> DataFrame:
    """Compute the denial rate per specialty in ``lookup``. ``dimension`` is 'procedure' or 'provider'.

    Requests are pre-aggregated by join key, so a high-volume provider contributes only one row to the join.
    """
    join_key = {"procedure": "procedure_code", "provider": "provider_npi"}[dimension]
    counts_by_key = requests.groupBy(join_key).agg(
        *counts("total_requests", "total_denied")
    )
    return (
        counts_by_key.join(
            lookup.select(join_key, F.col(f"{dimension}_specialty").alias("specialty")),
            join_key,
            "left",
        )
        .groupBy(F.lit(dimension).alias("specialty_of"), "specialty")
        .agg(*sum_columns("total_requests", "total_denied"))
        .withColumn("denial_rate_pct", percent("total_denied", "total_requests", 2))
    )


def with_expected_denial_rate(rows: DataFrame) -> DataFrame:
    """Add the benchmark ``expected_denial_rate`` to rows already enriched with payer and procedure columns."""
    rate = expected_denial_rate(
        F.col("payer_base_denial_rate"), F.col("high_denial_flag")
    )
    return rows.withColumn("expected_denial_rate", rate)


def expected_vs_actual_denials(
    requests: DataFrame, payers: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Compare actual denials per payer and procedure with the count expected from the payer's benchmark."""
    expected_denials = F.col("expected_denial_rate") * F.col("total_requests")
    return (
        requests.groupBy("payer_id", "procedure_code")
        .agg(*counts("total_requests", "total_denied"))
        .transform(enrichment.join_payers, payers)
        .transform(enrichment.join_procedures, procedures)
        .transform(with_expected_denial_rate)
        .select(
            "payer_id",
            "procedure_code",
            "expected_denial_rate",
            "total_requests",
            "total_denied",
            expected_denials.alias("expected_denials"),
            F.try_divide("total_denied", expected_denials).alias("denial_ratio"),
        )
    )


def frequent_denial_sources(
    requests: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find provider and procedure pairs that account for at least ``1 / support_denominator`` of denials.

    Counts are exact: partial aggregation runs before the shuffle, so a frequency sketch would save little.
    """
    denied = requests.filter(is_denied()).dropna(
        subset=["provider_npi", "procedure_code"]
    )
    return (
        denied.groupBy("provider_npi", "procedure_code")
        .agg(F.count("*").alias("estimated_denials"))
        .withColumn("total_denials", denied.agg(F.count("*")).scalar())
        .filter(
            F.col("estimated_denials") * support_denominator >= F.col("total_denials")
        )
    )
