"""Datasets for the compliance dashboard: eight charts and four headline KPIs that share a payer filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.deadlines import urgency_type
from authpulse.functions.measures import counts, decision_turnaround_hours, sum_columns
from authpulse.functions.numbers import round_mean
from authpulse.functions.records import explode_records, make_struct
from authpulse.functions.status import is_decided
from authpulse.operators import denials, enrichment, marts, monitor, sla, trends
from authpulse.scaling.joins import join_lookup
from authpulse.sources.tables import create_small_dataframe

# Default KPI rows, so that the KPIs exist even with no requests: (category, numerator, denominator).
_EMPTY_KPIS = (
    ("total_requests", 0.0, None),
    ("avg_approval_hrs", 0.0, 0),
    ("denial_rate_pct", 0.0, 0),
    ("total_breaches", 0.0, None),
)


def build_chart_tables(
    requests: DataFrame,
    payers: DataFrame,
    procedures: DataFrame,
    payer_ids: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the full table for each chart, filtered to ``payer_ids``. An empty filter includes all payers."""
    filtered = (
        requests.filter(F.col("payer_id").isin(*payer_ids)) if payer_ids else requests
    )
    by_payer = marts.payer_summary(filtered, payers)
    return {
        "hours": monitor.payers_vs_limit(by_payer).select(
            "payer_id", "payer_name", "avg_approval_hrs", "over_limit"
        ),
        "breaches": by_payer.select(
            "payer_id", "payer_name", "total_sla_breaches", "sla_breach_rate_pct"
        ),
        "reasons": denials.denial_reasons_by_payer(filtered, payers),
        "procedures": marts.build_procedure_summary(filtered, procedures),
        "specialties": denials.denial_rate_by_specialty(
            filtered, procedures, "procedure"
        ),
        "pending": sla.pending_by_urgency(filtered),
        "approvals": trends.approval_trend_by_payer(filtered, payers, ["month"]),
        "compliance": marts.build_weekly_compliance(filtered),
        "kpis": monitor.compute_headline_kpis(filtered),
    }


def build_chart_points(
    requests: DataFrame, payers: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Compute the data points of all charts in one scan, unfiltered (null ``payer_filter``) and per known payer.

    Each value is a count or a ratio of two sums. The scan pre-aggregates those sums per payer, and the
    aggregates are then rolled up for every chart and payer filter.
    """
    known_payers = payers.select("payer_id", F.lit(True).alias("is_known"))
    aggregates = join_lookup(
        enrichment.join_procedures(_preaggregate_requests(requests), procedures),
        known_payers,
        ["payer_id"],
    )
    all_payers = F.lit(None).cast("string")
    payer_filters = F.when(
        F.col("is_known"), F.array(all_payers, "payer_id")
    ).otherwise(F.array(all_payers))
    partial_sums = aggregates.withColumn(
        "payer_filter", F.explode(payer_filters)
    ).select("payer_filter", explode_records(_chart_point_exprs()))
    empty_kpis = create_small_dataframe(
        requests.sparkSession, _EMPTY_KPIS, "category string, amount double, per bigint"
    )

    ratio = F.try_divide("amount", "per")
    value = (
        F.when(F.col("per").isNull(), F.col("amount"))
        .when(F.col("chart") == "kpis", round_mean(ratio, 1))
        .otherwise(round_mean(ratio, 2))
    )
    group_keys = ["payer_filter", "chart", "category", "series"]
    return (
        partial_sums.dropna(subset=["chart"])
        .unionByName(
            empty_kpis.withColumn("chart", F.lit("kpis")), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(*sum_columns("amount", "per"))
        .select(*group_keys, value.alias("chart_value"))
    )


def _preaggregate_requests(requests: DataFrame) -> DataFrame:
    """Aggregate requests over two grouping sets: payer and procedure, and payer and all other chart dimensions."""
    dimensions = [
        "submission_week",
        "submission_month",
        "denial_reason_code",
        "urgency_type",
    ]
    return (
        enrichment.with_calendar(requests)
        .withColumn("urgency_type", urgency_type())
        .groupingSets(
            [["payer_id", "procedure_code"], ["payer_id", *dimensions]],
            "payer_id",
            "procedure_code",
            *dimensions,
        )
        .agg(
            (F.grouping("procedure_code") == 0).alias("by_procedure"),
            *counts(
                "total_requests",
                "total_decided",
                "total_approved",
                "total_denied",
                "total_pending",
            ),
            F.count_if("sla_breach_flag").alias("breaches"),
            F.count_if(is_decided() & ~F.col("sla_breach_flag")).alias("within_sla"),
            F.sum(decision_turnaround_hours()).alias("decided_hours"),
            F.count(decision_turnaround_hours()).alias("timed_decisions"),
            F.sum("elapsed_hours").alias("all_hours"),
            F.count("elapsed_hours").alias("timed_requests"),
        )
    )


def _chart_point_exprs() -> list[Column]:
    """Return expressions for a pre-aggregated row's contribution to each chart, null where it has none."""

    def make_point(
        chart, condition, category, numerator, denominator=None, series=None
    ) -> Column:
        point = make_struct(
            chart=chart,
            category=category.cast("string"),
            series=F.lit(series).cast("string"),
            amount=numerator.cast("double"),
            per=F.lit(denominator).cast("long"),
        )
        return F.when(condition, point)

    by_procedure = F.col("by_procedure")
    payer = F.col("payer_id")
    requests, decided, denied, pending = (
        F.col(f"total_{name}") for name in ("requests", "decided", "denied", "pending")
    )
    has_decisions = ~by_procedure & (decided > 0)
    return [
        make_point(
            "hours",
            by_procedure,
            payer,
            F.col("decided_hours"),
            F.col("timed_decisions"),
        ),
        make_point("breaches", by_procedure, payer, 100 * F.col("breaches"), decided),
        make_point(
            "reasons",
            ~by_procedure & (denied > 0),
            payer,
            denied,
            series=F.col("denial_reason_code"),
        ),
        make_point(
            "procedures", by_procedure, F.col("procedure_code"), 100 * denied, requests
        ),
        make_point(
            "specialties",
            by_procedure,
            F.col("procedure_specialty"),
            100 * denied,
            requests,
        ),
        make_point(
            "pending", ~by_procedure & (pending > 0), F.col("urgency_type"), pending
        ),
        make_point(
            "approvals",
            has_decisions,
            F.col("submission_month"),
            100 * F.col("total_approved"),
            decided,
            payer,
        ),
        make_point(
            "compliance",
            has_decisions,
            F.col("submission_week"),
            100 * F.col("within_sla"),
            decided,
        ),
        make_point("kpis", by_procedure, F.lit("total_requests"), requests),
        make_point(
            "kpis",
            by_procedure,
            F.lit("avg_approval_hrs"),
            F.col("all_hours"),
            F.col("timed_requests"),
        ),
        make_point(
            "kpis", by_procedure, F.lit("denial_rate_pct"), 100 * denied, requests
        ),
        make_point("kpis", by_procedure, F.lit("total_breaches"), F.col("breaches")),
    ]
