"""KPIs, filters and views for the SLA monitor, derived from the marts."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authpulse.functions import deadlines
from authpulse.functions.deadlines import (
    AT_RISK,
    BREACHED,
    DEFAULT_POLICY,
    EXPEDITED,
    STANDARD,
    count_with_sla_status,
)
from authpulse.functions.numbers import percent, round_mean
from authpulse.functions.records import explode_records, make_struct
from authpulse.functions.status import is_denied
from authpulse.operators import enrichment, marts
from authpulse.scaling.joins import join_summary
from authpulse.scaling.running import OrderedGroups, total
from authpulse.scaling.scratch import materialize

# Mean decision time at which a payer's chart bar reaches full length.
FULL_BAR_HOURS = 150

# Columns displayed for each mart, mapped to their display labels.
DISPLAY_LABELS = {
    marts.SLA_WATCH: {
        "request_id": "Request ID",
        "payer_name": "Payer",
        "procedure_description": "Procedure",
        "urgency_type": "Urgency",
        "sla_limit_hours": "SLA Limit (hrs)",
        "days_pending": "Hours Pending",
        "hours_until_breach": "Hours Until Breach",
        "sla_status": "SLA Status",
        "auto_approve_score": "Approval Score",
    },
    marts.PAYER_SUMMARY: {
        "payer_name": "Payer",
        "total_requests": "Total Requests",
        "avg_approval_hrs": "Avg Approval (hrs)",
        "denial_rate_pct": "Denial Rate %",
        "sla_breach_rate_pct": "Breach Rate %",
        "total_sla_breaches": "Total Breaches",
        "requests_approaching_breach": "Approaching Breach",
    },
    marts.PROCEDURE_SUMMARY: {
        "procedure_code": "CPT Code",
        "procedure_description": "Procedure",
        "procedure_specialty": "Specialty",
        "total_requests": "Total Requests",
        "denial_rate_pct": "Denial Rate %",
        "top_denial_reason": "Top Denial Reason",
        "avg_approval_hrs": "Avg Approval (hrs)",
    },
    marts.WEEKLY_COMPLIANCE: {
        "submission_week": "Week",
        "total_decided": "Requests Decided",
        "sla_compliance_pct": "SLA Compliance %",
        "denial_rate_pct": "Denial Rate %",
        "avg_elapsed_hrs": "Avg Elapsed (hrs)",
    },
}

# Display labels for the columns added by the monitor's rankings.
_RANKING_LABELS = {
    "view_name": "View",
    "watch_rank": "Rank",
    "denial_rank": "Rank",
    "high_denial_flag": "Often Denied",
    "payer_id": "Payer ID",
    "over_limit": "Over Limit",
    "bar_share": "Bar Length",
}


@dataclass(frozen=True)
class WatchFilter:
    """Filter criteria for the watch list. Criteria are combined with AND, and an empty list matches all rows."""

    payer_names: Sequence[str] = ()
    urgency_types: Sequence[str] = ()
    sla_statuses: Sequence[str] = ()

    def condition(self) -> Column:
        """Return the filter as a predicate on watch list rows."""
        allowed_values = {
            "payer_name": self.payer_names,
            "urgency_type": self.urgency_types,
            "sla_status": self.sla_statuses,
        }
        predicate = F.lit(True)
        for column, values in allowed_values.items():
            if values:
                predicate &= F.col(column).isin(*values)
        return predicate


def build_watch_list(
    requests: DataFrame, payers: DataFrame, procedures: DataFrame | None = None
) -> DataFrame:
    """Build the watch list directly from requests, for views that need neither provider details nor a published mart."""
    watch_list = enrichment.join_payers(
        enrichment.with_standing(requests.filter(deadlines.is_at_risk_or_overdue())),
        payers,
    )
    return (
        watch_list
        if procedures is None
        else enrichment.join_procedures(watch_list, procedures)
    )


def filter_watch_list(watch_list: DataFrame, watch_filter: WatchFilter) -> DataFrame:
    """Return the watch list rows that match the filter."""
    return watch_list.filter(watch_filter.condition())


def with_display_labels(report: DataFrame) -> DataFrame:
    """Rename a report's columns to their display labels, where defined."""
    labels = ChainMap(_RANKING_LABELS, *DISPLAY_LABELS.values())
    return report.toDF(*[labels.get(column, column) for column in report.columns])


def build_display_view(mart_name: str, mart: DataFrame) -> DataFrame:
    """Select and label a mart's display columns, skipping any that are missing from the DataFrame."""
    return with_display_labels(
        mart.select(
            [column for column in DISPLAY_LABELS[mart_name] if column in mart.columns]
        )
    )


def headline_kpi_aggs() -> list[Column]:
    """Return aggregates for the four headline KPIs. The mean uses stored elapsed hours regardless of status."""
    return [
        F.count("*").alias("total_requests"),
        round_mean(F.avg("elapsed_hours"), 1).alias("avg_approval_hrs"),
        percent(F.count_if(is_denied()), F.count("*"), 1).alias("denial_rate_pct"),
        F.count_if("sla_breach_flag").alias("total_breaches"),
    ]


def compute_headline_kpis(requests: DataFrame) -> DataFrame:
    """Return one row with the request count, mean turnaround hours, denial rate and SLA breach count."""
    return requests.agg(*headline_kpi_aggs())


def count_alerts(watch_list: DataFrame) -> DataFrame:
    """Return one row with the breached and at-risk request counts of a full or filtered watch list."""
    return _with_all_clear(
        watch_list.agg(
            count_with_sla_status(BREACHED).alias("breached"),
            count_with_sla_status(AT_RISK).alias("at_risk"),
        )
    )


def count_alerts_by_filter(watch_list: DataFrame) -> DataFrame:
    """Compute the ``count_alerts`` metrics for each payer name on the watch list and each urgency filter option."""
    urgency_filters = {"All": (), EXPEDITED: (EXPEDITED,), STANDARD: (STANDARD,)}
    alert_aggs = [
        make_struct(
            urgency_filter=name,
            breached=F.count_if(
                WatchFilter(
                    urgency_types=urgencies, sla_statuses=[BREACHED]
                ).condition()
            ),
            at_risk=F.count_if(
                WatchFilter(urgency_types=urgencies, sla_statuses=[AT_RISK]).condition()
            ),
        )
        for name, urgencies in urgency_filters.items()
    ]
    by_payer = watch_list.groupBy("payer_name").agg(
        F.array(*alert_aggs).alias("figures")
    )
    return _with_all_clear(by_payer.select("payer_name", F.inline("figures")))


def _with_all_clear(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("all_clear", F.col("breached") + F.col("at_risk") == 0)


def monitor_kpis(fact: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return one row with the fact table's headline KPIs and the watch list's alert counts."""
    alerts = count_alerts(watch_list).select(
        make_struct(
            pending_at_risk=F.col("at_risk"),
            pending_breached=F.col("breached"),
            all_clear=F.col("all_clear"),
        )
    )
    return (
        compute_headline_kpis(fact)
        .withColumn("alerts", alerts.scalar())
        .select("*", "alerts.*")
        .drop("alerts")
    )


def get_payer_filter_options(watch_list: DataFrame) -> DataFrame:
    """Return the sorted, distinct payer names available for filtering the watch list."""
    return watch_list.select("payer_name").dropna().distinct().orderBy("payer_name")


def rank_watch_views(
    watch_list: DataFrame, views: Mapping[str, WatchFilter]
) -> DataFrame:
    """Return each named view's rows with a ``watch_rank``: fewest hours until breach first, then longest pending.

    Ties share a rank. Ranks are computed on the distinct sort keys and joined back, so no single task has to
    sort an entire view.
    """
    view_names = F.array_compact(
        F.array(*[F.when(view.condition(), name) for name, view in views.items()])
    )
    hours_left = F.col("hours_until_breach")
    time_pending = F.col("days_pending")
    sort_key = make_struct(
        no_hours=hours_left.isNull(),
        hours=hours_left,
        no_age=time_pending.isNull(),
        age=-time_pending,
    )
    display_cols = list(DISPLAY_LABELS[marts.SLA_WATCH])
    projected = materialize(watch_list.select(*display_cols))
    view_rows = projected.select(
        F.explode(view_names).alias("view_name"),
        sort_key.alias("position"),
        *display_cols,
    )

    by_view = OrderedGroups(["view_name"], ["position"])
    sort_key_counts = by_view.prepare(
        materialize(view_rows.groupBy("view_name", "position").count())
    )
    ranks = by_view.before(sort_key_counts, ahead=total("count")).select(
        "view_name", "position", (F.col("ahead") + 1).alias("watch_rank")
    )
    return join_summary(view_rows, ranks, ["view_name", "position"]).select(
        "view_name", "watch_rank", *display_cols
    )


def payers_vs_limit(
    payer_summary: DataFrame, limit_hours: int = DEFAULT_POLICY.standard_hours
) -> DataFrame:
    """Compare each payer's mean decision time with the SLA limit, slowest first. A null mean counts as 0 hours."""
    avg_hours = F.coalesce("avg_approval_hrs", F.lit(0.0))
    return marts.sort_for_serving(marts.PAYER_SUMMARY, payer_summary).select(
        "payer_id",
        *DISPLAY_LABELS[marts.PAYER_SUMMARY],
        (avg_hours > limit_hours).alias("over_limit"),
        F.least(avg_hours / FULL_BAR_HOURS, F.lit(1.0)).alias("bar_share"),
    )


def top_denied_procedures(procedure_summary: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` procedures by denial rate, regardless of volume."""
    sort_order = [F.desc("denial_rate_pct"), F.asc_nulls_last("procedure_code")]
    top_procedures = procedure_summary.orderBy(sort_order).limit(top_n)
    return top_procedures.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("denial_rank"),
        "procedure_code",
        "procedure_description",
        "procedure_specialty",
        "high_denial_flag",
        "total_requests",
        "denial_rate_pct",
        "top_denial_reason",
        "avg_approval_hrs",
    )


def combine_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union the monitor's five panels into one table with each item's panel rank, label and primary metric."""
    null_label = F.lit(None).cast("string")
    headline_metrics = explode_records(
        make_struct(
            rank=rank, item=name, label=null_label, figure=F.col(name).cast("double")
        )
        for rank, name in enumerate(
            panels["headline"].drop("all_clear").columns, start=1
        )
    )
    ranked_watch_list = rank_watch_views(panels["watch"], {"all": WatchFilter()})
    turnaround_rank = F.rank().over(
        Window.orderBy(F.desc_nulls_last("avg_approval_hrs"))
    )
    week_rank = F.rank().over(Window.orderBy(F.asc_nulls_last("submission_week")))
    week = F.col("submission_week").cast("string")
    procedure_cols = [
        "denial_rank",
        "procedure_code",
        "procedure_description",
        "denial_rate_pct",
    ]
    panel_dfs = {
        "headline": panels["headline"].select(headline_metrics),
        "watch": ranked_watch_list.select(
            "watch_rank", "request_id", "sla_status", "hours_until_breach"
        ),
        "payers": panels["payers"].select(
            turnaround_rank, "payer_id", "payer_name", "avg_approval_hrs"
        ),
        "procedures": panels["procedures"].select(*procedure_cols),
        "trend": panels["trend"].select(
            week_rank, week, null_label, "sla_compliance_pct"
        ),
    }
    combined = reduce(
        DataFrame.union, [df.select(F.lit(name), "*") for name, df in panel_dfs.items()]
    )
    return combined.toDF("panel", "panel_rank", "item", "item_label", "figure")
