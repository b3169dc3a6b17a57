"""Queries for the SLA monitor. Use ``monitor.with_display_labels`` to apply display column names to any result.

Queries that accept a ``warehouse`` read its published marts. If it is omitted, they compute from the raw tables.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from authpulse.functions.deadlines import EXPEDITED, STANDARD
from authpulse.operators import marts, monitor, sla
from authpulse.operators.monitor import WatchFilter
from authpulse.plans import build, serving
from authpulse.queries.inputs import Inputs, create_scratch_warehouse
from authpulse.sources.warehouse import Warehouse

SAVED_VIEWS = {
    "all": WatchFilter(),
    "expedited": WatchFilter(urgency_types=[EXPEDITED]),
    "chosen": WatchFilter(
        payer_names=["Quorathia Mutual", "Velandley Health Plan"],
        urgency_types=[STANDARD],
    ),
}


def monitor_kpis(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the monitor's KPIs and alert counts from the published fact table and watch list."""
    source = (
        Warehouse(spark, warehouse) if warehouse else create_scratch_warehouse(spark)
    )
    if not warehouse:
        with source.release() as release:
            build.write_mart(
                release,
                marts.FACT,
                marts.build_request_fact(Inputs(spark, folder).staged()),
            )
            build.write_mart(
                release,
                marts.SLA_WATCH,
                marts.build_sla_watch_from_fact(release.read(marts.FACT)),
            )
    snapshot = source.snapshot()
    return monitor.monitor_kpis(
        snapshot.read(marts.FACT), snapshot.read(marts.SLA_WATCH)
    )


def serve_monitor_page(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the monitor's KPIs and the items on its four tabs, using only the published marts."""
    source = (
        Warehouse(spark, warehouse) if warehouse else create_scratch_warehouse(spark)
    )
    if not warehouse:
        with source.release() as release:
            build.write_marts(release, Inputs(spark, folder).staged())
    return serving.read_monitor_page(source)


def filtered_watch_views(
    spark: SparkSession, folder: str, views: Mapping[str, WatchFilter] = SAVED_VIEWS
) -> DataFrame:
    """Return the watch list for each named filter, ranked by follow-up priority."""
    inputs = Inputs(spark, folder)
    return monitor.rank_watch_views(
        monitor.build_watch_list(inputs.requests, inputs.payers, inputs.procedures),
        views,
    )


def watch_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count breached and at-risk requests for each urgency filter and each payer in ``watch_payer_choices``."""
    inputs = Inputs(spark, folder)
    return monitor.count_alerts_by_filter(
        monitor.build_watch_list(inputs.requests, inputs.payers)
    )


def watch_payer_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted payer names available as watch list filters."""
    inputs = Inputs(spark, folder)
    return monitor.get_payer_filter_options(
        monitor.build_watch_list(inputs.requests, inputs.payers)
    )


def reage_pending_requests(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 3, 2, 6)
) -> DataFrame:
    """Recompute each pending request's SLA status at ``as_of``, alongside the status stored in the extract."""
    return sla.recompute_sla_status(Inputs(spark, folder).requests, as_of)


def pending_by_urgency(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize pending requests by urgency type and SLA status."""
    return sla.pending_by_urgency(Inputs(spark, folder).requests)


def payers_vs_limit(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each payer's mean decision time with the 72-hour SLA limit, alongside its denial and breach rates."""
    if warehouse:
        return monitor.payers_vs_limit(
            Warehouse(spark, warehouse).read(marts.PAYER_SUMMARY)
        )
    inputs = Inputs(spark, folder)
    return monitor.payers_vs_limit(marts.payer_summary(inputs.requests, inputs.payers))


def top_denied_procedures(
    spark: SparkSession, folder: str, top: int = 15, warehouse: str | None = None
) -> DataFrame:
    """Return the procedures with the highest denial rates."""
    if warehouse:
        return monitor.top_denied_procedures(
            Warehouse(spark, warehouse).read(marts.PROCEDURE_SUMMARY), top
        )
    inputs = Inputs(spark, folder)
    return monitor.top_denied_procedures(
        marts.build_procedure_summary(inputs.requests, inputs.procedures), top
    )
