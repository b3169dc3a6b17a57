"""Serve the monitoring dashboard using only the published marts."""

from pyspark.sql import DataFrame

from authpulse.operators import marts, monitor
from authpulse.plans.build import read_marts
from authpulse.sources.warehouse import Warehouse


def read_monitor_panels(
    warehouse: Warehouse, ordered: bool = True
) -> dict[str, DataFrame]:
    """Return the headline KPIs and the four tabs from the latest release, keyed by name, with their display columns.

    Nothing is rebuilt. Raises ``FileNotFoundError`` if a mart has not been published.
    """
    published_marts = read_marts(warehouse)

    def build_tab(name: str, *keys: str) -> DataFrame:
        df = (
            marts.sort_for_serving(name, published_marts[name])
            if ordered
            else published_marts[name]
        )
        return df.select(*keys, *monitor.DISPLAY_LABELS[name])

    return {
        "headline": monitor.monitor_kpis(
            published_marts[marts.FACT], published_marts[marts.SLA_WATCH]
        ),
        "watch": build_tab(marts.SLA_WATCH),
        "payers": build_tab(marts.PAYER_SUMMARY, "payer_id"),
        "procedures": monitor.top_denied_procedures(
            published_marts[marts.PROCEDURE_SUMMARY]
        ),
        "trend": build_tab(marts.WEEKLY_COMPLIANCE),
    }


def read_monitor_page(warehouse: Warehouse) -> DataFrame:
    """Return all panels in one DataFrame, with each item's rank, label and primary metric."""
    return monitor.combine_panels(read_monitor_panels(warehouse, ordered=False))
