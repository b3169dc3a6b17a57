"""Build the five marts from the raw tables and read them from the warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.operators import dashboard, marts, staging
from authpulse.plans.checks import CheckOutcome, run_checks
from authpulse.scaling.scratch import scratch_scope
from authpulse.scaling.threads import map_concurrently, run_concurrently
from authpulse.sources.tables import CoreTables
from authpulse.sources.warehouse import Transaction, Warehouse

CHECK_RESULTS = "check_results"
DASHBOARD_POINTS = "dashboard_points"

# Metadata key for the number of the release that last fully rebuilt the fact table.
FACT_BUILD_RELEASE_KEY = "fact_built_in"


@dataclass(frozen=True)
class BuildResult:
    """The quality check results of a build, and whether the marts were replaced."""

    checks: CheckOutcome
    built: bool


def build_warehouse(
    raw: CoreTables, warehouse: Warehouse, gated: bool = False
) -> BuildResult:
    """Stage and validate the raw tables, then replace all five marts atomically.

    Every build appends its check results to ``check_results``. Failures are non-blocking unless ``gated`` is set,
    in which case any failed declared check leaves the existing marts in place. Temp views are registered for each
    staged table, such as ``staged_requests``, and, if the marts are built, for the fact table as ``enriched_requests``.
    """
    staged = staging.stage_tables(raw)
    for name, table in staged._asdict().items():
        table.createOrReplaceTempView(f"staged_{name}")
    with warehouse.release() as release:
        check_task = partial(run_checks, staged)
        write_task = partial(write_marts, release, staged)
        if gated:
            outcome = check_task()
            built = not outcome.failed_declared
            if built:
                write_task()
        else:
            outcome, _ = run_concurrently(release.spark, check_task, write_task)
            built = True
        release.append(
            CHECK_RESULTS,
            outcome.report.withColumn("release_no", F.lit(release.number)).coalesce(1),
        )
    if built:
        release.read(marts.FACT).createOrReplaceTempView("enriched_requests")
    return BuildResult(outcome, built)


def write_mart(release: Transaction, name: str, df: DataFrame) -> None:
    """Replace one mart. The fact table is partitioned by month so that months can be read or replaced individually."""
    release.replace(name, df, marts.FACT_PARTITION if name == marts.FACT else None)
    if name == marts.FACT:
        release.notes[FACT_BUILD_RELEASE_KEY] = release.number


@scratch_scope()
def write_marts(release: Transaction, staged: CoreTables) -> None:
    """Replace all five marts. Requests are joined to the lookup tables only once, when building the fact table."""
    write_mart(release, marts.FACT, marts.build_request_fact(staged))
    write_summaries(release, staged)


def write_summaries(release: Transaction, staged: CoreTables) -> None:
    """Replace the four summary marts. Each reads only the columns it needs from the written fact table."""
    fact = release.read(marts.FACT)
    builders = {
        marts.PAYER_SUMMARY: lambda: marts.payer_summary(fact, staged.payers),
        marts.PROCEDURE_SUMMARY: lambda: marts.build_procedure_summary(
            fact, staged.procedures
        ),
        marts.SLA_WATCH: lambda: marts.build_sla_watch_from_fact(fact),
        marts.WEEKLY_COMPLIANCE: lambda: marts.build_weekly_compliance(fact),
    }
    map_concurrently(
        release.spark,
        lambda name: write_mart(release, name, builders[name]()),
        builders,
    )


def publish_mart(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Replace a single mart, leaving the others unchanged."""
    with warehouse.release() as release:
        write_mart(release, name, df)


@scratch_scope()
def publish_dashboard(
    requests: DataFrame, payers: DataFrame, procedures: DataFrame, warehouse: Warehouse
) -> None:
    """Replace ``dashboard_points``, which holds the data for every dashboard chart and payer filter."""
    warehouse.publish(
        DASHBOARD_POINTS, dashboard.build_chart_points(requests, payers, procedures)
    )


@scratch_scope()
def publish_charts(
    staged: CoreTables, payer_ids: Sequence[str], warehouse: Warehouse
) -> None:
    """Replace each ``chart_<name>`` table with the chart data for the selected payers."""
    charts = dashboard.build_chart_tables(
        staged.requests, staged.payers, staged.procedures, payer_ids
    )
    with warehouse.release() as release:
        map_concurrently(
            release.spark,
            lambda name: release.replace(f"chart_{name}", charts[name]),
            charts,
        )


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all five marts from the same release, keyed by name."""
    snapshot = warehouse.snapshot()
    return {name: snapshot.read(name) for name in marts.MART_NAMES}


def serve_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a published mart, sorted for display."""
    return marts.sort_for_serving(name, warehouse.read(name))
