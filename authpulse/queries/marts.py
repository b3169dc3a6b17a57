"""Queries for publishing the marts, individually or together, and exporting them."""

from pyspark.sql import DataFrame, SparkSession

from authpulse.operators import marts
from authpulse.plans import build, export
from authpulse.queries.inputs import Inputs, create_scratch_warehouse


def _publish_and_serve(mart_name: str, df: DataFrame) -> DataFrame:
    warehouse = create_scratch_warehouse(df.sparkSession)
    build.publish_mart(warehouse, mart_name, df)
    return build.serve_mart(warehouse, mart_name)


def request_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the denormalized request fact table with payer, procedure, provider, calendar and SLA columns."""
    return _publish_and_serve(
        marts.FACT, marts.build_request_fact(Inputs(spark, folder).staged())
    )


def payer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish turnaround time, denial rate and SLA breach rate per payer."""
    inputs = Inputs(spark, folder)
    return _publish_and_serve(
        marts.PAYER_SUMMARY, marts.payer_summary(inputs.requests, inputs.payers)
    )


def procedure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish volume, denial rate, turnaround, breaches and the top denial reason per procedure, most denied first."""
    inputs = Inputs(spark, folder)
    return _publish_and_serve(
        marts.PROCEDURE_SUMMARY,
        marts.build_procedure_summary(inputs.requests, inputs.procedures),
    )


def sla_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the pending requests that are near or past their SLA deadline, most overdue first."""
    return _publish_and_serve(
        marts.SLA_WATCH, marts.build_sla_watch(Inputs(spark, folder).staged())
    )


def weekly_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish weekly SLA compliance, turnaround and denial rate for decided requests."""
    return _publish_and_serve(
        marts.WEEKLY_COMPLIANCE,
        marts.build_weekly_compliance(Inputs(spark, folder).requests),
    )


def build_warehouse(spark: SparkSession, folder: str, builds: int = 2) -> DataFrame:
    """Build the five marts and return their reconciliation totals. Building twice demonstrates idempotency."""
    warehouse = create_scratch_warehouse(spark)
    for _ in range(builds):
        build.build_warehouse(Inputs(spark, folder).raw(), warehouse)
    return marts.reconcile_marts(build.read_marts(warehouse))


def export_marts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export each mart to CSV and report its size and the number of rows that fail to round-trip."""
    warehouse = create_scratch_warehouse(spark)
    export_warehouse = create_scratch_warehouse(spark)
    with warehouse.release() as release:
        build.write_marts(release, Inputs(spark, folder).staged())
    published_marts = build.read_marts(warehouse)
    export.export_tables(published_marts, export_warehouse)
    return export.verify_exports(published_marts, export_warehouse)


def dashboard_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the data points for the dashboard's eight charts and four KPIs, overall and per payer."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    build.publish_dashboard(
        inputs.requests, inputs.payers, inputs.procedures, warehouse
    )
    return warehouse.read(build.DASHBOARD_POINTS)
