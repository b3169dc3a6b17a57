"""Queries for incrementally updating tables from status messages and late-arriving data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authpulse.functions.deadlines import DEFAULT_POLICY, SlaPolicy
from authpulse.operators import marts, messages
from authpulse.plans import build, export, incremental
from authpulse.queries.inputs import AS_OF, Inputs, create_scratch_warehouse
from authpulse.scaling.scratch import materialize
from authpulse.sources.schemas import REQUEST_COLUMNS


def derive_sla_fields(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Derive each request's SLA columns from the status messages, which carry only timestamps, status and urgency."""
    return messages.derive_current_sla_fields(
        Inputs(spark, folder).table("request_updates"), as_of, policy
    )


def merge_request_updates(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert status messages into the request table and return each row with its merge action."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    incremental.initialize_request_table(inputs.table("pa_requests"), warehouse)
    incremental.merge_messages(inputs.table("request_updates"), warehouse, as_of)
    return warehouse.read(incremental.MERGED_REQUESTS).select(
        *REQUEST_COLUMNS, "merge_action"
    )


def rebuild_changed_fact_months(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the fact table's monthly partitions before and after applying status messages, flagging rewrites."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    build.publish_mart(warehouse, marts.FACT, marts.build_request_fact(inputs.staged()))
    before_df = warehouse.read(marts.FACT)
    rewritten_months = incremental.refresh_fact(
        inputs.raw(), inputs.table("request_updates"), warehouse, as_of
    )
    return incremental.summarize_partition_changes(
        before_df, warehouse.read(marts.FACT), rewritten_months
    )


def refresh_published_reports(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the reconciliation totals of each mart's CSV export before and after applying status messages."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    export_warehouse = create_scratch_warehouse(spark)

    def compute_export_totals(run_no: int) -> DataFrame:
        totals_df = marts.reconcile_marts(
            {
                name: export.read_export(export_warehouse.snapshot(), name)
                for name in marts.MART_NAMES
            }
        )
        export_path = F.concat("mart_name", F.lit(".csv")).alias("export_path")
        metric_columns = ["row_count", "requests", "denied", "breaches"]
        return totals_df.select(
            F.lit(run_no).alias("run_no"), "mart_name", export_path, *metric_columns
        )

    with warehouse.release() as release:
        build.write_marts(release, inputs.staged())
    export.export_tables(build.read_marts(warehouse), export_warehouse)
    before_df = materialize(compute_export_totals(1))
    incremental.refresh_reports(
        warehouse,
        inputs.table("request_updates"),
        as_of,
        export_warehouse,
        inputs.raw(),
    )
    return before_df.union(compute_export_totals(2))


def incremental_weekly_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weekly compliance mart one load at a time, updating earlier weeks with late-arriving rows."""
    warehouse = create_scratch_warehouse(spark)
    incremental.catch_up_weekly_loads(Inputs(spark, folder).requests, warehouse)
    return incremental.read_weekly_compliance(warehouse)


def request_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's status history with validity intervals."""
    warehouse = create_scratch_warehouse(spark)
    incremental.publish_status_history(
        Inputs(spark, folder).table("request_updates"), warehouse
    )
    return warehouse.read(incremental.STATUS_HISTORY)


def watch_list_changes(
    spark: SparkSession,
    folder: str,
    before: datetime = datetime(2025, 3, 20, 8),
    after: datetime = datetime(2025, 3, 21, 8),
) -> DataFrame:
    """Return the changes between point-in-time snapshots of the watch list at ``before`` and ``after``."""
    return messages.watch_list_changes(
        Inputs(spark, folder).table("request_updates"), before, after
    )
