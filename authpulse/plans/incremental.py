"""Incremental updates to stored tables. Every job in this module is safe to rerun or restart."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.functions.deadlines import DEFAULT_POLICY, SlaPolicy
from authpulse.functions.measures import sum_columns
from authpulse.functions.numbers import sum_or_zero
from authpulse.functions.status import is_denied, is_pending
from authpulse.functions.times import is_date_in, month_start
from authpulse.operators import marts, merging, sla, staging
from authpulse.operators.messages import build_status_history
from authpulse.plans.build import FACT_BUILD_RELEASE_KEY, read_marts, write_summaries
from authpulse.plans.export import export_tables
from authpulse.scaling.scratch import materialize, scratch_scope
from authpulse.session import current_session_time
from authpulse.sources.tables import CoreTables
from authpulse.sources.warehouse import Transaction, Warehouse

MERGED_REQUESTS = "merged_requests"
STATUS_HISTORY = "request_status_history"
INCREMENTAL_WEEKLY_COMPLIANCE = "weekly_compliance_by_loads"

_REQUESTS_RELEASE_KEY = "requests_stored_in"
_LOAD_TOTALS = "weekly_load_totals"
_CLOSED_LOADS = "weekly_loads"
_UNDATED_LOAD_ID = "0000-undated"


def initialize_request_table(raw_requests: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the request table, the merge target for status messages, from a full extract."""
    with warehouse.release() as txn:
        txn.replace(
            MERGED_REQUESTS,
            merging.with_merge_metadata(raw_requests),
            merging.MONTH_COLUMN,
        )
        txn.notes[_REQUESTS_RELEASE_KEY] = txn.number


@scratch_scope()
def merge_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    lookups: CoreTables | None = None,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> list[date | None]:
    """Upsert status messages into the stored request table and return the rewritten month partitions.

    If raw ``lookups`` are provided, the matching fact table partitions are refreshed in the same transaction.
    """
    merge_plan = merging.plan_merge(
        warehouse.read(MERGED_REQUESTS), messages, as_of, policy
    )
    if not merge_plan.months:
        return []
    with warehouse.release() as txn:
        txn.replace_partitions(
            MERGED_REQUESTS,
            merge_plan.affected_rows(),
            merging.MONTH_COLUMN,
            merge_plan.months,
        )
        if lookups is not None:
            affected_requests = txn.read(MERGED_REQUESTS).filter(
                is_date_in(merging.MONTH_COLUMN, merge_plan.months)
            )
            _overwrite_fact_partitions(
                txn, lookups._replace(requests=affected_requests), merge_plan.months
            )
    return merge_plan.months


def apply_status_messages(
    raw: CoreTables, messages: DataFrame, warehouse: Warehouse, as_of: datetime
) -> list[date | None]:
    """Run ``merge_messages`` on top of the extract in ``raw``, keeping the fact table in sync if it is published.

    A full build resets to the extract, so the stored request table is also reinitialized from it after one.
    """
    _initialize_requests_if_stale(raw.requests, warehouse)
    return merge_messages(
        messages, warehouse, as_of, raw if marts.FACT in warehouse.snapshot() else None
    )


def _initialize_requests_if_stale(
    raw_requests: DataFrame, warehouse: Warehouse
) -> None:
    metadata = warehouse.snapshot().notes
    if metadata.get(_REQUESTS_RELEASE_KEY, -1) < metadata.get(
        FACT_BUILD_RELEASE_KEY, 0
    ):
        initialize_request_table(raw_requests, warehouse)


@scratch_scope()
def refresh_reports(
    warehouse: Warehouse,
    messages: DataFrame,
    as_of: datetime,
    exports: Warehouse,
    raw: CoreTables | None = None,
) -> dict[str, str]:
    """Propagate status messages to all five marts and their exports, and return the path of each export.

    Pending request ages are recomputed at ``as_of``. Only month partitions changed by a message or containing a pending
    request are rewritten. Requests and marts are updated in one transaction, so an interrupted refresh is safe to rerun.
    ``raw`` holds the tables the marts were built from and defaults to the raw tables loaded into the warehouse.
    """
    fact = read_marts(warehouse)[marts.FACT]
    raw = raw or CoreTables.read(warehouse.snapshot().read)
    _initialize_requests_if_stale(raw.requests, warehouse)
    merge_plan = merging.plan_merge(warehouse.read(MERGED_REQUESTS), messages, as_of)
    pending_months = (
        fact.filter(is_pending()).select(marts.FACT_PARTITION).distinct().collect()
    )
    months = list({*merge_plan.months, *(month for (month,) in pending_months)})
    with warehouse.release() as txn:
        txn.replace_partitions(
            MERGED_REQUESTS,
            merge_plan.affected_rows(),
            merging.MONTH_COLUMN,
            merge_plan.months,
        )
        affected_requests = txn.read(MERGED_REQUESTS).filter(
            is_date_in(merging.MONTH_COLUMN, months)
        )
        refreshed_requests = sla.refresh_pending_age(
            staging.with_normalized_status(affected_requests), as_of
        )
        _overwrite_fact_partitions(
            txn, raw._replace(requests=refreshed_requests), months
        )
    return export_tables(read_marts(warehouse), exports)


@scratch_scope()
def refresh_fact(
    raw: CoreTables,
    messages: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> list[date | None]:
    """Apply all subsequent messages to a fact table built from ``raw`` and return the rewritten month partitions.

    Use this for a warehouse without a merged request table; otherwise use ``merge_messages``.
    """
    merge_plan = merging.plan_merge(
        merging.with_merge_metadata(raw.requests), messages, as_of, policy
    )
    if merge_plan.months:
        with warehouse.release() as txn:
            _overwrite_fact_partitions(
                txn,
                raw._replace(requests=merge_plan.affected_rows()),
                merge_plan.months,
            )
    return merge_plan.months


def _overwrite_fact_partitions(
    txn: Transaction, raw: CoreTables, months: list[date | None]
) -> None:
    """Rebuild the given fact table partitions from their requests, and the summaries if all marts are published."""
    staged = staging.stage_tables(raw)
    partition_column = txn.entry(marts.FACT).partition_by
    txn.replace_partitions(
        marts.FACT, marts.build_request_fact(staged), partition_column, months
    )
    if all(name in txn for name in marts.MART_NAMES):
        write_summaries(txn, staged)


def summarize_partition_changes(
    fact_before: DataFrame, fact_after: DataFrame, rewritten_months: list[date | None]
) -> DataFrame:
    """Return each month partition's row counts before and after a refresh, and whether it was rewritten."""
    month_column = marts.FACT_PARTITION
    counts_before = fact_before.groupBy(month_column).agg(
        F.count("*").alias("rows_before")
    )
    counts_after = fact_after.groupBy(month_column).agg(
        F.count("*").alias("rows_after"),
        F.count_if(is_pending()).alias("pending_after"),
        F.count_if(is_denied()).alias("denied_after"),
    )
    combined = counts_before.unionByName(counts_after, allowMissingColumns=True)
    totals = combined.groupBy(month_column).agg(
        *[sum_or_zero(name).alias(name) for name in combined.columns[1:]]
    )
    return totals.withColumn("rewritten", is_date_in(month_column, rewritten_months))


@scratch_scope()
def publish_status_history(messages: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild and overwrite the request status history table."""
    warehouse.publish(STATUS_HISTORY, build_status_history(messages))


@scratch_scope()
def apply_weekly_load(load_id: str, requests: DataFrame, warehouse: Warehouse) -> bool:
    """Add one complete load of staged requests to the weekly mart. Return False if the load was already applied."""
    if load_id in warehouse.snapshot().notes.get(_CLOSED_LOADS, []):
        return False
    with warehouse.release() as txn:
        _upsert_load_totals(
            txn,
            load_id,
            materialize(marts.compute_weekly_totals(requests)).withColumn(
                "load_id", F.lit(load_id)
            ),
        )
        txn.notes.setdefault(_CLOSED_LOADS, []).append(load_id)
    return True


@scratch_scope()
def catch_up_weekly_loads(
    requests: DataFrame, warehouse: Warehouse, as_of: datetime | None = None
) -> list[str]:
    """Apply new or changed loads, oldest first, and return their IDs. The request table is scanned once.

    A load is one calendar month of ``created_at``; rows where it is null form an undated load that is applied first.
    A month is closed, and never recomputed, once it has ended at ``as_of`` (default: now) and a later month has rows.
    Open months and the undated load can still receive rows, so their totals are recomputed and upserted.
    """
    snapshot = warehouse.snapshot()
    closed_ids = snapshot.notes.get(_CLOSED_LOADS, [])
    load_key = F.coalesce(
        month_start("created_at").cast("string"), F.lit(_UNDATED_LOAD_ID)
    )
    totals = materialize(
        marts.compute_weekly_totals(
            requests.withColumn("load_id", load_key).filter(~load_key.isin(closed_ids)),
            "load_id",
        )
    )
    open_ids = _collect_load_ids(totals)
    changed_ids = open_ids or [_UNDATED_LOAD_ID]
    if _LOAD_TOTALS in snapshot:
        # Floating-point sums of hours depend on summation order, so detect changes using only the counts.
        counts = totals.drop("hours_sum")
        changed_ids = _collect_load_ids(
            counts.subtract(snapshot.read(_LOAD_TOTALS).select(counts.columns))
        )
    for load_id in changed_ids:
        with warehouse.release() as txn:
            _upsert_load_totals(
                txn, load_id, totals.filter(F.col("load_id") == load_id)
            )

    current_month = (
        (as_of or current_session_time(warehouse.spark))
        .date()
        .replace(day=1)
        .isoformat()
    )
    if ids_to_close := [
        load_id
        for load_id in open_ids[:-1]
        if _UNDATED_LOAD_ID < load_id < current_month
    ]:
        with warehouse.release() as txn:
            txn.notes[_CLOSED_LOADS] = closed_ids + ids_to_close
    return changed_ids


def _collect_load_ids(totals: DataFrame) -> list[str]:
    return sorted(row.load_id for row in totals.select("load_id").distinct().collect())


def _upsert_load_totals(txn: Transaction, load_id: str, totals: DataFrame) -> None:
    """Upsert a load's totals and overwrite only the affected week partitions of the mart."""
    week_column = "submission_week"
    is_current_load = F.col("load_id") == load_id
    existing = txn.read(_LOAD_TOTALS) if _LOAD_TOTALS in txn else totals.limit(0)
    weeks = [
        row[week_column]
        for row in existing.filter(is_current_load)
        .unionByName(totals)
        .select(week_column)
        .distinct()
        .collect()
    ]
    txn.replace(
        _LOAD_TOTALS, existing.filter(~is_current_load).unionByName(totals).coalesce(1)
    )
    affected = txn.read(_LOAD_TOTALS).filter(is_date_in(week_column, weeks))
    weekly_totals = affected.groupBy(week_column).agg(
        *sum_columns(*marts.WEEKLY_TOTAL_COLUMNS), F.count("*").alias("loads_touching")
    )
    txn.replace_partitions(
        INCREMENTAL_WEEKLY_COMPLIANCE,
        marts.compute_weekly_rates(weekly_totals, "loads_touching"),
        week_column,
        weeks,
    )


def read_weekly_compliance(warehouse: Warehouse) -> DataFrame:
    """Read the incrementally maintained weekly mart, including the number of loads contributing to each week."""
    return marts.sort_for_serving(
        marts.WEEKLY_COMPLIANCE, warehouse.read(INCREMENTAL_WEEKLY_COMPLIANCE)
    )
