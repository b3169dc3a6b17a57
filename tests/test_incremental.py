"""Tests that incremental jobs write only changed data and are idempotent."""

from datetime import date, datetime

from authpulse.operators import marts, staging
from authpulse.plans import build, incremental
from tests.comparing import assert_same_rows, collect_by_key, values
from tests.samples import (
    DAY,
    MONDAY,
    make_message,
    make_pending_request,
    raw,
    make_request,
    staged,
    table,
)

AS_OF = datetime(2025, 4, 1)
LATER = MONDAY + 50 * DAY
DECEMBER = datetime(2024, 12, 5)
FEBRUARY = datetime(2025, 2, 5)


def merge(warehouse, *messages, lookups=None):
    return incremental.merge_messages(
        table(warehouse.spark, "request_updates", messages), warehouse, AS_OF, lookups
    )


def test_merge_ignores_stale_and_duplicate_messages(spark, warehouse):
    existing_rows = [
        make_pending_request(auto_approve_score=0.3),
        make_pending_request(auto_approve_score=0.6),
        make_request(request_id="R2"),
    ]
    incremental.initialize_request_table(
        table(spark, "pa_requests", existing_rows), warehouse
    )
    messages = [
        make_message(5, status="Denied", changed_at=LATER),
        make_message(6, request_id="R2", status="pending", changed_at=MONDAY),
        make_message(7, request_id="R3"),
    ]
    assert merge(warehouse, *messages) == [date(2025, 1, 1)]
    assert merge(warehouse, *messages, *messages) == []
    assert merge(warehouse, make_message(4, changed_at=LATER)) == []
    merged_df = warehouse.read(incremental.MERGED_REQUESTS).orderBy("request_id")
    assert values(merged_df, "status", "auto_approve_score", "merge_action") == [
        ("Denied", 0.6, "updated"),
        ("approved", 0.8, "kept"),
        ("approved", None, "inserted"),
    ]


def test_date_change_drops_emptied_partition_without_rewriting_other_months(
    spark, warehouse
):
    tables = raw(
        spark,
        make_request(submitted_at=None),
        make_request(request_id="R2", submitted_at=DECEMBER),
    )
    build.build_warehouse(tables, warehouse)
    incremental.initialize_request_table(tables.requests, warehouse)
    (december_path,) = [
        path
        for path in warehouse.snapshot().folders(marts.FACT)
        if path.endswith("2024-12-01")
    ]

    date_update = make_message(
        1, submitted_at=FEBRUARY, status="denied", changed_at=LATER
    )
    assert set(merge(warehouse, date_update, lookups=tables)) == {
        None,
        date(2025, 2, 1),
    }
    partition_paths = warehouse.snapshot().folders(marts.FACT)
    assert len(partition_paths) == 2 and december_path in partition_paths
    rebuilt_df = marts.build_request_fact(
        staging.stage_tables(
            tables._replace(requests=warehouse.read(incremental.MERGED_REQUESTS))
        )
    )
    assert_same_rows(warehouse.read(marts.FACT).collect(), rebuilt_df.collect())
    assert values(
        warehouse.read(marts.PAYER_SUMMARY), "total_requests", "total_denied"
    ) == [(2, 1)]


def test_messages_merge_into_new_extract_after_full_build(spark, warehouse):
    incremental.initialize_request_table(
        table(spark, "pa_requests", [make_request(request_id="old")]), warehouse
    )
    extract = raw(spark, make_request(request_id="new"))
    build.publish_mart(
        warehouse, marts.FACT, marts.build_request_fact(staging.stage_tables(extract))
    )
    incremental.apply_status_messages(
        extract, table(spark, "request_updates", [make_message(1)]), warehouse, AS_OF
    )
    assert sorted(values(warehouse.read(marts.FACT), "request_id")) == ["R1", "new"]


def test_weekly_load_is_idempotent_and_upserts_only_affected_weeks(spark, warehouse):
    first_df = staged(
        spark,
        make_request(),
        make_request(submitted_at=None),
        make_request(submitted_at=DECEMBER),
    ).requests
    late_df = staged(
        spark,
        make_request(submitted_at=None, status="denied", elapsed_hours=30.0),
        make_pending_request(),
    ).requests
    loads = [("first", first_df), ("late", late_df), ("late", late_df)]
    assert [incremental.apply_weekly_load(*load, warehouse) for load in loads] == [
        True,
        True,
        False,
    ]

    weeks = collect_by_key(
        incremental.read_weekly_compliance(warehouse), "submission_week"
    )
    load_counts = {week: row.loads_touching for week, row in weeks.items()}
    assert load_counts == {date(2024, 12, 2): 1, MONDAY.date(): 1, None: 2}
    assert (
        weeks[None].total_decided,
        weeks[None].avg_elapsed_hrs,
        weeks[None].denial_rate_pct,
    ) == (2, 20.0, 50.0)
    entry = warehouse.snapshot().entry(incremental.INCREMENTAL_WEEKLY_COMPLIANCE)
    assert [
        path for path in entry.folders if "release=r000002" in path
    ] == entry.folders_of([None])


def test_catch_up_applies_only_missing_loads(spark, warehouse):
    rows = [
        make_request(created_at=None),
        make_request(),
        make_request(created_at=FEBRUARY),
    ]
    assert (
        len(
            incremental.catch_up_weekly_loads(
                staged(spark, *rows[:2]).requests, warehouse
            )
        )
        == 2
    )
    assert incremental.catch_up_weekly_loads(
        staged(spark, *rows).requests, warehouse
    ) == ["2025-02-01"]
    assert values(
        incremental.read_weekly_compliance(warehouse), "total_decided", "loads_touching"
    ) == [(3, 3)]


def test_mid_month_catch_up_does_not_lose_later_rows(spark, warehouse):
    early_rows = [
        make_request(),
        make_request(created_at=FEBRUARY),
        make_request(created_at=datetime(2099, 1, 1)),
    ]
    later_rows = [
        make_request(created_at=FEBRUARY + 20 * DAY, status="denied"),
        make_request(created_at=None, submitted_at=DECEMBER),
    ]
    incremental.catch_up_weekly_loads(
        staged(spark, *early_rows).requests, warehouse, FEBRUARY + 10 * DAY
    )
    full_df = staged(spark, *early_rows, *later_rows).requests
    assert incremental.catch_up_weekly_loads(full_df, warehouse, AS_OF) == [
        "0000-undated",
        "2025-02-01",
    ]
    assert incremental.catch_up_weekly_loads(full_df, warehouse, AS_OF) == []
    stored_df = warehouse.read(incremental.INCREMENTAL_WEEKLY_COMPLIANCE).drop(
        "loads_touching"
    )
    assert_same_rows(
        stored_df.collect(), marts.build_weekly_compliance(full_df).collect()
    )
