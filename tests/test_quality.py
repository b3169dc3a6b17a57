"""Tests for data quality checks and the jobs that act on their results. Invalid rows are injected deliberately."""

from authpulse.operators import marts, quality
from authpulse.plans import build, checks
from authpulse.queries.inputs import Inputs
from authpulse.sources.schemas import REQUEST_COLUMNS
from tests.comparing import assert_same_rows, values
from tests.samples import make_pending_request, raw, make_request, staged

INVALID_ROWS_BY_CHECK = {
    ("request_id", "unique"): [
        make_request(request_id="twice"),
        make_request(request_id="twice", status="denied"),
    ],
    ("request_id", "not_null"): [
        make_request(request_id=None),
        make_request(request_id=None),
    ],
    ("status", "not_null"): [make_request(request_id="no status", status=None)],
    ("status", "accepted_values"): [
        make_request(request_id="cancelled", status="cancelled")
    ],
    ("provider_npi", "relationships"): [
        make_request(request_id="orphan", provider_npi="n1")
    ],
    ("sla_breach_flag", "pending_not_breached"): [
        make_pending_request(request_id="flagged", sla_breach_flag=True)
    ],
}


def test_invalid_rows_fail_expected_checks_and_are_retrievable(spark):
    tables = staged(
        spark,
        make_request(provider_npi=None),
        *[row for rows in INVALID_ROWS_BY_CHECK.values() for row in rows]
    )
    results = checks.run_checks(tables)
    failed_ids = {
        (check.column, check.name): values(check.failing_rows(tables), "request_id")
        for check in results.failed
    }
    assert failed_ids == {
        check: [row["request_id"] for row in rows]
        for check, rows in INVALID_ROWS_BY_CHECK.items()
    }
    assert len(results.failed_declared) == 4
    assert sum(check.declared for check in quality.CHECKS) == 14


def test_quarantine_and_deduplication_each_account_for_every_row(
    spark, dirty_tables, warehouse
):
    tables = Inputs(spark, dirty_tables).staged()
    checks.quarantine_invalid_requests(tables, warehouse)
    checks.resolve_repeated_requests(tables.requests, warehouse)
    input_rows = values(tables.requests, *REQUEST_COLUMNS)
    quarantine_outputs = checks.VALID_REQUESTS, checks.QUARANTINED_REQUESTS
    dedup_outputs = checks.UNIQUE_REQUESTS, checks.EXCLUDED_REQUESTS
    for outputs in quarantine_outputs, dedup_outputs:
        assert_same_rows(
            [
                row
                for name in outputs
                for row in values(warehouse.read(name), *REQUEST_COLUMNS)
            ],
            input_rows,
        )


def test_failed_quality_gate_preserves_last_good_marts(spark, warehouse):
    assert build.build_warehouse(
        raw(spark, make_request(payer_id="unknown")), warehouse, gated=True
    ).built
    last_good_paths = {
        name: warehouse.snapshot().folders(name) for name in marts.MART_NAMES
    }
    assert (
        spark.table("enriched_requests").count()
        == spark.table("staged_requests").count()
        == 1
    )

    assert not build.build_warehouse(
        raw(spark, make_request(), make_request()), warehouse, gated=True
    ).built
    assert {
        name: warehouse.snapshot().folders(name) for name in marts.MART_NAMES
    } == last_good_paths
    assert values(warehouse.read(marts.FACT), "payer_id") == ["unknown"]
    failures_df = (
        warehouse.read(build.CHECK_RESULTS).filter("NOT passed").orderBy("release_no")
    )
    assert values(failures_df, "release_no", "check_name") == [
        (1, "relationships"),
        (2, "unique"),
    ]
