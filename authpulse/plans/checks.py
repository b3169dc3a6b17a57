"""Run the data quality checks and quarantine the requests that fail them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.operators import quality, repairs
from authpulse.sources.schemas import REQUEST_COLUMNS
from authpulse.sources.tables import CoreTables, create_small_dataframe
from authpulse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

VALID_REQUESTS = "valid_requests"
QUARANTINED_REQUESTS = "quarantined_requests"
UNIQUE_REQUESTS = "unique_requests"
EXCLUDED_REQUESTS = "set_aside_requests"

_FAILING_TABLE_PREFIX = "failing_"


@dataclass(frozen=True)
class CheckOutcome:
    """The quality report (one row per check) and the failed checks. Use ``Check.failing_rows`` to inspect failures."""

    report: DataFrame
    failed: list[quality.Check]

    @property
    def failed_declared(self) -> list[quality.Check]:
        """The failed checks that a delivery is required to pass."""
        return [check for check in self.failed if check.declared]


def run_checks(staged: CoreTables) -> CheckOutcome:
    """Run every check once, without publishing anything."""
    report = quality.build_quality_report(staged)
    rows = report.collect()
    failure_counts = {
        (row.table_name, row.column_name, row.check_name): row.failures
        for row in rows
        if row.failures
    }
    for check, count in failure_counts.items():
        _log.info("%s.%s fails the %s check %d times", *check, count)
    failed_checks = [
        check
        for check in quality.CHECKS
        if (check.table, check.column, check.name) in failure_counts
    ]
    return CheckOutcome(
        create_small_dataframe(report.sparkSession, rows, report.schema), failed_checks
    )


def publish_failing_rows(
    failed_checks: Sequence[quality.Check], staged: CoreTables, warehouse: Warehouse
) -> None:
    """Publish each check's failing rows as ``failing_<table>_<column>_<check>``, replacing all ``failing_*`` tables."""
    with warehouse.release() as release:
        release.withdraw(_FAILING_TABLE_PREFIX)
        for check in failed_checks:
            release.replace(
                f"{_FAILING_TABLE_PREFIX}{check.table}_{check.column}_{check.name}",
                check.failing_rows(staged),
            )


def quarantine_invalid_requests(staged: CoreTables, warehouse: Warehouse) -> None:
    """Publish the requests that pass every check, and route the rest to a quarantine table with their failed checks."""
    with warehouse.release() as release:
        release.route(
            repairs.with_failed_checks(staged),
            F.when(F.col("failed_checks") == "", VALID_REQUESTS).otherwise(
                QUARANTINED_REQUESTS
            ),
            {
                VALID_REQUESTS: REQUEST_COLUMNS,
                QUARANTINED_REQUESTS: [*REQUEST_COLUMNS, "failed_checks"],
            },
        )


def resolve_repeated_requests(requests: DataFrame, warehouse: Warehouse) -> None:
    """Publish the latest row per request ID, and route superseded rows and rows with a null ID to a separate table."""
    with warehouse.release() as release:
        release.route(
            repairs.resolve_duplicates(requests),
            F.when(F.col("resolution") == repairs.KEPT, UNIQUE_REQUESTS).otherwise(
                EXCLUDED_REQUESTS
            ),
            {
                UNIQUE_REQUESTS: [*REQUEST_COLUMNS, "dropped_rows"],
                EXCLUDED_REQUESTS: [*REQUEST_COLUMNS, "resolution"],
            },
        )
