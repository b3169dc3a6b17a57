"""Streaming ingestion of request CSV lines."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authpulse.functions.status import is_denied
from authpulse.functions.text import map_code_to_label
from authpulse.operators.staging import with_normalized_status
from authpulse.sources import csv_lines, schemas
from authpulse.sources.warehouse import Transaction, Warehouse
from authpulse.streaming.runner import publish_batches

# Target table for each parse outcome.
TABLES_BY_OUTCOME = {
    csv_lines.LOADED: "pa_requests",
    csv_lines.REJECTED: "rejected_lines",
    csv_lines.SKIPPED: "skipped_lines",
}


def start_ingest(
    lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to the raw request table with their file name, and quarantine malformed ones."""
    columns_by_table = {
        TABLES_BY_OUTCOME[csv_lines.LOADED]: [
            *schemas.REQUEST_COLUMNS,
            "file_name",
            "line_id",
        ],
        TABLES_BY_OUTCOME[csv_lines.REJECTED]: [
            *schemas.CSV_LINES.names,
            "problem",
            "bad_column",
        ],
        TABLES_BY_OUTCOME[csv_lines.SKIPPED]: ["file_name", "line_id"],
    }

    def append_batch(release: Transaction, batch: DataFrame) -> None:
        release.route(
            batch,
            map_code_to_label(F.col("outcome"), TABLES_BY_OUTCOME),
            columns_by_table,
            append=True,
        )

    return publish_batches(
        csv_lines.parse_lines(lines),
        warehouse,
        "ingest",
        append_batch,
        trigger_interval,
    )


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Return line counts by outcome, the denial count and the latest submission time for each file ingested so far."""
    snapshot = warehouse.snapshot()
    tables = [
        snapshot.read(table).withColumn("outcome", F.lit(outcome))
        for outcome, table in TABLES_BY_OUTCOME.items()
    ]
    lines = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return (
        with_normalized_status(lines)
        .groupBy("file_name")
        .agg(
            *csv_lines.outcome_count_aggs(),
            F.count_if(is_denied()).alias("denied_rows"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )
