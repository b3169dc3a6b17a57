"""Handling of requests that fail quality checks: duplicate reporting, deduplication and flagging of invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.functions.records import make_struct
from authpulse.operators import quality
from authpulse.scaling.copies import DUPLICATE_COUNT_COLUMN, deduplicate_with_counts
from authpulse.scaling.joins import join_lookup, join_summary
from authpulse.scaling.scratch import materialize
from authpulse.sources.schemas import REQUEST_COLUMNS
from authpulse.sources.tables import CoreTables

KEPT = "kept"
SUPERSEDED = "superseded"
NO_ID = "no_id"


def _get_duplicate_ids(requests: DataFrame) -> DataFrame:
    # Scan only the ID column, so that full-row comparisons are limited to the few duplicated IDs.
    return materialize(
        quality.find_duplicate_values(requests, "request_id").select("request_id")
    )


def duplicate_request_ids(requests: DataFrame) -> DataFrame:
    """Return one row per duplicated request ID, flagged as ``conflicting`` unless all its rows are identical."""
    return (
        deduplicate_with_counts(
            join_lookup(
                requests.select(*REQUEST_COLUMNS),
                _get_duplicate_ids(requests),
                ["request_id"],
                "semi",
            )
        )
        .groupBy("request_id")
        .agg(
            F.sum(DUPLICATE_COUNT_COLUMN).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            (F.count("*") > 1).alias("conflicting"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def resolve_duplicates(requests: DataFrame) -> DataFrame:
    """Label every request row with a ``resolution``: 'kept', 'superseded' or 'no_id'.

    The latest row per ID is kept, treating a null ``created_at`` as oldest and breaking ties by ascending
    status. On a kept row, ``dropped_rows`` is the number of rows it supersedes.
    """
    df = requests.select(*REQUEST_COLUMNS)
    duplicate_ids = _get_duplicate_ids(requests)
    non_duplicates = join_lookup(df, duplicate_ids, ["request_id"], "anti").withColumn(
        "dropped_rows", F.lit(0)
    )
    # monotonically_increasing_id() is nondeterministic, so materialize the row IDs before using them.
    duplicates = materialize(
        join_lookup(df, duplicate_ids, ["request_id"], "semi").withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    created_at = F.col("created_at")
    status = F.col("status")
    sort_key = make_struct(
        undated=created_at.isNull(),
        age=F.lit("1970-01-01").cast("timestamp_ntz") - created_at,
        no_status=status.isNull(),
        status=status,
        tie_break=F.xxhash64(*REQUEST_COLUMNS),
    )
    latest_rows = duplicates.groupBy("request_id").agg(
        F.min_by("row_no", sort_key).alias("row_no"),
        (F.count("*") - 1).alias("dropped_rows"),
    )
    resolved = join_summary(
        duplicates, latest_rows.drop("request_id"), ["row_no"]
    ).drop("row_no")
    resolution = (
        F.when(F.isnull("request_id"), NO_ID)
        .when(F.isnull("dropped_rows"), SUPERSEDED)
        .otherwise(KEPT)
    )
    return non_duplicates.unionByName(resolved).withColumn("resolution", resolution)


def with_failed_checks(tables: CoreTables) -> DataFrame:
    """Add ``failed_checks`` to every request: a comma-separated list of check names, empty for valid rows."""
    relationships = {
        "unknown_payer": quality.KNOWN_PAYER,
        "unknown_procedure": quality.KNOWN_PROCEDURE,
        "unknown_provider": quality.KNOWN_PROVIDER,
    }
    flagged = tables.requests
    for check in relationships.values():
        lookup_keys = (
            check.known_keys(tables)
            .distinct()
            .withColumn(f"found_{check.column}", F.lit(True))
        )
        flagged = join_lookup(flagged, lookup_keys, [check.column])
    flagged = join_lookup(
        flagged,
        _get_duplicate_ids(tables.requests).withColumn("repeated", F.lit(True)),
        ["request_id"],
    )

    failure_conditions = {
        "null_request_id": F.isnull("request_id"),
        "repeated_request_id": F.col("repeated"),
        "null_status": F.isnull("status"),
        "bad_status": quality.ACCEPTED_STATUS.fails(),
        "null_payer_id": F.isnull("payer_id"),
        "null_procedure_code": F.isnull("procedure_code"),
        "null_submitted_at": F.isnull("submitted_at"),
        **{
            name: F.isnotnull(check.column) & F.isnull(f"found_{check.column}")
            for name, check in relationships.items()
        },
        "pending_breached": quality.PENDING_NOT_BREACHED.fails(),
    }
    failed_checks = F.concat_ws(
        ",",
        *[F.when(condition, name) for name, condition in failure_conditions.items()],
    )
    return flagged.select(*REQUEST_COLUMNS, failed_checks.alias("failed_checks"))
