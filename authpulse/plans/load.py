"""Load source CSV files into the four raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.operators.profiling import compute_table_sizes
from authpulse.scaling.joins import join_lookup
from authpulse.scaling.scratch import materialize, scratch_scope
from authpulse.scaling.threads import map_concurrently
from authpulse.sources import csv_files, csv_lines, files, schemas
from authpulse.sources.tables import CORE_TABLE_NAMES, CoreTables
from authpulse.sources.warehouse import Transaction, Warehouse

RAW_REQUESTS = "pa_requests"
REJECTED_LINES = "rejected_lines"

# Some upstream sources deliver a table under a different name.
_TABLE_ALIASES = {"procedure_codes": "procedures"}


@scratch_scope()
def load_raw_tables(source: str, warehouse: Warehouse) -> None:
    """Overwrite the raw tables from ``source``, which holds one ``<table>.csv`` file or directory per table.

    Requests are parsed as in ``load_request_files``. Lookup files must have the declared header and no malformed
    records. If an input is missing or any step fails, the existing tables are left unchanged.
    """
    spark = warehouse.spark
    paths = {name: f"{source}/{name}.csv" for name in CORE_TABLE_NAMES}
    for name, alias in _TABLE_ALIASES.items():
        if not files.exists(spark, paths[name]) and files.exists(
            spark, f"{source}/{alias}.csv"
        ):
            paths[name] = f"{source}/{alias}.csv"
    missing_paths = [path for path in paths.values() if not files.exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(
            f"the delivery is incomplete; missing: {', '.join(missing_paths)}"
        )

    with warehouse.release() as txn:

        def load_table(name: str) -> None:
            if name == RAW_REQUESTS:
                _load_requests(paths[name], txn)
                txn.narrow(RAW_REQUESTS, schemas.REQUEST_COLUMNS)
            else:
                is_multiline = csv_files.has_multiline_fields(spark, paths[name])
                txn.replace(
                    name,
                    csv_files.read_csv(
                        spark, paths[name], schemas.SCHEMAS_BY_TABLE[name], is_multiline
                    ),
                )

        map_concurrently(spark, load_table, paths)


@scratch_scope()
def load_request_files(source: str, warehouse: Warehouse) -> None:
    """Overwrite the raw request table from a directory of CSV files with headers, keeping each row's ``file_name``.

    Columns are mapped using each file's own header, regardless of order or case, and unknown columns are dropped.
    A header with a missing or duplicate request column raises ``ValueError``. Malformed lines are written to
    ``rejected_lines`` with their location and rejection reason.
    """
    if not files.exists(warehouse.spark, source):
        raise FileNotFoundError(f"there are no request files at {source}")
    with warehouse.release() as txn:
        _load_requests(source, txn)
        txn.narrow(RAW_REQUESTS, ["file_name", *schemas.REQUEST_COLUMNS])


def _get_validated_layouts(lines: DataFrame) -> DataFrame:
    layouts = materialize(
        csv_lines.parse_header_layouts(csv_files.get_header_lines(lines))
    )
    if (
        invalid := layouts.filter(F.size("missing") + F.size("repeated") > 0)
        .orderBy("file_name")
        .first()
    ):
        error = (
            f"lacks {', '.join(invalid.missing)}"
            if invalid.missing
            else f"repeats {', '.join(invalid.repeated)}"
        )
        raise ValueError(f"the header of {invalid.file_name} {error}")
    return layouts.select("file_name", "layout")


def _load_requests(path: str, txn: Transaction) -> None:
    """Parse the files once, then derive line numbers from stored positions to tell headers from malformed lines."""
    position_columns = csv_files.LINE_POSITION_COLUMNS
    lines = csv_files.read_lines(txn.spark, path)
    txn.route(
        csv_lines.parse_lines(
            join_lookup(lines, _get_validated_layouts(lines), ["file_name"]),
            F.col("layout"),
        ),
        F.when(F.col("outcome") == csv_lines.LOADED, RAW_REQUESTS).otherwise(
            REJECTED_LINES
        ),
        {
            RAW_REQUESTS: [*position_columns, *schemas.REQUEST_COLUMNS],
            REJECTED_LINES: [
                *position_columns,
                "line_text",
                "outcome",
                "problem",
                "bad_column",
            ],
        },
    )
    loaded = txn.read(RAW_REQUESTS)
    skipped = txn.read(REJECTED_LINES)
    skipped = csv_files.with_line_numbers(
        skipped,
        loaded.select(*position_columns).union(skipped.select(*position_columns)),
    )
    rejected = skipped.filter(
        (F.col("outcome") == csv_lines.REJECTED) & (F.col("line_no") > 1)
    )
    txn.replace(
        REJECTED_LINES,
        rejected.select("file_name", "line_no", "line_text", "problem", "bad_column"),
    )


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count, rejected line count and columns of each published raw table."""
    snapshot = warehouse.snapshot()
    rejected_count = snapshot.read(REJECTED_LINES).agg(F.count("*")).scalar()
    return compute_table_sizes(CoreTables.read(snapshot.read).by_name()).select(
        "table_name",
        "row_count",
        F.when(F.col("table_name") == RAW_REQUESTS, rejected_count)
        .otherwise(0)
        .alias("rejected_lines"),
        "column_count",
        "column_names",
    )
