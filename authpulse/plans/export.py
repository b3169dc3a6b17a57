"""Export published tables as CSV for a dashboard tool and reconcile the exports with their source tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authpulse.functions.measures import sum_columns
from authpulse.functions.numbers import sum_or_zero
from authpulse.functions.text import empty_as_null
from authpulse.scaling.threads import map_concurrently
from authpulse.sources import files, schemas
from authpulse.sources.csv_files import read_exported_csv, write_csv
from authpulse.sources.warehouse import Snapshot, Warehouse


def export_path(exports: Warehouse | Snapshot, name: str) -> str:
    """Return the stable path that dashboards link to, a directory containing only the table's latest export."""
    return f"{exports.root}/{name}.csv"


def export_tables(
    tables: Mapping[str, DataFrame], exports: Warehouse
) -> dict[str, str]:
    """Write each table as CSV with a header, replacing its previous export, and return each ``export_path``.

    All files are written to a staging directory first and then swapped in. Previous exports are kept as superseded
    directories. Raises ``FileExistsError`` if a target path contains anything other than a previous export.
    """
    spark = exports.spark
    paths = {name: export_path(exports, name) for name in tables}
    with exports.release() as txn:
        for name, path in paths.items():
            if f"{name}.csv" not in txn.notes and files.exists(spark, path):
                raise FileExistsError(
                    f"{path} is not an earlier export; choose another folder"
                )
        staging_dir = txn.spare_folder("_exports")
        map_concurrently(
            spark,
            lambda name: write_csv(tables[name], f"{staging_dir}/next/{name}"),
            tables,
        )
        txn.notes.update(
            {f"{name}.csv": df.schema.jsonValue() for name, df in tables.items()}
        )
    for name, path in paths.items():
        if files.exists(spark, path):
            files.move(spark, path, f"{staging_dir}/previous/{name}")
        files.move(spark, f"{staging_dir}/next/{name}", path)
    return paths


def read_export(exports: Snapshot, name: str) -> DataFrame:
    """Read a table's CSV export using its original schema."""
    schema = StructType.fromJson(exports.notes[f"{name}.csv"])
    return read_exported_csv(exports.spark, export_path(exports, name), schema)


def verify_exports(tables: Mapping[str, DataFrame], exports: Warehouse) -> DataFrame:
    """Count each export's rows, columns and empty fields, and the source rows that are missing from it."""
    snapshot = exports.snapshot()
    reports = [
        _reconcile_export(name, df, read_export(snapshot, name))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _reconcile_export(
    name: str, source_df: DataFrame, exported_df: DataFrame
) -> DataFrame:
    """Compare source and export counts per distinct row. Rows are shuffled as hashes; empty strings count as null."""
    columns = [
        empty_as_null(field.name) if field.dataType == schemas.STRING else field.name
        for field in source_df.schema
    ]
    # Counting nulls in an array is much faster than a long chain of overflow-checked additions.
    null_flags = F.array(*map(F.isnull, columns))
    # xxhash64 skips nulls, so include their positions in the hash.
    row_hash = F.xxhash64(*columns, null_flags).alias("digest")
    source_hashes = source_df.select(
        row_hash,
        F.lit(1).alias("written"),
        F.lit(0).alias("found"),
        F.lit(0).alias("blanks"),
    )
    return (
        source_hashes.union(
            exported_df.select(
                row_hash, F.lit(0), F.lit(1), F.size(F.array_remove(null_flags, False))
            )
        )
        .groupBy("digest")
        .agg(*sum_columns("written", "found", "blanks"))
        .agg(
            F.lit(name).alias("mart_name"),
            sum_or_zero("found").alias("row_count"),
            F.lit(len(exported_df.columns)).alias("column_count"),
            sum_or_zero("blanks").alias("empty_fields"),
            sum_or_zero(F.greatest(F.col("written") - F.col("found"), F.lit(0))).alias(
                "differing_rows"
            ),
        )
    )
