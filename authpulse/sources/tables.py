"""Read input tables from a folder that contains one ``<name>.parquet`` file or directory per table."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from authpulse.sources import files, schemas

CORE_TABLE_NAMES = ("pa_requests", "payers", "procedure_codes", "providers")


class CoreTables(NamedTuple):
    """The requests table and its three lookup tables, either all raw or all staged."""

    requests: DataFrame
    payers: DataFrame
    procedures: DataFrame
    providers: DataFrame

    @classmethod
    def read(cls, reader: Callable[[str], DataFrame]) -> "CoreTables":
        """Load the four tables using a function that reads one table by name."""
        return cls(*map(reader, CORE_TABLE_NAMES))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by the names used in storage and reports."""
        return dict(zip(CORE_TABLE_NAMES, self, strict=True))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; raise ``FileNotFoundError`` if it is missing."""
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"input table {name!r} is missing: expected it at {path}"
        )
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid a job on Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
