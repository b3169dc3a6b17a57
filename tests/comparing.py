"""Helpers for comparing DataFrames with DuckDB query results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from authpulse.sources import schemas

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(tables_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a directory of tables and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
            )
        result = connection.execute(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for float summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the query result."""
    columns, rows = run_sql(tables_dir, sql)
    assert df.dtypes == columns, f"got {df.dtypes}, expected {columns}"
    assert_same_rows(df.collect(), rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several columns as tuples, preserving row order."""
    return [
        row[columns[0]] if len(columns) == 1 else tuple(map(row.__getitem__, columns))
        for row in df.collect()
    ]


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
