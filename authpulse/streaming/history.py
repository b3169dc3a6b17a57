"""Streaming deduplication backed by tables instead of Spark's state store.

Without a watermark the state store could never evict a row, and it would shuffle all duplicates of a message to
a single task. Tables have neither drawback, and each batch reads only the time range it needs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.times import timestamp_ntz_literal
from authpulse.sources.warehouse import Transaction


def build_time_range_filter(
    column: str,
    batch: DataFrame,
    batch_column: str,
    back: timedelta = timedelta(),
    ahead: timedelta = timedelta(),
) -> Column:
    """Build a filter on ``column`` for the batch's time range, padded by ``back`` and ``ahead``.

    The filter enables Parquet file skipping.
    """
    min_time, max_time = batch.agg(F.min(batch_column), F.max(batch_column)).first()
    if min_time is None:
        return F.lit(False)
    return F.col(column).between(
        timestamp_ntz_literal(min_time) - F.lit(back),
        timestamp_ntz_literal(max_time) + F.lit(ahead),
    )


def append_new_rows(
    release: Transaction, table: str, batch: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Append and return the distinct batch rows not already in the table. Rows sharing a ``key`` must be identical."""
    new_rows = batch.distinct()
    if table in release:
        existing_rows = release.read(table).filter(
            build_time_range_filter(time_column, batch, time_column)
        )
        new_rows = new_rows.join(existing_rows.select(key), key, "anti")
    return release.append(table, new_rows)
