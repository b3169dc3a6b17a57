"""Utilities for collapsing duplicate rows into a single row with a count and expanding them again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.scaling import limits

DUPLICATE_COUNT_COLUMN = "copies"


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in ``copies``. Duplicates are combined map-side before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(DUPLICATE_COUNT_COLUMN))


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column. Large counts are split into chunks across tasks."""
    spark = df.sparkSession
    chunk_size = limits.get_group_row_limit(spark)
    copy_count = F.col(DUPLICATE_COUNT_COLUMN).cast("long")
    chunks_df = df.filter(copy_count > 0).withColumn(
        "_done", F.explode(F.sequence(F.lit(0), copy_count - 1, F.lit(chunk_size)))
    )
    # Set the partition count explicitly, or AQE would coalesce this small shuffle back into a single partition.
    repartitioned_df = chunks_df.repartition(
        limits.get_shuffle_partitions(spark), *chunks_df.columns
    )
    repeat_count = F.least(copy_count - F.col("_done"), F.lit(chunk_size)).cast("int")
    return repartitioned_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), repeat_count))
    ).drop(DUPLICATE_COUNT_COLUMN, "_done", "_copy")
