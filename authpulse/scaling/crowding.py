"""Skew detection for keys with too many rows for a single task.

Rows are counted per hash bucket rather than per key. There are a few buckets per shuffle partition, so the result
stays small at any input size, and a hot key that would cause a straggler task always shows up as an oversized bucket.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from authpulse.scaling import limits
from authpulse.sources.tables import create_small_dataframe

TASK_COUNT_COLUMN = "_tasks"

_MIN_BUCKETS = 1024
_BUCKETS_PER_PARTITION = 4

# Sorting and grouping this many narrow rows takes a few hundred megabytes.
_TASK_ROWS = 200_000


@dataclass(frozen=True)
class Crowding:
    """Key skew statistics for a DataFrame of ``row_count`` rows. Falsy if no bucket is skewed.

    ``bucket`` is the hash bucket expression, ``tasks`` maps each skewed bucket to the number of tasks it needs,
    and ``partitions`` is the target partition count.
    """

    bucket: Column
    tasks: dict[int, int]
    row_count: int
    partitions: int

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], task_rows: float = math.inf
    ) -> "Crowding":
        """Measure skew by counting rows per bucket, reading only the key columns.

        A bucket is skewed if it exceeds both half the average partition size and the group row limit. The partition
        count is the session's shuffle partition count, increased if the average size would exceed ``task_rows``.
        """
        num_partitions = limits.get_shuffle_partitions(df.sparkSession)
        num_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_PARTITION * num_partitions)
        # Cast the keys so they hash to the same bucket in another table that stores them in a wider type.
        typed_keys = [
            F.col(key).try_cast(dtype) for key, dtype in df.select(*keys).dtypes
        ]
        bucket = F.pmod(F.xxhash64(F.lit(0), *typed_keys), F.lit(num_buckets))
        bucket_sizes = dict(df.groupBy(bucket.alias("bucket")).count().collect())
        row_count = sum(bucket_sizes.values())
        num_partitions = max(num_partitions, math.ceil(row_count / task_rows))
        # Cap the divisor so an average-sized bucket is never flagged as skewed, regardless of the partition count.
        rows_per_partition = row_count / min(
            num_partitions, num_buckets // _BUCKETS_PER_PARTITION
        )
        skew_threshold = max(
            limits.get_group_row_limit(df.sparkSession), rows_per_partition / 2
        )
        tasks = {
            bucket_id: math.ceil(size / skew_threshold)
            for bucket_id, size in bucket_sizes.items()
            if size > skew_threshold
        }
        return cls(bucket, tasks, row_count, num_partitions)

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``TASK_COUNT_COLUMN`` to any DataFrame with the key columns: above 1 for skewed buckets, otherwise 1."""
        if not self:
            return df.withColumn(TASK_COUNT_COLUMN, F.lit(1))
        task_counts_df = create_small_dataframe(
            df.sparkSession,
            self.tasks.items(),
            f"_bucket bigint, {TASK_COUNT_COLUMN} int",
        )
        marked_df = df.withColumn("_bucket", self.bucket).join(
            F.broadcast(task_counts_df), "_bucket", "left"
        )
        return marked_df.select(
            *df.columns,
            F.coalesce(TASK_COUNT_COLUMN, F.lit(1)).alias(TASK_COUNT_COLUMN),
        )

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by bucket into a (non-skewed, skewed) pair of DataFrames."""
        marked_df = self.mark(df)
        return marked_df.filter(F.col(TASK_COUNT_COLUMN) == 1).drop(
            TASK_COUNT_COLUMN
        ), marked_df.filter(F.col(TASK_COUNT_COLUMN) > 1).drop(TASK_COUNT_COLUMN)

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition non-skewed rows by key, scaling the partition count with the input to bound partition size."""
        default_parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            max(default_parallelism, math.ceil(self.row_count / _TASK_ROWS)), *keys
        )


def with_prefilter_flag(
    df: DataFrame, keys: Sequence[str], predicate: Callable[[WindowSpec], Column]
) -> DataFrame:
    """Add a ``may_matter`` flag from a cheap window predicate, so rows that fail it can skip more expensive work.

    Rows in skewed buckets are flagged true without evaluation. Windows are partitioned by key hash and collisions
    can merge groups, so the predicate must be monotonic: adding rows to a group must never make it fail.
    """
    non_skewed_df, skewed_df = Crowding.measure(df, keys).divide(df)
    flagged_df = non_skewed_df.withColumn(
        "may_matter", predicate(Window.partitionBy(F.xxhash64(*keys)))
    )
    return flagged_df.union(skewed_df.withColumn("may_matter", F.lit(True)))
