"""Size thresholds for choosing execution strategies. They affect performance only, never results."""

from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES = "spark.authpulse.broadcastBytes"
BROADCAST_ROWS = "spark.authpulse.broadcastRows"
GROUP_ROWS = "spark.authpulse.groupRows"

_DEFAULTS = {BROADCAST_ROWS: 4_000_000, GROUP_ROWS: 100_000}

# Measured in bytes on disk; the in-memory hash table can be a few dozen times larger.
_HASHED_BYTES_PER_TASK = 4 * 2**20


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the row count up to which a key is always processed by a single task."""
    return _get_int_conf(spark, GROUP_ROWS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, defaulting to the session's ``autoBroadcastJoinThreshold``."""
    configured_threshold = spark.conf.get(BROADCAST_BYTES, None)
    return int(
        configured_threshold
        or spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the DataFrame's source files, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame with unique keys is within the broadcast byte and row limits.

    Keys compress well, so a small file can hold many rows. Rows are counted only if the byte size is inconclusive.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_in_bytes(df)
    max_rows = _get_int_conf(spark, BROADCAST_ROWS)
    return size_bytes <= get_broadcast_threshold(spark) and (
        size_bytes <= max_rows or df.count() <= max_rows
    )


def fits_hash_join(
    lookup_df: DataFrame, probe_df: DataFrame, num_partitions: int | None = None
) -> bool:
    """Return whether each shuffle partition of a lookup with unique keys fits in memory for a hash join.

    AQE coalesces small partitions by the combined size of both sides, so the lookup must also be much smaller
    than the probe side.
    """
    lookup_bytes = estimate_size_in_bytes(lookup_df)
    num_partitions = num_partitions or get_shuffle_partitions(lookup_df.sparkSession)
    return (
        lookup_bytes <= _HASHED_BYTES_PER_TASK * num_partitions
        and 3 * lookup_bytes <= estimate_size_in_bytes(probe_df)
    )
