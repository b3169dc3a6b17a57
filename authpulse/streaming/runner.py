"""Streaming sources, and a sink that applies each micro-batch to a warehouse exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from authpulse.scaling.scratch import scratch_scope
from authpulse.sources import files
from authpulse.sources.warehouse import Transaction, Warehouse


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. A backlog is processed in batches of bounded size."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_clock_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one ``as_of`` row per batch: the batch time in the session time zone, stable on replay."""
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return ticks.select(
        F.date_trunc("second", F.current_timestamp())
        .cast("timestamp_ntz")
        .alias("as_of")
    )


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch in one warehouse transaction.

    The query runs every ``trigger_interval`` if one is given. Otherwise it processes the available data and stops.

    The batch ID is committed atomically with the batch's tables. If the job stops between that commit and Spark's
    checkpoint, the replayed batch is detected and skipped, so nothing is lost or counted twice. Batch IDs restart
    in a new checkpoint, so the query fails if the tables were written under a different one.
    """
    batch_id_key = f"{name}_batch"
    stream_id_key = f"{name}_stream"
    checkpoint = f"{warehouse.root}/_streams/{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = warehouse.snapshot().notes
        stream_id = json.loads(
            files.read_text(warehouse.spark, f"{checkpoint}/metadata")
        )["id"]
        if metadata.get(stream_id_key, stream_id) != stream_id:
            raise RuntimeError(
                f"{checkpoint} did not make these tables; restore the lost one or use a new warehouse"
            )
        if batch_id <= metadata.get(batch_id_key, -1):
            return
        with scratch_scope(), warehouse.release() as release:
            apply_batch(release, batch)
            release.notes |= {batch_id_key: batch_id, stream_id_key: stream_id}

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
