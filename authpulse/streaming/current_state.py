"""Maintain the current state of every request from a stream of status messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from authpulse.operators.messages import get_latest_messages
from authpulse.operators.staging import with_normalized_status
from authpulse.scaling.scratch import materialize
from authpulse.sources.keyed import KeyedTable
from authpulse.sources.schemas import REQUEST_STATE_COLUMNS
from authpulse.sources.warehouse import Transaction, Warehouse
from authpulse.streaming.runner import publish_batches

CURRENT_REQUESTS = KeyedTable("current_requests")


def start_current_requests(
    messages: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each request's latest message by event time, so a stale message never overwrites a newer one."""

    def upsert_batch(release: Transaction, batch: DataFrame) -> None:
        current = updates = materialize(get_latest_messages(batch))
        if CURRENT_REQUESTS.name in release:
            current = get_latest_messages(
                updates.unionByName(CURRENT_REQUESTS.rows_of(release, updates))
            )
        CURRENT_REQUESTS.put(release, updates, current)

    states = with_normalized_status(messages).select(
        *REQUEST_STATE_COLUMNS, "update_id", "changed_at"
    )
    return publish_batches(
        states, warehouse, "current_requests", upsert_batch, trigger_interval
    )


def read_current_requests(warehouse: Warehouse) -> DataFrame:
    """Return the latest message for each request, with its status normalized."""
    return warehouse.read(CURRENT_REQUESTS.name)
