"""Refresh the SLA monitor on clock ticks, since a request can breach its deadline without any new data arriving."""

from collections import deque
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authpulse.functions.deadlines import (
    AT_RISK,
    BREACHED,
    DEFAULT_POLICY,
    ON_TRACK,
    SlaPolicy,
    sla_status,
)
from authpulse.functions.status import is_pending
from authpulse.functions.times import timestamp_ntz_literal
from authpulse.operators import marts, monitor, sla, staging
from authpulse.sources.files import UniqueFolder
from authpulse.sources.tables import CoreTables
from authpulse.sources.warehouse import Transaction, Warehouse
from authpulse.streaming.runner import create_clock_stream, publish_batches

ALERT_COUNTS = "monitor_alert_counts"
MONITOR_HISTORY = "monitor_history"

_LAST_REFRESH_KEY = "monitor_as_of"


def refresh_monitor(
    release: Transaction,
    raw: CoreTables,
    as_of: datetime,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> None:
    """Rebuild the watch list and its alert counts at ``as_of``, and append that time's metrics to the history."""
    staged = staging.stage_tables(raw)
    requests = sla.refresh_pending_age(staged.requests, as_of, policy)
    release.replace(
        marts.SLA_WATCH, marts.build_sla_watch(staged._replace(requests=requests))
    )
    watch_list = release.read(marts.SLA_WATCH)
    release.replace(ALERT_COUNTS, monitor.count_alerts_by_filter(watch_list))

    sla_status_by_metric = {
        "pending_breached": BREACHED,
        "pending_at_risk": AT_RISK,
        "pending_on_track": ON_TRACK,
    }
    metrics = requests.withColumn("standing", F.when(is_pending(), sla_status())).agg(
        timestamp_ntz_literal(as_of).alias("as_of"),
        *monitor.headline_kpi_aggs(),
        *[
            F.count_if(F.col("standing") == label).alias(name)
            for name, label in sla_status_by_metric.items()
        ],
    )
    release.append(
        MONITOR_HISTORY,
        metrics.withColumn("watch_rows", watch_list.agg(F.count("*")).scalar()),
    )
    release.notes[_LAST_REFRESH_KEY] = as_of.isoformat()


def start_monitor(
    read_raw: Callable[[], CoreTables],
    warehouse: Warehouse,
    trigger_interval: str | None = "5 minutes",
    ticks: DataFrame | None = None,
    policy: SlaPolicy = DEFAULT_POLICY,
    earlier_lists: int = 12,
) -> StreamingQuery:
    """Refresh the monitor on each tick of the wall clock, or of a given stream of ``as_of`` timestamps.

    ``read_raw`` is called on every refresh to pick up new requests. Ticks are processed in time order, and any at or
    before the last refresh are ignored, so monitor time is monotonic. Of the watch list versions written by this run,
    the current one and the previous ``earlier_lists`` are retained for in-flight readers. Older ones are deleted.
    """
    if earlier_lists < 1:
        raise ValueError(
            "at least one earlier watch list must be kept, since it is in force until the next is out"
        )
    watch_list_versions: deque[UniqueFolder] = deque()

    def process_ticks(release: Transaction, batch: DataFrame) -> None:
        for as_of in sorted({tick.as_of for tick in batch.dropna().collect()}):
            if as_of.isoformat() > release.notes.get(_LAST_REFRESH_KEY, ""):
                refresh_monitor(release, read_raw(), as_of, policy)
        if marts.SLA_WATCH in release.made:
            watch_list_versions.append(release.made[marts.SLA_WATCH])
        if len(watch_list_versions) > earlier_lists + 1:
            watch_list_versions.popleft().remove()

    return publish_batches(
        create_clock_stream(warehouse.spark) if ticks is None else ticks,
        warehouse,
        "monitor",
        process_ticks,
        trigger_interval,
    )
