"""Decision counts and denial rates per payer over a sliding window (24 hours by default)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authpulse.functions.measures import sum_columns
from authpulse.functions.numbers import percent
from authpulse.functions.status import is_decided, is_denied
from authpulse.functions.times import hours_between
from authpulse.operators.staging import with_normalized_status
from authpulse.sources.warehouse import Transaction, Warehouse
from authpulse.streaming.history import append_new_rows
from authpulse.streaming.runner import publish_batches

DENIAL_WINDOWS = "denial_windows"

_COUNTED_DECISIONS = "counted_decisions"


def start_denial_windows(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    late_after_hours: int = 48,
) -> StreamingQuery:
    """Count deduplicated decision messages per sliding window and publish the windows after each batch.

    Messages that took more than ``late_after_hours`` to arrive are counted separately. Lateness is measured from
    ``changed_at`` to ``received_at`` instead of by a watermark, so the result does not depend on batch boundaries.
    """
    is_late = hours_between("changed_at", "received_at") > late_after_hours
    decisions = (
        with_normalized_status(messages)
        .filter(is_decided())
        .select(
            "update_id",
            "payer_id",
            "changed_at",
            is_denied().alias("denied"),
            is_late.alias("late"),
        )
    )

    def update_window_counts(release: Transaction, batch: DataFrame) -> None:
        late_flag = F.col("late")
        partial_counts = (
            append_new_rows(
                release, _COUNTED_DECISIONS, batch, "update_id", "changed_at"
            )
            .withColumn(
                "window_start",
                F.window("changed_at", window_duration, slide_duration)["start"],
            )
            .groupBy("payer_id", "window_start")
            .agg(
                F.count_if(~late_flag).alias("decisions"),
                F.count_if(~late_flag & F.col("denied")).alias("denials"),
                F.count_if(late_flag).alias("late_decisions"),
            )
        )
        if DENIAL_WINDOWS in release:
            partial_counts = partial_counts.union(
                release.read(DENIAL_WINDOWS).select(partial_counts.columns)
            )
        windows = partial_counts.groupBy("payer_id", "window_start").agg(
            *sum_columns("decisions", "denials", "late_decisions")
        )
        release.replace(
            DENIAL_WINDOWS,
            windows.withColumn("denial_rate_pct", percent("denials", "decisions")),
        )

    return publish_batches(
        decisions, warehouse, "denial_windows", update_window_counts, trigger_interval
    )
