"""Streaming compliance and denial metrics per payer and week, counting each request once in its latest state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authpulse.functions.deadlines import (
    DEFAULT_POLICY,
    SlaPolicy,
    hours_since_submission,
)
from authpulse.functions.measures import counts, sum_columns
from authpulse.functions.numbers import percent
from authpulse.functions.status import is_decided
from authpulse.functions.times import week_start
from authpulse.operators.messages import MESSAGE_ORDER, get_latest_messages
from authpulse.operators.staging import with_normalized_status
from authpulse.scaling.scratch import materialize
from authpulse.sources.keyed import KeyedTable
from authpulse.sources.warehouse import Transaction, Warehouse
from authpulse.streaming.runner import publish_batches

PAYER_COMPLIANCE = "payer_compliance"

# The last aggregated state of each request, stored so that its contribution can be retracted.
_COUNTED_REQUESTS = KeyedTable("counted_requests")

_GROUP_COLUMNS = ("payer_id", "submission_week")
_MEASURES = (
    "total_requests",
    "total_pending",
    "total_decided",
    "total_denied",
    "within_sla",
    "breached_sla",
)


def start_payer_compliance(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Publish ``payer_compliance`` after every batch. A correction may move a request to another payer or week."""
    is_sla_breach = F.when(
        is_decided(), hours_since_submission("decided_at") > policy.limit_hours()
    )
    states = with_normalized_status(messages).select(
        "request_id",
        *MESSAGE_ORDER,
        "payer_id",
        week_start("submitted_at").alias("submission_week"),
        "status",
        is_sla_breach.alias("sla_breach_flag"),
    )
    return publish_batches(
        states,
        warehouse,
        "payer_compliance",
        _update_compliance_counts,
        trigger_interval,
    )


def _update_compliance_counts(release: Transaction, batch: DataFrame) -> None:
    """Retract the previous counts of the batch's requests and add the counts for their latest state."""
    current = updates = materialize(get_latest_messages(batch))
    if _COUNTED_REQUESTS.name in release:
        previous = materialize(_COUNTED_REQUESTS.rows_of(release, updates))
        current = get_latest_messages(previous.unionByName(updates))
        retractions = _aggregate_measures(previous).withColumns(
            {name: -F.col(name) for name in _MEASURES}
        )
        partial_counts = (
            release.read(PAYER_COMPLIANCE)
            .select(*_GROUP_COLUMNS, *_MEASURES)
            .union(retractions)
            .union(_aggregate_measures(current))
        )
        metrics = (
            partial_counts.groupBy(*_GROUP_COLUMNS)
            .agg(*sum_columns(*_MEASURES))
            .filter(F.col("total_requests") > 0)
        )
    else:
        metrics = _aggregate_measures(updates)
    compliance_pct = percent("within_sla", "total_decided", 2)
    release.replace(
        PAYER_COMPLIANCE, metrics.withColumn("sla_compliance_pct", compliance_pct)
    )
    _COUNTED_REQUESTS.put(release, updates, current)


def _aggregate_measures(states: DataFrame) -> DataFrame:
    return states.groupBy(*_GROUP_COLUMNS).agg(*counts(*_MEASURES))
