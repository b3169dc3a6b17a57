"""Raise at most one warning and one breach alert per request when an SLA threshold passes without a decision."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authpulse.functions.deadlines import AT_RISK, BREACHED, DEFAULT_POLICY, SlaPolicy
from authpulse.functions.numbers import is_true
from authpulse.functions.records import make_struct
from authpulse.functions.status import is_decided
from authpulse.functions.times import hours, timestamp_ntz_literal
from authpulse.operators.messages import MESSAGE_ORDER
from authpulse.operators.staging import with_normalized_status
from authpulse.scaling.scratch import materialize
from authpulse.sources.keyed import KeyedTable
from authpulse.sources.warehouse import Transaction, Warehouse
from authpulse.streaming.runner import publish_batches

ALERTS = KeyedTable("breach_alerts")

# Change log with one row per raised, updated or retracted alert, so it can feed notifications.
ALERT_CHANGES = "breach_alert_changes"

_DEADLINES = KeyedTable("request_deadlines")
_DEADLINE_COLUMNS = (
    "request_id",
    *MESSAGE_ORDER,
    "payer_id",
    "warn_at",
    "deadline",
    "answered_at",
)
_CLOCK_KEY = "alert_clock"
_INITIAL_CLOCK_TIME = datetime(1900, 1, 1)


def start_breach_alerts(
    messages: DataFrame,
    ticks: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain the alert table from a stream of status messages and a stream of ``as_of`` clock ticks.

    Ticks raise alerts for requests that receive no further messages. The latest message sets the deadline and the
    earliest decision sets ``answered_at``, so a late-arriving message can update or retract an alert.
    """
    deadline = F.col("submitted_at") + hours(policy.limit_hours())
    deadlines = with_normalized_status(messages).withColumns(
        {
            "warn_at": deadline - hours(policy.warning_hours),
            "deadline": deadline,
            "answered_at": F.when(is_decided(), F.col("changed_at")),
        }
    )
    events = deadlines.select(*_DEADLINE_COLUMNS).unionByName(
        ticks, allowMissingColumns=True
    )
    return publish_batches(
        events, warehouse, "breach_alerts", _process_alert_batch, trigger_interval
    )


def read_active_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts that have been raised and not retracted."""
    return warehouse.read(ALERTS.name)


def _process_alert_batch(release: Transaction, batch: DataFrame) -> None:
    """Re-evaluate requests with a new message, or whose warning time or deadline passed since the last batch."""
    previous_time = datetime.fromisoformat(
        release.notes.get(_CLOCK_KEY, _INITIAL_CLOCK_TIME.isoformat())
    )
    current_time = max(
        previous_time, batch.agg(F.max("as_of")).first()[0] or previous_time
    )
    release.notes[_CLOCK_KEY] = current_time.isoformat()

    deadlines = batch.dropna(subset=["request_id"]).select(
        *_DEADLINE_COLUMNS, F.lit(False).alias("was_known")
    )
    if _DEADLINES.name in release:
        due_filters = [
            (F.col(due_column) > timestamp_ntz_literal(previous_time))
            & (F.col(due_column) <= timestamp_ntz_literal(current_time))
            for due_column in ("warn_at", "deadline")
        ]
        newly_due = release.read(_DEADLINES.name).filter(
            due_filters[0] | due_filters[1]
        )
        affected_ids = materialize(
            deadlines.select("request_id")
            .union(newly_due.select("request_id"))
            .distinct()
        )
        deadlines = deadlines.union(
            _DEADLINES.rows_of(release, affected_ids).select(
                *_DEADLINE_COLUMNS, F.lit(True)
            )
        )

    merged_state = materialize(_merge_deadline_state(deadlines))
    updates = merged_state.filter("has_news").select("request_id", "now.*")
    _DEADLINES.put(release, updates, updates)
    _publish_alerts(release, merged_state, previous_time, current_time)


def _merge_deadline_state(deadlines: DataFrame) -> DataFrame:
    """Return each request's deadline state before the batch (``before``) and after it (``now``)."""
    state = F.struct(*_DEADLINE_COLUMNS[1:])
    return deadlines.groupBy("request_id").agg(
        F.max(F.when(F.col("was_known"), state)).alias("before"),
        F.max(state).withField("answered_at", F.min("answered_at")).alias("now"),
        F.bool_or(~F.col("was_known")).alias("has_news"),
    )


def _publish_alerts(
    release: Transaction,
    merged_state: DataFrame,
    previous_time: datetime,
    current_time: datetime,
) -> None:
    """Replace the active alerts of requests whose alerts changed, and append the changes to the change log."""

    def build_active_alert(state: Column, due_column: str, as_of: datetime) -> Column:
        is_active = (state[due_column] <= timestamp_ntz_literal(as_of)) & ~is_true(
            state["answered_at"] <= state[due_column]
        )
        return F.when(
            is_active,
            make_struct(payer_id=state["payer_id"], alert_at=state[due_column]),
        )

    transitions = [
        make_struct(
            alert_type=label,
            old=build_active_alert(F.col("before"), due_column, previous_time),
            new=build_active_alert(F.col("now"), due_column, current_time),
        )
        for label, due_column in ((AT_RISK, "warn_at"), (BREACHED, "deadline"))
    ]
    changed_requests = merged_state.filter(
        F.exists(
            F.array(*transitions), lambda alert: ~alert["old"].eqNullSafe(alert["new"])
        )
    )
    alerts = changed_requests.select("request_id", F.inline(F.array(*transitions)))
    is_active = F.col("new").isNotNull()
    output_columns = ["request_id", "alert_type", "new.*"]
    ALERTS.put(
        release, changed_requests, alerts.filter(is_active).select(*output_columns)
    )
    changes = alerts.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *output_columns, is_active.alias("stands")
    )
    release.append(
        ALERT_CHANGES, changes.withColumn("release_no", F.lit(release.number))
    )
