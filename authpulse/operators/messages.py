"""Operators for status messages. Each message holds a request's full state and may be late, duplicated or out of order.

These operators take raw messages and normalize the status themselves. Messages with a null request ID are
dropped.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.deadlines import (
    AT_RISK,
    BREACHED,
    DEFAULT_POLICY,
    SlaPolicy,
    open_sla_status,
)
from authpulse.functions.records import make_struct
from authpulse.functions.status import is_pending
from authpulse.functions.times import hours_between, timestamp_ntz_literal
from authpulse.operators.sla import SLA_COLUMNS, with_deadline_columns
from authpulse.operators.staging import with_normalized_status
from authpulse.scaling.running import OrderedGroups, running_max, running_min, total

MESSAGE_ORDER = ("changed_at", "update_id")

_STATE_COLUMNS = ("status", "is_urgent", "denial_reason_code")


def _drop_null_request_ids(messages: DataFrame) -> DataFrame:
    return messages.filter(F.isnotnull("request_id"))


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return each request's latest message unmodified. All columns are shuffled, so select only those you need first.

    Partial aggregation reduces a high-volume request's messages before the shuffle.
    """
    latest = F.max_by(
        F.struct(*messages.drop("request_id").columns), F.struct(*MESSAGE_ORDER)
    ).alias("latest")
    by_request = _drop_null_request_ids(messages).groupBy("request_id").agg(latest)
    return by_request.select("request_id", "latest.*").select(messages.columns)


def derive_current_sla_fields(
    messages: DataFrame, as_of: datetime, policy: SlaPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Derive each request's status and SLA columns at ``as_of`` from its latest message."""
    projected = messages.select(
        "request_id",
        *MESSAGE_ORDER,
        "status",
        "is_urgent",
        "submitted_at",
        "decided_at"
    )
    with_sla = with_deadline_columns(
        with_normalized_status(get_latest_messages(projected)), as_of, policy
    )
    return with_sla.select("request_id", "status", *SLA_COLUMNS)


def build_status_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's states, which the current-state table does not retain.

    A new version starts whenever status, urgency or denial reason differs from the previous message.
    """
    by_request = OrderedGroups(["request_id"], MESSAGE_ORDER)
    cleaned = with_normalized_status(_drop_null_request_ids(messages))
    states = cleaned.select(
        "request_id", *MESSAGE_ORDER, F.struct(*_STATE_COLUMNS).alias("state")
    )
    previous = F.col("previous")
    # Duplicate messages sort next to each other, so the same pass deduplicates them.
    with_change_flag = (
        by_request.before(
            by_request.prepare(states),
            previous=running_max(F.struct(*MESSAGE_ORDER, "state")),
        )
        .filter(~previous["update_id"].eqNullSafe(F.col("update_id")))
        .withColumn(
            "starts", (~previous["state"].eqNullSafe(F.col("state"))).cast("int")
        )
        .drop("previous")
    )
    with_version_count = by_request.before(
        with_change_flag, earlier_versions=total("starts")
    )
    with_next_start = by_request.after(
        with_version_count,
        next_start=running_min(F.when(F.col("starts") == 1, F.col("changed_at"))),
    )
    version_no = (
        (F.col("earlier_versions") + F.col("starts")).cast("int").alias("version_no")
    )
    return with_next_start.groupBy(
        "request_id",
        version_no,
        *[F.col("state")[name].alias(name) for name in _STATE_COLUMNS]
    ).agg(
        F.min("changed_at").alias("valid_from"),
        F.min("next_start").alias("valid_to"),
        F.min("next_start").isNull().alias("is_current"),
        F.count("*").alias("message_count"),
    )


def watch_list_changes(
    messages: DataFrame,
    before: datetime,
    after: datetime,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return requests that entered, left or changed status on the watch list between two refreshes.

    Each refresh uses only the messages received by that time, so the result matches what staff would have seen.
    """

    def sla_status_at(as_of: datetime) -> Column:
        age = hours_between("submitted_at", timestamp_ntz_literal(as_of))
        limit = policy.limit_hours()
        sla_status = F.when(
            is_pending(),
            open_sla_status(age >= limit, policy.is_approaching(age, limit)),
        ).otherwise("Closed")
        received = F.when(
            F.col("received_at") <= timestamp_ntz_literal(as_of),
            make_struct(order=F.struct(*MESSAGE_ORDER), label=sla_status),
        )
        return F.coalesce(F.max(received)["label"], F.lit("Unknown"))

    was_listed, is_listed = (
        F.col(name).isin(AT_RISK, BREACHED)
        for name in ("status_before", "status_after")
    )
    return (
        with_normalized_status(
            _drop_null_request_ids(messages).filter(
                F.col("received_at") <= timestamp_ntz_literal(max(before, after))
            )
        )
        .groupBy("request_id")
        .agg(
            sla_status_at(before).alias("status_before"),
            sla_status_at(after).alias("status_after"),
        )
        .filter(
            (F.col("status_before") != F.col("status_after")) & (was_listed | is_listed)
        )
        .withColumn(
            "change_type",
            F.when(~was_listed, "entered").when(~is_listed, "left").otherwise("moved"),
        )
    )
