"""Upsert status messages into raw requests, rewriting only the affected submission month partitions."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.functions.deadlines import DEFAULT_POLICY, SlaPolicy
from authpulse.functions.times import is_date_in, month_start
from authpulse.operators.messages import MESSAGE_ORDER, get_latest_messages
from authpulse.operators.sla import with_deadline_columns
from authpulse.scaling.joins import join_sifted
from authpulse.scaling.scratch import materialize
from authpulse.sources.schemas import REQUEST_COLUMNS, REQUEST_STATE_COLUMNS

MONTH_COLUMN = "submission_month"

# ``update_id`` identifies the message that wrote the row; ``merge_action`` is 'inserted', 'updated' or 'kept' (never upserted).
MERGEABLE_COLUMNS = (*REQUEST_COLUMNS, "merge_action", "update_id", MONTH_COLUMN)


def with_merge_metadata(raw_requests: DataFrame) -> DataFrame:
    """Add the metadata columns required for merging to a raw extract."""
    return raw_requests.select(
        *REQUEST_COLUMNS,
        F.lit("kept").alias("merge_action"),
        F.lit(None).cast("long").alias("update_id"),
        month_start("submitted_at").alias(MONTH_COLUMN),
    )


@dataclass(frozen=True)
class MergePlan:
    """The rows to upsert for a batch of messages, and the month partitions that gain or lose rows."""

    stored: DataFrame
    written: DataFrame
    months: list[date | None]

    def affected_rows(self) -> DataFrame:
        """Return all rows of the affected month partitions after the merge. Other partitions are not read."""
        affected = self.stored.filter(is_date_in(MONTH_COLUMN, self.months))
        updated_ids = self.written.filter(F.col("merge_action") == "updated").select(
            "request_id"
        )
        unchanged = join_sifted(affected, updated_ids, ["request_id"], "anti")
        return unchanged.unionByName(self.written)


def plan_merge(
    target: DataFrame,
    messages: DataFrame,
    as_of: datetime,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> MergePlan:
    """Plan the upsert of each request's latest message into a target table that has merge metadata.

    A message replaces all rows for its request, unless one of them is newer or was written by the same message.
    The new row has its SLA columns computed at ``as_of`` and inherits the highest score of the replaced rows.
    """
    latest_messages = materialize(
        get_latest_messages(messages.select(*REQUEST_STATE_COLUMNS, *MESSAGE_ORDER))
    )
    version = F.struct("created_at", "update_id")
    matched = (
        target.select(
            "request_id", "created_at", "update_id", "auto_approve_score", MONTH_COLUMN
        )
        .transform(
            join_sifted, latest_messages.select("request_id"), ["request_id"], "semi"
        )
        .groupBy("request_id")
        .agg(
            F.max(version).alias("stored_version"),
            F.max("auto_approve_score").alias("auto_approve_score"),
            # Wrap the month in a struct so collect_set does not drop nulls.
            F.collect_set(F.struct(MONTH_COLUMN)).alias("months_left"),
        )
    )
    is_new = F.col("stored_version").isNull()
    upserts = materialize(
        latest_messages.withColumnRenamed("changed_at", "created_at")
        .join(matched, "request_id", "left")
        .filter(is_new | (F.col("stored_version") < version))
        .transform(with_deadline_columns, as_of, policy)
        .withColumn("merge_action", F.when(is_new, "inserted").otherwise("updated"))
        .withColumn(MONTH_COLUMN, month_start("submitted_at"))
        .select(*MERGEABLE_COLUMNS, "months_left")
    )
    affected_months = (
        upserts.select(MONTH_COLUMN)
        .union(upserts.select(F.inline("months_left")))
        .distinct()
    )
    return MergePlan(
        target,
        upserts.drop("months_left"),
        [row[MONTH_COLUMN] for row in affected_months.collect()],
    )
