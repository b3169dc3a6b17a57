"""Join draft requests to subsequent payer decisions so that predictions can be evaluated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authpulse.functions.status import is_decided
from authpulse.functions.times import hours_between
from authpulse.operators.cases import CASE_KEYS
from authpulse.operators.staging import with_normalized_status
from authpulse.scaling.joins import join_many_to_many
from authpulse.sources.warehouse import Transaction, Warehouse
from authpulse.streaming.history import append_new_rows, build_time_range_filter
from authpulse.streaming.runner import publish_batches

FORM_OUTCOMES = "form_outcomes"

_SEEN_FORMS = "seen_forms"
_SEEN_DECISIONS = "seen_answers"
_FORM_COLUMNS = ("form_id", *CASE_KEYS, "submitted_at")
_DECISION_COLUMNS = ("update_id", *CASE_KEYS, "request_id", "status", "changed_at")


def start_form_outcomes(
    forms: DataFrame,
    messages: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    within_days: int = 14,
) -> StreamingQuery:
    """Join each form to decisions on its case up to ``within_days`` later, and append the pairs to ``form_outcomes``.

    A pair is emitted as soon as both sides have arrived, regardless of arrival order or lateness.
    """
    decisions = (
        with_normalized_status(messages).filter(is_decided()).select(*_DECISION_COLUMNS)
    )
    dated_forms = forms.dropna(subset=["submitted_at"]).select(*_FORM_COLUMNS)
    events = dated_forms.unionByName(decisions, allowMissingColumns=True).dropna(
        subset=list(CASE_KEYS)
    )
    join_interval = timedelta(days=within_days)

    def join_batch(release: Transaction, batch: DataFrame) -> None:
        stored_forms = release.read(_SEEN_FORMS) if _SEEN_FORMS in release else None
        new_forms = release.append(
            _SEEN_FORMS, batch.dropna(subset=["form_id"]).select(*_FORM_COLUMNS)
        )
        new_decisions = batch.dropna(subset=["update_id"]).select(*_DECISION_COLUMNS)
        new_decisions = append_new_rows(
            release, _SEEN_DECISIONS, new_decisions, "update_id", "changed_at"
        )

        candidate_decisions = release.read(_SEEN_DECISIONS).filter(
            build_time_range_filter(
                "changed_at", new_forms, "submitted_at", ahead=join_interval
            )
        )
        pairs = _join_within_interval(
            candidate_decisions,
            "changed_at",
            new_forms,
            "submitted_at",
            1,
            join_interval,
        )
        if stored_forms is not None:
            stored_forms = stored_forms.filter(
                build_time_range_filter(
                    "submitted_at", new_decisions, "changed_at", back=join_interval
                )
            )
            pairs = pairs.union(
                _join_within_interval(
                    stored_forms,
                    "submitted_at",
                    new_decisions,
                    "changed_at",
                    -1,
                    join_interval,
                )
            )
        release.append(FORM_OUTCOMES, pairs)

    return publish_batches(
        events.filter(F.col("patient_id") != ""),
        warehouse,
        "form_outcomes",
        join_batch,
        trigger_interval,
    )


def _join_within_interval(
    stored_rows: DataFrame,
    stored_time_column: str,
    new_rows: DataFrame,
    new_time_column: str,
    bucket_offset: int,
    interval: timedelta,
) -> DataFrame:
    """Range-join stored decisions to new forms, or stored forms to new decisions.

    Time is split into buckets of length ``interval``, so a match is in the new row's bucket or ``bucket_offset`` away.
    Adding the bucket to the join key avoids comparing rows of a long-running case that are far apart in time.
    """

    def time_bucket(time_column: str) -> Column:
        return F.floor(F.unix_date(F.to_date(time_column)) / interval.days)

    exploded = new_rows.withColumn(
        "period",
        F.explode(
            F.array(
                time_bucket(new_time_column),
                time_bucket(new_time_column) + bucket_offset,
            )
        ),
    )
    candidates = join_many_to_many(
        stored_rows.withColumn("period", time_bucket(stored_time_column)),
        exploded,
        [*CASE_KEYS, "period"],
    )
    return candidates.filter(
        F.col("changed_at").between(
            F.col("submitted_at"), F.col("submitted_at") + F.lit(interval)
        )
    ).select(
        "form_id",
        "update_id",
        "request_id",
        "status",
        hours_between("submitted_at", "changed_at").alias("hours_to_answer"),
    )
