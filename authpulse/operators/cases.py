"""Resubmission and overlap analysis by case: the requests that share a patient, payer and procedure.

A self-join would be quadratic in the size of a case. These operators instead build an event timeline per case
and compute running minima and sums over it, which only costs a sort.
Most requests are unrelated to any other, so a cheap prefilter excludes them from the timeline.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from authpulse.functions.numbers import is_true
from authpulse.functions.records import explode_records, make_struct
from authpulse.functions.status import is_approved, is_decided, is_denied, is_pending
from authpulse.functions.times import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    seconds_between,
)
from authpulse.scaling.copies import (
    DUPLICATE_COUNT_COLUMN,
    deduplicate_with_counts,
    expand_copies,
)
from authpulse.scaling.crowding import with_prefilter_flag
from authpulse.scaling.running import OrderedGroups, running_min, total
from authpulse.scaling.scratch import materialize

CASE_KEYS = ("patient_id", "payer_id", "procedure_code")

_BY_CASE = OrderedGroups(CASE_KEYS, ["time", "event"])
_BY_REQUEST = OrderedGroups([*CASE_KEYS, "request_id"], ["time", "event"])

# Tie-break order for events in the same second, which makes "before" and "after" comparisons strict.
_SUBMITTED, _DENIED = range(2)
_CLOSES, _ARRIVES, _OPENS = range(3)

_MAX_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59)


def _build_event_timeline(
    requests: DataFrame, event_times: dict[int, Column]
) -> DataFrame:
    """Explode each request into one row per event, dropping events with a null timestamp."""
    events = explode_records(
        make_struct(event=event, time=time) for event, time in event_times.items()
    )
    return requests.select("*", events).dropna(subset=["time"])


def _min_over_other_requests(events: DataFrame, **values: Column) -> DataFrame:
    """Add the minimum of each value over later events in the same case that have a different request id.

    The first pass finds the running minimum and its request id. Where a row's value and that minimum come from
    different requests, the greater of the two is a runner-up candidate, and the second pass finds the smallest
    candidate. Rows with the same request id as the minimum use the runner-up instead.
    """
    request_id = F.col("request_id")
    min_entries = {name: F.col(f"{name}_leader") for name in values}
    entries = {
        name: F.when(value.isNotNull(), make_struct(value=value, owner=request_id))
        for name, value in values.items()
    }
    first_pass = _BY_CASE.after(
        events,
        **{f"{name}_leader": running_min(entry) for name, entry in entries.items()},
    )

    def get_runner_up(value: Column, min_entry: Column) -> Column:
        is_other_request = (
            value.isNotNull()
            & min_entry.isNotNull()
            & ~min_entry["owner"].eqNullSafe(request_id)
        )
        return F.when(is_other_request, F.greatest(value, min_entry["value"]))

    second_pass = _BY_CASE.after(
        first_pass,
        **{
            name: running_min(get_runner_up(values[name], min_entries[name]))
            for name in values
        },
    )
    return second_pass.withColumns(
        {
            name: F.when(
                min_entry["owner"].eqNullSafe(request_id), F.col(name)
            ).otherwise(min_entry["value"])
            for name, min_entry in min_entries.items()
        }
    ).drop(*[f"{name}_leader" for name in values])


def compute_resubmission_outcomes(
    requests: DataFrame, within_days: int = 30
) -> DataFrame:
    """Count total, resubmitted and later approved denials, with mean days to resubmit, per payer and denial reason.

    A resubmission is a request in the same case with a different id, submitted up to ``within_days`` after the denial.
    """
    cases = requests.dropna(subset=list(CASE_KEYS)).select(
        *CASE_KEYS,
        "request_id",
        "submitted_at",
        "denial_reason_code",
        is_approved().alias("approved"),
        F.when(is_denied(), F.col("decided_at")).alias("denied_at"),
    )

    def may_involve_resubmission(by_case: WindowSpec) -> Column:
        first_denied = F.min("denied_at").over(by_case)
        last_submitted = F.max("submitted_at").over(by_case)
        return is_true(
            (F.col("denied_at") < last_submitted)
            | (F.col("submitted_at") > first_denied)
        )

    is_candidate = F.col("may_matter")
    prefiltered = materialize(
        with_prefilter_flag(cases, CASE_KEYS, may_involve_resubmission).filter(
            is_candidate | F.isnotnull("denied_at")
        )
    )
    event_times = {_SUBMITTED: F.col("submitted_at"), _DENIED: F.col("denied_at")}
    events = _BY_CASE.prepare(
        _build_event_timeline(prefiltered.filter(is_candidate), event_times)
    )
    submitted_at = F.when(F.col("event") == _SUBMITTED, F.col("time"))
    with_follow_ups = _min_over_other_requests(
        events,
        next_sent=submitted_at,
        next_approved=F.when(F.col("approved"), submitted_at),
    )

    def days_until(follow_up_col: str) -> Column:
        days = seconds_between("denied_at", follow_up_col) / SECONDS_PER_DAY
        return F.when(days <= within_days, days)

    return (
        with_follow_ups.filter(F.col("event") == _DENIED)
        .unionByName(prefiltered.filter(~is_candidate), allowMissingColumns=True)
        .groupBy("payer_id", "denial_reason_code")
        .agg(
            F.count("*").alias("denials"),
            F.count(days_until("next_sent")).alias("resubmitted"),
            F.count(days_until("next_approved")).alias("later_approved"),
            F.avg(days_until("next_sent")).alias("mean_days_to_resubmit"),
        )
    )


def find_overlapping_requests(requests: DataFrame) -> DataFrame:
    """Return request rows submitted while other requests in the same case were still open, which risks a denial.

    ``open_before`` is the number of distinct ids among those other requests, and ``earliest_open_at`` is their
    earliest submission time.
    """
    output_cols = [
        "request_id",
        *CASE_KEYS,
        "submitted_at",
        "status",
        "denial_reason_code",
    ]
    submitted_at = F.col("submitted_at")
    event = F.col("event")
    closed_at = F.when(
        is_decided() & (F.col("decided_at") > submitted_at), F.col("decided_at")
    )
    cases = requests.dropna(subset=["request_id", *CASE_KEYS, "submitted_at"]).select(
        *output_cols,
        F.when(is_pending(), timestamp_ntz_literal(_MAX_TIMESTAMP))
        .otherwise(closed_at)
        .alias("open_until"),
    )

    def may_overlap(by_case: WindowSpec) -> Column:
        by_time = by_case.orderBy(submitted_at)
        max_prior_end = F.max("open_until").over(
            by_time.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (max_prior_end > submitted_at) | (
            F.lead(submitted_at).over(by_time) < F.col("open_until")
        )

    candidates = materialize(
        deduplicate_with_counts(
            with_prefilter_flag(cases, CASE_KEYS, may_overlap).filter("may_matter")
        )
    )
    opened_at = F.when(F.col("open_until").isNotNull(), submitted_at)
    events = _build_event_timeline(
        candidates,
        {_CLOSES: F.col("open_until"), _ARRIVES: submitted_at, _OPENS: opened_at},
    )

    # A request id may have several rows; the id is open while any of them is.
    open_delta = F.when(event == _OPENS, 1).when(event == _CLOSES, -1).otherwise(0)
    events = _BY_REQUEST.before(
        _BY_REQUEST.prepare(events), own_open_rows=total(open_delta)
    )
    was_open = (F.col("own_open_rows") > 0).cast("int")
    is_open = (F.col("own_open_rows") + open_delta > 0).cast("int")

    # Every open row has a later close event. Of the rows yet to close, the earliest submitted is open if any is.
    events = _BY_CASE.after(
        _BY_CASE.prepare(events), open_ids=total(was_open - is_open)
    )
    events = _min_over_other_requests(
        events, earliest_open_at=F.when(event == _CLOSES, submitted_at)
    )

    arrivals = events.filter(event == _ARRIVES).withColumn(
        "open_before", F.col("open_ids") - was_open
    )
    return expand_copies(
        arrivals.filter("open_before > 0").select(
            *output_cols, "open_before", "earliest_open_at", DUPLICATE_COUNT_COLUMN
        )
    )
