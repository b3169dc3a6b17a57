"""Request history analysis: authorization episodes, denial reversals and point-in-time decision counts.

These use running aggregates over time-ordered events, which avoids self-joining a key's requests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.functions.numbers import indicator, is_true, percent
from authpulse.functions.records import make_struct
from authpulse.functions.status import is_approved, is_decided, is_denied
from authpulse.functions.times import hours_between
from authpulse.operators.cases import CASE_KEYS
from authpulse.operators.messages import MESSAGE_ORDER
from authpulse.operators.staging import with_normalized_status
from authpulse.scaling.crowding import Crowding
from authpulse.scaling.running import (
    OrderedGroups,
    compute_exact_medians,
    running_max,
    total,
)
from authpulse.scaling.scratch import materialize

_ATTEMPTS_BY_CASE = OrderedGroups(CASE_KEYS, ["submitted_at", "request_id"])


def authorization_episodes(requests: DataFrame, gap_days: int = 30) -> DataFrame:
    """Sessionize each case's requests into episodes, with attempt counts and total time to approval.

    A new episode starts after more than ``gap_days`` without a request; an approval does not end one. An attempt is a
    distinct request ID. Approvals dated before their own submission are excluded from time to approval.
    """
    valid_requests = requests.dropna(subset=["request_id", *CASE_KEYS, "submitted_at"])
    skew = Crowding.measure(valid_requests, CASE_KEYS)
    unskewed, skewed = skew.divide(valid_requests)
    # Every step groups within a case, so all steps share one shuffle. Only skewed cases need to be split into slices.
    episodes = _sessionize_attempts(
        _aggregate_attempts(skew.deal(unskewed, CASE_KEYS)), gap_days
    )
    if not skew:
        return episodes
    return episodes.unionByName(
        _sessionize_attempts(
            _ATTEMPTS_BY_CASE.prepare(materialize(_aggregate_attempts(skewed))),
            gap_days,
        )
    )


def _aggregate_attempts(requests: DataFrame) -> DataFrame:
    approved_at = F.when(
        is_approved() & (F.col("decided_at") >= F.col("submitted_at")),
        F.col("decided_at"),
    )
    return requests.groupBy(*CASE_KEYS, "submitted_at", "request_id").agg(
        F.bool_or(is_denied()).alias("denied"),
        F.bool_or(is_true(is_approved())).alias("approved"),
        F.min(approved_at).alias("approved_at"),
    )


def _sessionize_attempts(attempts: DataFrame, gap_days: int) -> DataFrame:
    submitted_at = F.col("submitted_at")
    with_previous = _ATTEMPTS_BY_CASE.before(
        attempts, previous=running_max(submitted_at)
    )
    episode_start = F.when(
        ~is_true(hours_between("previous", submitted_at) <= 24 * gap_days), submitted_at
    )
    return (
        _ATTEMPTS_BY_CASE.before(with_previous, last_start=running_max(episode_start))
        .groupBy(
            *CASE_KEYS,
            F.coalesce(episode_start, "last_start").alias("started_at"),
            "request_id",
        )
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("submitted_at", "denied", "approved")
            ],
            F.min("approved_at").alias("approved_at"),
        )
        .groupBy(*CASE_KEYS, "started_at")
        .agg(
            F.max(submitted_at).alias("last_submitted_at"),
            F.count("*").alias("attempts"),
            F.count_if("denied").alias("denied_attempts"),
            F.bool_or("approved").alias("approved"),
            hours_between("started_at", F.min("approved_at")).alias(
                "hours_to_approval"
            ),
        )
    )


def denial_reversals(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each payer's ever-denied requests and those now approved, with the median time to overturn.

    A request is attributed to the payer of its first denial, in either the extract or a message. An approval with the
    same timestamp counts as a correction, and a later one as an overturn.
    """
    payer_id = F.col("payer_id")
    extract_denials = requests.filter(is_denied()).select(
        "request_id", "payer_id", "status", F.col("decided_at").alias("time")
    )
    updates = with_normalized_status(messages).select(
        "request_id", "payer_id", "status", *MESSAGE_ORDER
    )
    events = extract_denials.unionByName(
        updates.withColumn("time", F.col("changed_at")), allowMissingColumns=True
    )
    denial = make_struct(
        time=F.col("time"), no_payer=payer_id.isNull(), payer_id=payer_id
    )
    state = F.struct(*MESSAGE_ORDER, is_approved().alias("approved"))
    hours_to_reversal = F.when(
        F.col("latest.approved"), hours_between("first.time", "latest.changed_at")
    )
    histogram = materialize(
        events.dropna(subset=["request_id", "time"])
        .groupBy("request_id")
        .agg(
            F.min(F.when(is_denied(), denial)).alias("first"),
            F.max(state).alias("latest"),
        )
        .dropna(subset=["first"])
        .groupBy(
            F.struct("first.payer_id").alias("payer"), hours_to_reversal.alias("hours")
        )
        .count()
    )
    hours, count = F.col("hours"), F.col("count")
    totals = histogram.groupBy("payer").agg(
        F.sum(count).alias("denied_requests"),
        F.sum(count * indicator(hours == 0)).alias("corrected"),
        F.sum(count * indicator(hours > 0)).alias("overturned"),
    )
    return totals.join(
        compute_exact_medians(histogram.filter(hours > 0), ["payer"], "hours"),
        "payer",
        "left",
    ).select(
        "payer.payer_id",
        *totals.columns[1:],
        percent("overturned", "denied_requests").alias("overturn_rate_pct"),
        F.col("median").alias("median_hours_to_overturn"),
    )


def track_record_at_submission(requests: DataFrame) -> DataFrame:
    """Return each request with prior decision and denial counts for its provider and its payer-procedure pair.

    Only decisions made strictly before submission are counted, so the counts can be model features without leakage.
    A count is null if the submission time or one of its grouping keys is null.
    """
    is_valid_decision = is_decided() & (F.col("decided_at") >= F.col("submitted_at"))
    decisions = requests.filter(is_valid_decision)
    base_df = requests.select(
        "request_id", "provider_npi", "payer_id", "procedure_code", "submitted_at"
    )
    with_provider_counts = materialize(
        _with_prior_decision_counts(base_df, decisions, ["provider_npi"], "provider")
    )
    return _with_prior_decision_counts(
        with_provider_counts, decisions, ["payer_id", "procedure_code"], "pair"
    )


def _with_prior_decision_counts(
    requests: DataFrame, decisions: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    # Request rows have a null ``decision`` and nulls sort first, so they precede decisions with the same timestamp.
    events_by_key = OrderedGroups(keys, ["time", "decision"])
    event_cols = {
        "time": F.col("decided_at"),
        "decision": F.lit(1),
        "denial": indicator(is_denied()),
    }
    submissions = requests.withColumn("time", F.col("submitted_at"))
    events = submissions.unionByName(
        decisions.withColumns(event_cols).select(*keys, *event_cols),
        allowMissingColumns=True,
    )
    running_counts = events_by_key.before(
        events_by_key.prepare(events),
        decisions=total("decision"),
        denials=total("denial"),
    )
    has_keys_and_time = ~F.greatest(*map(F.isnull, [*keys, "time"]))
    features = [
        F.when(has_keys_and_time, F.col(metric)).alias(f"{prefix}_{metric}")
        for metric in ("decisions", "denials")
    ]
    return running_counts.filter(F.col("decision").isNull()).select(
        *requests.columns, *features
    )
