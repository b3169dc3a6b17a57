"""Compare predictions for draft requests with the decisions that payers later made."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.functions.numbers import indicator
from authpulse.functions.records import make_struct
from authpulse.functions.status import APPROVED, DENIED, is_decided, is_denied
from authpulse.functions.times import hours_between
from authpulse.ml.features import UNKNOWN_REASON
from authpulse.operators.cases import CASE_KEYS
from authpulse.operators.staging import with_normalized_status
from authpulse.scaling.running import OrderedGroups, running_min


def with_first_decision(
    forms: DataFrame, messages: DataFrame, within_days: int = 14
) -> DataFrame:
    """Add ``answer_update_id``, ``outcome`` and ``actual_reason`` from the first decision on each form's case.

    The decision must occur at submission or up to ``within_days`` later; ties go to the highest ``update_id``. This
    as-of join uses a running minimum over the case's timeline, so a hot key costs a sort rather than a pairwise join.
    """
    decision = make_struct(
        time=F.col("changed_at"),
        last_first=F.bitwise_not("update_id"),
        answer_update_id=F.col("update_id"),
        outcome=F.col("status"),
        actual_reason=F.when(
            is_denied(), F.coalesce("denial_reason_code", F.lit(UNKNOWN_REASON))
        ),
    )
    decided_df = (
        with_normalized_status(messages)
        .filter(is_decided() & (F.col("patient_id") != ""))
        .dropna(subset=list(CASE_KEYS))
    )
    decisions_df = decided_df.select(
        *CASE_KEYS, F.col("changed_at").alias("time"), decision.alias("answer")
    )
    timeline_df = forms.withColumn("time", F.col("submitted_at")).unionByName(
        decisions_df, allowMissingColumns=True
    )
    # Forms have a null ``answer`` and nulls sort first, so a form precedes decisions made in the same second.
    case_window = OrderedGroups(CASE_KEYS, ["time", "answer"])
    enriched_df = case_window.after(
        case_window.prepare(timeline_df), next=running_min("answer")
    ).filter(F.col("answer").isNull())
    matched_decision = F.when(
        hours_between("submitted_at", "next.time") <= 24 * within_days, F.col("next")
    )
    decision_cols = [
        matched_decision[name].alias(name)
        for name in ("answer_update_id", "outcome", "actual_reason")
    ]
    return enriched_df.select(*forms.columns, *decision_cols)


def build_audit_rows(scored_forms: DataFrame) -> DataFrame:
    """Return the prediction, the decision and the predicted rank of the actual denial reason for each scored form."""
    top_risk = F.get("risks", 0)
    rank = F.nullifzero(
        F.array_position("risks.reason_code", F.col("actual_reason"))
    ).cast("int")
    return scored_forms.select(
        "form_id",
        "approval_probability",
        "verdict",
        top_risk["reason_code"].alias("top_reason"),
        *[
            top_risk[name].alias(name)
            for name in ("reason_label", "risk_pct", "severity")
        ],
        "answer_update_id",
        "outcome",
        "actual_reason",
        rank.alias("actual_reason_rank"),
    )


def approvals_by_verdict(audit: DataFrame) -> DataFrame:
    """Return, per verdict, the form count, the number of decided forms and their approval rate."""
    return audit.groupBy("verdict").agg(
        F.count("*").alias("forms"),
        F.count("outcome").alias("answered"),
        F.avg((F.col("outcome") == APPROVED).cast("int")).alias("approved_share"),
    )


def denial_reason_hit_rate(audit: DataFrame) -> DataFrame:
    """Return one row with the number of denied forms and the share whose reason was among the predicted risks."""
    hit_rate = F.avg(indicator(F.isnotnull("actual_reason_rank"))).alias(
        "foreseen_share"
    )
    return audit.filter(F.col("outcome") == DENIED).agg(
        F.count("*").alias("denied"), hit_rate
    )
