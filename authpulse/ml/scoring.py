"""Convert scores into staff-facing output: percentages, verdicts, denial risks, actions and a summary."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.functions import advice
from authpulse.functions.advice import DEFAULT_BANDS, VerdictBands
from authpulse.functions.deadlines import (
    DEFAULT_POLICY,
    SlaPolicy,
    is_at_risk_or_overdue,
    urgency_type,
)
from authpulse.functions.numbers import is_true, truncated_percent
from authpulse.functions.records import make_struct
from authpulse.functions.status import is_pending
from authpulse.functions.text import empty_as_null, map_code_to_label
from authpulse.ml.bundle import Bundle
from authpulse.ml.evaluation import STORED_SCORE
from authpulse.ml.instances import score_distinct_features
from authpulse.operators import denials
from authpulse.operators.enrichment import join_payers, join_procedures
from authpulse.scaling.joins import join_summary

TOP_RISKS = 3
VERDICT_COLUMNS = (
    "approval_pct",
    "denial_pct",
    "verdict",
    "verdict_message",
    "recommendation",
)


def with_verdict(
    df: DataFrame, score_col: str, bands: VerdictBands = DEFAULT_BANDS
) -> DataFrame:
    """Add the ``VERDICT_COLUMNS`` for an approval score. The input must include the payer and procedure columns.

    The two percentages are truncated independently, so they usually sum to 99.
    """
    verdict = F.col("verdict")
    return df.withColumn(
        "verdict", advice.verdict(F.col(score_col), bands)
    ).withColumns(
        {
            "approval_pct": truncated_percent(F.col(score_col)),
            "denial_pct": truncated_percent(1 - F.col(score_col)),
            "verdict_message": advice.verdict_message(
                verdict, F.col("payer_name"), F.col("procedure_description")
            ),
            "recommendation": map_code_to_label(verdict, advice.RECOMMENDATIONS),
        }
    )


def pending_verdicts(
    requests: DataFrame, payers: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Return the verdict for each pending request that has a score from the source system."""
    scored = requests.filter(is_pending() & F.col(STORED_SCORE).isNotNull())
    enriched = join_procedures(join_payers(scored, payers), procedures)
    return with_verdict(enriched, STORED_SCORE).select(
        "request_id", STORED_SCORE, *VERDICT_COLUMNS
    )


def score_approval(
    df: DataFrame, bundle: Bundle, as_of: datetime | None = None
) -> DataFrame:
    """Add features, ``approval_probability`` and the verdict to forms or requests. ``as_of`` fills missing timestamps."""
    scored = bundle.with_approval_probability(bundle.space.with_features(df, as_of))
    return with_verdict(scored, "approval_probability")


def rescore_pending(
    requests: DataFrame, bundle: Bundle, as_of: datetime | None = None
) -> DataFrame:
    """Predict the approval probability of every pending request, to use in place of the source system's score."""
    output_cols = [
        "request_id",
        "payer_id",
        "procedure_code",
        "is_urgent",
        "submitted_at",
    ]
    pending = requests.filter(is_pending()).select(
        *output_cols, is_true(is_at_risk_or_overdue()).alias("on_watch_list")
    )
    return score_approval(pending, bundle, as_of).select(
        *pending.columns, "approval_probability", "verdict"
    )


def with_denial_risks(
    df: DataFrame, bundle: Bundle, reasons: DataFrame, top_n: int = TOP_RISKS
) -> DataFrame:
    """Add ``risks``: the ``top_n`` most likely denial reasons in rank order, each with label, percentage and severity."""
    risk_pct = truncated_percent(F.col("reason_probability"))
    risk = make_struct(
        risk_rank=F.col("pos") + 1,
        **{
            name: F.col(name)
            for name in ("reason_code", "reason_label", "reason_probability")
        },
        risk_pct=risk_pct,
        severity=advice.risk_severity(risk_pct),
    )

    def build_top_risks(distinct_df: DataFrame) -> DataFrame:
        exploded = bundle.rank_reasons(distinct_df).select(
            "features", F.posexplode(F.slice("risks", 1, top_n))
        )
        labelled = denials.with_reason_label(
            exploded.select("features", "pos", "col.*"), reasons, "reason_code"
        )
        return labelled.groupBy("features").agg(
            F.sort_array(F.collect_list(risk)).alias("risks")
        )

    return score_distinct_features(df, build_top_risks)


def score_forms(
    forms: DataFrame,
    bundle: Bundle,
    reasons: DataFrame,
    as_of: datetime | None = None,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Score each draft request and return its summary, verdict, most likely denial reasons and actions."""
    scored = with_denial_risks(score_approval(forms, bundle, as_of), bundle, reasons)
    top_reason = F.col("risks")[0]["reason_code"]
    return scored.withColumn("codes", advice.action_codes(top_reason, policy)).select(
        "form_id",
        F.coalesce(
            empty_as_null("patient_name"), empty_as_null("patient_id"), F.lit("—")
        ).alias("patient_label"),
        "payer_name",
        F.concat("procedure_code", F.lit(" — "), "procedure_description").alias(
            "procedure_label"
        ),
        urgency_type().alias("urgency_type"),
        policy.limit_hours().alias("sla_limit_hours"),
        F.col("features.avg_response_hrs").alias("payer_response_hrs"),
        "approval_probability",
        *VERDICT_COLUMNS,
        top_reason.alias("top_reason"),
        F.array_join("codes", ",").alias("actions"),
        F.transform(
            "codes", lambda code: map_code_to_label(code, advice.ACTION_TEXTS)
        ).alias("action_texts"),
        "risks",
    )


def ranked_risks(scored_forms: DataFrame) -> DataFrame:
    """Explode the labelled ``risks`` of scored forms into one row per form and denial reason."""
    return scored_forms.select("form_id", F.inline_outer("risks"))


def suggested_actions(
    forms: DataFrame, requests: DataFrame, payers: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Return one row per form and action to take before submission. No model is required.

    The top denial reason is the most frequent one among historical denials for the same payer and procedure.
    """
    join_keys = ["payer_id", "procedure_code"]
    top_reasons = (
        denials.count_denials(requests, *join_keys, "denial_reason_code")
        .groupBy(*join_keys)
        .agg(denials.most_common_reason("denials").alias("top_reason"))
    )
    return (
        forms.select("form_id", *join_keys, "is_urgent")
        .transform(join_summary, top_reasons, join_keys)
        .transform(join_payers, payers)
        .transform(join_procedures, procedures)
        .select(
            "form_id",
            F.posexplode(advice.action_codes(F.col("top_reason"))),
            "top_reason",
        )
        .select(
            "form_id",
            (F.col("pos") + 1).alias("action_no"),
            F.col("col").alias("action_code"),
            "top_reason",
            map_code_to_label(F.col("col"), advice.ACTION_TEXTS).alias("action_text"),
        )
    )
