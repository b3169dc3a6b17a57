"""Threshold tests for verdicts, severities and suggested actions."""

from pyspark.sql import functions as F

from authpulse.functions import advice
from authpulse.functions.numbers import truncated_percent
from authpulse.ml import scoring
from authpulse.sources.tables import create_small_dataframe
from tests.comparing import values
from tests.samples import form, make_pending_request, make_request, staged, table


def test_verdict_lower_bounds_are_inclusive_and_percentages_are_truncated(spark):
    tables = staged(
        spark,
        *[
            make_pending_request(auto_approve_score=score)
            for score in (0.29, 0.4699, 0.47, 0.6999, 0.70)
        ]
    )
    verdicts = scoring.pending_verdicts(*tables[:3]).orderBy("auto_approve_score")
    assert values(verdicts, "approval_pct", "denial_pct", "verdict") == [
        (28, 71, "high_denial_risk"),
        (46, 53, "high_denial_risk"),
        (47, 53, "borderline"),
        (69, 30, "borderline"),
        (70, 30, "likely_approval"),
    ]


def test_severity_uses_truncated_percentage(spark):
    probabilities = create_small_dataframe(
        spark, [(0.209,), (0.215,), (0.409,), (0.415,)], "chance double"
    )
    severities = probabilities.select(
        advice.risk_severity(truncated_percent(F.col("chance"))).alias("severity")
    )
    assert values(severities, "severity") == ["low", "medium", "medium", "high"]


def test_suggests_up_to_four_ordered_actions_or_defaults_to_proceed(spark):
    high_risk_case = {"payer_id": "B", "procedure_code": "02", "is_urgent": True}
    tables = staged(
        spark,
        make_request(
            **high_risk_case, status="denied", denial_reason_code="STEP_THERAPY"
        ),
    )
    forms = table(
        spark,
        "request_forms",
        [form(1, **high_risk_case), form(2, payer_id="C"), {"form_id": 3}],
    )
    actions = scoring.suggested_actions(forms, *tables[:3]).orderBy(
        "form_id", "action_no"
    )
    assert values(actions, "form_id", "action_code") == [
        (1, "prior_records"),
        (1, "treatment_history"),
        (1, "monitor_deadline"),
        (1, "state_urgency"),
        (2, "proceed"),
        (3, "proceed"),
    ]
    assert all(values(actions, "action_text"))
