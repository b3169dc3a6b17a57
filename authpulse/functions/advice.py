"""Recommendations for staff, based on a request's approval probability and most likely denial reason."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from authpulse.functions.deadlines import DEFAULT_POLICY, SlaPolicy
from authpulse.functions.text import map_code_to_label

LIKELY_APPROVAL = "likely_approval"
BORDERLINE = "borderline"
HIGH_DENIAL_RISK = "high_denial_risk"

# Message template for each verdict. The placeholders are the payer name and the procedure description.
VERDICT_MESSAGES = {
    LIKELY_APPROVAL: "High likelihood of approval. This request meets typical %s criteria for %s.",
    BORDERLINE: "Borderline case. %s may request additional documentation before approving %s.",
    HIGH_DENIAL_RISK: "High denial risk. %s frequently denies %s without step therapy or additional criteria.",
}
RECOMMENDATIONS = {
    LIKELY_APPROVAL: "Submit now — documentation looks strong.",
    BORDERLINE: "Consider strengthening clinical notes before submitting.",
    HIGH_DENIAL_RISK: "Review denial reasons below before submitting.",
}

# Recommended action for each denial reason that documentation can prevent.
REASON_ACTIONS = {
    "MEDICAL_NECESSITY": "physician_letter",
    "STEP_THERAPY": "treatment_history",
    "MISSING_DOCS": "labs_and_imaging",
}

# Display text for each action code.
ACTION_TEXTS = {
    "prior_records": "Attach the records of earlier treatment, conservative therapy included.",
    "physician_letter": "Add a physician's letter of medical necessity that gives the ICD-10 codes.",
    "treatment_history": "List each medication or treatment tried so far, with its outcome.",
    "labs_and_imaging": "Check that lab results, imaging reports and referral notes are enclosed.",
    "monitor_deadline": "This payer usually answers after the standard deadline: flag the request for monitoring.",
    "state_urgency": "The request is expedited: spell out the clinical urgency in the notes.",
    "proceed": "Nothing special is needed: go ahead and submit.",
}

# Exclusive lower bounds for high and medium denial risk, as integer percentages.
HIGH_RISK_ABOVE_PCT = 40
MEDIUM_RISK_ABOVE_PCT = 20


@dataclass(frozen=True)
class VerdictBands:
    """Minimum approval probabilities for the likely-approval and borderline verdicts."""

    likely_from: float = 0.70
    borderline_from: float = 0.47


DEFAULT_BANDS = VerdictBands()


def verdict(probability: Column, bands: VerdictBands = DEFAULT_BANDS) -> Column:
    """Map an approval probability to a verdict code."""
    return (
        F.when(probability >= bands.likely_from, LIKELY_APPROVAL)
        .when(probability >= bands.borderline_from, BORDERLINE)
        .when(probability.isNotNull(), HIGH_DENIAL_RISK)
    )


def verdict_message(verdict_code: Column, payer: Column, procedure: Column) -> Column:
    """Return the message explaining a verdict, or null if the payer or procedure is null."""
    messages = {
        code: F.format_string(template, payer, procedure)
        for code, template in VERDICT_MESSAGES.items()
    }
    return F.when(
        payer.isNotNull() & procedure.isNotNull(),
        map_code_to_label(verdict_code, messages),
    )


def risk_severity(risk_pct: Column) -> Column:
    """Classify a denial reason's integer risk percentage as 'high', 'medium' or 'low'."""
    return (
        F.when(risk_pct > HIGH_RISK_ABOVE_PCT, "high")
        .when(risk_pct > MEDIUM_RISK_ABOVE_PCT, "medium")
        .otherwise("low")
    )


def action_codes(top_reason: Column, policy: SlaPolicy = DEFAULT_POLICY) -> Column:
    """Return an ordered, non-empty array of actions to take before submitting.

    Reads ``high_denial_flag``, ``payer_avg_response_hrs`` and ``is_urgent``; null values trigger no action.
    """
    actions = F.array_compact(
        F.array(
            F.when(F.col("high_denial_flag"), "prior_records"),
            map_code_to_label(top_reason, REASON_ACTIONS),
            F.when(
                F.col("payer_avg_response_hrs") > policy.standard_hours,
                "monitor_deadline",
            ),
            F.when(F.col("is_urgent"), "state_urgency"),
        )
    )
    return F.when(F.size(actions) > 0, actions).otherwise(F.array(F.lit("proceed")))
