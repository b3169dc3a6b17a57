"""Batch-score draft requests with a saved model bundle and audit the predictions. No models are trained here."""

from datetime import datetime

from pyspark.sql import DataFrame

from authpulse.ml import auditing, scoring
from authpulse.ml.bundle import Bundle
from authpulse.operators.cases import CASE_KEYS
from authpulse.scaling.scratch import materialize, scratch_scope
from authpulse.sources.warehouse import Warehouse

SCORED_FORMS = "scored_forms"
FORM_RISKS = "form_risks"
FORM_AUDIT = "form_audit"
APPROVALS_BY_VERDICT = "audit_approvals_by_verdict"
PREDICTED_DENIALS = "audit_foreseen_denials"


@scratch_scope()
def publish_scored_forms(
    forms: DataFrame,
    reasons: DataFrame,
    models: Warehouse,
    warehouse: Warehouse,
    as_of: datetime | None = None,
) -> None:
    """Score every form and overwrite ``scored_forms``. ``reasons`` provides the denial risk descriptions."""
    warehouse.publish(
        SCORED_FORMS,
        scoring.score_forms(forms, Bundle.load(models.snapshot()), reasons, as_of),
    )


@scratch_scope()
def publish_form_audit(
    forms: DataFrame,
    messages: DataFrame,
    reasons: DataFrame,
    models: Warehouse,
    warehouse: Warehouse,
    as_of: datetime | None = None,
) -> None:
    """Publish each form's predicted and actual outcome, its top three risks with descriptions, and two audit reports."""
    bundle = Bundle.load(models.snapshot())
    drafts = forms.select("form_id", *CASE_KEYS, "is_urgent", "submitted_at")
    labeled = materialize(auditing.with_first_decision(drafts, messages))
    scored = materialize(
        scoring.with_denial_risks(
            scoring.score_approval(labeled, bundle, as_of), bundle, reasons
        )
    )
    with warehouse.release() as txn:
        txn.replace(FORM_RISKS, scoring.ranked_risks(scored))
        txn.replace(FORM_AUDIT, auditing.build_audit_rows(scored))
        txn.replace(
            APPROVALS_BY_VERDICT, auditing.approvals_by_verdict(txn.read(FORM_AUDIT))
        )
        txn.replace(
            PREDICTED_DENIALS, auditing.denial_reason_hit_rate(txn.read(FORM_AUDIT))
        )
