"""Score draft requests as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from authpulse.functions.deadlines import DEFAULT_POLICY, SlaPolicy
from authpulse.ml.bundle import Bundle
from authpulse.ml.scoring import score_approval
from authpulse.sources.warehouse import Transaction, Warehouse
from authpulse.streaming.runner import publish_batches

FORM_SCORES = "form_scores"


def start_form_scoring(
    forms: DataFrame,
    bundle: Bundle,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    as_of: datetime | None = None,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append each form's approval probability and verdict to ``form_scores``.

    The query only runs inference with the given model bundle. Restart it to use a newer bundle.
    """

    def score_batch(release: Transaction, batch: DataFrame) -> None:
        scores = score_approval(batch, bundle, as_of).select(
            "form_id",
            "payer_id",
            "procedure_code",
            policy.limit_hours().alias("sla_limit_hours"),
            "approval_probability",
            "approval_pct",
            "denial_pct",
            "verdict",
        )
        release.append(FORM_SCORES, scores)

    scoring_inputs = forms.select(
        "form_id", "payer_id", "procedure_code", "is_urgent", "submitted_at"
    )
    return publish_batches(
        scoring_inputs, warehouse, "form_scoring", score_batch, trigger_interval
    )
