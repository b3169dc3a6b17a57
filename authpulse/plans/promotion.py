"""Retrain the approval model monthly, promoting a candidate only if it outperforms the serving version.

The serving version is the bundle at the root of the model directory, so scoring loads it like any other bundle.
Every candidate is also saved as a separate bundle under ``versions/<month>``.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame

from authpulse.functions.times import month_start
from authpulse.ml.bundle import APPROVAL_MODEL, Bundle
from authpulse.ml.evaluation import roc_auc
from authpulse.ml.features import FeatureSpace, training_examples
from authpulse.ml.forest import fit_forest
from authpulse.ml.validation import split_by_time
from authpulse.plans.training import TrainingJob, publish_bundle
from authpulse.scaling.scratch import materialize, scratch_scope
from authpulse.scaling.threads import run_concurrently
from authpulse.sources.tables import create_small_dataframe
from authpulse.sources.warehouse import Warehouse

REVIEWS = "approval_reviews"

_REVIEW_SCHEMA = (
    "review_month date, train_rows bigint, review_rows bigint, candidate_auc double, serving_auc double, "
    "promoted boolean, serving_version date"
)
_REVIEWED_MONTHS = "reviewed_months"
_SERVING_VERSION = "serving_version"


def get_candidate_warehouse(models: Warehouse, month: date) -> Warehouse:
    """Return the warehouse that stores a month's candidate model, whether or not it was promoted."""
    return Warehouse(models.spark, f"{models.root}/versions/{month:%Y-%m}")


@scratch_scope()
def review_month(job: TrainingJob, month: date, models: Warehouse) -> None:
    """Train a candidate on requests submitted before ``month`` and promote it if it improves ROC AUC on that month.

    The metrics and decision are appended to ``approval_reviews`` in the same transaction as the promotion, so a
    review is atomic and idempotent.
    """
    month, snapshot = date(month.year, month.month, 1), models.snapshot()
    if month.isoformat() in snapshot.notes.get(_REVIEWED_MONTHS, []):
        return
    # Drop request_id: the review never uses it, and it would be the widest column to read and write.
    examples = materialize(
        training_examples(job.requests, job.payers, job.procedures).drop("request_id")
    )
    train_df, _ = split_by_time(examples, datetime(month.year, month.month, 1))
    eval_df = examples.filter(month_start("submitted_at") == month)
    class_counts = dict(train_df.groupBy("target").count().collect())
    has_serving_model = APPROVAL_MODEL in snapshot

    candidate, serving_auc = run_concurrently(
        models.spark,
        lambda: (
            _fit_candidate(job, train_df, get_candidate_warehouse(models, month))
            if len(class_counts) == 2
            else None
        ),
        lambda: (
            _evaluate_roc_auc(Bundle.load(snapshot), eval_df)
            if has_serving_model
            else None
        ),
    )
    candidate_auc = _evaluate_roc_auc(candidate, eval_df) if candidate else None
    is_better = None not in (candidate_auc, serving_auc) and candidate_auc > serving_auc
    should_promote = candidate is not None and (is_better or not has_serving_model)

    with models.release() as txn:
        if should_promote:
            candidate.save(txn)
            txn.notes[_SERVING_VERSION] = month.isoformat()
        serving_version = (
            date.fromisoformat(txn.notes[_SERVING_VERSION])
            if _SERVING_VERSION in txn.notes
            else None
        )
        review = (
            month,
            sum(class_counts.values()),
            eval_df.count(),
            candidate_auc,
            serving_auc,
            should_promote,
            serving_version,
        )
        txn.append(
            REVIEWS, create_small_dataframe(models.spark, [review], _REVIEW_SCHEMA)
        )
        txn.notes.setdefault(_REVIEWED_MONTHS, []).append(month.isoformat())


def _fit_candidate(
    job: TrainingJob, examples: DataFrame, candidate_warehouse: Warehouse
) -> Bundle:
    feature_space = FeatureSpace.fit(examples, job.payers, job.procedures)
    candidate = Bundle(
        feature_space,
        approval=fit_forest(
            feature_space.with_features(examples), "target", job.forest
        ),
    )
    publish_bundle(candidate, candidate_warehouse)
    return candidate


def _evaluate_roc_auc(bundle: Bundle, examples: DataFrame) -> float | None:
    scored = bundle.with_approval_probability(bundle.space.with_features(examples))
    return roc_auc(scored, "approval_probability").first().roc_auc
