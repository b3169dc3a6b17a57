"""Queries for scoring draft and pending requests and recommending actions.

Queries that need models accept a saved bundle's directory as ``models``. If it is omitted, they train those models.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from authpulse.ml import explaining, scoring
from authpulse.ml.bundle import Bundle
from authpulse.plans.scoring import (
    FORM_AUDIT,
    SCORED_FORMS,
    publish_form_audit,
    publish_scored_forms,
)
from authpulse.plans.training import publish_bundle
from authpulse.queries.inputs import AS_OF, Inputs, create_scratch_warehouse
from authpulse.sources.warehouse import Warehouse


def _get_model_warehouse(
    inputs: Inputs, models: str | None, approval: bool, reasons: bool
) -> Warehouse:
    if models:
        return Warehouse(inputs.spark, models)
    model_warehouse = create_scratch_warehouse(inputs.spark)
    publish_bundle(inputs.training_job().fit_bundle(approval, reasons), model_warehouse)
    return model_warehouse


def _load_or_fit_bundle(
    inputs: Inputs, models: str | None, approval: bool, reasons: bool
) -> Bundle:
    if models:
        return Bundle.load(Warehouse(inputs.spark, models).snapshot())
    return inputs.training_job().fit_bundle(approval, reasons)


def score_request_forms(
    spark: SparkSession, folder: str, models: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each draft request's summary, approval probability, verdict, top denial reason and suggested actions."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    model_warehouse = _get_model_warehouse(inputs, models, approval=True, reasons=True)
    publish_scored_forms(
        inputs.table("request_forms"),
        inputs.table("denial_reasons"),
        model_warehouse,
        warehouse,
        as_of,
    )
    return warehouse.read(SCORED_FORMS).drop(
        "verdict_message", "recommendation", "action_texts", "risks"
    )


def scoring_features(
    spark: SparkSession, folder: str, models: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the ten features for each draft request, using defaults for unknown payers and procedures."""
    inputs = Inputs(spark, folder)
    feature_space = _load_or_fit_bundle(
        inputs, models, approval=False, reasons=False
    ).space
    return feature_space.with_features(inputs.table("request_forms"), as_of).select(
        "form_id", "features.*"
    )


def top_denial_risks(
    spark: SparkSession, folder: str, models: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each draft request's three most likely denial reasons, with description, percentage and severity."""
    inputs = Inputs(spark, folder)
    bundle = _load_or_fit_bundle(inputs, models, approval=False, reasons=True)
    forms_df = bundle.space.with_features(inputs.table("request_forms"), as_of)
    return scoring.ranked_risks(
        scoring.with_denial_risks(forms_df, bundle, inputs.table("denial_reasons"))
    )


def audit_form_predictions(
    spark: SparkSession, folder: str, models: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each draft request's predicted verdict and top denial reason with the payer's actual decision."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    model_warehouse = _get_model_warehouse(inputs, models, approval=True, reasons=True)
    tables = map(inputs.table, ("request_forms", "request_updates", "denial_reasons"))
    publish_form_audit(*tables, model_warehouse, warehouse, as_of)
    return warehouse.read(FORM_AUDIT)


def explain_form_scores(
    spark: SparkSession, folder: str, models: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the feature contributions to each draft request's approval probability."""
    inputs = Inputs(spark, folder)
    model_warehouse = _get_model_warehouse(inputs, models, approval=True, reasons=False)
    return explaining.explain_forms(
        inputs.table("request_forms"), model_warehouse.snapshot(), as_of
    )


def rescore_pending_requests(
    spark: SparkSession, folder: str, models: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict each pending request's approval probability to replace the source system's unreliable score."""
    inputs = Inputs(spark, folder)
    return scoring.rescore_pending(
        inputs.requests,
        _load_or_fit_bundle(inputs, models, approval=True, reasons=False),
        as_of,
    )


def pending_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each pending request's stored approval score into percentages, a verdict and a recommendation."""
    inputs = Inputs(spark, folder)
    return scoring.pending_verdicts(inputs.requests, inputs.payers, inputs.procedures)


def suggested_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest pre-submission actions for each draft request, based on past denials for its payer and procedure."""
    inputs = Inputs(spark, folder)
    forms_df = inputs.table("request_forms")
    return scoring.suggested_actions(
        forms_df, inputs.requests, inputs.payers, inputs.procedures
    ).drop("action_text")
