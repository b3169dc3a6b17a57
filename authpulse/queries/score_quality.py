"""Queries for evaluating the source system's stored approval score against outcomes and detecting feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authpulse.functions.advice import DEFAULT_BANDS
from authpulse.ml import evaluation
from authpulse.ml.evaluation import STORED_SCORE
from authpulse.queries.inputs import Inputs


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.stored_score_outcomes(Inputs(spark, folder).requests)


def score_classification_report(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_BANDS.borderline_from
) -> DataFrame:
    """Compute precision, recall, F1 and accuracy, treating scores of at least ``threshold`` as predicted approvals."""
    return evaluation.classification_report(
        _outcomes(spark, folder), F.col(STORED_SCORE) >= threshold
    )


def score_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored approval score, overall and per payer."""
    return evaluation.roc_auc_by_payer(_outcomes(spark, folder), STORED_SCORE)


def score_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report predicted approvals and misclassifications at each score threshold, to justify the verdict thresholds."""
    return evaluation.threshold_sweep(_outcomes(spark, folder), STORED_SCORE)


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the probability calibration of the stored score for each payer."""
    return evaluation.calibration(_outcomes(spark, folder), STORED_SCORE, ["payer_id"])


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the forms being scored and the decided requests used for training."""
    inputs = Inputs(spark, folder)
    return evaluation.feature_drift(inputs.requests, inputs.table("request_forms"))
