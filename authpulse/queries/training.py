"""Queries for training data preparation, model training and evaluation."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from authpulse.ml import forest, splits, validation
from authpulse.ml.bundle import Bundle
from authpulse.ml.features import FeatureSpace
from authpulse.plans import promotion, training
from authpulse.queries.inputs import Inputs, create_scratch_warehouse

# For out-of-time validation, models are trained on requests submitted before this cutoff.
CUTOFF = datetime(2025, 1, 1)

REVIEW_MONTHS = (date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten features and approval label of decided requests; ``dropped_training_rows`` counts exclusions."""
    job = Inputs(spark, folder).training_job()
    return job.space.with_features(job.examples).select(
        "request_id", "features.*", "target"
    )


def dropped_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the decided requests excluded from training, by missing field."""
    return Inputs(spark, folder).training_job().dropped


def category_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four categorical encodings, as saved for scoring."""
    model_warehouse = create_scratch_warehouse(spark)
    training.publish_bundle(
        Bundle(Inputs(spark, folder).training_job().space), model_warehouse
    )
    return FeatureSpace.load(model_warehouse.snapshot()).encodings


def label_balance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class distribution of the approval label and the class weights that balance it."""
    return splits.label_balance(Inputs(spark, folder).training_job().examples)


def stratified_split(
    spark: SparkSession,
    folder: str,
    test_share: float = splits.TEST_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Return a reproducible random train/test split, stratified by the approval label."""
    job = Inputs(spark, folder).training_job(test_share=test_share, seed=seed)
    return job.split_examples().select(
        "request_id", "submitted_at", "target", "split_name"
    )


def reason_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labeled denials for the denial-reason model, with their train/test split assignments."""
    job = Inputs(spark, folder).training_job()
    return job.space.with_encoded_reason(job.split_denials()).select(
        "request_id",
        "payer_id",
        "procedure_code",
        "reason_code",
        "reason_encoded",
        "split_name",
    )


def train_approval_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the random forest approval model and return its predictions on the training and test sets."""
    return training.train_approval_model(
        Inputs(spark, folder).training_job(), create_scratch_warehouse(spark)
    )


def train_reason_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the denial-reason model and return its predictions on the training and test sets."""
    return training.train_reason_model(
        Inputs(spark, folder).training_job(), create_scratch_warehouse(spark)
    )


def train_model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model bundle, returning used and dropped row counts and test metrics for both models."""
    return training.train_bundle(
        Inputs(spark, folder).training_job(), create_scratch_warehouse(spark)
    )


def approval_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the importance of each of the approval model's ten features."""
    return forest.feature_importances(
        spark, Inputs(spark, folder).training_job().fit_approval()
    )


def tune_approval_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approval model's cross-validated ROC AUC for each tree depth and leaf size, flagging the best."""
    job = Inputs(spark, folder).training_job()
    return validation.cross_validate(job.examples, job.space, job.forest)


def backtest_approval_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train the approval model on data before ``cutoff`` and compare it with the baseline rule on later months."""
    job = Inputs(spark, folder).training_job()
    return validation.backtest(job.examples, job.space, job.forest, cutoff)


def breach_risk_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the SLA breach probability, as of submission, for each request from ``cutoff`` onward."""
    return training.train_breach_model(
        Inputs(spark, folder).training_job(), create_scratch_warehouse(spark), cutoff
    )


def promote_approval_model(
    spark: SparkSession, folder: str, months: Sequence[date] = REVIEW_MONTHS
) -> DataFrame:
    """Run monthly champion/challenger reviews of the approval model and report which model serves after each."""
    job = Inputs(spark, folder).training_job()
    model_warehouse = create_scratch_warehouse(spark)
    for month in months:
        promotion.review_month(job, month, model_warehouse)
    return model_warehouse.read(promotion.REVIEWS).orderBy("review_month")
