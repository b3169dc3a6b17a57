"""Training jobs. Each publishes its models and their test set reports as one bundle for scoring."""

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.numbers import indicator
from authpulse.ml import evaluation, features, splits
from authpulse.ml.bundle import Bundle
from authpulse.ml.features import FeatureSpace
from authpulse.ml.forest import ForestSettings, feature_importances, fit_forest
from authpulse.ml.instances import predict
from authpulse.ml.reasons import BoostingSettings, ReasonModel
from authpulse.ml.splits import is_held_out
from authpulse.ml.validation import split_by_time
from authpulse.scaling.copies import expand_copies
from authpulse.scaling.scratch import materialize
from authpulse.scaling.threads import run_concurrently
from authpulse.sources.warehouse import Transaction, Warehouse

APPROVAL_REPORT = "model_approval_report"
APPROVAL_AUC = "model_approval_roc_auc"
FEATURE_IMPORTANCES = "model_feature_importances"
REASON_ACCURACY = "model_reason_accuracy"
DROPPED_EXAMPLES = "model_dropped_examples"
TRAINING_SUMMARY = "model_training_summary"

# Class balancing is disabled for the breach model so that its output can be interpreted as a probability.
BREACH_FOREST_SETTINGS = ForestSettings(trees=60, features_per_split=6, balanced=False)

_RELOAD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrainingJob:
    """Staged inputs and settings for a training run. Examples and splits are computed lazily and cached."""

    requests: DataFrame
    payers: DataFrame
    procedures: DataFrame
    forest: ForestSettings = field(default_factory=ForestSettings)
    boosting: BoostingSettings = field(default_factory=BoostingSettings)
    test_share: float = splits.TEST_SHARE
    seed: int = splits.SEED

    @cached_property
    def examples(self) -> DataFrame:
        """Decided requests with no missing features. This narrow DataFrame is materialized once for all steps."""
        return materialize(
            features.training_examples(self.requests, self.payers, self.procedures)
        )

    @cached_property
    def dropped(self) -> DataFrame:
        """A single row counting the decided requests dropped for missing features."""
        return features.count_dropped_examples(
            self.requests, self.payers, self.procedures
        )

    @cached_property
    def space(self) -> FeatureSpace:
        """The feature encodings and lookups shared by all models in the run."""
        return FeatureSpace.fit(self.examples, self.payers, self.procedures)

    def split_examples(self) -> DataFrame:
        """Split all examples into train and test sets, stratified by the approval label."""
        return splits.train_test_split(
            self.examples, self.test_share, self.seed, stratify_by="target"
        )

    def split_denials(self) -> DataFrame:
        """Split the denied examples into train and test sets, independently of the denial reason."""
        denials = features.denied_examples(self.examples)
        return splits.train_test_split(
            denials, self.test_share, self.seed, round_up=True, ignoring=["reason_code"]
        )

    @cached_property
    def approval_split(self) -> DataFrame:
        """The result of ``split_examples``, materialized once for training, evaluation and reporting."""
        return materialize(self.split_examples())

    @cached_property
    def reason_split(self) -> DataFrame:
        """The result of ``split_denials``, materialized once for training, evaluation and reporting."""
        return materialize(self.split_denials())

    def fit_approval(self) -> RandomForestClassificationModel:
        """Fit the approval random forest on the training set."""
        return fit_forest(
            self._side(self.approval_split, ~is_held_out()), "target", self.forest
        )

    def fit_reasons(self) -> ReasonModel:
        """Fit the denial-reason model on the training set."""
        return ReasonModel.fit(
            self._side(self.reason_split, ~is_held_out()), self.boosting
        )

    def fit_bundle(self, approval: bool = True, reasons: bool = True) -> Bundle:
        """Fit the feature space, then fit the selected models concurrently."""
        feature_space = self.space
        models = run_concurrently(
            self.requests.sparkSession,
            lambda: self.fit_approval() if approval else None,
            lambda: self.fit_reasons() if reasons else None,
        )
        return Bundle(feature_space, *models)

    def held_out(self, split_df: DataFrame) -> DataFrame:
        """Return the test set of a split, with features added."""
        return self._side(split_df, is_held_out())

    def _side(self, split_df: DataFrame, condition: Column) -> DataFrame:
        return self.space.with_features(split_df.filter(condition))


def _predicted_label() -> Column:
    return indicator(F.col("approval_probability") > 0.5).alias("predicted")


def _predict_approvals(df: DataFrame, bundle: Bundle) -> DataFrame:
    return bundle.with_approval_probability(df).select("*", _predicted_label())


def _predict_reasons(df: DataFrame, bundle: Bundle) -> DataFrame:
    top_risk = F.col("risks")[0]
    return bundle.with_risks(df).withColumns(
        {
            "predicted_reason": top_risk["reason_code"],
            "reason_probability": top_risk["reason_probability"],
        }
    )


def _write_approval_reports(
    txn: Transaction, predictions: DataFrame, bundle: Bundle
) -> None:
    txn.replace(
        APPROVAL_REPORT,
        evaluation.classification_report(predictions, F.col("predicted") == 1),
    )
    txn.replace(APPROVAL_AUC, evaluation.roc_auc(predictions, "approval_probability"))
    txn.replace(
        FEATURE_IMPORTANCES, feature_importances(txn.spark, bundle.approval).coalesce(1)
    )


def _write_reason_reports(txn: Transaction, predictions: DataFrame) -> None:
    is_correct = indicator(F.col("predicted_reason") == F.col("reason_code"))
    txn.replace(
        REASON_ACCURACY,
        predictions.agg(
            F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
        ),
    )


def publish_bundle(bundle: Bundle, models: Warehouse) -> None:
    """Save fitted models for scoring, without evaluating them."""
    with models.release() as txn:
        bundle.save(txn)


def train_approval_model(job: TrainingJob, models: Warehouse) -> DataFrame:
    """Fit, evaluate and publish the approval model. Return its prediction for every example."""
    bundle = job.fit_bundle(reasons=False)
    output_columns = [
        "request_id",
        "payer_id",
        "procedure_code",
        "target",
        "split_name",
        "approval_probability",
        "predicted",
    ]
    predictions = materialize(
        _predict_approvals(job.space.with_features(job.approval_split), bundle).select(
            output_columns
        )
    )
    with models.release() as txn:
        bundle.save(txn)
        _write_approval_reports(txn, predictions.filter(is_held_out()), bundle)
    return predictions


def train_reason_model(job: TrainingJob, models: Warehouse) -> DataFrame:
    """Fit, evaluate and publish the denial-reason model. Return its prediction for every denial."""
    bundle = job.fit_bundle(approval=False)
    output_columns = [
        "request_id",
        "payer_id",
        "reason_code",
        "split_name",
        "predicted_reason",
        "reason_probability",
    ]
    predictions = materialize(
        _predict_reasons(job.space.with_features(job.reason_split), bundle).select(
            output_columns
        )
    )
    with models.release() as txn:
        bundle.save(txn)
        _write_reason_reports(txn, predictions.filter(is_held_out()))
    return predictions


def train_breach_model(
    job: TrainingJob,
    models: Warehouse,
    cutoff: datetime,
    settings: ForestSettings = BREACH_FOREST_SETTINGS,
) -> DataFrame:
    """Fit and publish an SLA breach model on requests submitted before ``cutoff``. Return predictions for later ones."""
    examples = features.training_examples(
        job.requests, job.payers, job.procedures, "sla_breach_flag"
    )
    labeled = examples.dropna(subset=["sla_breach_flag"]).withColumn(
        "breached", indicator("sla_breach_flag")
    )
    train_df, test_df = split_by_time(job.space.with_features(labeled), cutoff)
    bundle = Bundle(job.space, breach=fit_forest(train_df, "breached", settings))
    publish_bundle(bundle, models)
    scored = bundle.with_breach_probability(test_df)
    return scored.select(
        "request_id", "payer_id", "submitted_at", "breached", "breach_probability"
    )


def train_bundle(job: TrainingJob, models: Warehouse) -> DataFrame:
    """Fit the approval and denial-reason models and publish them as one bundle. Return one summary row per model.

    All reports are computed from the saved and reloaded bundle, so they describe the models that scoring will load.
    ``reload_mismatches`` counts the test rows where its predictions differ from those of the in-memory models.
    """
    fitted, spark = job.fit_bundle(), models.spark
    with models.release() as txn:
        fitted.save(txn)
        txn.replace(DROPPED_EXAMPLES, job.dropped)
        reloaded = Bundle.load(txn)
        drop_counts = txn.read(DROPPED_EXAMPLES).first()

        def evaluate_approval_model() -> DataFrame:
            predictions = _verify_reloaded_approval_model(job, fitted, reloaded)
            _write_approval_reports(txn, predictions, reloaded)
            metric = "roc_auc", txn.read(APPROVAL_AUC).first().roc_auc
            return _build_model_summary(
                "approval",
                job.approval_split,
                "target",
                drop_counts.dropped_rows,
                metric,
                predictions,
            )

        def evaluate_reason_model() -> DataFrame:
            predictions = _verify_reloaded_reason_model(job, fitted, reloaded)
            _write_reason_reports(txn, predictions)
            metric = "accuracy", txn.read(REASON_ACCURACY).first().accuracy
            return _build_model_summary(
                "reason",
                job.reason_split,
                "reason_code",
                drop_counts.dropped_denials,
                metric,
                predictions,
            )

        approval_summary, reason_summary = run_concurrently(
            spark, evaluate_approval_model, evaluate_reason_model
        )
        txn.replace(TRAINING_SUMMARY, approval_summary.unionByName(reason_summary))
    return models.read(TRAINING_SUMMARY)


def _verify_reloaded_approval_model(
    job: TrainingJob, fitted: Bundle, reloaded: Bundle
) -> DataFrame:
    groups = features.group_by_feature_inputs(
        job.approval_split.filter(is_held_out()), "target"
    )
    baseline = predict(fitted.space.with_features(groups), fitted.approval, "as_fitted")
    baseline = baseline.select(*groups.columns, "as_fitted")
    rescored = predict(
        reloaded.space.with_features(baseline),
        reloaded.approval,
        "approval_probability",
    )
    abs_diff = F.abs(F.col("approval_probability") - F.col("as_fitted"))
    return _explode_scored_groups(
        rescored.select(
            "labels",
            "approval_probability",
            _predicted_label(),
            abs_diff.alias("reload_gap"),
        )
    )


def _verify_reloaded_reason_model(
    job: TrainingJob, fitted: Bundle, reloaded: Bundle
) -> DataFrame:
    def compute_risk_diff(expected: Column, actual: Column) -> Column:
        abs_diff = F.abs(expected["reason_probability"] - actual["reason_probability"])
        return F.when(
            expected["reason_code"] == actual["reason_code"], abs_diff
        ).otherwise(1.0)

    groups = features.group_by_feature_inputs(
        job.reason_split.filter(is_held_out()), "reason_code"
    )
    baseline = fitted.reasons.rank_reasons(fitted.space.with_features(groups))
    baseline = baseline.select(*groups.columns, F.col("risks").alias("as_fitted"))
    rescored = reloaded.reasons.rank_reasons(reloaded.space.with_features(baseline))
    top_reason = F.col("risks")[0]["reason_code"]
    max_diff = F.array_max(F.zip_with("as_fitted", "risks", compute_risk_diff))
    return _explode_scored_groups(
        rescored.select(
            "labels", top_reason.alias("predicted_reason"), max_diff.alias("reload_gap")
        )
    )


def _explode_scored_groups(scored_groups: DataFrame) -> DataFrame:
    """Explode scored groups into one row per example, with its label and its group's scores."""
    return materialize(
        expand_copies(
            materialize(scored_groups).select("*", F.inline("labels")).drop("labels")
        )
    )


def _build_model_summary(
    name: str,
    split_df: DataFrame,
    label_column: str,
    dropped_rows: int,
    metric: tuple[str, float | None],
    predictions: DataFrame,
) -> DataFrame:
    metric_name, metric_value = metric
    mismatch_count = predictions.filter(F.col("reload_gap") > _RELOAD_TOLERANCE).count()
    return split_df.agg(
        F.lit(name).alias("model_name"),
        F.count("*").alias("usable_rows"),
        F.lit(dropped_rows).cast("long").alias("dropped_rows"),
        F.count_if(~is_held_out()).alias("train_rows"),
        F.count_if(is_held_out()).alias("test_rows"),
        F.count_distinct(label_column).cast("int").alias("classes"),
        F.lit(metric_name).alias("metric_name"),
        F.lit(metric_value).cast("double").alias("metric_value"),
        F.lit(mismatch_count).cast("long").alias("reload_mismatches"),
    )
