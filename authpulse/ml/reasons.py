"""Denial reason model: predicts the reason for a denial, given that a request is denied.

MLlib's gradient-boosted trees (GBT) only support binary classification, so each reason has a one-vs-rest model. The
models are fitted concurrently, and their probabilities are normalised to sum to 1. On large inputs they are trained
jointly, so that each pass over the denials is shared by all reasons.
"""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.numbers import indicator
from authpulse.functions.records import make_struct
from authpulse.ml.boosting import boost_together
from authpulse.ml.ensembles import predict_probabilities
from authpulse.ml.instances import (
    BINS,
    LEARNER_COLUMNS,
    as_instances,
    count_examples,
    feature_array,
    feature_names,
    score_distinct_features,
    task_count,
)
from authpulse.ml.splits import SEED
from authpulse.scaling.copies import DUPLICATE_COUNT_COLUMN
from authpulse.scaling.threads import map_concurrently
from authpulse.sources.warehouse import Transaction, Snapshot

# Boosting runs hundreds of short stages, so a task needs this many rows to justify its scheduling overhead.
_TASK_ROWS = 50_000

_CONCURRENT_ENSEMBLES = 12


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters and size limits for the per-reason GBT models.

    Reason codes are free text, so inputs with more than ``most_reasons`` distinct codes are rejected. Training uses
    every denial: MLlib handles up to ``most_rows`` distinct rows, and above that the models are trained jointly.
    """

    iterations: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    seed: int = SEED
    most_reasons: int = 64
    most_rows: int = 100_000


@dataclass(frozen=True)
class ReasonModel:
    """One-vs-rest classifier holding the sorted reason codes seen in training and a GBT model for each."""

    reasons: list[str]
    boosters: list[GBTClassificationModel]

    @classmethod
    def fit(cls, denials: DataFrame, settings: BoostingSettings) -> "ReasonModel":
        """Fit a model that predicts ``reason_code`` from ``features``.

        Boosting does not subsample, so duplicate rows can be collapsed into one weighted row.
        """
        spark = denials.sparkSession
        example_counts = count_examples(denials, "reason_code")
        label_counts = dict(
            example_counts.groupBy("label").count().take(settings.most_reasons + 1)
        )
        if not label_counts:
            raise ValueError(
                "cannot learn denial reasons: no denial has all ten features"
            )
        if len(label_counts) > settings.most_reasons:
            raise ValueError(
                f"cannot learn more than {settings.most_reasons} denial reasons; map the rare codes first"
            )

        def build_estimator() -> GBTClassifier:
            return GBTClassifier(
                **LEARNER_COLUMNS,
                maxIter=settings.iterations,
                maxDepth=settings.max_depth,
                stepSize=settings.learning_rate,
                maxBins=BINS,
                seed=settings.seed,
            )

        if sum(label_counts.values()) > settings.most_rows:
            return cls(
                sorted(label_counts),
                boost_together(example_counts, sorted(label_counts), build_estimator()),
            )
        num_tasks = task_count(spark, sum(label_counts.values()), _TASK_ROWS)

        def fit_one_vs_rest(reason: str) -> GBTClassificationModel:
            grouped = example_counts.groupBy(
                "features", indicator(F.col("label") == reason).alias("label")
            )
            return build_estimator().fit(
                as_instances(
                    grouped.agg(F.sum(DUPLICATE_COUNT_COLUMN).alias("weight")),
                    num_tasks,
                )
            )

        return cls(
            sorted(label_counts),
            map_concurrently(
                spark, fit_one_vs_rest, sorted(label_counts), _CONCURRENT_ENSEMBLES
            ),
        )

    @classmethod
    def load(cls, snapshot: Snapshot, name: str) -> "ReasonModel":
        """Load a model written by ``save``."""
        reasons, (folder,) = snapshot.notes[name], snapshot.folders(name)
        paths = [f"{folder}/{i}" for i in range(len(reasons))]
        return cls(
            reasons,
            map_concurrently(snapshot.spark, GBTClassificationModel.load, paths),
        )

    def save(self, transaction: Transaction, name: str) -> None:
        """Save the GBT models and their reason codes."""
        folder = transaction.artifact_folder(name)
        indices = range(len(self.reasons))
        map_concurrently(
            transaction.spark, lambda i: self.boosters[i].save(f"{folder}/{i}"), indices
        )
        transaction.notes[name] = self.reasons

    def with_risks(self, df: DataFrame) -> DataFrame:
        """Add ``risks``: every reason with its probability given a denial, in descending order of probability.

        The probabilities sum to 1. Ties are broken by reason code, descending.
        """
        return score_distinct_features(df, self.rank_reasons)

    def rank_reasons(self, df: DataFrame) -> DataFrame:
        """Add ``risks`` as in ``with_risks``, without a shuffle, to rows already deduplicated by features."""
        scored = df.withColumn(
            "_scores",
            predict_probabilities(self.boosters, feature_array(feature_names(df))),
        )
        candidates = [
            make_struct(score=F.col("_scores")[i], reason_code=reason)
            for i, reason in enumerate(self.reasons)
        ]
        ranked = scored.select(
            *df.columns, F.sort_array(F.array(*candidates), asc=False).alias("ranked")
        )
        score_sum = F.aggregate(
            "ranked.score", F.lit(0.0), lambda acc, score: acc + score
        )

        def normalize_score(candidate: Column) -> Column:
            return make_struct(
                reason_code=candidate["reason_code"],
                reason_probability=candidate["score"] / score_sum,
            )

        return ranked.select(
            *df.columns, F.transform("ranked", normalize_score).alias("risks")
        )
