"""Out-of-sample evaluation of the approval random forest: k-fold cross-validation and time-based backtesting."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authpulse.functions.records import explode_records, make_struct
from authpulse.functions.times import timestamp_ntz_literal, month_start
from authpulse.ml.evaluation import roc_auc, roc_auc_from_counts
from authpulse.ml.features import FeatureSpace
from authpulse.ml.forest import ForestSettings, fit_forest, fit_forest_on_counts
from authpulse.ml.instances import count_examples, predict, with_probability
from authpulse.ml.splits import assign_folds
from authpulse.operators.denials import with_expected_denial_rate
from authpulse.scaling.copies import DUPLICATE_COUNT_COLUMN
from authpulse.scaling.scratch import materialize
from authpulse.scaling.threads import map_concurrently

# Limit concurrency because each forest caches its own bootstrap counts during training.
_CONCURRENT_FORESTS = 3


def cross_validate(
    examples: DataFrame,
    feature_space: FeatureSpace,
    settings: ForestSettings,
    depths: Sequence[int] = (4, 8),
    leaf_sizes: Sequence[int] = (20, 100),
    folds: int = 3,
) -> DataFrame:
    """Compute the cross-validated ROC AUC for each combination of depth and leaf size, using the same folds.

    ``is_best`` marks the highest mean AUC. Ties are broken in favour of the simpler forest.
    """
    example_counts = count_examples(
        feature_space.with_features(assign_folds(examples, folds, settings.seed)),
        "target",
        "fold",
    )
    approvals = F.sum(F.col("label") * F.col(DUPLICATE_COUNT_COLUMN))
    trial_grid = list(product(depths, leaf_sizes, range(folds)))

    def run_trial(params: tuple[int, int, int]) -> DataFrame:
        depth, leaf_size, fold = params
        # All trials share a single forest's MLlib row limit. Larger trials are trained directly from the counts.
        max_rows = settings.most_rows // len(trial_grid)
        trial_settings = replace(
            settings, max_depth=depth, min_leaf_rows=leaf_size, most_rows=max_rows
        )
        forest = fit_forest_on_counts(
            example_counts.filter(F.col("fold") != fold), trial_settings
        )
        return materialize(
            predict(example_counts.filter(F.col("fold") == fold), forest, "score")
            .groupBy(
                F.lit(depth).alias("max_depth"),
                F.lit(leaf_size).alias("min_leaf_rows"),
                "fold",
                "score",
            )
            .agg(
                approvals.alias("positives"),
                (F.sum(DUPLICATE_COUNT_COLUMN) - approvals).alias("negatives"),
            )
        )

    results = map_concurrently(
        example_counts.sparkSession, run_trial, trial_grid, _CONCURRENT_FORESTS
    )
    rank_window = Window.orderBy(
        F.desc_nulls_last("mean_auc"), "max_depth", F.desc("min_leaf_rows")
    )
    return (
        roc_auc_from_counts(
            reduce(DataFrame.unionByName, results),
            "score",
            ["max_depth", "min_leaf_rows", "fold"],
        )
        .groupBy("max_depth", "min_leaf_rows")
        .agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("scored_rows"),
            F.avg("roc_auc").alias("mean_auc"),
            F.min("roc_auc").alias("min_auc"),
            F.max("roc_auc").alias("max_auc"),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def split_by_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those submitted before the cutoff and those submitted at or after it."""
    is_before_cutoff = F.col("submitted_at") < timestamp_ntz_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def backtest(
    examples: DataFrame,
    feature_space: FeatureSpace,
    settings: ForestSettings,
    cutoff: datetime,
) -> DataFrame:
    """Fit a forest on rows before the cutoff and compare its monthly ROC AUC on the rest with the benchmark rule's."""
    train_df, test_df = split_by_time(feature_space.with_features(examples), cutoff)
    scored = with_probability(
        with_expected_denial_rate(test_df),
        fit_forest(train_df, "target", settings),
        "chance",
    )
    # Round so that floating-point error does not break ties between mathematically equal benchmark rates.
    score_structs = [
        make_struct(ranking="model", score=F.col("chance")),
        make_struct(ranking="benchmark", score=-F.round("expected_denial_rate", 6)),
    ]
    scores = scored.select(
        month_start("submitted_at").alias("submission_month"),
        "target",
        explode_records(score_structs),
    )
    return (
        roc_auc(scores, "score", ["submission_month", "ranking"])
        .groupBy("submission_month")
        .agg(
            F.max(F.col("positives") + F.col("negatives")).alias("scored_rows"),
            F.max("positives").alias("approved_rows"),
            F.max(F.when(F.col("ranking") == "model", F.col("roc_auc"))).alias(
                "model_auc"
            ),
            F.max(F.when(F.col("ranking") == "benchmark", F.col("roc_auc"))).alias(
                "benchmark_auc"
            ),
        )
        .orderBy("submission_month")
    )
