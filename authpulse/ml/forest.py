"""Random forests that predict a binary label, such as approval, from the ten model features."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authpulse.ml.features import FEATURES
from authpulse.ml.growing import TreeSettings, bin_examples, grow_trees, downcast_counts
from authpulse.ml.instances import (
    BINS,
    LEARNER_COLUMNS,
    as_instances,
    count_examples,
    task_count,
)
from authpulse.ml.splits import SEED
from authpulse.ml.tree_models import build_random_forest_model
from authpulse.scaling.copies import DUPLICATE_COUNT_COLUMN, expand_copies
from authpulse.scaling.scratch import scratch_scope
from authpulse.sources.tables import create_small_dataframe

# Each task sends statistics for every active node of every tree, so it needs this many rows to justify the overhead.
_TASK_ROWS = 4_000

# For each level, MLlib reads about 16 cached bytes per instance and tree. This limits each task to 400 MB.
_MAX_DRAWS_PER_TASK = 25_000_000

# Bootstrap counts are cached for all trees in a batch, at about four bytes per tree and feature row.
_TREES_PER_BATCH = 50


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. With ``balanced``, both classes have the same total weight.

    Training uses every labelled row. Up to ``most_rows``, MLlib trains on individual rows. Above that, the same kind
    of forest is trained from aggregated counts, with different random draws.
    """

    trees: int = 200
    max_depth: int = 8
    min_leaf_rows: int = 20
    features_per_split: int = 3
    balanced: bool = True
    seed: int = SEED
    most_rows: int = 5_000_000


def fit_forest(
    examples: DataFrame, label_col: str, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Fit a random forest that predicts the 0/1 ``label_col`` from ``features``."""
    return fit_forest_on_counts(count_examples(examples, label_col), settings)


def fit_forest_on_counts(
    counted: DataFrame, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Fit a random forest on the output of ``count_examples``, so that multiple fits can reuse the counts."""
    if not (
        class_counts := dict(
            counted.groupBy("label").agg(F.sum(DUPLICATE_COUNT_COLUMN)).collect()
        )
    ):
        raise ValueError("cannot fit a forest: no example has all ten features")
    mean_class_count = sum(class_counts.values()) / len(class_counts)
    class_weights = {
        label: mean_class_count / count if settings.balanced else 1.0
        for label, count in class_counts.items()
    }
    classifier = RandomForestClassifier(
        **LEARNER_COLUMNS,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(settings.features_per_split),
        maxBins=BINS,
        cacheNodeIds=True,
        seed=settings.seed,
    )
    if sum(class_counts.values()) > settings.most_rows:
        return _grow_forest(counted, class_weights, settings, classifier)

    class_weight = F.when(F.col("label") == 1, class_weights.get(1)).otherwise(
        class_weights.get(0)
    )
    # MLlib bases bootstrap sampling and leaf sizes on instances, not weights, so expand the counts back into rows.
    weighted = expand_copies(
        counted.select("features", "label", DUPLICATE_COUNT_COLUMN)
    ).withColumn("weight", class_weight)
    num_partitions = task_count(
        counted.sparkSession,
        sum(class_counts.values()),
        _TASK_ROWS,
        _MAX_DRAWS_PER_TASK // settings.trees,
    )
    # copy() drops the training summary, which references the session and cannot always be serialized to executors.
    return classifier.fit(as_instances(weighted, num_partitions)).copy()


@scratch_scope()
def _grow_forest(
    counted: DataFrame,
    class_weights: Mapping[int, float],
    settings: ForestSettings,
    learner: RandomForestClassifier,
) -> RandomForestClassificationModel:
    thresholds, blocks = bin_examples(counted, [0, 1])
    negative_weight, positive_weight = (
        class_weights.get(label, 0.0) for label in (0, 1)
    )
    stat_coefficients = [(1, negative_weight, 0), (1, positive_weight, positive_weight)]
    tree_settings = TreeSettings(
        settings.max_depth,
        settings.min_leaf_rows,
        len(thresholds),
        settings.features_per_split,
        stat_coefficients,
    )
    trees = []
    rng = np.random.default_rng(settings.seed % 2**64)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while batch_size := min(settings.trees - len(trees), _TREES_PER_BATCH):
            sampled_blocks = _bootstrap(
                blocks, batch_size, int(rng.integers(2**63))
            ).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                trees += grow_trees(
                    sampled_blocks,
                    lambda block: block[1],
                    batch_size,
                    tree_settings,
                    rng,
                )
            finally:
                sampled_blocks.unpersist()
    finally:
        blocks.unpersist()
    return build_random_forest_model(counted.sparkSession, learner, trees, thresholds)


def _bootstrap(blocks: RDD, num_trees: int, seed: int) -> RDD:
    """Draw Poisson bootstrap counts per tree. One Poisson(n) draw replaces the Poisson(1) draws of n duplicate rows."""

    def sample_partition(
        partition_id: int, partition: Iterable[tuple]
    ) -> Iterator[tuple]:
        rng = np.random.default_rng([seed, partition_id])
        for encoded, counts in partition:
            yield encoded, [
                downcast_counts(rng.poisson(counts)) for _ in range(num_trees)
            ]

    return blocks.mapPartitionsWithIndex(sample_partition)


def feature_importances(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> DataFrame:
    """Return each feature's normalized Gini importance, in descending order."""
    importances = zip(
        FEATURES,
        range(1, len(FEATURES) + 1),
        forest.featureImportances.toArray().tolist(),
        strict=True,
    )
    ranked = sorted(importances, key=lambda row: -row[2])
    return create_small_dataframe(
        spark,
        [(*row, rank) for rank, row in enumerate(ranked, start=1)],
        "feature_name string, feature_position int, importance double, importance_rank int",
    )
