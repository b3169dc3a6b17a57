"""Prepare training instances for MLlib's tree estimators and predict class probabilities.

Features are derived from payer, procedure, urgency and hour of week, so the lookup tables bound the number of
distinct feature rows. Examples are therefore deduplicated with counts first, and all training uses those counts.
Scoring benefits in the same way: traversing hundreds of trees costs far more than a join, so it runs once per
distinct feature row.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authpulse.scaling.copies import DUPLICATE_COUNT_COLUMN, deduplicate_with_counts
from authpulse.scaling.joins import join_summary
from authpulse.scaling.scratch import checkpoint, materialize

LEARNER_COLUMNS = {"featuresCol": "vector", "labelCol": "label", "weightCol": "weight"}

# Large enough to give each payer its own bin.
BINS = 64

# At a few hundred cached bytes per row, this limits each task to about 100 MB.
_MAX_INSTANCES_PER_TASK = 500_000


def feature_names(df: DataFrame) -> list[str]:
    """Return the field names of the ``features`` struct, in vector order."""
    return df.schema["features"].dataType.names


def feature_array(names: Sequence[str]) -> Column:
    """Return the given fields of the ``features`` struct as an array of doubles."""
    return F.array(*[f"features.{name}" for name in names]).cast("array<double>")


def _feature_vector(df: DataFrame) -> Column:
    names = feature_names(df)
    return array_to_vector(feature_array(names)).alias(
        "vector", metadata={"ml_attr": {"num_attrs": len(names)}}
    )


def count_examples(examples: DataFrame, label_col: str, *by: str) -> DataFrame:
    """Return distinct ``features`` and ``label`` pairs with their counts in ``copies``, optionally per group."""
    example_counts = materialize(
        deduplicate_with_counts(
            examples.select(*by, "features.*", F.col(label_col).alias("label"))
        )
    )
    return example_counts.select(
        *by,
        F.struct(*feature_names(examples)).alias("features"),
        "label",
        DUPLICATE_COUNT_COLUMN,
    )


def task_count(
    spark: SparkSession,
    num_instances: int,
    min_per_task: int,
    max_per_task: int = _MAX_INSTANCES_PER_TASK,
) -> int:
    """Return the default parallelism, lowered if tasks would get too few instances and raised if too many."""
    preferred_tasks = min(
        math.ceil(num_instances / min_per_task), spark.sparkContext.defaultParallelism
    )
    return max(preferred_tasks, math.ceil(num_instances / max_per_task))


def as_instances(weighted: DataFrame, num_partitions: int) -> DataFrame:
    """Build labelled vectors in a deterministic order, so that a retried task draws the same random numbers for them."""
    # Salt with the input partition ID to spread out duplicates of a very common feature row.
    ordered = weighted.repartition(
        num_partitions, "features", F.spark_partition_id()
    ).sortWithinPartitions("features", "label")
    label = (
        F.col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    return checkpoint(
        ordered.select(_feature_vector(weighted), label, F.col("weight").cast("double"))
    )


def predict(
    df: DataFrame, model: ProbabilisticClassificationModel, output_col: str
) -> DataFrame:
    """Add a binary classifier's positive-class probability, running the model on every row."""
    scored = model.transform(df.select("*", _feature_vector(df)))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def score_distinct_features(
    df: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``score_fn`` to the distinct ``features`` and join the new columns back to ``df``."""
    # Set the partition count explicitly: AQE coalesces by size, and this data is small but expensive to process.
    distinct_features = (
        df.select("features.*").distinct().select(F.struct("*").alias("features"))
    )
    repartitioned = distinct_features.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "features"
    )
    # Sort so that consecutive rows follow similar decision paths, which improves CPU cache locality.
    scores = score_fn(repartitioned.sortWithinPartitions("features"))
    return join_summary(df, scores, ["features"]).select(
        *df.columns, *scores.drop("features").columns
    )


def with_probability(
    df: DataFrame, model: ProbabilisticClassificationModel, output_col: str
) -> DataFrame:
    """Add a binary classifier's positive-class probability, scoring each distinct ``features`` value once."""
    return score_distinct_features(
        df, lambda distinct_features: predict(distinct_features, model, output_col)
    )
