"""Per-feature contributions to the approval random forest's predictions.

Along a tree's decision path, each split changes the approval probability, and that change is attributed to the
split feature. Averaged over the trees, a form's contributions and the forest's baseline sum exactly to its
approval probability.
"""

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authpulse.functions.records import make_struct
from authpulse.ml.bundle import APPROVAL_MODEL
from authpulse.ml.features import FEATURES, FeatureSpace
from authpulse.ml.instances import feature_array, score_distinct_features
from authpulse.sources.warehouse import Snapshot


def _read_trees(spark: SparkSession, model_path: str) -> list[dict[str, np.ndarray]]:
    """Load a saved forest as arrays indexed by node ID. Its size is bounded by hyperparameters, not data volume."""
    weights = F.col("nodeData.impurityStats")
    nodes = spark.read.parquet(f"{model_path}/data").select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.coalesce(F.try_divide(weights[1], weights[0] + weights[1]), F.lit(0.0)).alias(
            "share"
        ),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.coalesce(
            F.get("nodeData.split.leftCategoriesOrThreshold", 0), F.lit(0.0)
        ).alias("threshold"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
    )
    trees = nodes.toArrow().to_pandas().sort_values("node").groupby("tree")
    return [
        {column: tree[column].to_numpy() for column in nodes.columns}
        for _, tree in trees
    ]


def explain_forms(
    forms: DataFrame, models: Snapshot, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per form and feature, with the feature's contribution to the saved forest's score.

    ``influence_rank`` is 1 for the feature with the largest absolute contribution.
    """
    spark = forms.sparkSession
    trees = _read_trees(spark, models.folders(APPROVAL_MODEL)[0])
    baseline = float(np.mean([tree["share"][0] for tree in trees]))
    broadcast_trees = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("array<double>")
    def compute_contributions(vectors: pd.Series) -> pd.Series:
        values = np.stack(vectors)
        contributions = np.zeros_like(values)
        for tree in broadcast_trees.value:
            rows = np.arange(len(values))
            nodes = np.zeros(len(values), dtype=int)
            while (is_internal := tree["left"][nodes] >= 0).any():
                rows = rows[is_internal]
                nodes = nodes[is_internal]
                features = tree["feature"][nodes]
                goes_left = values[rows, features] <= tree["threshold"][nodes]
                children = np.where(
                    goes_left, tree["left"][nodes], tree["right"][nodes]
                )
                contributions[rows, features] += (
                    tree["share"][children] - tree["share"][nodes]
                )
                nodes = children
        return pd.Series(list(contributions / len(broadcast_trees.value)))

    featurized = FeatureSpace.load(models).with_features(forms, as_of)
    explained = score_distinct_features(
        featurized,
        lambda df: df.withColumn(
            "moves", compute_contributions(feature_array(FEATURES))
        ),
    )
    contributions = [F.col("moves")[i] for i in range(len(FEATURES))]
    feature_values = [F.col("features")[name].cast("double") for name in FEATURES]
    contribution_structs = [
        make_struct(
            order=-F.abs(contribution),
            feature_name=name,
            feature_value=value,
            contribution=contribution,
        )
        for name, value, contribution in zip(
            FEATURES, feature_values, contributions, strict=True
        )
    ]
    ranked = explained.select(
        "form_id",
        (sum(contributions) + baseline).alias("approval_probability"),
        F.posexplode(F.sort_array(F.array(*contribution_structs))),
    )
    return ranked.select(
        "form_id",
        "col.feature_name",
        "col.feature_value",
        "col.contribution",
        (F.col("pos") + 1).alias("influence_rank"),
        F.lit(baseline).alias("baseline_probability"),
        "approval_probability",
    )
