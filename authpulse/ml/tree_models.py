"""Turning grown trees into MLlib models, so that they score, save and load like those that MLlib fits.

MLlib has no constructor for them, so they are written in its format for saved models and loaded from there.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from authpulse.ml.growing import Node, Tree
from authpulse.scaling.scratch import create_scratch_folder, scratch_scope
from authpulse.sources.tables import create_small_dataframe

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_TREE_CLASSES = {
    RandomForestClassificationModel: "classification.DecisionTreeClassificationModel",
    GBTClassificationModel: "regression.DecisionTreeRegressionModel",
}
_NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
_LEAF = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": _NO_SPLIT}


def build_random_forest_model(
    spark: SparkSession,
    learner: RandomForestClassifier,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
) -> RandomForestClassificationModel:
    """Trees grown on a 0/1 label as a forest with the learner's settings. Gini impurity is twice their variance."""

    def describe(node: Node) -> dict:
        return {
            "prediction": float(node.mean > 0.5),
            "impurity": 2 * node.mean * (1 - node.mean),
            "impurityStats": [node.weight - node.total, node.total],
            "gain": 2 * node.gain,
        }

    nodes = [_flatten_tree(tree, thresholds, describe) for tree in trees]
    return _load_model(
        spark,
        RandomForestClassificationModel,
        learner,
        nodes,
        [1.0] * len(trees),
        len(thresholds),
    )


def build_gbt_model(
    spark: SparkSession,
    learner: GBTClassifier,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Boosted trees as a model with the learner's settings. Variances are not needed to score, and are left NaN."""

    def describe(node: Node) -> dict:
        sums = [node.weight, node.total, math.nan]
        return {
            "prediction": node.mean,
            "impurity": math.nan,
            "impurityStats": sums,
            "gain": node.gain,
        }

    nodes = [_flatten_tree(tree, thresholds, describe) for tree in trees]
    weights = [1.0] + [learner.getStepSize()] * (len(trees) - 1)
    return _load_model(
        spark, GBTClassificationModel, learner, nodes, weights, len(thresholds)
    )


def _flatten_tree(
    tree: Tree, thresholds: Sequence[np.ndarray], describe: Callable[[Node], dict]
) -> list[dict]:
    """A tree's nodes, depth first. As in MLlib, two leaves that predict the same are merged."""

    def branch(node: Node, number: int) -> list[dict]:
        own = {"id": number, "rawCount": round(node.rows), **describe(node)}
        if node.left is None:
            return [own | _LEAF]
        left = branch(tree[node.left], number + 1)
        right = branch(tree[node.left + 1], number + 1 + len(left))
        if (
            len(left) == len(right) == 1
            and left[0]["prediction"] == right[0]["prediction"]
        ):
            return [own | _LEAF]
        threshold = float(thresholds[node.feature][node.last_bin])
        split = _NO_SPLIT | {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": [threshold],
        }
        return [
            own
            | {
                "leftChild": left[0]["id"],
                "rightChild": right[0]["id"],
                "split": split,
            },
            *left,
            *right,
        ]

    return branch(tree[0], 0)


@scratch_scope()
def _load_model[Kind: Model](
    spark: SparkSession,
    kind: type[Kind],
    learner: Estimator,
    nodes: Sequence[Sequence[dict]],
    weights: Sequence[float],
    features: int,
) -> Kind:
    def metadata(class_name: str, settings: Mapping, **sizes: int) -> str:
        origin = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
            "uid": learner.uid,
        }
        return json.dumps(
            {
                **origin,
                "timestamp": 0,
                "paramMap": settings,
                "defaultParamMap": {},
                **sizes,
            }
        )

    settings = {
        setting.name: value for setting, value in learner.extractParamMap().items()
    }
    sizes = {"numFeatures": features, "numClasses": 2, "numTrees": len(nodes)}
    whole = metadata(f"classification.{kind.__name__}", settings, **sizes)
    trees = [
        (number, metadata(_TREE_CLASSES[kind], {}), weight)
        for number, weight in enumerate(weights)
    ]
    numbered = [(number, node) for number, tree in enumerate(nodes) for node in tree]
    folder = create_scratch_folder(spark)
    create_small_dataframe(spark, [(whole,)], "value string").coalesce(1).write.text(
        f"{folder}/metadata"
    )
    create_small_dataframe(spark, trees, _TREES_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/treesMetadata"
    )
    create_small_dataframe(spark, numbered, _NODES_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/data"
    )
    return kind.load(folder)
