"""Vectorized scoring with multiple gradient-boosted ensembles.

MLlib evaluates one row against one tree at a time. Here a task traverses all trees for a block of rows, level by level.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# ``toDebugString`` lists nodes depth first, with thresholds and predictions at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Number of (row, tree) pairs per block, sized to fit in the CPU cache.
_PAIRS_PER_BLOCK = 16_000


def _parse_nodes(
    boosters: Sequence[GBTClassificationModel],
) -> tuple[list[int], list[tuple]]:
    """Return each tree's root index and all nodes as ``(depth, feature, threshold, (right, left), leaf_value)``.

    A leaf's children point back to itself, and its value is its contribution to the ensemble's margin.
    """
    roots, nodes = [], []

    def parse_subtree(node_iter: Iterator[tuple], weight: float, depth: int) -> int:
        (feature, threshold, prediction), node_id = next(node_iter), len(nodes)
        nodes.append(
            (depth, 0, 0.0, (node_id, node_id), weight * float(prediction or 0))
        )
        if feature:
            left = parse_subtree(node_iter, weight, depth + 1)
            right = parse_subtree(node_iter, weight, depth + 1)
            nodes[node_id] = depth, int(feature), float(threshold), (right, left), 0.0
        return node_id

    for booster in boosters:
        if (
            len(matches := _NODE_PATTERN.findall(booster.toDebugString))
            != booster.totalNumNodes
        ):
            raise ValueError(
                f"{booster.uid} has splits that do not compare a feature with a threshold"
            )
        node_iter = iter(matches)
        roots += [parse_subtree(node_iter, weight, 0) for weight in booster.treeWeights]
    return roots, nodes


def predict_probabilities(
    boosters: Sequence[GBTClassificationModel], features: Column
) -> Column:
    """Return an array column of each ensemble's probability of label 1, given an array column of features."""
    roots, nodes = _parse_nodes(boosters)
    roots, depths, split_features, thresholds, children, leaf_values = map(
        np.array, [roots, *zip(*nodes, strict=True)]
    )
    tree_offsets = np.cumsum([0, *(booster.getNumTrees for booster in boosters[:-1])])
    max_depth = int(depths.max())
    block_rows = max(_PAIRS_PER_BLOCK // len(roots), 1)

    def compute_margins(block: np.ndarray) -> np.ndarray:
        node_ids = np.tile(roots, (len(block), 1))
        row_offsets = np.arange(0, block.size, block.shape[1])[:, None]
        for _ in range(max_depth):
            values = block.take(
                row_offsets + split_features.take(node_ids, mode="wrap"), mode="wrap"
            )
            node_ids = children.take(
                2 * node_ids + (values <= thresholds.take(node_ids, mode="wrap")),
                mode="wrap",
            )
        return np.add.reduceat(
            leaf_values.take(node_ids, mode="wrap"), tree_offsets, axis=1
        )

    @F.pandas_udf("array<double>")
    def walk_trees(vectors: pd.Series) -> pd.Series:
        blocks = np.split(
            np.stack(vectors), range(block_rows, len(vectors), block_rows)
        )
        margins = np.vstack(list(map(compute_margins, blocks)))
        return pd.Series(list(1 - 1 / (1 + np.exp(2 * margins))))

    return walk_trees(features)
