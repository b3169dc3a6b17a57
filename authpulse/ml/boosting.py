"""Train one gradient-boosted ensemble per label, sharing the cached rows and each pass over them."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame

from authpulse.ml.growing import (
    TreeSettings,
    Tree,
    bin_examples,
    get_node_bounds,
    grow_trees,
    build_node_masks,
    pick,
    assign_rows_to_nodes,
)
from authpulse.ml.tree_models import build_gbt_model
from authpulse.scaling.scratch import scratch_scope
from authpulse.scaling.threads import map_concurrently

# Each round's margins derive from the previous round's. Checkpointing limits recomputation after executor loss.
_ROUNDS_PER_CHECKPOINT = 20


@scratch_scope()
def boost_together(
    counted: DataFrame, labels: Sequence, learner: GBTClassifier
) -> list[GBTClassificationModel]:
    """Fit a one-vs-rest ensemble per label on count-weighted examples, using the parameters of ``learner``.

    As in MLlib, the first tree is fitted to labels of -1 and 1, and each later one to the gradient of the log loss.
    Split thresholds are computed from all rows, whereas MLlib uses a sample.
    """
    spark, (thresholds, blocks) = counted.sparkSession, bin_examples(counted, labels)
    stats_mapping = [(1, 1, 0), (0, 0, 1)]
    num_features = len(thresholds)
    settings = TreeSettings(
        learner.getMaxDepth(),
        learner.getMinInstancesPerNode(),
        num_features,
        num_features,
        stats_mapping,
    )

    def compute_signed_labels(block: tuple) -> Iterator[tuple]:
        weights = block[1].sum(axis=0, dtype=float)
        return ((weights, 2.0 * label_counts - weights) for label_counts in block[1])

    def compute_gradients(block: tuple) -> Iterator[tuple]:
        _, counts, margins = block
        weights = counts.sum(axis=0, dtype=float)
        for label_counts, margin in zip(counts, margins, strict=True):
            yield weights, 4 * (label_counts - weights / (1 + np.exp(-2 * margin)))

    rounds = []
    rng = np.random.default_rng(learner.getSeed() % 2**64)
    prev_state = state = blocks.map(lambda block: (*block, 0.0))
    try:
        for round_idx in range(learner.getMaxIter()):
            if rounds:
                step_size = learner.getStepSize() if round_idx > 1 else 1.0
                prev_state, state = state, _update_margins(
                    state, rounds[-1], num_features, step_size
                )
            # Blocks are already serialized. Any other storage level would compress them and decompress for every job.
            state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if round_idx % _ROUNDS_PER_CHECKPOINT == 0:
                state.checkpoint()
            rounds.append(
                grow_trees(
                    state,
                    compute_gradients if rounds else compute_signed_labels,
                    len(labels),
                    settings,
                    rng,
                )
            )
            if prev_state is not state:
                prev_state.unpersist()
    finally:
        prev_state.unpersist()
        state.unpersist()
    ensembles = zip(*rounds, strict=True)
    return map_concurrently(
        spark,
        lambda trees: build_gbt_model(spark, learner, trees, thresholds),
        ensembles,
    )


def _update_margins(
    state: RDD, trees: Sequence[Tree], num_features: int, step_size: float
) -> RDD:
    """Add the predictions of each label's new tree, scaled by ``step_size``, to that label's margins."""
    leaf_bounds, leaf_values = [], []
    for tree in trees:
        leaves = [node_id for node_id, node in enumerate(tree) if node.left is None]
        leaf_bounds.append(get_node_bounds(tree, leaves, num_features))
        leaf_values.append(
            step_size * np.array([0.0, *(tree[node_id].mean for node_id in leaves)])
        )

    def update_partition(blocks: Iterable[tuple]) -> Iterator[tuple]:
        masks = []
        for (codes, codebook), counts, margins in blocks:
            masks, indices = masks or [
                build_node_masks(bounds, codebook) for bounds in leaf_bounds
            ], codes.astype(np.intp)
            deltas = [
                pick(values, assign_rows_to_nodes(mask, indices))
                for values, mask in zip(leaf_values, masks, strict=True)
            ]
            yield (codes, codebook), counts, margins + np.array(deltas)

    return state.mapPartitions(update_partition)
