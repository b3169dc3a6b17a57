"""Histogram-based tree training on aggregated examples. Cost scales with distinct feature rows, not total rows.

The binned rows stay on the executors. Each Spark job sums two statistics per active node, feature and bin for
several trees at once. Splits are chosen from those histograms, whose size is independent of the input size.

Features with few distinct combinations, such as a payer and its benchmarks, form a bundle with one code per
combination. Node assignment and aggregation take one step per row and bundle, regardless of feature count or depth.
"""

import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from authpulse.functions.numbers import sum_or_zero
from authpulse.ml.instances import BINS, feature_names, task_count
from authpulse.scaling.copies import DUPLICATE_COUNT_COLUMN
from authpulse.scaling.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks process rows in blocks of this size, which fit in the CPU cache.
_BLOCK_ROWS = 16_000

# Histogram bin budget, at 16 bytes per bin. Limits the number of nodes processed per job.
_BINS_PER_JOB = 1_500_000

# Bundle codes must fit in one byte.
_MAX_BUNDLE_CODES = 256

_MASK_BITS = 64


class BinnedDataset(NamedTuple):
    """The split thresholds of each feature, and an RDD of ``((codes, codebook), counts)`` blocks.

    ``codes`` has one row per bundle and ``counts`` one per label. All blocks in a partition share a ``codebook``.
    """

    thresholds: list[np.ndarray]
    blocks: RDD


@dataclass
class Node:
    """A tree node with its row count, weight and weighted target sum. Bins above ``last_bin`` go to ``left + 1``."""

    depth: int
    rows: float = 0.0
    weight: float = 0.0
    total: float = 0.0
    feature: int = 0
    last_bin: int = BINS
    left: int | None = None
    gain: float = 0.0

    @property
    def mean(self) -> float:
        """The weighted mean of the targets."""
        return self.total / self.weight if self.weight else 0.0


type Tree = list[Node]


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. ``meaning`` maps one unit of each statistic to a row count, weight and weighted target."""

    max_depth: int
    min_leaf_rows: int
    features: int
    features_per_split: int
    meaning: Sequence[Sequence[float]]


def bin_examples(example_counts: DataFrame, labels: Sequence) -> BinnedDataset:
    """Bin the distinct feature rows and count them per label. Row order is deterministic across task retries."""
    names = feature_names(example_counts)
    features = [F.col("features")[name].cast("double").alias(name) for name in names]
    counts = {
        f"count_{i}": sum_or_zero(
            F.when(F.col("label") == label, F.col(DUPLICATE_COUNT_COLUMN))
        )
        for i, label in enumerate(labels)
    }
    agg_exprs = [
        F.sum(DUPLICATE_COUNT_COLUMN).alias(DUPLICATE_COUNT_COLUMN),
        *[count.alias(name) for name, count in counts.items()],
    ]
    aggregated = materialize(example_counts.groupBy(*features).agg(*agg_exprs))
    value_counts = (
        aggregated.select(F.posexplode(F.array(*names)), DUPLICATE_COUNT_COLUMN)
        .groupBy("pos", "col")
        .sum(DUPLICATE_COUNT_COLUMN)
        .collect()
    )
    thresholds = [
        _find_split_points(sorted(row[1:] for row in value_counts if row.pos == i))
        for i in range(len(names))
    ]
    num_features, num_labels = len(names), len(labels)

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = list(batches)
        for start in range(0, sum(map(len, partition)), _BLOCK_ROWS):
            columns = [
                column.to_numpy()
                for column in pa.Table.from_batches(partition).slice(start, _BLOCK_ROWS)
            ]
            bins = np.array(list(map(np.searchsorted, thresholds, columns)), np.uint8)
            yield pa.record_batch(
                {
                    "bins": [bins.tobytes()],
                    "counts": [np.array(columns[num_features:], np.int64).tobytes()],
                }
            )

    def unpack_blocks(blocks: Iterable[Row]) -> Iterator[tuple]:
        if not (partition := list(blocks)):
            return
        codes, codebook = _bundle_features(
            np.hstack(
                [
                    np.frombuffer(block.bins, np.uint8).reshape(num_features, -1)
                    for block in partition
                ]
            )
        )
        for start, block in zip(
            range(0, codes.shape[1], _BLOCK_ROWS), partition, strict=True
        ):
            label_counts = downcast_counts(
                np.frombuffer(block.counts, np.int64)
            ).reshape(num_labels, -1)
            yield (codes[:, start : start + _BLOCK_ROWS], codebook), label_counts

    num_partitions = task_count(
        example_counts.sparkSession, aggregated.count(), _BLOCK_ROWS
    )
    # Sort by hash so that consecutive rows rarely update the same bin, which avoids data-dependency stalls.
    ordered = (
        aggregated.drop(DUPLICATE_COUNT_COLUMN)
        .repartition(num_partitions, *names)
        .sortWithinPartitions(F.xxhash64(*names), *names)
    )
    return BinnedDataset(
        thresholds,
        ordered.mapInArrow(pack_blocks, "bins binary, counts binary").rdd.mapPartitions(
            unpack_blocks
        ),
    )


def _bundle_features(
    bins: np.ndarray,
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return the rows' bundle codes and a codebook holding each feature's bundle and code-to-bin mapping.

    Each feature joins the bundle whose cardinality grows by the smallest factor, or starts a new one if none fits.
    """
    codes, bundles = [], []
    for feature_bins in bins.astype(np.intp):
        merged_codes = [_to_dense_codes(code * BINS + feature_bins) for code in codes]
        candidate_bundles = [
            i for i, code in enumerate(merged_codes) if code.max() < _MAX_BUNDLE_CODES
        ]
        if candidate_bundles:
            bundles.append(
                min(
                    candidate_bundles,
                    key=lambda i: (merged_codes[i].max() + 1) / (codes[i].max() + 1),
                )
            )
            codes[bundles[-1]] = merged_codes[bundles[-1]]
        else:
            bundles.append(len(codes))
            codes.append(_to_dense_codes(feature_bins))
    code_to_bin = np.zeros((len(bins), _MAX_BUNDLE_CODES), np.uint8)
    for feature, bundle in enumerate(bundles):
        code_to_bin[feature, codes[bundle]] = bins[feature]
    return np.array(codes, np.uint8), (np.array(bundles), code_to_bin)


def _to_dense_codes(values: np.ndarray) -> np.ndarray:
    return (np.bincount(values) > 0).cumsum()[values] - 1


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max()))


def _find_split_points(value_counts: Sequence[tuple[float, int]]) -> np.ndarray:
    """Return midpoints between a feature's sorted values. Above ``BINS`` values, use equal-frequency binning."""
    values, weights = np.array(value_counts, float).T
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints
    split_points = []
    weight_per_bin = weights.sum() / BINS
    for point, cumulative_weight in zip(
        midpoints, weights.cumsum()[:-1] + weights[1:] / 2, strict=True
    ):
        if cumulative_weight > (len(split_points) + 1) * weight_per_bin:
            split_points.append(point)
    return np.array(split_points)


def get_node_bounds(
    tree: Tree, node_ids: Sequence[int], num_features: int
) -> np.ndarray:
    """Return the inclusive range of bins routed to each of the given nodes, per feature."""
    bounds = np.tile(np.array([0, BINS], np.uint8), (len(tree), num_features, 1))
    for node_id, node in enumerate(tree):
        if node.left is not None:
            bounds[node.left : node.left + 2] = bounds[node_id]
            bounds[node.left, node.feature, 1] = node.last_bin
            bounds[node.left + 1, node.feature, 0] = node.last_bin + 1
    return bounds[node_ids]


def build_node_masks(
    bounds: np.ndarray, codebook: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Build bitmasks indexed by word, bundle and code, with a bit set for each node whose bounds contain the code."""
    (bundles, code_to_bin), (first_bin, last_bin) = codebook, bounds.T[:, :, None]
    in_bounds = (first_bin <= code_to_bin[..., None]) & (
        code_to_bin[..., None] <= last_bin
    )
    bits = np.zeros(
        (bundles.max() + 1, _MAX_BUNDLE_CODES, len(bounds) + -len(bounds) % _MASK_BITS),
        bool,
    )
    for bundle, bundle_bits in enumerate(bits):
        bundle_bits[:, : len(bounds)] = in_bounds[bundles == bundle].all(axis=0)
    return (
        np.packbits(bits, axis=2, bitorder="little")
        .view("<i8")
        .transpose(2, 0, 1)
        .copy()
    )


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values.flat[places]``. Wrap mode is three times as fast as bounds checking."""
    return values.take(places, mode="wrap")


def assign_rows_to_nodes(masks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return, for each row, the 1-based index of the single node that matches all its codes, or 0 if none does."""
    node_indices = np.zeros(codes.shape[1], np.intp)
    for word_index, word in enumerate(masks):
        _, bit = np.frexp(reduce(np.bitwise_and, map(pick, word, codes)))
        node_indices += (
            bit + (bit > 0) * (word_index * _MASK_BITS) if word_index else bit
        )
    return node_indices


def grow_trees(
    blocks: RDD,
    figures: Callable[[tuple], Iterable[Sequence[np.ndarray]]],
    count: int,
    settings: TreeSettings,
    rng: np.random.Generator,
) -> list[Tree]:
    """Grow a batch of ``count`` trees, choosing the splits that most reduce the weighted variance of the target.

    Each block starts with its codes and codebook. ``figures`` returns a block's two per-row statistics for each tree.
    """
    trees = [[Node(depth=0)] for _ in range(count)]
    node_queues = [deque([0]) for _ in trees]
    num_candidates = min(settings.features_per_split, settings.features)
    max_nodes = max(_BINS_PER_JOB // (count * num_candidates * BINS), 1)
    while any(node_queues):
        active_nodes = [
            [queue.popleft() for _ in range(min(len(queue), max_nodes))]
            for queue in node_queues
        ]
        candidate_features = [
            np.sort(
                rng.random((len(nodes), settings.features)).argsort()[
                    :, :num_candidates
                ]
            )
            for nodes in active_nodes
        ]
        bounds = [
            get_node_bounds(tree, nodes, settings.features)
            for tree, nodes in zip(trees, active_nodes, strict=True)
        ]
        histogram_specs = list(zip(bounds, candidate_features, strict=True))
        partial_histograms = blocks.mapPartitions(
            partial(_build_histograms, histogram_specs, figures)
        )
        if (
            blocks.getNumPartitions()
            * sum(features.size for features in candidate_features)
            * BINS
            > _BINS_PER_JOB
        ):
            partial_histograms = partial_histograms.reduceByKey(
                np.add, min(count, blocks.getNumPartitions())
            )
        histograms = {}
        for tree_id, histogram in partial_histograms.collect():
            histograms[tree_id] = histograms.get(tree_id, 0) + histogram
        for tree_id, histogram in histograms.items():
            node_queues[tree_id] += _split_nodes(
                trees[tree_id],
                active_nodes[tree_id],
                candidate_features[tree_id],
                histogram,
                settings,
            )
    return trees


def _build_histograms(
    questions: Sequence[tuple], figures: Callable, blocks: Iterable[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a partition's histogram for each tree, indexed by candidate feature, statistic, active node and bin."""
    if not (partition := list(blocks)):
        return
    _, codebook = partition[0][0]
    (bundles, code_to_bin), block_codes = codebook, [
        block[0][0].astype(np.intp) for block in partition
    ]
    for tree_id, ((bounds, candidate_features), *block_stats) in enumerate(
        zip(questions, *map(figures, partition), strict=True)
    ):
        if not len(bounds):
            continue
        # Rows in inactive nodes accumulate in a dummy node at index 0.
        masks = build_node_masks(bounds, codebook)
        by_code = np.zeros(
            (bundles.max() + 1, len(bounds) + 1, _MAX_BUNDLE_CODES), complex
        )
        for codes, stats in zip(block_codes, block_stats, strict=True):
            # Pack both statistics into a complex number to accumulate them in one operation.
            node_offsets = assign_rows_to_nodes(masks, codes) * _MAX_BUNDLE_CODES
            packed_stats = np.empty(codes.shape[1], complex)
            packed_stats.real, packed_stats.imag = stats
            for bundle_sums, bundle_codes in zip(by_code, codes, strict=True):
                np.add.at(
                    bundle_sums.ravel(), node_offsets + bundle_codes, packed_stats
                )
        by_bin = np.zeros((*candidate_features.T.shape, BINS), complex)
        flat_indices = (
            np.arange(candidate_features.size)[:, None] * BINS
            + code_to_bin[candidate_features.T.ravel()]
        )
        np.add.at(
            by_bin.ravel(),
            flat_indices.ravel(),
            by_code[bundles[candidate_features.T], np.arange(len(bounds)) + 1].ravel(),
        )
        yield tree_id, np.stack([by_bin.real, by_bin.imag], axis=1)


def _split_nodes(
    tree: Tree,
    active_nodes: Sequence[int],
    candidate_features: np.ndarray,
    histogram: np.ndarray,
    settings: TreeSettings,
) -> list[int]:
    """Apply each active node's best split if its gain is positive. Return the new node IDs eligible for splitting."""
    sums = np.einsum("sfnb,fm->mnsb", histogram, np.array(settings.meaning, float))
    left = sums.cumsum(axis=3)[..., :-1]
    right = sums[..., ::-1].cumsum(axis=3)[..., -2::-1]
    (left_rows, left_weight, left_total), (right_rows, right_weight, right_total) = (
        left,
        right,
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diffs = left_total / left_weight - right_total / right_weight
        gains = (
            left_weight
            * right_weight
            * (mean_diffs / (left_weight + right_weight)) ** 2
        )
    gains[np.minimum(left_rows, right_rows) < settings.min_leaf_rows] = 0

    first_new_id = len(tree)
    for i, node_id in enumerate(active_nodes):
        node, (best_candidate, last_bin) = tree[node_id], divmod(
            int(gains[i].argmax()), BINS - 1
        )
        node.rows, node.weight, node.total = sums[:, i, 0].sum(axis=1).tolist()
        if (
            node.depth < settings.max_depth
            and (gain := float(gains[i, best_candidate, last_bin])) > 0
        ):
            node.feature, node.last_bin, node.left, node.gain = (
                int(candidate_features[i, best_candidate]),
                last_bin,
                len(tree),
                gain,
            )
            tree += [
                Node(
                    node.depth + 1,
                    *child_stats[:, i, best_candidate, last_bin].tolist(),
                )
                for child_stats in (left, right)
            ]
    return [
        node_id
        for node_id in range(first_new_id, len(tree))
        if tree[node_id].depth < settings.max_depth
    ]
