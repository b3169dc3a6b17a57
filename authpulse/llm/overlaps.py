"""Exact Jaccard similarity within one bounded tile of sets.

A tile has one row per set: its ``shingles`` (excluding those unique to the set), its full ``size``, and a ``probes``
flag. Probe rows come first and are compared with the rest.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from authpulse.llm import arrays

_MATRIX_COLUMNS = 2048

# A posting list with more than 1 / _DENSE_RATIO of a tile's sets is cheaper to count with a matrix product.
_DENSE_RATIO = 16


def find_spanning_edges(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Link each set to the root of its connected component, connecting all similar pairs with fewer edges than sets."""
    probe_matches, _ = _compare_sets(tile, threshold)
    adjacency = np.pad(probe_matches, ((0, len(tile) - len(probe_matches)), (0, 0)))
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    roots = np.arange(len(tile))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    members = np.flatnonzero(roots != np.arange(len(tile)))
    return members, roots[members]


def find_owned_pairs(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the similar pairs owned by this tile and their intersection sizes.

    To avoid duplicates across tiles, two sets that share one of their ``earlier_pivots`` belong to that pivot's
    neighbourhood, and a pair of probes belongs to the tile flagged ``is_diagonal``.
    """
    is_similar, overlaps = _compare_sets(tile, threshold)
    is_similar &= _count_overlaps(tile["earlier_pivots"], len(is_similar)) == 0
    is_similar[:, : len(is_similar)] &= tile["is_diagonal"][0].as_py()
    left, right = np.nonzero(np.triu(is_similar, 1))
    return left, right, overlaps[left, right]


def _compare_sets(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    sizes = tile["size"].to_numpy().astype(np.int64)
    overlaps = _count_overlaps(tile["shingles"], tile["probes"].true_count)
    union_sizes = sizes[: len(overlaps), None] + sizes - overlaps
    return (
        np.int64(threshold.denominator) * overlaps >= threshold.numerator * union_sizes,
        overlaps,
    )


def _count_overlaps(shingles: pa.ListArray, num_probes: int) -> np.ndarray:
    """Count the shingles each probe shares with each later set by scanning the tile's inverted index."""
    flat_shingles = shingles.flatten().to_numpy()
    num_sets = len(shingles)
    order = np.argsort(flat_shingles)
    postings = arrays.parent_indices(shingles.offsets.to_numpy())[order]
    offsets = arrays.run_offsets(flat_shingles[order])
    starts, lengths = offsets[:-1], np.diff(offsets)
    is_dense = lengths > max(1, num_sets // _DENSE_RATIO)
    overlaps = np.zeros((num_probes, num_sets), np.int32)

    left_pos = arrays.concat_ranges(starts[~is_dense], lengths[~is_dense] - 1)
    right_pos = left_pos + 1
    ends = np.repeat(offsets[1:][~is_dense], lengths[~is_dense] - 1)
    while len(left_pos):
        earlier, later = np.sort([postings[left_pos], postings[right_pos]], axis=0)
        np.add.at(
            overlaps.ravel(),
            (earlier * num_sets + later)[earlier < num_probes],
            np.int32(1),
        )
        has_next = right_pos + 1 < ends
        left_pos = left_pos[has_next]
        right_pos = right_pos[has_next] + 1
        ends = ends[has_next]

    dense_lists = np.flatnonzero(is_dense)
    for start in range(0, len(dense_lists), _MATRIX_COLUMNS):
        chunk = dense_lists[start : start + _MATRIX_COLUMNS]
        columns = np.repeat(np.arange(len(chunk)), lengths[chunk])
        incidence = np.zeros((num_sets, len(chunk)), np.float32)
        incidence[
            postings[arrays.concat_ranges(starts[chunk], lengths[chunk])], columns
        ] = 1
        overlaps += (incidence[:num_probes] @ incidence.T).astype(np.int32)
    return overlaps
