"""Subword segmentation lattices, with sums over all segmentations computed by the forward algorithm."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from authpulse.llm import arrays

# This byte never occurs in valid UTF-8, so it is safe as a word terminator.
_SENTINEL_BYTE = b"\xff"


class PieceTrie:
    """A trie of byte-level vocabulary pieces. Single bytes are added as a fallback so every word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        vocab = sorted(
            piece
            for piece in {*pieces, *(bytes([value]) for value in range(256))}
            if _SENTINEL_BYTE not in piece
        )
        prefixes = sorted(
            {piece[:end] for piece in vocab for end in range(1, len(piece) + 1)}
        )
        node_ids = {prefix: index for index, prefix in enumerate(prefixes)} | {b"": -1}
        self.pieces = vocab
        self.steps = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[node_ids[piece] for piece in vocab]] = np.arange(len(vocab))


class Lattice:
    """A lattice over space-prefixed words, with a node before each byte and an edge for each matching piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = arrays.from_binary_array(
            arrays.wrap_strings(words, b" ", _SENTINEL_BYTE)
        )
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._size = len(data)
        edges, length = [np.zeros((3, 0), np.int64)], 0
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        while len(starts):
            nodes = trie.steps.get_indexer(256 * nodes + data[starts + length])
            length += 1
            active = np.flatnonzero(nodes >= 0)
            starts, nodes = starts[active], nodes[active]
            pieces = trie.piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            edges.append(
                np.stack([starts[matches], starts[matches] + length, pieces[matches]])
            )
        self._sources, self._targets, self._pieces = np.concatenate(edges, axis=1)
        self._words = arrays.parent_indices(offsets)[self._sources]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, for each row of piece probabilities."""
        return self._forward(log_probabilities[:, self._pieces])[:, self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, rows: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts per row, given each word's row in ``rows`` and its frequency in ``counts``."""
        cells = rows[self._words] * log_probabilities.shape[1] + self._pieces
        weights = log_probabilities.ravel()[None, cells]
        forward = self._forward(weights)[0]
        backward = self._sweep(weights, self._lasts, self._targets, self._sources)[0]
        log_posteriors = (
            forward[self._sources]
            + weights[0]
            + backward[self._targets]
            - forward[self._lasts][self._words]
        )
        expected = np.bincount(
            cells, np.exp(log_posteriors) * counts[self._words], log_probabilities.size
        )
        return expected.reshape(log_probabilities.shape)

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(weights, self._firsts, self._sources, self._targets)

    def _sweep(
        self,
        weights: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the log-sum-exp of path scores from each word's origin to its nodes, vectorised across words."""
        depths = np.abs(targets - origins[self._words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        row_offsets = self._size * np.arange(len(weights))[:, None]
        log_sums = np.full(len(weights) * self._size, -np.inf)
        exp_sums = np.zeros(len(weights) * self._size)
        log_sums[row_offsets + origins] = 0
        for start, end in pairwise(arrays.run_offsets(depths[order]).tolist()):
            edges = order[start:end]
            target_indices = (row_offsets + targets[edges]).ravel()
            path_scores = (
                log_sums.take(row_offsets + sources[edges])
                + weights.take(edges, axis=1)
            ).ravel()
            np.maximum.at(log_sums, target_indices, path_scores)
            max_scores = log_sums.take(target_indices)
            np.add.at(exp_sums, target_indices, np.exp(path_scores - max_scores))
            log_sums[target_indices] = max_scores + np.log(
                exp_sums.take(target_indices)
            )
        return log_sums.reshape(len(weights), self._size)
