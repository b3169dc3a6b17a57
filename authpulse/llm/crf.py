"""A linear-chain conditional random field (CRF) with two tags: inside and outside a span.

With two tags, and sequences that begin and end outside, the transition matrix reduces to a bias for being inside and
a ``coupling`` for staying inside. Texts are concatenated into one chain, with separator tokens fixed to outside.
"""

import math
from dataclasses import dataclass

import numpy as np

from authpulse.llm import arrays

FEATURE_BITS = 20

_MAX_LOGIT = 30.0
_INITIAL_BIAS = -6.0


@dataclass(frozen=True)
class Tokens:
    """Encoded tokens: ``codes`` index rows of feature ids in ``features``, and ``bounds`` holds the text offsets."""

    features: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with one weight per hashed feature, followed by the bias and the coupling."""

    weights: np.ndarray

    def marginals(self, tokens: Tokens) -> tuple[np.ndarray, float]:
        """Run forward-backward to get per-token inside probabilities and the expected inside-to-inside transitions."""
        bias = self.weights[-2]
        coupling = math.exp(self.weights[-1])
        logits = np.clip(
            bias + self.weights[tokens.features].sum(axis=1), -_MAX_LOGIT, _MAX_LOGIT
        )
        positions = np.arange(len(tokens.codes)) + arrays.parent_indices(tokens.bounds)
        odds = np.zeros(len(positions) + len(tokens.bounds))
        odds[positions] = np.exp(logits)[tokens.codes]
        forward = _forward_odds(odds, coupling)
        backward = _forward_odds(odds[::-1], coupling)[::-1]
        inside_odds = forward[positions] * backward[positions] / odds[positions]
        pair_odds = coupling * forward[:-1] * backward[1:]
        return inside_odds / (1 + inside_odds), float(
            (pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds)).sum()
        )


def fit_crf(
    tokens: Tokens,
    tags: np.ndarray,
    steps: int = 120,
    learning_rate: float = 0.35,
    seed: int = 42,
) -> ChainCrf:
    """Maximise the likelihood of the tags with AdaGrad. Each step uses a mini-batch of one twelfth of the texts."""
    model = ChainCrf(np.append(np.zeros(1 << FEATURE_BITS), [_INITIAL_BIAS, 0]))
    squared_grad_sums = np.ones_like(model.weights)
    lengths = np.diff(tokens.bounds)
    shuffled_ids = np.random.default_rng(seed).permutation(len(lengths))
    batches = []
    for text_ids in np.array_split(shuffled_ids, np.clip(len(lengths), 1, 12)):
        positions = arrays.concat_ranges(tokens.bounds[text_ids], lengths[text_ids])
        rows, codes = np.unique(tokens.codes[positions], return_inverse=True)
        batches.append(
            (
                Tokens(
                    tokens.features[rows],
                    codes,
                    arrays.lengths_to_offsets(lengths[text_ids]),
                ),
                tags[positions],
            )
        )
    for step in range(steps):
        gradient = _gradient(model, *batches[step % len(batches)])
        nonzero = np.flatnonzero(gradient)
        squared_grad_sums[nonzero] += gradient[nonzero] ** 2
        model.weights[nonzero] += (
            learning_rate * gradient[nonzero] / np.sqrt(squared_grad_sums[nonzero])
        )
    return model


def _gradient(model: ChainCrf, tokens: Tokens, tags: np.ndarray) -> np.ndarray:
    """Return observed minus expected counts of each feature, of inside tokens and of inside-to-inside transitions."""
    inside_probs, expected_pairs = model.marginals(tokens)
    residuals = np.bincount(tokens.codes, tags - inside_probs, len(tokens.features))
    gradient = np.zeros_like(model.weights)
    np.add.at(
        gradient,
        tokens.features.ravel(),
        np.repeat(residuals, tokens.features.shape[1]),
    )
    same_text = np.diff(arrays.parent_indices(tokens.bounds)) == 0
    gradient[-2:] = (
        residuals.sum(),
        np.count_nonzero(tags[:-1] & tags[1:] & same_text) - expected_pairs,
    )
    return gradient


def _forward_odds(odds: np.ndarray, coupling: float) -> np.ndarray:
    """Compute the forward pass in odds form: ``r[t] = odds[t] * (1 + coupling * r[t - 1]) / (1 + r[t - 1])``.

    Each step is a 2 x 2 matrix. The chain is split into blocks, and a matrix product vectorised across blocks gives
    the exact initial state of each one. The recurrence then runs over all blocks at once.
    """
    block_size = math.isqrt(len(odds) // 16) + 1
    grid = np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
    inside, outside = np.eye(2)[:, :, None].repeat(grid.shape[1], axis=2)
    for row in grid:
        inside, outside = row * (coupling * inside + outside), inside + outside
        scale = 1 / (outside[0] + outside[1])
        inside *= scale
        outside *= scale
    initial_states = [0.0]
    for a, b, c, d in zip(*inside.tolist(), *outside.tolist(), strict=True):
        initial_states.append(
            (a * initial_states[-1] + b) / (c * initial_states[-1] + d)
        )
    state = np.array(initial_states[:-1])
    for row in grid:
        row *= (1 + coupling * state) / (1 + state)
        state = row
    return grid.T.ravel()[: len(odds)]
