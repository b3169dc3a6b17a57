"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. A document is represented by the mean of
its embeddings and classified by a softmax layer over that mean.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from authpulse.llm import arrays
from authpulse.llm.examples import Examples, fit_on_sample
from authpulse.llm.model_files import read_arrays, write_arrays
from authpulse.llm.tasks import whole_text, with_arrow_columns
from authpulse.llm.words import Words, code_points, hash_strings

_BUCKET_BITS = 18
_NGRAM_SIZES = (2, 3, 4)

# From a word's third consecutive occurrence, its bigram maps to this shared bucket, weighted as much as all the word's
# own features combined. The model then learns repetition as a feature instead of penalising the repeated words.
_REPEAT_BUCKET = 0

# Mean pooling spreads the gradient over thousands of embeddings, so they need a higher learning rate.
_EMBEDDING_RATE, _OUTPUT_RATE = 60.0, 0.02


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus softmax weights and biases for the two classes. Uses 1 MB per dimension."""

    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, examples: Examples, dimensions: int = 8, epochs: int = 6, seed: int = 42
    ) -> "QualityModel":
        """Train with SGD on cross-entropy loss, one document per step, decaying the learning rate linearly to 0."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
        output_weights = (
            rng.standard_normal((dimensions, 2)) / dimensions**0.5
        ).astype(np.float32)
        biases = np.zeros(2, np.float32)
        bags = extract_feature_bags(examples.texts)
        num_steps = epochs * max(len(bags), 1000)
        sampled_indices = (
            rng.choice(len(bags), num_steps, p=examples.weights / len(bags))
            if bags
            else []
        )
        for step, example_index in enumerate(sampled_indices):
            buckets, frequencies = bags[example_index]
            vectors = embeddings.take(buckets, axis=0)
            mean = frequencies @ vectors
            error = _softmax(mean @ output_weights + biases)
            error[examples.labels[example_index]] -= 1
            error *= 1 - step / num_steps
            embeddings[buckets] = vectors - np.outer(
                frequencies, _EMBEDDING_RATE * (output_weights @ error)
            )
            output_weights -= _OUTPUT_RATE * np.outer(mean, error)
            biases -= _OUTPUT_RATE * error
        return cls(embeddings, output_weights, biases)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        return cls(**read_arrays(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        write_arrays(spark, path, **vars(self))

    def scorer(self) -> "_Scorer":
        """Return an equivalent scorer with one logit per bucket, folding the linear output layer into the embeddings."""
        weight_diff = np.diff(self.output.astype(np.float64))[:, 0]
        return _Scorer(self.embeddings @ weight_diff, float(np.diff(self.biases)[0]))


@dataclass(frozen=True)
class _Scorer:
    logits: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        features = _Features(texts)
        words = features.words
        word_logits = sum(
            np.bincount(word_ids, self.logits[buckets], len(features.sizes))
            for word_ids, buckets in features.subwords
        )
        token_logits = (
            word_logits[features.codes]
            + features.pair_counts * self.logits[features.pairs]
        )
        counts = arrays.reduce_lists(
            np.add, features.sizes[features.codes] + features.pair_counts, words.bounds
        )
        mean_logits = arrays.reduce_lists(
            np.add, token_logits, words.bounds
        ) / np.maximum(counts, 1)
        return np.where(counts > 0, arrays.sigmoid(mean_logits + self.bias), 0.0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 2000,
    bytes_per_label: int = 6 << 20
) -> QualityModel:
    """Train on a sample capped by rows and bytes per label. ``labels`` has ``doc_id`` and ``label`` (1 for good).

    See ``fit_on_sample`` for label edge cases. With no training examples, the model predicts 0.5.
    """
    return fit_on_sample(
        docs, labels, QualityModel.fit, rows_per_label, bytes_per_label
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the probability that the full text is high quality, in one pass without a shuffle.

    Null text or text with no words scores 0. Duplicate rows are scored independently; an existing ``quality`` column
    is replaced.
    """
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(model.scorer())
    return with_arrow_columns(
        docs,
        lambda texts: {"quality": broadcast_scorer.value.score(texts)},
        "quality double",
        whole_text(),
    )


class _Features:
    """Hashed features of a batch: ``subwords`` for each distinct word, and ``pairs`` for the bigram ending at each word."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        vocabulary, self.codes = self.words.distinct
        hashes = hash_strings(vocabulary)
        chars, offsets = code_points(vocabulary)
        word_ids = arrays.parent_indices(offsets)
        self.subwords = [(np.arange(len(vocabulary)), _hash_to_bucket(hashes))]
        for size in _NGRAM_SIZES:
            ngrams = arrays.hash_ngrams(chars, size)
            within_word = np.flatnonzero(
                word_ids[: len(ngrams)] == word_ids[size - 1 :]
            )
            self.subwords.append(
                (word_ids[within_word], _hash_to_bucket(ngrams[within_word]))
            )
        self.sizes = 1 + sum(
            np.maximum(np.diff(offsets) - size + 1, 0) for size in _NGRAM_SIZES
        )

        token_hashes = np.append(np.uint64(0), hashes[self.codes])
        has_previous = np.diff(self.words.owners, prepend=-1) == 0
        equals_previous = has_previous & (np.diff(token_hashes) == 0)
        is_repeat = equals_previous & np.roll(equals_previous, 1)
        self.pairs = np.where(
            is_repeat,
            _REPEAT_BUCKET,
            _hash_to_bucket(arrays.hash_ngrams(token_hashes, 2)),
        )
        self.pair_counts = has_previous * np.where(is_repeat, self.sizes[self.codes], 1)


def extract_feature_bags(
    texts: pa.Array, batch_size: int = 200
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    bags = []
    for batch_start in range(0, len(texts), batch_size):
        features = _Features(texts[batch_start : batch_start + batch_size])
        word_ids, buckets = map(np.concatenate, zip(*features.subwords, strict=True))
        buckets_by_word = buckets[np.argsort(word_ids, kind="stable")]
        offsets = arrays.lengths_to_offsets(features.sizes)
        for start, end in pairwise(features.words.bounds):
            codes = features.codes[start:end]
            subword_buckets = buckets_by_word[
                arrays.concat_ranges(offsets[codes], features.sizes[codes])
            ]
            bigram_buckets = np.repeat(
                features.pairs[start:end], features.pair_counts[start:end]
            )
            unique_buckets, counts = np.unique(
                np.append(subword_buckets, bigram_buckets), return_counts=True
            )
            bags.append(
                (
                    unique_buckets.astype(np.int32),
                    (counts / counts.sum()).astype(np.float32),
                )
            )
    return bags


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
