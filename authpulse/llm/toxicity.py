"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF needs token labels, but corpora are labelled by document. A token in a toxic document is therefore labelled
toxic if it, or one of its stems, is strongly and significantly overrepresented in toxic documents versus clean ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from authpulse.llm import arrays
from authpulse.llm.crf import FEATURE_BITS, ChainCrf, Tokens, fit_crf
from authpulse.llm.examples import Examples, fit_on_sample
from authpulse.llm.model_files import read_arrays, write_arrays
from authpulse.llm.tasks import Columns, whole_text, with_arrow_columns
from authpulse.llm.words import (
    ALPHANUMERIC,
    Words,
    replace_unicode_symbols,
    code_points,
    hash_strings,
)

_STEM_LENGTHS = range(3, 9)
_MIN_RISK_RATIO = 8.0
_MIN_G_STATISTIC = 20.0

# Within a document, a stem is counted once per distinct word that has it, up to this limit.
_MAX_WORD_FORMS = 5

# Calibration prior, which dominates when labels are few: an intercept and weights for the two features.
_DEFAULT_CALIBRATION = np.array([-4.0, 2.0, 3.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic ``calibration`` that maps a text's marginals to its score. 8 MB in size."""

    tagger: ChainCrf
    calibration: np.ndarray

    @classmethod
    def fit(cls, examples: Examples) -> "ToxicityModel":
        """Label the tokens, fit the tagger on them, and calibrate it on the document labels."""
        words, stems = _tokenize_and_stem(examples.texts)
        tokens = _build_token_features(words, stems)
        tagger = fit_crf(tokens, _label_tokens(words, stems, examples.labels))
        return cls(
            tagger,
            _calibrate(
                _calibration_features(tagger.marginals(tokens)[0], words.bounds),
                examples,
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        params = read_arrays(spark, path)
        return cls(ChainCrf(params["weights"]), params["calibration"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        write_arrays(
            spark, path, weights=self.tagger.weights, calibration=self.calibration
        )

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's toxicity score and its spans of words with a toxicity probability of at least 0.5."""
        words, stems = _tokenize_and_stem(texts)
        token_probs, _ = self.tagger.marginals(_build_token_features(words, stems))
        is_toxic = token_probs >= 0.5
        starts, ends = words.runs(is_toxic)
        max_probs = arrays.reduce_lists(
            np.maximum, token_probs[is_toxic], arrays.lengths_to_offsets(ends - starts)
        )
        return {
            "toxicity": arrays.sigmoid(
                (
                    _calibration_features(token_probs, words.bounds) * self.calibration
                ).sum(axis=1)
            ).round(9),
            "toxic_spans": words.spans(starts, ends, probability=max_probs.round(9)),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 2000,
    bytes_per_label: int = 6 << 20
) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, and ``label`` 1 for toxic), on a sample within the row and byte limits.

    See ``fit_on_sample`` for label edge cases. Without toxic examples, every text scores near 0.
    """
    return fit_on_sample(
        docs, labels, ToxicityModel.fit, rows_per_label, bytes_per_label
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` columns in one pass, without a shuffle.

    The score depends on the number of toxic words and their probabilities, so text length does not dilute it. A null
    or empty text has no spans and scores as clean. Duplicate rows are each scored, and existing columns with the same
    names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "toxicity double, toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"
    return with_arrow_columns(
        docs, lambda texts: broadcast_model.value.judge(texts), schema, whole_text()
    )


def _tokenize_and_stem(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and, per distinct word, the hashes of its lowercase form and prefix stems, longest first."""
    words = Words(replace_unicode_symbols(texts), ALPHANUMERIC)
    vocabulary = pc.utf8_lower(words.distinct[0])
    chars, offsets = code_points(vocabulary)
    prefix_hash = np.zeros(len(vocabulary), np.uint64)
    stems = []
    for length in range(1, _STEM_LENGTHS.stop):
        prefix_hash = (
            prefix_hash + chars[np.minimum(offsets[:-1] + length, offsets[1:] - 1)]
        ) * arrays.HASH_MULTIPLIER
        if length in _STEM_LENGTHS:
            stems.append(arrays.mix_hashes(prefix_hash))
    return words, np.column_stack([hash_strings(vocabulary), *reversed(stems)])


def _build_token_features(words: Words, stems: np.ndarray) -> Tokens:
    return Tokens(
        (stems >> np.uint64(64 - FEATURE_BITS)).view(np.int64),
        words.distinct[1],
        words.bounds,
    )


def _label_tokens(words: Words, stems: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Derive token labels from document labels.

    Once flagged as toxic, a word is excluded from the counts for its shorter stems to avoid false positives.
    """
    codes = words.distinct[1].astype(np.int64)
    num_docs = len(labels)
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return np.zeros(len(words), bool)
    word_idx, doc_idx = np.divmod(
        np.unique_counts(codes * num_docs + words.owners).values, num_docs
    )
    is_toxic = np.zeros(len(stems), bool)
    for stem_hashes in stems.T:
        unique_stems, word_to_stem = np.unique(stem_hashes, return_inverse=True)
        pairs, form_counts = np.unique(
            word_to_stem[word_idx] * num_docs + doc_idx, return_counts=True
        )
        pair_stems, pair_docs = np.divmod(pairs, num_docs)
        observed = np.bincount(
            2 * pair_stems + labels[pair_docs],
            np.minimum(form_counts, _MAX_WORD_FORMS),
            2 * len(unique_stems),
        ).reshape(-1, 2)
        expected = (
            np.maximum(observed.sum(axis=1, keepdims=True), 1) * class_counts / num_docs
        )
        g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=1
        )
        risk_ratio = (observed[:, 1] / class_counts[1]) / (
            (observed[:, 0] + 0.5) / class_counts[0]
        )
        is_toxic |= (
            (g_statistic >= _MIN_G_STATISTIC) & (risk_ratio >= _MIN_RISK_RATIO)
        )[word_to_stem]
        word_idx, doc_idx = word_idx[~is_toxic[word_idx]], doc_idx[~is_toxic[word_idx]]
    return is_toxic[codes] & (labels[words.owners] == 1)


def _calibration_features(token_probs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, per text, an intercept, the log-scaled soft count of toxic words and the maximum token probability.

    The count uses squared probabilities so that many small ones do not add up to a high score.
    """
    log_count = np.log1p(arrays.reduce_lists(np.add, token_probs**2, offsets))
    return np.column_stack(
        [
            np.ones(len(log_count)),
            log_count,
            arrays.reduce_lists(np.maximum, token_probs, offsets),
        ]
    )


def _calibrate(
    features: np.ndarray, examples: Examples, steps: int = 2000
) -> np.ndarray:
    """Fit a logistic regression regularized towards the default. A bound on the Hessian prevents overshooting."""
    weighted_features = features.T * examples.weights
    inv_hessian_bound = np.linalg.inv(weighted_features @ features / 4 + np.eye(3))
    weights = _DEFAULT_CALIBRATION.copy()
    for _ in range(steps):
        errors = examples.labels - arrays.sigmoid(features @ weights)
        weights += inv_hessian_bound @ (
            weighted_features @ errors - (weights - _DEFAULT_CALIBRATION)
        )
    return weights
