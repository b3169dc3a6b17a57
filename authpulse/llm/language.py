"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own probabilities for the subword pieces of one fixed, public vocabulary. The likelihood of a
text is the sum over all its segmentations (Kudo, 2018). Pieces do not cross word boundaries, so the sum factorises
over words and each distinct word is scored once. Words are lowercased runs of letters; runs longer than 256 bytes
are split to bound the lattice size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authpulse.llm import arrays
from authpulse.llm.lattice import Lattice, PieceTrie
from authpulse.llm.model_files import read_arrays, write_arrays
from authpulse.llm.tasks import (
    Columns,
    map_batches,
    materialize_and_release,
    chunk_text_batches,
    whole_text,
    with_arrow_columns,
)
from authpulse.llm.words import ALPHABETIC, BoundedCache, Words, replace_unicode_symbols
from authpulse.scaling.scratch import scratch_scope

UNDETERMINED = "und"

# The probability mass per language that is spread uniformly, to cover pieces unseen in training.
_SMOOTHING_MASS = 0.001

_MAX_WORD_BYTES = 256
_WORDS_PER_LATTICE = 10_000
_MAX_BUFFERED_WORDS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """The languages in sorted order, their log priors, and one row of piece log probabilities per language."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def __reduce__(self) -> tuple:
        return LanguageModel, (
            self.trie,
            self.languages,
            self.log_priors,
            self.log_probabilities,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        stored = read_arrays(spark, path)
        trie = PieceTrie(
            arrays.to_binary_array(stored["pieces"], stored["bounds"]).to_pylist()
        )
        return cls(
            trie,
            stored["languages"].tolist(),
            stored["log_priors"],
            stored["log_probabilities"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        pieces, offsets = arrays.from_binary_array(pa.array(self.trie.pieces))
        params = {
            name: np.array(getattr(self, name))
            for name in ("languages", "log_priors", "log_probabilities")
        }
        write_arrays(spark, path, pieces=pieces, bounds=offsets, **params)

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and its posterior probability."""
        if not self.languages:
            return {
                "language": [UNDETERMINED] * len(texts),
                "language_score": np.zeros(len(texts)),
            }
        words = _tokenize(texts)
        vocabulary, codes = words.distinct
        word_bytes = (
            vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        )
        packed_scores = b"".join(self._word_scores.look_up(word_bytes))
        by_language = np.frombuffer(packed_scores).reshape(-1, len(self.languages)).T
        scores = np.column_stack(
            [
                arrays.reduce_lists(np.add, row[codes], words.bounds)
                for row in by_language
            ]
        )
        scores += self.log_priors
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "language": np.where(
                has_letter,
                np.array(self.languages, object)[scores.argmax(axis=1)],
                UNDETERMINED,
            ),
            "language_score": has_letter
            / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1),
        }

    @cached_property
    def _word_scores(self) -> BoundedCache[bytes]:
        def score_words(words: list[bytes]) -> Iterator[bytes]:
            batch_size = _WORDS_PER_LATTICE // len(self.languages) + 1
            for start in range(0, len(words), batch_size):
                lattice = Lattice(
                    self.trie, pa.array(words[start : start + batch_size])
                )
                yield from map(
                    np.ndarray.tobytes,
                    lattice.log_likelihoods(self.log_probabilities).T.copy(),
                )

        return BoundedCache(score_words, 96 << 20)


def fit_languages(
    docs: DataFrame,
    pieces: Sequence[bytes],
    *,
    iterations: int = 2,
    most_languages: int = 256,
) -> LanguageModel:
    """Fit piece probabilities on the ``text`` and ``lang`` of all documents with expectation-maximisation (EM).

    Spark counts the words per language once; each iteration is a pass over those counts. Rows with a null ``lang`` are
    ignored, and languages with no words are omitted. The model takes 8 bytes per language and piece, so more than
    ``most_languages`` distinct values of ``lang`` raise a ``ValueError``.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", whole_text().alias("text")
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(most_languages + 1))
    if len(doc_counts) > most_languages:
        raise ValueError(
            f"lang has more than {most_languages} distinct values; clean it or raise most_languages"
        )
    trie = PieceTrie(pieces)
    languages = sorted(doc_counts)
    uniform = 1 / len(trie.pieces)
    log_probabilities = np.full((len(languages), len(trie.pieces)), np.log(uniform))
    with scratch_scope():
        partial_counts = map_batches(
            labelled, _count_words, "lang string, word binary, occurrences bigint"
        )
        aggregated = partial_counts.groupBy("lang", "word").agg(
            F.sum("occurrences").alias("occurrences")
        )
        word_counts = materialize_and_release(aggregated)
        for _ in range(max(iterations, 1)):
            counts = _expected_counts(word_counts, trie, languages, log_probabilities)
            totals = counts.sum(axis=1, keepdims=True)
            log_probabilities = np.log(
                (1 - _SMOOTHING_MASS) * counts / np.maximum(totals, 1)
                + _SMOOTHING_MASS * uniform
            )
    fitted_rows = np.flatnonzero(totals)
    class_sizes = np.array([doc_counts[languages[row]] for row in fitted_rows])
    log_priors = np.log(class_sizes / class_sizes.sum())
    return LanguageModel(
        trie,
        [languages[row] for row in fitted_rows],
        log_priors,
        log_probabilities[fitted_rows],
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language`` and ``language_score`` (0 to 1) in one pass without a shuffle.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows each get a result; existing output columns are replaced.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "language string, language_score double"
    return with_arrow_columns(
        docs, lambda texts: model_bc.value.predict(texts), schema, whole_text()
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words(
        pc.utf8_lower(replace_unicode_symbols(texts)), ALPHABETIC, _MAX_WORD_BYTES
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial counts per language and word, pre-aggregated across batches in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> Columns:
        merged = (
            pa.concat_tables(tables)
            .group_by(["lang", "word"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        lang, word, occurrences = (
            merged[name].combine_chunks() for name in ("lang", "word", "count_sum")
        )
        return {"lang": lang, "word": word, "occurrences": occurrences}

    buffer: list[pa.Table] = []
    for batch in chunk_text_batches(batches):
        words = _tokenize(batch["text"])
        languages = batch["lang"].dictionary_encode()
        vocabulary, codes = words.distinct
        keys = (
            codes * np.int64(len(languages.dictionary))
            + languages.indices.to_numpy()[words.owners]
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        word_ids, language_ids = np.divmod(unique_keys, len(languages.dictionary))
        word_bytes = vocabulary.view(pa.large_binary()).take(word_ids)
        buffer.append(
            pa.table(
                {
                    "lang": languages.dictionary.take(language_ids),
                    "word": word_bytes,
                    "count": counts,
                }
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _expected_counts(
    word_counts: DataFrame,
    trie: PieceTrie,
    languages: list[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Run the E-step. At most one value per language and piece is collected to the driver."""
    params_bc = word_counts.sparkSession.sparkContext.broadcast(
        (trie, log_probabilities)
    )

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        piece_trie, log_probs = params_bc.value
        expected = np.zeros_like(log_probs)
        for batch in batches:
            rows = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            expected += Lattice(piece_trie, batch["word"]).expected_counts(
                log_probs, rows, batch["occurrences"].to_numpy()
            )
        cells = np.flatnonzero(expected)
        yield {"cell": cells, "expected": expected.ravel()[cells]}

    partial_sums = map_batches(
        word_counts, compute_partial_sums, "cell bigint, expected double"
    )
    aggregated = (
        partial_sums.groupBy("cell").agg(F.sum("expected").alias("expected")).toArrow()
    )
    params_bc.destroy()
    counts = np.zeros(log_probabilities.size)
    counts[aggregated["cell"].to_numpy()] = aggregated["expected"].to_numpy()
    return counts.reshape(log_probabilities.shape)
