"""Fitting a classifier on a bounded sample of labelled texts."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authpulse.llm import arrays
from authpulse.llm.tasks import Columns, map_batches, whole_text
from authpulse.llm.words import Words
from authpulse.scaling.scratch import materialize, scratch_scope

_LABELS = (0, 1)
_SAMPLE_SCHEMA = pa.schema({"text": pa.string(), "label": pa.int64()})
_SHINGLE_WORDS = 5
_MIN_HASHES = 8
_TEXTS_AT_ONCE = 200


@dataclass(frozen=True)
class Examples:
    """Whole texts with their 0/1 labels. The weights average 1 and restore each label's share among all labels."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def fit_on_sample[Model](
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[Examples], Model],
    rows_per_label: int,
    bytes_per_label: int,
) -> Model:
    """Fit a model on up to so many documents, and bytes of text, for each label.

    The same ones are drawn however the input is partitioned. ``fit`` runs in a task, and only the model comes back.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, null ids and ids without a document are
    ignored. An id counts once, with its greatest label and text. Of near copies one is kept, so that a large group of
    them is not taken for a pattern.
    """
    with scratch_scope():
        usable = (
            labels.filter(F.col("label").isin(*_LABELS))
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
        )
        known = materialize(
            usable.join(docs.select("doc_id").distinct(), "doc_id", "semi")
        )
        totals = dict(known.groupBy("label").count().collect())
        draw = [F.xxhash64("doc_id"), "doc_id"]
        zeros, ones = (
            known.filter(F.col("label") == label).orderBy(*draw).limit(rows_per_label)
            for label in _LABELS
        )
        drawn = (
            docs.select("doc_id", whole_text().alias("text"))
            .join(F.broadcast(zeros.union(ones)), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .filter(F.octet_length("text") <= bytes_per_label)
            .withColumn(
                "bytes",
                F.sum(F.octet_length("text")).over(
                    Window.partitionBy("label").orderBy(*draw)
                ),
            )
            .filter(F.col("bytes") <= bytes_per_label)
            .select("text", "label")
        )

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            yield {"model": [pickle.dumps(fit(_build_examples(batches, totals)))]}

        fitted = map_batches(drawn.repartition(1), learn, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit(_build_examples([], totals))


def _build_examples(
    batches: Iterable[pa.RecordBatch], totals: dict[int, int]
) -> Examples:
    drawn = pa.Table.from_batches(
        [batch.cast(_SAMPLE_SCHEMA) for batch in batches], _SAMPLE_SCHEMA
    )
    drawn = drawn.sort_by([("text", "ascending"), ("label", "ascending")])
    drawn = drawn.filter(pa.array(_iter_dedup_mask(drawn), pa.bool_()))
    labels = drawn["label"].to_numpy()
    weights = (
        np.array([totals.get(label, 0) for label in _LABELS])[labels]
        / np.bincount(labels)[labels]
    )
    return Examples(
        drawn["text"].combine_chunks(),
        labels,
        weights * len(weights) / max(weights.sum(), 1),
    )


def _iter_dedup_mask(drawn: pa.Table) -> Iterator[bool]:
    """For each text, whether it shares no min-hash with an earlier one of its label. Short texts have none to share."""
    seen: set[tuple[int, int]] = set()
    for batch in drawn.to_batches(_TEXTS_AT_ONCE):
        words = Words(batch["text"])
        counts = np.maximum(words.counts - _SHINGLE_WORDS + 1, 0)
        grams = arrays.hash_ngrams(words.hashes(), _SHINGLE_WORDS)[
            arrays.concat_ranges(words.bounds[:-1], counts)
        ]
        least = []
        for _ in range(_MIN_HASHES):
            grams = arrays.mix_hashes(grams)
            least.append(
                arrays.reduce_lists(
                    np.minimum, grams, arrays.lengths_to_offsets(counts)
                ).tolist()
            )
        for label, *hashes in zip(batch["label"].to_pylist(), *least, strict=True):
            signature = {(label, value) for value in hashes if value}
            yield seen.isdisjoint(signature)
            seen |= signature
