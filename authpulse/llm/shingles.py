"""Build the shingle sets of a corpus, ordering each set's shingles by frequency (the number of sets containing them).

A shingle is identified by a 64-bit hash, and a set by its ``size`` and ``digest`` (the sum of its hashes), so exact
duplicates map to the same set. There is one posting per (shingle, set) pair, far too many to shuffle as individual
rows, so postings are packed into one row per batch and destination shard, with a binary column per field.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.llm import arrays
from authpulse.llm.tasks import (
    Columns,
    iter_groups,
    map_batches,
    chunk_text_batches,
    rebatch_by_key,
)
from authpulse.llm.words import Words
from authpulse.scaling import limits

SET_KEY = ["digest", "size"]

type _Postings = dict[str, np.ndarray]

_POSTING_DTYPES = {
    "shingle": np.uint64,
    "digest": np.uint64,
    "size": np.int32,
    "holders": np.uint32,
}
_SHARD_POSTINGS = 2_000_000
_MIN_BATCH_FREQUENCY = 4
_MAX_HOT_SHINGLES = 1_000_000


@dataclass(frozen=True)
class _Sets:
    """The sorted, distinct shingles of each text in a batch."""

    shingles: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "_Sets":
        words = Words(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than the shingle width still produces a single shingle.
        padded = np.zeros(len(words) + width * len(texts), np.uint64)
        padded[np.arange(len(words)) + width * words.owners] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = words.bounds[:-1] + width * np.arange(len(texts))
        shingles = arrays.hash_ngrams(padded, width)[
            arrays.concat_ranges(starts, counts)
        ]
        offsets = arrays.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_indices = arrays.run_offsets(shingles, arrays.parent_indices(offsets))[
            :-1
        ]
        shingles = shingles[unique_indices]
        offsets = np.searchsorted(unique_indices, offsets)
        return cls(
            shingles,
            np.diff(offsets).astype(np.int32),
            arrays.reduce_lists(np.add, shingles, offsets),
        )


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and the shingle set's ``digest`` and ``size`` for each (``doc_id``, ``text``) row.

    On the first row of each batch, ``common`` also lists the shingles that are frequent within that batch.
    """

    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in chunk_text_batches(batches):
            sets = _Sets.of(batch["text"], width)
            shingles, frequencies = np.unique(
                sets.shingles.view(np.int64), return_counts=True
            )
            frequent = arrays.to_struct_array(
                shingle=shingles, holders=frequencies
            ).filter(frequencies >= _MIN_BATCH_FREQUENCY)
            yield {
                "doc_id": batch["doc_id"],
                "digest": sets.digests.view(np.int64),
                "size": sets.sizes,
                "common": arrays.to_list_array(
                    frequent, np.append(0, np.full(len(batch), len(frequent)))
                ),
            }

    schema = "doc_id bigint, digest bigint, size int, common array<struct<shingle: bigint, holders: bigint>>"
    return map_batches(texts, summarize_batches, schema)


def find_shared_shingles(
    texts: DataFrame, summary_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to potentially meet the similarity threshold.

    ``shingles`` contains only the shared shingles, in a global rarest-first order. A similar set must contain one of
    the first ``prefix`` shingles, and ``longest_list`` is the posting list length of the last shingle in that prefix.

    Shingles are counted exactly, in bounded-size shards that each task processes sequentially. A hot shingle that would
    skew its shard is instead salted across all shards and ranked by its count in ``summary_df``. The ordering affects
    only performance, never the result.
    """
    spark = texts.sparkSession
    num_postings = summary_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = limits.get_shuffle_partitions(spark)
    num_shards = num_partitions * (
        num_postings // (num_partitions * _SHARD_POSTINGS) + 1
    )
    hot_shingles = spark.sparkContext.broadcast(
        _find_hot_shingles(summary_df, num_postings / num_shards / 16)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen: set[tuple[int, int]] = set()
        for batch in chunk_text_batches(batches):
            sets = _Sets.of(batch["text"], width)
            is_new = np.zeros(len(batch), bool)
            for row, key in enumerate(
                zip(sets.digests.tolist(), sets.sizes.tolist(), strict=True)
            ):
                is_new[row] = key not in seen
                seen.add(key)
            posting_counts = sets.sizes * is_new
            shingle = sets.shingles[np.repeat(is_new, sets.sizes)]
            digest = np.repeat(sets.digests, posting_counts)
            salt = digest * (
                hot_shingles.value.index.get_indexer(shingle.view(np.int64)) >= 0
            )
            postings = {
                "shingle": shingle,
                "digest": digest,
                "size": np.repeat(sets.sizes, posting_counts),
            }
            yield _pack_shards(postings, shingle ^ salt, num_shards)

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for postings in _unpack_shards(batches):
            shared_postings = _count_shingle_frequencies(postings, hot_shingles.value)
            yield _pack_shards(shared_postings, shared_postings["digest"], num_shards)

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shared_postings in _unpack_shards(batches):
            yield _assemble_sets(shared_postings, threshold)

    def repartition_by_shard(packed_df: DataFrame) -> DataFrame:
        return packed_df.repartitionById(
            num_partitions, F.col("shard") % num_partitions
        ).sortWithinPartitions("shard")

    packed_schema = "shard int, shingle binary, digest binary, size binary"
    by_shingle_df = repartition_by_shard(
        map_batches(texts.select("text"), emit_postings, packed_schema)
    )
    by_set_df = repartition_by_shard(
        map_batches(
            by_shingle_df, count_frequencies, f"{packed_schema}, holders binary"
        )
    )
    schema = "digest bigint, size int, shingles array<bigint>, prefix int, longest_list bigint"
    return map_batches(by_set_df, build_sets, schema)


def _find_hot_shingles(summary_df: DataFrame, skew_threshold: float) -> pd.Series:
    totals_df = (
        summary_df.select(F.inline("common"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    hot_shingles = (
        totals_df.where(F.col("holders") > skew_threshold)
        .orderBy(F.desc("holders"))
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    return pd.Series(
        hot_shingles["holders"].to_numpy().clip(max=2**32 - 1),
        hot_shingles["shingle"].to_numpy(),
    )


def _count_shingle_frequencies(
    postings: _Postings, hot_shingles: pd.Series
) -> _Postings:
    """Return deduplicated postings for shingles that occur in two or more sets, with each shingle's frequency."""
    order = np.argsort(postings["shingle"])
    shingles = postings["shingle"][order]
    counts = np.diff(arrays.run_offsets(shingles))
    is_hot = hot_shingles.index.get_indexer(shingles.view(np.int64)) >= 0
    postings = _take(postings, order[np.repeat(counts > 1, counts) | is_hot])
    postings = _take(
        postings,
        np.lexsort((postings["size"], postings["digest"], postings["shingle"])),
    )
    postings = _take(postings, arrays.run_offsets(*postings.values())[:-1])
    counts = np.diff(arrays.run_offsets(postings["shingle"]))
    hot_counts = np.append(hot_shingles.to_numpy(), 0)[
        hot_shingles.index.get_indexer(postings["shingle"].view(np.int64))
    ]
    frequencies = np.where(
        hot_counts > 0, hot_counts, np.repeat(counts, counts)
    ).astype(np.uint32)
    return _take(postings | {"holders": frequencies}, frequencies > 1)


def _assemble_sets(postings: _Postings, threshold: Fraction) -> Columns:
    postings = _take(
        postings,
        np.lexsort(
            [postings[field] for field in ("shingle", "holders", "size", "digest")]
        ),
    )
    offsets = arrays.run_offsets(postings["digest"], postings["size"])
    min_overlaps = -(
        -postings["size"][offsets[:-1]].astype(np.int64)
        * threshold.numerator
        // threshold.denominator
    )
    prefix_lengths = np.diff(offsets) - min_overlaps + 1
    starts, lengths, prefix_lengths = (
        values[prefix_lengths > 0]
        for values in (offsets[:-1], np.diff(offsets), prefix_lengths)
    )
    shingles = postings["shingle"][arrays.concat_ranges(starts, lengths)].view(np.int64)
    return {
        "digest": postings["digest"][starts].view(np.int64),
        "size": postings["size"][starts],
        "shingles": arrays.to_list_array(shingles, arrays.lengths_to_offsets(lengths)),
        "prefix": prefix_lengths,
        "longest_list": postings["holders"][starts + prefix_lengths - 1],
    }


def _take(postings: _Postings, indexer: np.ndarray) -> _Postings:
    return {field: values[indexer] for field, values in postings.items()}


def _pack_shards(postings: _Postings, hashes: np.ndarray, num_shards: int) -> Columns:
    shard_ids = (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = arrays.run_offsets(shard_ids[order])
    packed = {
        field: arrays.to_binary_array(values, offsets)
        for field, values in _take(postings, order).items()
    }
    return {"shard": shard_ids[order[offsets[:-1]]], **packed}


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Postings]:
    for batch in rebatch_by_key(batches, "shard"):
        for shard in iter_groups(batch, "shard"):
            yield {
                field: arrays.from_binary_array(shard[field], _POSTING_DTYPES[field])[0]
                for field in shard.schema.names[1:]
            }
