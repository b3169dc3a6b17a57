"""Remove passages that also occur in an earlier document, using super-k-mer partitioning.

A window's minimiser is the minimum hash of its word n-grams, so identical windows have the same minimiser. Consecutive
windows that share a minimiser form a run, which is shuffled to that minimiser's bucket as one packed string. Within a
bucket, windows are sorted and duplicates are detected by comparing their words, not their hashes.

Runs overlap, so together they are several times the size of the corpus. Minimisers are therefore counted first, and a
run is shuffled only if its minimiser occurs in another document. The counts also identify skewed buckets, which are
split by salting. The first occurrences of a window in each split are then reconciled in two additional small sorts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authpulse.llm import arrays
from authpulse.llm.tasks import (
    Columns,
    map_batches,
    materialize_and_release,
    unique_column_name,
    chunk_text_batches,
    rebatch_by_key,
    whole_text,
    with_arrow_columns,
)
from authpulse.llm.words import Words
from authpulse.scaling import limits
from authpulse.scaling.joins import join_lookup
from authpulse.scaling.scratch import materialize

_ROW_KEY_SCHEMA = "struct<doc_id: bigint, variant: bigint>"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept_text string"
_MAX_RUN_LENGTH = 64
_WINDOWS_PER_SORT = 100_000


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, bucket_words: int = 30_000
) -> DataFrame:
    """Deduplicate passages, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` columns.

    Text is split into words on ASCII whitespace, without normalization. A word is removed if it is part of ``window``
    consecutive words that also occur in a document with a smaller ``doc_id``; all windows are evaluated against the
    original input. ``kept_text`` preserves whitespace, except after a removed word. ``bucket_words`` is the number of
    packed words above which a bucket is split, and affects only performance.

    A null text has no words and an empty ``kept_text``. Rows with a null id are excluded from matching. Rows that share
    an id are not deduplicated against each other, and each gets its own result. Conflicting columns are overwritten.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    key_col = unique_column_name(docs, "_row")
    cuts_col = unique_column_name(docs, "_cuts")
    row_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    )
    keyed_df = docs.withColumn(key_col, row_key)
    texts = keyed_df.select(F.col(key_col).alias("row"), "text")

    shared_df = _find_shared_minimisers(texts, window, bucket_words).withColumnRenamed(
        "row", key_col
    )
    # Both joins use the documents unmodified, so Spark can reuse a single shuffle.
    candidates_df = (
        keyed_df.select("doc_id", "text", key_col)
        .join(shared_df, key_col, "left")
        .withColumnRenamed(key_col, "row")
    )
    repeated_df = _find_repeated_ranges(_pack_runs(candidates_df, window), window)
    cuts_df = repeated_df.groupBy(F.col("row").alias(key_col)).agg(
        F.collect_set(F.struct("first", "end")).alias(cuts_col)
    )
    return with_arrow_columns(
        keyed_df.join(cuts_df, key_col, "left"),
        _cut,
        _RESULT_SCHEMA,
        whole_text(),
        F.col(cuts_col),
    ).drop(key_col, cuts_col)


@dataclass(frozen=True)
class _Runs:
    """The runs in a batch, each with its ``first`` word index, number of ``windows`` and ``minimiser``."""

    words: Words
    first: np.ndarray
    windows: np.ndarray
    minimiser: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> "_Runs":
        words = Words(texts)
        # N-grams of this length rarely match by chance, but still give runs averaging a third of a window.
        ngram_size = span = max(2 * window // 5, 1)
        min_hashes = arrays.hash_ngrams(words.hashes(), ngram_size)
        while step := min(span - ngram_size + 1, window - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        window_starts = arrays.concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        min_hashes = min_hashes[window_starts]
        offsets = arrays.run_offsets(min_hashes, words.owners[window_starts])
        run_starts, run_ends = arrays.split_ranges(
            offsets[:-1], offsets[1:], _MAX_RUN_LENGTH
        )
        return cls(
            words,
            window_starts[run_starts],
            run_ends - run_starts,
            min_hashes[run_starts].view(np.int64),
        )


def _find_shared_minimisers(
    texts: DataFrame, window: int, bucket_words: int
) -> DataFrame:
    """Return each ``row``'s minimisers that are ``shared`` with another document, with the ``splits`` per bucket."""

    def extract_runs(batch: pa.Array) -> Columns:
        runs = _Runs.of(batch, window)
        records = arrays.to_struct_array(
            minimiser=runs.minimiser, windows=runs.windows.astype(np.int8)
        )
        return {
            "runs": arrays.to_list_array(
                records, np.searchsorted(runs.first, runs.words.bounds)
            )
        }

    schema = "runs array<struct<minimiser: bigint, windows: tinyint>>"
    doc_runs_df = with_arrow_columns(
        texts.where(F.col("row.doc_id").isNotNull()), extract_runs, schema, whole_text()
    )
    runs_df = materialize(doc_runs_df.drop("text")).select("row", F.inline("runs"))
    is_shared = F.min("row.doc_id") < F.max("row.doc_id")
    num_splits = F.ceil(F.sum(F.col("windows") + (window - 1)) / bucket_words)
    buckets_df = runs_df.groupBy("minimiser").agg(
        is_shared.alias("is_shared"), num_splits.alias("splits")
    )
    shared_df = materialize_and_release(buckets_df.where("is_shared").drop("is_shared"))
    joined_df = join_lookup(runs_df.drop("windows"), shared_df, ["minimiser"], "inner")
    by_row_df = joined_df.groupBy("row").agg(
        F.collect_set(F.struct("minimiser", "splits")).alias("shared")
    )
    return materialize_and_release(by_row_df)


def _pack_runs(candidates_df: DataFrame, window: int) -> DataFrame:
    """Return one row per run that must be shuffled, with its words ``packed`` into one string."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in chunk_text_batches(map(_deduplicate_candidates, batches)):
            runs, shared = _Runs.of(batch["text"], window), batch["shared"].flatten()
            shared_minimisers, shared_indices = np.unique(
                shared.field("minimiser").to_numpy(), return_index=True
            )
            matches = pd.Index(shared_minimisers).get_indexer(runs.minimiser)
            starts, num_windows, minimiser = (
                values[matches >= 0]
                for values in (runs.first, runs.windows, runs.minimiser)
            )
            num_splits = shared.field("splits").to_numpy()[
                shared_indices[matches[matches >= 0]]
            ]
            row_indices = runs.words.owners[starts]
            row_keys = batch["row"].take(row_indices)
            positions = starts - runs.words.bounds[row_indices]
            salt_seed = arrays.mix_hashes(
                row_keys.field("doc_id").to_numpy().view(np.uint64)
            ) + positions.astype(np.uint64)
            joined_text, byte_offsets = runs.words.spaced()
            spans = zip(
                byte_offsets[starts].tolist(),
                byte_offsets[starts + num_windows + window - 1].tolist(),
                strict=True,
            )
            yield {
                "bucket": minimiser
                + arrays.mix_hashes(salt_seed).view(np.int64) % num_splits,
                "is_split": num_splits > 1,
                "row": row_keys,
                "first": positions,
                "packed": [joined_text[start:end] for start, end in spans],
            }

    schema = f"bucket bigint, is_split boolean, row {_ROW_KEY_SCHEMA}, first int, packed binary"
    return map_batches(
        candidates_df.withColumn("text", whole_text()), pack_batches, schema
    )


def _deduplicate_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the rows that have a shared minimiser, deduplicated by row key."""
    batch = batch.filter(batch["shared"].is_valid())
    keys = np.column_stack([field.to_numpy() for field in batch["row"].flatten()])
    return batch.take(np.unique(keys, axis=0, return_index=True)[1])


def _find_repeated_ranges(runs_df: DataFrame, window: int) -> DataFrame:
    """Return ``row``, ``first`` and ``end`` for word ranges that also occur in an earlier document."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "bucket"):
            bucket_offsets = arrays.run_offsets(batch["bucket"].to_numpy())
            chunk_offsets = bucket_offsets[
                arrays.run_offsets(
                    bucket_offsets[:-1] * _MAX_RUN_LENGTH // _WINDOWS_PER_SORT
                )
            ]
            for start, end in pairwise(chunk_offsets.tolist()):
                yield from _find_bucket_duplicates(batch[start:end], window)

    sorted_df = runs_df.repartition("bucket").sortWithinPartitions("bucket")
    ranges_df = map_batches(
        sorted_df,
        find_duplicates,
        f"row {_ROW_KEY_SCHEMA}, first int, end int, undecided binary",
    )
    is_duplicate = F.col("undecided").isNull()
    # Compare first occurrences within salted groups (one per partition), then globally. Confirmed duplicates pass through.
    for salt in (
        F.pmod(
            F.xxhash64("row"),
            F.lit(limits.get_shuffle_partitions(runs_df.sparkSession)),
        ),
        F.lit(0),
    ):
        window_spec = Window.partitionBy(
            "undecided",
            F.when(is_duplicate, F.xxhash64("row", "first")).otherwise(salt),
        )
        is_earliest = F.col("row.doc_id") == F.min("row.doc_id").over(window_spec)
        ranges_df = ranges_df.withColumn(
            "undecided", F.when(is_earliest, F.col("undecided"))
        )
    return ranges_df.where(is_duplicate).drop("undecided")


def _find_bucket_duplicates(runs: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Sort the windows of complete buckets and yield the duplicate ranges, then the first occurrences in salted buckets.

    Windows are compared only within their bucket, so a retried task returns the same rows regardless of batch boundaries.
    """
    words = Words(runs["packed"])
    starts = arrays.concat_ranges(words.bounds[:-1], words.counts - window + 1)
    run_indices = words.owners[starts]
    bucket_ids = arrays.parent_indices(
        arrays.run_offsets(runs["bucket"].to_numpy())
    ).astype(np.int32)
    keys = np.column_stack(
        [
            bucket_ids[run_indices],
            sliding_window_view(words.distinct[1], window)[starts],
        ]
    ).ravel()
    ranks = pc.rank(
        arrays.to_binary_array(keys, np.arange(0, len(keys) + 1, window + 1)),
        tiebreaker="dense",
    ).to_numpy()
    doc_ids = runs["row"].field("doc_id").to_numpy()[run_indices]
    min_doc_ids = np.full(len(starts) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[ranks]
    positions = (
        runs["first"].to_numpy()[run_indices] + starts - words.bounds[run_indices]
    )

    offsets = arrays.run_offsets(is_duplicate, run_indices)
    first_windows, last_windows = (
        indices[is_duplicate[offsets[:-1]]]
        for indices in (offsets[:-1], offsets[1:] - 1)
    )
    row_keys = runs["row"].take(run_indices[first_windows])
    yield {
        "row": row_keys,
        "first": positions[first_windows],
        "end": positions[last_windows] + window,
        "undecided": [None] * len(first_windows),
    }

    unresolved = np.flatnonzero(
        runs["is_split"].to_numpy(zero_copy_only=False)[run_indices] & ~is_duplicate
    )
    if len(unresolved):
        joined_text, byte_offsets = words.spaced()
        spans = zip(
            byte_offsets[starts[unresolved]].tolist(),
            byte_offsets[starts[unresolved] + window].tolist(),
            strict=True,
        )
        row_keys = runs["row"].take(run_indices[unresolved])
        range_starts = positions[unresolved]
        yield {
            "row": row_keys,
            "first": range_starts,
            "end": range_starts + window,
            "undecided": [joined_text[a:b] for a, b in spans],
        }


def _cut(texts: pa.Array, cuts: pa.ListArray) -> Columns:
    words, ranges = Words(texts), cuts.flatten()
    doc_offsets = np.repeat(words.bounds[:-1], pc.list_value_length(cuts).fill_null(0))
    starts, ends = (
        doc_offsets + ranges.field(name).to_numpy() for name in ("first", "end")
    )
    is_removed = arrays.range_coverage_mask(starts, ends, len(words))
    return {
        "n_words": words.counts,
        "n_removed": arrays.reduce_lists(
            np.add, is_removed.astype(np.int64), words.bounds
        ),
        "removed_spans": words.spans(*words.runs(is_removed)),
        "kept_text": words.without(is_removed),
    }
