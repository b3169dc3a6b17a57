"""Benchmark contamination detection with an Aho-Corasick automaton.

Texts are normalised to words: runs of letters, digits and non-ASCII characters, with A-Z lowercased.
The automaton indexes every word n-gram of the benchmark's questions and answers, and scans each text once.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.llm import arrays
from authpulse.llm.tasks import (
    Columns,
    unique_column_name,
    whole_text,
    with_arrow_columns,
)
from authpulse.llm.words import ALPHANUMERIC, Words
from authpulse.scaling.joins import join_summary
from authpulse.scaling.scratch import materialize

_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class _Windows:
    """An inverted index from n-grams to benchmark item ids. N-grams are space-padded so only whole words match."""

    holders: dict[bytes, set[str]]

    @classmethod
    def cut(cls, items: pa.Table, window: int) -> "_Windows":
        words = _normalise(items["text"].combine_chunks())
        spaced_text, offsets = words.spaced()
        ids_by_ngram = defaultdict(set)
        for item_id, (start, end) in zip(
            items["item_id"].to_pylist(), pairwise(words.bounds.tolist()), strict=True
        ):
            size = min(window, end - start)
            for i in range(start, end - size + 1) if size else ():
                ids_by_ngram[b" " + spaced_text[offsets[i] : offsets[i + size]]].update(
                    {item_id} - {None}
                )
        return cls(dict(ids_by_ngram))

    @cached_property
    def _index(self) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, window in enumerate(self.holders):
            automaton.add_word(window.decode("latin-1"), ngram_id)
        automaton.make_automaton()
        ngram_sizes = np.array(
            [window.count(b" ") - 1 for window in self.holders], np.int64
        )
        return automaton, ngram_sizes, list(self.holders.values())

    def scan(self, texts: pa.Array, prior_hits: pa.StructArray) -> Columns:
        """Return the matches in each text, merged with ``prior_hits`` from other benchmark shards."""
        automaton, ngram_sizes, ids_by_ngram = self._index
        words = _normalise(texts)
        spaced_text, offsets = words.spaced()
        matches = (
            automaton.iter(" " + spaced_text.decode("latin-1")) if ids_by_ngram else ()
        )
        last_bytes, ngram_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(offsets, last_bytes)
        starts = ends - ngram_sizes[ngram_ids]
        same_text = words.owners[starts] == words.owners[ends - 1]
        starts = starts[same_text]
        ends = ends[same_text]
        ngram_ids = ngram_ids[same_text]

        prior_item_ids, prior_spans = prior_hits.flatten()
        item_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]
        for text_index, ngram_id in set(
            zip(words.owners[starts].tolist(), ngram_ids.tolist(), strict=True)
        ):
            item_ids[text_index] |= ids_by_ngram[ngram_id]
        flat_spans = prior_spans.flatten()
        text_starts = np.repeat(
            words.bounds[:-1], pc.list_value_length(prior_spans).fill_null(0)
        )
        starts = np.append(
            starts, text_starts + flat_spans.field("first_word").to_numpy()
        )
        ends = np.append(ends, text_starts + flat_spans.field("end_word").to_numpy())
        hit_mask = arrays.range_coverage_mask(starts, ends, len(words))
        starts, ends = words.runs(hit_mask)
        text_starts = words.bounds[words.owners[starts]]
        return {
            "n_words": words.counts,
            "n_hit": arrays.reduce_lists(
                np.add, hit_mask.astype(np.int64), words.bounds
            ),
            "item_ids": list(map(sorted, item_ids)),
            "hit_spans": words.spans(
                starts,
                ends,
                first_word=starts - text_starts,
                end_word=ends - text_starts,
            ),
        }


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 400 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` without shuffling the documents.

    ``benchmark`` has ``item_id`` and the ``text_columns``, e.g. a question and an answer. An n-gram is ``window``
    consecutive words of one such text, or the whole text if it is shorter. A document word is a hit if a matching
    n-gram covers it. ``item_ids`` lists the matched items, sorted as strings, and ``hit_spans`` gives the runs of
    consecutive hits by word index and by offset in the original text.

    The automaton's size is estimated before the benchmark is broadcast. If it would exceed ``automaton_bytes`` per
    Python worker, the benchmark is hash-partitioned into shards that fit. Each extra shard adds one pass over the
    texts, from which only the hits are kept and joined back. Sharding does not change the result.

    A null text has no words, in either input. An item with a null id still matches but is omitted from ``item_ids``,
    and items that share an id count as one. Duplicate rows each get a result; existing output columns are replaced.
    """
    texts = F.explode(F.array(*map(whole_text, text_columns)))
    items = benchmark.select(
        F.col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    # Each byte of an item appears in up to ``window`` n-grams, and an automaton node takes about 80 bytes.
    estimated_bytes = (
        80 * window * (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1)
    )
    num_shards = math.ceil(estimated_bytes / automaton_bytes)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    if num_shards == 1:
        return _scan_for_contamination(docs, items, window)

    join_key = unique_column_name(docs, "_text_digest")
    prior_col = unique_column_name(docs, "_earlier")
    keyed = docs.withColumn(join_key, F.sha2(whole_text(), 256))
    scans = (
        _scan_for_contamination(
            keyed.select(join_key, "text"), items.filter(shard == i), window
        )
        for i in range(1, num_shards)
    )
    hits = [
        materialize(
            scan.filter("n_hit > 0")
            .select(join_key, "item_ids", "hit_spans")
            .distinct()
        )
        for scan in scans
    ]
    merged = F.struct(
        *[
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("item_ids", "hit_spans")
        ]
    )
    joined = join_summary(
        keyed,
        reduce(DataFrame.union, hits).groupBy(join_key).agg(merged.alias(prior_col)),
        [join_key],
    )
    return _scan_for_contamination(
        joined, items.filter(shard == 0), window, F.col(prior_col)
    ).drop(join_key, prior_col)


def _scan_for_contamination(
    docs: DataFrame, items: DataFrame, window: int, prior_hits: Column | None = None
) -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(
        _Windows.cut(items.toArrow(), window)
    )
    prior_struct = F.lit(prior_hits).cast(
        f"struct<item_ids: array<string>, hit_spans: {_SPANS_SCHEMA}>"
    )
    return with_arrow_columns(
        docs,
        lambda *inputs: index_bc.value.scan(*inputs),
        _CONTAMINATION_SCHEMA,
        whole_text(),
        prior_struct,
    )


def _normalise(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)
