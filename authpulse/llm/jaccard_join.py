"""An exact, size-aware Jaccard similarity join on word shingles (based on Deng, Tao and Li, 2018).

1. Each distinct set keeps its shared shingles, rarest first; see ``shingles``. Two similar sets have one shingle in
   common within a short prefix of that order, and two within a prefix that is one longer.
2. Sets below a size boundary are light: they enumerate all two-shingle subsets of the longer prefix. The others are
   heavy: they are added to the inverted list of each prefix shingle. The boundary is chosen to minimise cost.
3. Lists and subsets with the same first set, their pivot, are merged into one neighbourhood. A set is therefore
   shuffled once per pivot rather than once per shingle or per candidate.
4. Each neighbourhood is scanned in tiles of bounded size; see ``overlaps``. Candidate pairs are never materialised
   as rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authpulse.llm.components import connected_components
from authpulse.llm.overlaps import find_owned_pairs, find_spanning_edges
from authpulse.llm.shingles import SET_KEY, summarize_shingle_sets, find_shared_shingles
from authpulse.llm.tasks import (
    Columns,
    iter_groups,
    map_batches,
    materialize_and_release,
    rebatch_by_key,
    whole_text,
)
from authpulse.scaling.joins import join_lookup, join_summary
from authpulse.scaling.scratch import materialize

# Shuffling one row costs about as much as scanning this many inverted list entries.
_ENTRIES_PER_ROW = 50

# A set's weight is its shingle count, with this minimum, so one block weight limit bounds both sets and shingles.
_MIN_SET_WEIGHT = 1024

_NO_BOUNDARY = 2**31 - 1


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a similarity self-join. Get results with ``groups``, ``link_counts`` or ``pairs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct shingles, or its whole
    word sequence if it is too short. Documents are linked if their Jaccard similarity is at least the threshold.

    A text that is null or has no words has an empty set and is never linked. Rows with a null id are not linked either.
    Rows that share an id are each compared by their own text, and repeated rows count as duplicates. Other columns are
    not read.
    """

    described: DataFrame
    sets: DataFrame
    members: DataFrame
    threshold: Fraction
    block_weight: int

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        boundary: int | None = None,
        block_sets: int = 1024,
    ) -> "JaccardJoin":
        """Shingle the texts and build the candidate neighbourhoods.

        ``boundary`` overrides the cost-based size boundary. A tile has one or two blocks of up to ``block_sets`` sets.
        Both parameters affect only performance.
        """
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be 1 or more, and threshold above 0 and at most 1"
            )
        min_similarity = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
        summaries = materialize(summarize_shingle_sets(texts, shingle_words))
        shared = find_shared_shingles(
            texts.dropna(subset=["doc_id"]), summaries, shingle_words, min_similarity
        )
        sets = materialize_and_release(
            shared.withColumn("node", F.monotonically_increasing_id())
        )
        members = _build_neighbourhoods(
            sets,
            choose_size_boundary(sets) if boundary is None else boundary,
            min_similarity,
        )
        digest = F.when(
            F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("digest")
        ).alias("digest")
        return cls(
            summaries.select("doc_id", digest, "size"),
            sets,
            members,
            min_similarity,
            block_sets * _MIN_SET_WEIGHT,
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``component_size`` per row.

        Large neighbourhoods are first hash-partitioned into small tiles twice, which connects a large near-duplicate
        cluster in linear time. Only sets left outside the largest component are then compared with all the others.
        """
        roots = self.sets.join(self._components(), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        with_roots = self._copies().join(
            roots.select(*SET_KEY, "root"), SET_KEY, "left"
        )
        grouped = materialize(with_roots.filter("copies > 1 OR root IS NOT NULL"))
        linked = grouped.filter("root IS NOT NULL")
        unlinked = grouped.filter("root IS NULL")
        totals = linked.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies")
        )
        by_set = join_summary(
            linked.drop("first", "copies"), totals, ["root"], "inner"
        ).unionByName(unlinked)
        return join_summary(self.described, by_set.drop("root"), SET_KEY).select(
            "doc_id",
            F.col("size").cast("bigint").alias("n_shingles"),
            F.coalesce("first", "doc_id").alias("component_id"),
            F.coalesce("copies", F.lit(1)).alias("component_size"),
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``representative`` (smallest id with an identical set) and ``n_links`` per row.

        All pairs in a neighbourhood are compared, so a large near-duplicate cluster takes quadratic time, spread over
        many tasks.
        """
        threshold = self.threshold

        def count_links(tile: pa.RecordBatch) -> Columns:
            left, right, _ = find_owned_pairs(tile, threshold)
            links = np.zeros(len(tile), np.int64)
            np.add.at(
                links,
                np.append(left, right),
                tile["copies"].to_numpy()[np.append(right, left)],
            )
            return {name: tile[name].to_numpy() for name in SET_KEY} | {"links": links}

        tile_counts = self._scan_everything(
            count_links, "digest bigint, size int, links bigint"
        )
        by_set = self._copies().join(
            tile_counts.groupBy(*SET_KEY).agg(F.sum("links").alias("links")),
            SET_KEY,
            "left",
        )
        return join_summary(self.described, by_set, SET_KEY).select(
            "doc_id",
            F.coalesce("first", "doc_id").alias("representative"),
            F.zeroifnull(F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` per linked pair of distinct sets, by representative id."""
        threshold = self.threshold

        def score_pairs(tile: pa.RecordBatch) -> Columns:
            left, right, overlaps = find_owned_pairs(tile, threshold)
            representatives = tile["first"].to_numpy()
            sizes = tile["size"].to_numpy()
            min_ids, max_ids = np.sort(
                [representatives[left], representatives[right]], axis=0
            )
            union_sizes = sizes[left] + sizes[right] - overlaps
            return {
                "doc_id": min_ids,
                "other_id": max_ids,
                "similarity": overlaps / union_sizes,
            }

        return self._scan_everything(
            score_pairs, "doc_id bigint, other_id bigint, similarity double"
        )

    def _copies(self) -> DataFrame:
        by_set = self.described.dropna().groupBy(*SET_KEY)
        return by_set.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))

    def _components(self) -> DataFrame:
        num_buckets = F.ceil(F.col("total") / (self.block_weight / 8))
        salted = self.members.withColumn(
            "deal", F.explode(F.sequence(F.lit(1), F.least(num_buckets, F.lit(2))))
        )
        tile = F.xxhash64(
            "pivot", "deal", F.pmod(F.xxhash64("node", "deal"), num_buckets)
        ).alias("tile")
        components = connected_components(
            self._span(salted.select(tile, "node", F.lit(True).alias("probes")))
        )

        with_roots = join_lookup(
            self.members.filter(num_buckets > 1), components, ["node"]
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
        unresolved_pivots = materialize(
            with_roots.groupBy("pivot", "total", "root")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("pivot", "total")
            .agg(
                F.max_by("root", "weight").alias("main"),
                F.max("weight").alias("settled"),
            )
            .filter(F.col("settled") < F.col("total"))
            .drop("total")
        )
        if unresolved_pivots.isEmpty():
            return components
        remaining = join_lookup(with_roots, unresolved_pivots, ["pivot"], "inner")
        tiles = _assign_tiles(
            remaining,
            F.col("root") == F.col("main"),
            F.col("settled"),
            self.block_weight,
        )
        return connected_components(
            components.union(self._span(tiles.select("tile", "node", "probes")))
        )

    def _span(self, tiles: DataFrame) -> DataFrame:
        threshold = self.threshold

        def find_edges(tile: pa.RecordBatch) -> Columns:
            members, roots = find_spanning_edges(tile, threshold)
            return {
                "node": tile["node"].to_numpy()[members],
                "root": tile["node"].to_numpy()[roots],
            }

        return _compare_tiles(
            tiles,
            self.sets.select("node", "size", "shingles"),
            find_edges,
            "node bigint, root bigint",
        )

    def _scan_everything(
        self, compare: Callable[[pa.RecordBatch], Columns], schema: str
    ) -> DataFrame:
        preceding_rows = (
            Window.partitionBy("node")
            .orderBy("pivot")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        members = self.members.withColumn(
            "earlier_pivots", F.collect_list("pivot").over(preceding_rows)
        )
        tiles = _assign_tiles(members, F.lit(False), F.lit(0), self.block_weight)
        return _compare_tiles(
            tiles, self.sets.join(self._copies(), SET_KEY), compare, schema
        )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin.groups`` component, with all its columns.

    Rows that share an id are kept or dropped together, and deduplicated by text if kept. All null-id rows are kept.
    """
    groups = JaccardJoin.prepare(
        docs, shingle_words=shingle_words, threshold=threshold
    ).groups()
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first")
    by_id = groups.groupBy("doc_id").agg(is_first, F.count("*").alias("rows"))
    duplicates = materialize(by_id.filter("rows > 1 OR NOT is_first"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_docs = join_lookup(
        rows, duplicates.select("doc_id"), ["doc_id"], "anti"
    ).select("row.*")
    if (repeated_ids := duplicates.filter("is_first").select("doc_id")).isEmpty():
        return unique_docs
    repeated_docs = join_lookup(rows, repeated_ids, ["doc_id"], "semi").select("row.*")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the minimum size of a heavy set, chosen among quarter powers of two to minimise total cost.

    A light set costs one row per subset. A heavy set costs one row per prefix shingle plus a scan of its longest list.
    """
    prefix = F.col("prefix").cast("double")
    light_cost_delta = (
        prefix * (prefix + 1) / 2 - prefix - F.col("longest_list") / _ENTRIES_PER_ROW
    )
    size_buckets = (
        sets.groupBy(F.floor(4 * F.log2("size")))
        .agg(F.min("size"), F.sum(light_cost_delta))
        .collect()
    )
    sorted_buckets = sorted(size_buckets)
    boundaries = [min_size for _, min_size, _ in sorted_buckets] + [_NO_BOUNDARY]
    return min(
        zip(
            accumulate((delta for _, _, delta in sorted_buckets), initial=0),
            boundaries,
            strict=True,
        )
    )[1]


def _signatures(boundary: int, threshold: Fraction) -> Column:
    """Return the blocking keys used to find a set's candidate matches."""
    size = F.col("size")
    extended_prefix = F.slice("shingles", 1, F.col("prefix") + 1)

    def hash_pairs(shingle: Column, index: Column) -> Column:
        return F.transform(
            F.slice("shingles", 1, index),
            lambda preceding: F.xxhash64(preceding, shingle),
        )

    # A light set is also indexed if it could match a heavy set, or if one common shingle is enough for a match.
    is_indexed = (size >= int(boundary * threshold)) | (size <= int(1 / threshold))
    empty_array = F.array().cast("array<bigint>")
    return F.concat(
        F.when(
            size < boundary, F.flatten(F.transform(extended_prefix, hash_pairs))
        ).otherwise(empty_array),
        F.when(is_indexed, F.slice("shingles", 1, F.col("prefix"))).otherwise(
            empty_array
        ),
    )


def _build_neighbourhoods(
    sets: DataFrame, boundary: int, threshold: Fraction
) -> DataFrame:
    """Return ``pivot``, ``node``, the set ``weight`` and the neighbourhood ``total``. Similar sets share a pivot."""
    weight = F.greatest(F.size("shingles"), F.lit(_MIN_SET_WEIGHT))
    weighted_sets = sets.select(
        "node",
        weight.alias("weight"),
        _signatures(boundary, threshold).alias("signatures"),
    )
    entries = weighted_sets.select(
        "node", "weight", F.explode_outer("signatures").alias("signature")
    )
    node_ranges = entries.groupBy("signature").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    pivots = node_ranges.filter(F.col("pivot") < F.col("last")).drop("last")
    members = materialize(
        join_summary(entries, pivots, ["signature"], "inner")
        .drop("signature")
        .distinct()
    )
    return join_summary(
        members,
        members.groupBy("pivot").agg(F.sum("weight").alias("total")),
        ["pivot"],
        "inner",
    )


def _assign_tiles(
    members: DataFrame, is_resolved: Column, resolved_weight: Column, block_weight: int
) -> DataFrame:
    """Split a neighbourhood into pending and resolved blocks; pair each pending block with every block in a ``tile``.

    A set is shuffled once for each block paired with its own. Blocks are therefore small when few sets are pending,
    which adds parallelism at little cost, and grow to ``block_weight`` when many are.
    """
    pending_weight = F.col("total") - resolved_weight
    target_weight = F.least(
        F.greatest(pending_weight / 8, F.lit(block_weight / 16)), F.lit(block_weight)
    )
    pending_blocks = F.ceil(pending_weight / target_weight)
    resolved_blocks = F.ceil(resolved_weight / target_weight)
    node_hash = F.xxhash64("node")
    block = F.when(
        is_resolved, pending_blocks + F.pmod(node_hash, resolved_blocks)
    ).otherwise(F.pmod(node_hash, pending_blocks))
    partners = F.sequence(
        F.lit(0),
        F.when(is_resolved, pending_blocks).otherwise(pending_blocks + resolved_blocks)
        - 1,
    )
    return members.select(
        "*", block.alias("block"), F.explode(partners).alias("partner")
    ).select(
        *members.columns,
        F.xxhash64(
            "pivot", F.least("block", "partner"), F.greatest("block", "partner")
        ).alias("tile"),
        (F.col("block") <= F.col("partner")).alias("probes"),
        (F.col("block") == F.col("partner")).alias("is_diagonal"),
    )


def _compare_tiles(
    tiles: DataFrame,
    sets: DataFrame,
    compare: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Join sets to their tiles and apply ``compare`` to each tile. A total order keeps task retries deterministic."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "tile"):
            results = [compare(tile) for tile in iter_groups(batch, "tile")]
            yield {
                name: np.concatenate([columns[name] for columns in results])
                for name in results[0]
            }

    joined = join_lookup(tiles, sets, ["node"], "inner")
    return map_batches(
        joined.repartition("tile").sortWithinPartitions(
            "tile", F.desc("probes"), "node"
        ),
        scan_partition,
        schema,
    )
