"""Approximate nearest neighbours by inner product, using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Spark range-partitions all vectors by their key on each curve, and the curve is split into cells with equal candidate
counts. Each query searches a window of cells around its own position on every curve. Each cell scores its queries
using the original vectors, and the per-cell results are merged and re-ranked.

The required window width depends on the data: a few cells if the vectors cluster, a large fraction of each curve if
they are spread evenly over many dimensions. The width is therefore calibrated on a sample of queries (the probes),
which are answered by brute force. The narrowest window that reaches the target recall on that sample is used.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.llm import arrays
from authpulse.llm.hilbert import Curves
from authpulse.llm.tasks import Columns, map_batches, rebatch_by_key
from authpulse.scaling.joins import join_summary
from authpulse.scaling.scratch import materialize
from authpulse.sources.tables import create_small_dataframe

_log = logging.getLogger(__name__)

_CANDIDATE_LISTS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_LARGEST_CELL = 4096
_TILE_QUERIES = 4096
_SCORED_QUERIES = 64


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours``, the ``recall`` on the probes, and the cells per ``window`` and per curve (``cells``)."""

    neighbours: DataFrame
    recall: float
    window: int
    cells: int


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    num_curves: int = 6,
    target_recall: float = 0.95,
    probes: int = 256,
    cell_rows: int | None = None,
    seed: int = 42,
) -> SearchResult:
    """Find each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Every candidate is indexed. A query
    never matches its own id, ties go to the smaller id, and all candidates are returned if there are fewer than ``k``.
    The search window is sized to reach ``target_recall`` on a sample of up to ``probes`` queries.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite component. Duplicate
    ids are deduplicated by keeping the lexicographically greatest vector. Vectors are zero-padded to the longest one.
    """
    spark = candidates.sparkSession
    vectors = materialize(
        _prepare_vectors(candidates, False).union(_prepare_vectors(queries, True))
    )
    is_candidate = ~F.col("is_query")
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    aggregations = (
        F.count_if(is_candidate),
        F.max(F.size("embedding")),
        F.max(F.when(is_candidate, norm)),
    )
    num_candidates, dimensions, max_norm, num_queries = vectors.agg(
        *aggregations, F.count_if("is_query")
    ).first()
    if not num_candidates or not num_queries:
        return SearchResult(
            create_small_dataframe(spark, [], _NEIGHBOURS_SCHEMA), 1.0, 0, 0
        )

    cell_rows = max(
        cell_rows or min(4 * math.isqrt(num_candidates), _LARGEST_CELL), k + 1
    )
    num_cells = math.ceil(num_candidates / cell_rows)
    assignments = _assign_cells(
        vectors,
        Curves.draw(num_curves, dimensions, max_norm, seed),
        num_candidates,
        cell_rows,
    )
    distances = _cell_distances(
        _sample_ground_truth(vectors, dimensions, k, probes, seed), assignments
    )
    radius = max(int(np.quantile(distances, target_recall, method="higher")), 1)
    neighbours = _search(vectors, assignments, dimensions, k, radius, num_cells)
    result = SearchResult(
        neighbours,
        float((distances <= radius).mean()),
        min(2 * radius + 1, num_cells),
        num_cells,
    )
    _log.info(
        "recall %.3f on the probes, with windows of %d of %d cells",
        result.recall,
        result.window,
        num_cells,
    )
    return result


def _prepare_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduped = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return deduped.withColumn("is_query", F.lit(is_query))


def _assign_cells(
    vectors: DataFrame, curves: Curves, num_candidates: int, cell_rows: int
) -> DataFrame:
    """Assign each vector to a ``cell`` on every ``curve``. Queries sort before candidates with the same key."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            for curve, keys in enumerate(
                curves.keys(
                    _to_embedding_matrix(batch, curves.projections.shape[1] - 1),
                    is_query,
                )
            ):
                yield {
                    "curve": np.full(len(keys), curve),
                    "key": keys,
                    "is_query": is_query,
                    "vec_id": batch["vec_id"],
                }

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        candidates_seen = 0
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            offsets = candidates_seen + arrays.lengths_to_offsets(
                ~batch["is_query"].to_numpy(zero_copy_only=False)
            )
            candidates_seen = offsets[-1]
            passthrough = {
                name: batch[name] for name in ("curve", "is_query", "vec_id")
            }
            yield passthrough | {
                "part": np.full(len(batch), partition_id),
                "before": offsets[:-1],
            }

    sort_keys = ["curve", "key", F.desc("is_query"), "vec_id"]
    keyed = map_batches(
        vectors, compute_keys, "curve int, key bigint, is_query boolean, vec_id bigint"
    )
    schema = "curve int, is_query boolean, vec_id bigint, part int, before bigint"
    indexed = materialize(
        map_batches(
            keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            add_offsets,
            schema,
        )
    )
    partition_counts = dict(
        sorted(indexed.groupBy("part").agg(F.count_if(~F.col("is_query"))).collect())
    )
    partition_offsets = zip(
        partition_counts, accumulate(partition_counts.values(), initial=0), strict=False
    )
    with_offsets = indexed.join(
        F.broadcast(
            create_small_dataframe(
                vectors.sparkSession, partition_offsets, "part int, origin bigint"
            )
        ),
        "part",
    )
    rank = F.least(
        F.col("origin")
        + F.col("before")
        - F.col("curve").cast("bigint") * num_candidates,
        F.lit(num_candidates - 1),
    )
    return with_offsets.select(
        "vec_id", "is_query", "curve", F.floor(rank / cell_rows).alias("cell")
    )


def _sample_ground_truth(
    vectors: DataFrame, dimensions: int, k: int, probes: int, seed: int
) -> DataFrame:
    """Compute the exact neighbours of up to ``probes`` sampled queries in one pass over the candidates."""
    sample = (
        vectors.where("is_query")
        .orderBy(F.xxhash64("vec_id", F.lit(seed)))
        .limit(probes)
    )
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        sample.toArrow().combine_chunks().to_batches()[0]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_top_k(broadcast_queries.value, batch, dimensions, k)
            for batch in batches
        )

    return _merge_top_k(
        map_batches(
            vectors.where(~F.col("is_query")), score_batches, _CANDIDATE_LISTS_SCHEMA
        ),
        k,
    )


def _cell_distances(ground_truth: DataFrame, assignments: DataFrame) -> np.ndarray:
    """Return the minimum distance in cells, across all curves, for each (probe, exact neighbour) pair."""
    pairs = ground_truth.select("query_id", "vec_id").toArrow().to_pandas()
    if pairs.empty:
        return np.zeros(1)
    distinct_ids = create_small_dataframe(
        assignments.sparkSession, zip(np.unique(pairs).tolist()), "vec_id bigint"
    )
    cells = (
        assignments.join(F.broadcast(distinct_ids), "vec_id", "semi")
        .toArrow()
        .to_pandas()
    )
    query_cells = cells[cells.is_query].rename(
        columns={"vec_id": "query_id", "cell": "home"}
    )
    joined = pairs.merge(query_cells, on="query_id").merge(
        cells[~cells.is_query], on=["vec_id", "curve"]
    )
    return (
        (joined.cell - joined.home)
        .abs()
        .groupby([joined.query_id, joined.vec_id])
        .min()
        .to_numpy()
    )


def _search(
    vectors: DataFrame,
    assignments: DataFrame,
    dimensions: int,
    k: int,
    radius: int,
    num_cells: int,
) -> DataFrame:
    """Find each query's top ``k`` among the candidates within ``radius`` cells of it on any curve.

    A tile holds a cell's candidates and a bounded shard of its queries, so a skewed cell is split into several tiles.
    """
    cell, is_query = F.col("cell"), F.col("is_query")
    window = F.sequence(
        F.greatest(cell - radius, F.lit(0)),
        F.least(cell + radius, F.lit(num_cells - 1)),
    )
    query_counts = (
        assignments.where(is_query)
        .groupBy("curve", "cell")
        .count()
        .withColumn("cell", F.explode(window))
    )
    shard_counts = query_counts.groupBy("curve", "cell").agg(
        F.ceil(F.sum("count") / _TILE_QUERIES).alias("shares")
    )
    with_vectors = assignments.join(vectors, ["vec_id", "is_query"])
    exploded = with_vectors.withColumn(
        "cell", F.explode(F.when(is_query, window).otherwise(F.array(cell)))
    )
    query_shard = F.array(F.pmod(F.xxhash64("vec_id"), "shares"))
    all_shards = F.sequence(F.lit(0), F.col("shares") - 1)
    tiles = (
        join_summary(exploded, shard_counts, ["curve", "cell"], "inner")
        .withColumn(
            "share", F.explode(F.when(is_query, query_shard).otherwise(all_shards))
        )
        .select(
            F.xxhash64("curve", "cell", "share").alias("tile"),
            "is_query",
            "vec_id",
            "embedding",
        )
    )

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "tile"):
            offsets = arrays.run_offsets(
                batch["tile"].to_numpy(),
                batch["is_query"].to_numpy(zero_copy_only=False),
            )
            for start, query_start, end in zip(
                offsets[:-1:2], offsets[1::2], offsets[2::2], strict=True
            ):
                yield _find_top_k(
                    batch[query_start:end], batch[start:query_start], dimensions, k
                )

    return _merge_top_k(
        map_batches(
            tiles.repartition("tile").sortWithinPartitions("tile", "is_query"),
            score_tiles,
            _CANDIDATE_LISTS_SCHEMA,
        ),
        k,
    )


def _find_top_k(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, dimensions: int, k: int
) -> Columns:
    """Return the top ``k`` candidates for each query.

    A matrix product selects a shortlist. Its floating-point rounding depends on the matrix shapes, so the shortlist
    includes a tolerance and is rescored pair by pair. This gives a pair the same score in every batch.
    """
    query_matrix = _to_embedding_matrix(queries, dimensions)
    candidate_matrix = _to_embedding_matrix(candidates, dimensions)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    tolerances = 1e-12 * (np.abs(query_matrix) @ np.abs(candidate_matrix).max(axis=0))
    kth, results = -min(k + 1, len(vec_ids)), []
    for start in range(0, len(query_matrix), _SCORED_QUERIES):
        query_slice = slice(start, start + _SCORED_QUERIES)
        products = query_matrix[query_slice] @ candidate_matrix.T
        thresholds = (
            np.partition(products, kth, axis=1)[:, kth] - tolerances[query_slice]
        )
        rows, columns = np.nonzero(products >= thresholds[:, None])
        chunks = np.array_split(
            np.stack([start + rows, columns]), len(rows) // _LARGEST_CELL + 1, axis=1
        )
        scores = np.concatenate(
            [
                (query_matrix[row] * candidate_matrix[column]).sum(axis=1)
                for row, column in chunks
            ]
        )
        results.append(
            _select_top_k(query_ids[start + rows], vec_ids[columns], scores, k)
        )
    query_ids, vec_ids, scores = map(np.concatenate, zip(*results, strict=True))
    offsets = arrays.run_offsets(query_ids)
    list_columns = {
        "vec_ids": arrays.to_list_array(vec_ids, offsets),
        "scores": arrays.to_list_array(scores, offsets),
    }
    return {"query_id": query_ids[offsets[:-1]], **list_columns}


def _merge_top_k(candidate_lists: DataFrame, k: int) -> DataFrame:
    """Merge and rank each query's candidate lists, streaming them so that only the running top ``k`` is buffered."""

    def add_ranks(
        query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> Columns:
        return {
            "query_id": query_ids,
            "rank": _ranks(query_ids),
            "vec_id": vec_ids,
            "score": scores,
        }

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            query_ids = np.repeat(
                batch["query_id"].to_numpy(), batch["vec_ids"].value_lengths()
            )
            incoming = [
                query_ids,
                batch["vec_ids"].flatten().to_numpy(),
                batch["scores"].flatten().to_numpy(),
            ]
            top_k = _select_top_k(*map(np.append, pending, incoming), k)
            last_query_start = np.searchsorted(top_k[0], batch["query_id"][-1].as_py())
            yield add_ranks(*(values[:last_query_start] for values in top_k))
            pending = [values[last_query_start:] for values in top_k]
        yield add_ranks(*pending)

    return map_batches(
        candidate_lists.repartition("query_id").sortWithinPartitions("query_id"),
        merge,
        _NEIGHBOURS_SCHEMA,
    )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return each query's top ``k`` distinct pairs in rank order, excluding self-matches."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[arrays.run_offsets(query_ids[order], vec_ids[order])[:-1]]
    order = order[query_ids[order] != vec_ids[order]]
    order = order[_ranks(query_ids[order]) <= k]
    return [query_ids[order], vec_ids[order], scores[order]]


def _ranks(query_ids: np.ndarray) -> np.ndarray:
    lengths = np.diff(arrays.run_offsets(query_ids))
    return arrays.concat_ranges(np.ones_like(lengths), lengths)


def _to_embedding_matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(batch), dimensions))
    lengths = batch["embedding"].value_lengths().to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = (
        batch["embedding"].flatten().to_numpy()
    )
    return matrix
