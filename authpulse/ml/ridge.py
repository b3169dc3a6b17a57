"""Ridge regression on categorical factors: a row's prediction is the global mean plus the effects of its terms.

One large factor, such as the provider, may have unbounded cardinality. Each row has only one of its levels, so they are
eliminated exactly on the executors, leaving one equation per term of the small (low-cardinality) factors. That system
is solved by conjugate gradients, with one pass over the large factor's aggregates per iteration. The system without
the large factor is the preconditioner, so about a dozen iterations suffice.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.measures import sum_columns
from authpulse.ml.design import Design, conjugate_gradients
from authpulse.scaling.joins import join_lookup
from authpulse.scaling.scratch import materialize
from authpulse.sources.tables import create_small_dataframe

_EFFECTS_SCHEMA = "term string, rows bigint, total double, effect double"


def fit_adjusted_means(
    df: DataFrame,
    value_col: str,
    factors: Sequence[str],
    large_factor: str,
    penalty: float,
) -> DataFrame:
    """Return each ``term`` with its count of ``rows``, ``raw_mean`` and ``adjusted_mean`` (global mean plus effect).

    The effects minimise the squared error with L2 regularisation of strength ``penalty``. Each factor must be a
    non-null column of terms, and no term may occur in more than one factor.
    """
    agg_exprs = [F.count("*").alias("rows"), F.sum(value_col).alias("total")]
    design = Design.gather(df.groupBy(*factors).agg(*agg_exprs), factors)
    mean = design.cells["total"].sum() / max(design.cells["rows"].sum(), 1)
    effects = _solve_by_elimination(
        design,
        _build_profiles(df, design, factors, large_factor, agg_exprs),
        mean,
        penalty,
    )
    raw_mean = F.col("total") / F.col("rows")
    adjusted_mean = F.col("effect") + float(mean)
    return effects.select(
        "term", "rows", raw_mean.alias("raw_mean"), adjusted_mean.alias("adjusted_mean")
    )


def _build_profiles(
    df: DataFrame,
    design: Design,
    factors: Sequence[str],
    large_factor: str,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate to one row per large-factor term. ``links`` holds its row counts, with at most one entry per cell."""
    schema = df.select(F.lit(0).alias("cell"), *factors).schema
    cell_ids = create_small_dataframe(
        df.sparkSession, design.cells[list(factors)].itertuples(), schema
    )
    return materialize(
        join_lookup(df, materialize(cell_ids), factors, "inner")
        .groupBy(F.col(large_factor).alias("term"), "cell")
        .agg(*agg_exprs)
        .repartition("term")
        .groupBy("term")
        .agg(
            *sum_columns("rows", "total"),
            F.collect_list(F.struct("cell", "rows")).alias("links")
        )
    )


def _solve_by_elimination(
    design: Design, profiles: DataFrame, mean: float, penalty: float
) -> DataFrame:
    """Solve the normal equations by eliminating the large factor (Schur complement), then back-substituting."""
    weights = design.cells["rows"].to_numpy()
    counts = design.per_term(weights)
    totals = design.per_term(design.cells["total"])
    profiles = profiles.withColumns(
        {
            "response": F.col("total") - float(mean) * F.col("rows"),
            "stiffness": F.col("rows") + float(penalty),
        }
    )
    term_indices = profiles.sparkSession.sparkContext.broadcast(design.places)

    def matvec(effects: np.ndarray) -> np.ndarray:
        zero_response = profiles.withColumn("response", F.lit(0.0))
        return design.multiply(weights, penalty, effects) + _sum_large_factor_effects(
            zero_response, term_indices, effects
        )

    rhs = (
        totals
        - mean * counts
        - _sum_large_factor_effects(profiles, term_indices, np.zeros(len(counts)))
    )
    solution = conjugate_gradients(
        matvec, rhs, lambda residual: design.solve(weights, penalty, residual)
    )
    small_effects = create_small_dataframe(
        profiles.sparkSession,
        zip(design.terms, counts, totals, solution, strict=True),
        _EFFECTS_SCHEMA,
    )
    compute_large_effects = _large_factor_effects(term_indices, solution)

    def back_substitute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["term", "rows", "total"]).append_column(
                "effect", pa.array(compute_large_effects(batch))
            )

    return small_effects.union(profiles.mapInArrow(back_substitute, _EFFECTS_SCHEMA))


def _large_factor_effects(
    term_indices: Broadcast, effects: np.ndarray
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that computes the large-factor effects for a batch of profiles.

    Each effect is the term's mean residual after the small-factor ``effects``, shrunk by the penalty.
    """

    def compute_effects(batch: pa.RecordBatch) -> np.ndarray:
        links = batch["links"].flatten()
        parent_indices = batch["links"].value_parent_indices().to_numpy()
        fitted = links.field("rows").to_numpy() * effects[
            term_indices.value[:, links.field("cell").to_numpy()]
        ].sum(axis=0)
        return (
            batch["response"].to_numpy()
            - np.bincount(parent_indices, fitted, len(batch))
        ) / batch["stiffness"].to_numpy()

    return compute_effects


def _sum_large_factor_effects(
    profiles: DataFrame, term_indices: Broadcast, effects: np.ndarray
) -> np.ndarray:
    """Sum the ``_large_factor_effects`` over the rows of each small-factor term."""
    compute_large_effects = _large_factor_effects(term_indices, effects)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_sums = np.zeros(len(effects))
        for batch in batches:
            links = batch["links"].flatten()
            parent_indices = batch["links"].value_parent_indices().to_numpy()
            weighted_effects = (
                links.field("rows").to_numpy()
                * compute_large_effects(batch)[parent_indices]
            )
            for terms in term_indices.value[:, links.field("cell").to_numpy()]:
                np.add.at(term_sums, terms, weighted_effects)
        yield pa.record_batch({"place": np.arange(len(term_sums)), "pull": term_sums})

    partial_sums = profiles.mapInArrow(sum_partition, "place bigint, pull double")
    totals = partial_sums.groupBy("place").agg(*sum_columns("pull")).toArrow()
    return np.bincount(
        totals["place"].to_numpy(), totals["pull"].to_numpy(), len(effects)
    )
