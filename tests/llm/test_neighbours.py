"""Test Hilbert curve ordering, and nearest-neighbour recall against a brute-force search."""

import itertools
import math

import numpy as np
import pytest

from authpulse.llm.hilbert import hilbert_keys
from authpulse.llm.neighbours import nearest_neighbours
from authpulse.sources.tables import create_small_dataframe
from tests.llm.brute_force import compute_recall

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_meet_recall_target_with_narrow_window(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(120, 24))[
        rng.integers(0, 120, 6000)
    ] + 0.05 * rng.normal(size=(6000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = create_small_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    search = nearest_neighbours(df, df.filter("vec_id % 10 = 0"), k=10, cell_rows=32)
    assert search.window < search.cells / 20 and search.recall >= 0.95
    assert compute_recall(search.neighbours.collect(), vectors, 10) >= 0.9


def test_unclustered_vectors_with_varying_norms_and_duplicates_meet_recall_target(
    cramped,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 32)) * rng.uniform(0.2, 3, (1500, 1))
    vectors[::3] = vectors[0]
    df = create_small_dataframe(cramped, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    rows = nearest_neighbours(
        df, df.filter("vec_id % 5 = 0"), probes=100
    ).neighbours.collect()
    assert len(rows) == 300 * 20 and compute_recall(rows, vectors, 20) >= 0.9


def test_invalid_vectors_are_ignored_and_ties_resolve_to_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (13, [2.0, 5.0]),
        (12, [2.0]),
        (11, [-1.0, 1.0]),
        (11, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = create_small_dataframe(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTOR_SCHEMA
    ).selectExpr("*", "1 AS is_query", "2 AS score")
    rows = nearest_neighbours(df, df.filter("vec_id <= 10")).neighbours.collect()
    assert sorted(map(tuple, rows)) == [
        (10, 1, 12, 2.0),
        (10, 2, 13, 2.0),
        (10, 3, 11, -1.0),
    ]
    single_row_df = df.filter("vec_id = 10")
    assert nearest_neighbours(single_row_df, single_row_df).neighbours.isEmpty()
