"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from authpulse.llm.jaccard_join import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
)
from authpulse.llm.overlaps import find_spanning_edges
from authpulse.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.brute_force import (
    brute_force_duplicate_groups,
    shingle_set,
    find_connected_components,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    replace_random_words,
    generate_words,
    table,
)


def make_near_duplicate_corpus() -> list[str | None]:
    """Build exact duplicates, near duplicates around the threshold, sliding windows and short low-vocabulary texts."""
    rng = random.Random(0)
    base = generate_words(0, 120)
    long_text = generate_words(1, 200)
    texts = [base] * 30 + [
        replace_random_words(base, seed, seed % 4) for seed in range(90)
    ]
    texts += [long_text[start : start + 100] for start in range(0, 60, 6)]
    texts += [rng.choices("abAÉé", k=rng.randint(1, 7)) for _ in range(60)]
    texts += [
        generate_words(seed // 3, 12) + generate_words(seed, seed % 3)
        for seed in range(30, 90)
    ]
    corpus = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("width", "threshold", "options"),
    [
        pytest.param(4, 0.85, {"block_sets": 16}, id="small tiles"),
        pytest.param(5, 0.8, {"boundary": 0}, id="all heavy"),
        pytest.param(2, 0.5, {"boundary": 10**6}, id="all light"),
        pytest.param(4, 0.85, {"boundary": 10}, id="light meets heavy"),
    ],
)
def test_groups_match_brute_force(spark, width, threshold, options):
    texts = make_near_duplicate_corpus()
    join = JaccardJoin.prepare(
        create_documents(spark, texts),
        shingle_words=width,
        threshold=threshold,
        **options,
    )
    assert_same_rows(
        join.groups().collect(), brute_force_duplicate_groups(texts, width, threshold)
    )


def test_each_edge_is_counted_and_listed_exactly_once(spark):
    texts = make_near_duplicate_corpus()
    sets = [shingle_set(text, 4) for text in texts]
    similarities = {
        (left, right): Fraction(
            len(sets[left] & sets[right]), len(sets[left] | sets[right]) or 1
        )
        for left, right in itertools.combinations(range(len(sets)), 2)
    }
    edges = {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(85, 100)
    }
    first_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    degrees = Counter(itertools.chain.from_iterable(edges))

    join = JaccardJoin.prepare(
        create_documents(spark, texts), shingle_words=4, threshold=0.85, block_sets=16
    )
    assert_same_rows(
        join.link_counts().collect(),
        [
            (doc_id, first_id, degrees[doc_id])
            for doc_id, first_id in enumerate(first_ids)
        ],
    )
    assert_same_rows(
        join.pairs().collect(),
        [(*pair, edges[pair]) for pair in edges if set(pair) <= set(first_ids)],
    )


def test_spanning_edges_connect_similar_sets_via_short_and_long_posting_lists():
    rng = random.Random(1)
    sets = [
        {*range(-4, 0), *rng.sample(range(8 * (seed % 40), 8 * (seed % 40) + 8), 6)}
        for seed in range(160)
    ]
    tile = pa.record_batch(
        {"shingles": list(map(list, sets)), "size": [10] * 160, "probes": [True] * 160}
    )
    members, roots = find_spanning_edges(tile, Fraction(4, 5))
    groups = np.arange(160)
    groups[members] = roots
    assert groups.tolist() == find_connected_components(sets, Fraction(4, 5))


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(longest_list: int) -> int:
        set_stats = [
            (size, size // 5, longest_list) for size in (10, 100, 1000, 10_000)
        ]
        return choose_size_boundary(
            create_small_dataframe(
                spark, set_stats, "size int, prefix int, longest_list bigint"
            )
        )

    assert [compute_boundary(length) for length in (2, 1000, 100_000)] == [
        10,
        100,
        1000,
    ]


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(cramped):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (5, "c d"),
        (7, "A  B"),
        (2, "c d"),
        (3, None),
        (4, None),
    ]
    assert_same_rows(
        JaccardJoin.prepare(table(cramped, rows)).groups().collect(),
        [
            (None, 1, None, 1),
            (3, 0, 3, 1),
            (4, 0, 4, 1),
            (2, 1, 2, 2),
            (5, 1, 2, 2),
            (7, 1, 5, 3),
        ]
        + [(5, 1, 5, 3)] * 2,
    )


def test_drop_near_duplicates_keeps_only_first_row_per_group(spark):
    base = generate_words(0, 200)
    expected = [(1, " ".join(base)), (3, "other"), (4, None), (5, ""), (None, "other")]
    docs = table(
        spark,
        [
            *expected,
            expected[0],
            (2, " ".join(replace_random_words(base, 1, 1))),
            (9, "OTHER"),
        ],
    )
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        expected
    )


def test_groups_match_brute_force_with_many_shards_per_task(spark, monkeypatch):
    monkeypatch.setattr("authpulse.llm.shingles._SHARD_POSTINGS", 100)
    texts = make_near_duplicate_corpus()
    groups = JaccardJoin.prepare(create_documents(spark, texts)).groups()
    assert_same_rows(groups.collect(), brute_force_duplicate_groups(texts, 5, 0.8))
