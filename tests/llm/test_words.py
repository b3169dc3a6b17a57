"""Test the helpers shared by the operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from authpulse.llm.components import connected_components
from authpulse.llm.examples import Examples, fit_on_sample
from authpulse.llm.tasks import rebatch_by_key
from authpulse.llm.words import BoundedCache, Words
from authpulse.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    create_documents,
    replace_random_words,
    generate_words,
    table,
)


def draw_examples(docs, labels, rows_per_label: int, bytes_per_label: int) -> Examples:
    return fit_on_sample(
        docs, labels, lambda examples: examples, rows_per_label, bytes_per_label
    )


@settings(deadline=None)
@given(st.lists(st.text(" \t\nab é🙂", max_size=12), max_size=5))
def test_words_and_offsets_match_regex(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    matches = [list(re.finditer(r"[^\x20\x09-\x0D]+", text)) for text in texts]
    assert words.spellings.to_pylist() == [
        match[0].encode() for doc_matches in matches for match in doc_matches
    ]
    spans = words.spans(np.arange(len(words)), np.arange(len(words)) + 1).to_pylist()
    assert spans == [
        [{"start": match.start(), "end": match.end()} for match in doc_matches]
        for doc_matches in matches
    ]
    contains_a = np.array(
        ["a" in match[0] for doc_matches in matches for match in doc_matches], bool
    )
    assert words.without(contains_a).to_pylist() == [
        re.sub(r"[^ \t\n]*a[^ \t\n]*[ \t\n]*", "", text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_rebatch_by_key_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == sorted(keys) and all(rebatched)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_full_cache_retains_oldest_entries_and_computes_misses():
    computed_keys = []
    cache = BoundedCache(
        lambda keys: [computed_keys.append(key) or key.upper() for key in keys],
        budget=1000,
    )
    keys = [b"key%d" % i for i in range(50)]
    assert cache.look_up(keys + keys) == [key.upper() for key in keys + keys]
    assert cache.look_up([keys[0], keys[-1]]) == [b"KEY0", b"KEY49"]
    assert computed_keys == [*keys, keys[-1]]


def test_connected_components_handles_path_star_and_degenerate_edges(cramped):
    path = [(node, node + 1) for node in range(100, 112)]
    star = [(50, leaf) for leaf in range(-3, 90)]
    edges = create_small_dataframe(
        cramped, [*path, *star, *star, (200, 200), (201, None)], "a bigint, b bigint"
    )
    expected = dict.fromkeys(range(101, 113), 100) | dict.fromkeys(range(-2, 90), -3)
    assert sorted(map(tuple, connected_components(edges).collect())) == sorted(
        expected.items()
    )


def test_sampling_respects_limits_and_weights_restore_label_distribution(spark):
    docs = create_documents(
        spark, [" ".join(generate_words(seed, 20)) for seed in range(200)]
    )
    labels = create_small_dataframe(
        spark,
        [(doc_id, int(doc_id < 20)) for doc_id in range(200)],
        "doc_id bigint, label int",
    )
    examples = draw_examples(docs, labels, rows_per_label=10, bytes_per_label=1 << 20)
    assert np.bincount(examples.labels).tolist() == [10, 10]
    assert np.isclose(np.average(examples.labels, weights=examples.weights), 0.1)
    assert (
        examples.texts == draw_examples(docs.repartition(5), labels, 10, 1 << 20).texts
    )
    assert (
        0
        < sum(map(len, draw_examples(docs, labels, 10, 500).texts.to_pylist()))
        <= 1000
    )


def test_sampling_ignores_invalid_labels_and_drops_near_duplicates(spark):
    near_duplicates = [
        (seed, " ".join(replace_random_words(generate_words(0, 400), seed, 1)))
        for seed in range(10, 40)
    ]
    docs = table(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (None, "e"),
            *near_duplicates,
        ],
    )
    edge_case_labels = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)]
    labels = create_small_dataframe(
        spark,
        edge_case_labels + [(doc_id, 1) for doc_id, _ in near_duplicates],
        "doc_id bigint, label int",
    )
    examples = draw_examples(docs, labels, 100, 1 << 20)
    sampled = list(
        zip(examples.texts.to_pylist(), examples.labels.tolist(), strict=True)
    )
    assert [example for example in sampled if len(example[0]) < 9] == [
        ("", 0),
        ("b", 1),
    ]
    assert len(sampled) == 3
