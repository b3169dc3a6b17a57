"""Test benchmark contamination detection against a brute-force n-gram search."""

import random

import pytest

from authpulse.llm.decontamination import mark_contamination
from authpulse.sources.tables import create_small_dataframe
from tests.llm.brute_force import brute_force_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 30, 200_000], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force(spark, automaton_bytes):
    rng = random.Random(0)
    long_item = generate_words(0, 40)
    items = [
        (2, " ".join(long_item)),
        (10, " ".join(long_item[15:30])),
        (3, "Ba, de!"),
        (3, "é"),
        (None, "go go"),
    ]
    items += [(4, None), (5, "..."), items[0]]
    texts = [
        generate_words(seed, 30)
        + long_item[seed % 31 :][: 7 + seed % 9]
        + generate_words(-seed, seed % 3)
        for seed in range(120)
    ]
    texts += [
        long_item[:6],
        long_item[6:12],
        generate_words(200, 40_000) + long_item,
        ["É", "é"],
    ]
    texts = [
        "".join(
            rng.choice([word, word.title()]) + rng.choice(" \n_,") for word in words
        )
        for words in texts
    ]
    texts += EDGE_CASE_TEXTS
    docs = create_documents(spark, texts).orderBy("doc_id").coalesce(2)
    rows = collect_sorted_by_id(
        mark_contamination(
            docs,
            create_small_dataframe(spark, items, ITEM_SCHEMA),
            automaton_bytes=automaton_bytes,
        )
    )
    expected = [brute_force_contamination(text, items) for text in texts]
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected


def test_question_and_answer_spans_use_original_text_offsets(spark):
    # A synthetic benchmark item.
    benchmark = create_small_dataframe(
        spark,
        [("q1", "Where is the café?", "next door")],
        "item_id string, ask string, reply string",
    )
    text = "🙂 So: WHERE is...\nthe café?! Not next doors, but next-door."
    (row,) = mark_contamination(
        create_documents(spark, [text]), benchmark, text_columns=["ask", "reply"]
    ).collect()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHERE is...\nthe café",
        "next-door",
    ]
    assert (row.n_hit, row.item_ids) == (6, ["q1"])


def test_empty_benchmark_produces_no_matches(spark):
    (row,) = mark_contamination(
        create_documents(spark, ["a b"]), create_small_dataframe(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.hit_spans) == (2, 0, [], [])
