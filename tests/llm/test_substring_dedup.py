"""Test substring deduplication against a brute-force lookup of all word windows."""

import random
import re

import pytest

from authpulse.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_words,
    table,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(
    texts: list[str | None], window: int
) -> list[tuple[int, int, list[str]]]:
    seen, results = set(), []
    for words in map(split, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        results.append(
            (
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
        seen.update(ngrams)
    return results


def make_repeated_passage_corpus() -> list[str | None]:
    """Build texts with a shared passage of varying length, near duplicates, self-repetition and long word runs."""
    rng = random.Random(0)
    passage = generate_words(0, 80)
    base = generate_words(1, 400)
    texts = [
        generate_words(seed, seed % 70)
        + passage[: 45 + seed % 36]
        + generate_words(seed + 500, seed % 9)
        for seed in range(2, 110)
    ]
    texts += [replace_random_words(base, seed, seed % 5) for seed in range(20)] + [
        generate_words(900, 60) * 3
    ]
    texts += [
        ["la"] * 3000,
        ["la"] * 49,
        ["la"] * 50,
        ["la", "LA"] * 200,
        generate_words(901, 30_000) + passage,
    ]
    corpus = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("window", "bucket_words"), [(50, 20_000), (50, 100), (3, 10), (1, 500)]
)
def test_dedup_matches_brute_force_across_bucket_sizes(cramped, window, bucket_words):
    texts = make_repeated_passage_corpus()
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            create_documents(cramped, texts), window=window, bucket_words=bucket_words
        )
    )
    assert [
        (row.n_words, row.n_removed, split(row.kept_text)) for row in rows
    ] == brute_force_dedup(texts, window)


def test_dedup_preserves_whitespace_and_spans_use_original_offsets(spark):
    text = " é🙂\n\na  b\tc  stays\n"
    _, row = collect_sorted_by_id(
        remove_repeated_passages(create_documents(spark, ["a b c", text]), window=3)
    )
    assert row.kept_text == " é🙂\n\nstays\n"
    assert [text[span.start : span.end] for span in row.removed_spans] == ["a  b\tc"]


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (None, "c d"),
        (1, "a b"),
        (1, "a b"),
        (1, "x a b"),
        (2, "a b y"),
        (2, "a b y"),
        (2, "c d"),
    ]
    result = remove_repeated_passages(table(spark, rows), window=2).select(
        "doc_id", "kept_text"
    )
    assert_same_rows(result.collect(), [*rows[:5], (2, "y"), (2, "y"), (2, "c d")])
