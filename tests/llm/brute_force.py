"""Brute-force reference implementations used to verify the operators."""

import itertools
import re
from fractions import Fraction

import numpy as np
import pytest
import tiktoken

from authpulse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe

BASE_KINDS = ("email", "ip", "card", "phone")


def build_encoders(ranks: dict[bytes, int]) -> tuple[ByteBpe, tiktoken.Encoding]:
    return ByteBpe(ranks), tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def base_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match: str) -> bool:
        luhn_digits = [
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(match)[::-1])
        ]
        return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_connected_components(sets: list[set], threshold: Fraction) -> list[int]:
    labels = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if (intersection := sets[i] & sets[j]) and len(intersection) >= threshold * len(
            sets[i] | sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = tuple(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
    return {
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_size: int, threshold: float
) -> list[tuple]:
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    groups = find_connected_components(shingle_sets, Fraction(str(threshold)))
    return [
        (doc_id, len(shingle_sets[doc_id]), group, groups.count(group))
        for doc_id, group in enumerate(groups)
    ]


def normalise_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = normalise_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in (
        (item_id, normalise_words(item))
        for item_id, item in items
        if normalise_words(item)
    ):
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def compute_recall(rows: list, vectors: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that every query has ``k`` distinct neighbours in rank order with exact scores."""
    hits = []
    for query_id, neighbours in itertools.groupby(
        sorted(rows), lambda row: row.query_id
    ):
        neighbours, scores = list(neighbours), vectors @ vectors[query_id]
        ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, k + 1)) and len(
            set(ids) - {query_id}
        ) == k
        assert [row.score for row in neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        hits.extend(scores[ids] >= np.sort(np.delete(scores, query_id))[-k] - 1e-12)
    return float(np.mean(hits))
