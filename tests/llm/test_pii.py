"""Test PII detection against a pure-Python reference. All addresses, numbers and passwords here are synthetic."""

import random
import re

from authpulse.llm.pii import find_pii, redact_pii
from tests.comparing import get_physical_plan
from tests.llm.brute_force import BASE_KINDS, base_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents, collect_sorted_by_id


def collect_pii_matches(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = collect_sorted_by_id(find_pii(create_documents(spark, texts)))
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.pii]
        for row in rows
    ]


def test_base_spans_match_reference_on_fuzzed_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-_+ (a1🙂é",
        "x@y.z",
        "1.2.3.4",
        "256",
        "0007",
        "4111111111111111",
        "4111 1111-1111 1111",
    ]
    fragments += ["+1 (415) 555-0100", " version ", "99999999999"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)
    ]
    for row in find_pii(create_documents(spark, texts)).collect():
        spans = [
            (kind, span.start, span.end)
            for kind in BASE_KINDS
            for span in row.pii
            if span.kind == kind
        ]
        assert spans == base_spans(row.text or ""), row.text


def test_checksums_validate_pattern_matches(spark):
    valid = {
        "iban": "GB82 WEST 1234 5698 7654 32",
        "bankcard": "3782 822463 10005",
        "ssn": "219-09-9999",
    }
    invalid = [
        "GB83 WEST 1234 5698 7654 32",
        "3782 822463 10006",
        "666-09-9999",
        "4111111111111112",
        "1.2.3.256",
    ]
    assert collect_pii_matches(spark, [*valid.values(), *invalid]) == [
        [span] for span in valid.items()
    ] + [[]] * len(invalid)


def test_context_words_adjust_score(spark):
    texts = ["NPI 1234567893", "some 1234567893", "415-555-0100", "order 415-555-0100"]
    assert collect_pii_matches(spark, texts) == [
        [("npi", "1234567893")],
        [],
        [("localphone", "415-555-0100")],
        [],
    ]
    rows = collect_sorted_by_id(
        find_pii(
            create_documents(spark, ["host 10.0.0.1", "10.0.0.1", "version 10.0.0.1"])
        )
    )
    assert [row.pii[0].score for row in rows] == [1.0, 0.75, 0.55]


def test_extended_kinds_only_add_spans_missed_by_base_kinds(spark):
    assert collect_pii_matches(
        spark,
        ["+1 (415) 555-0100, 4111111111111111", "+1 (415) 555-0100 4111111111111111"],
    ) == [
        [("phone", "+1 (415) 555-0100"), ("card", "4111111111111111")],
        [("localphone", "(415) 555-0100"), ("bankcard", "4111111111111111")],
    ]


def test_long_runs_and_many_spans_do_not_overflow(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "é x@y.z " * 3000,
    ]
    rows = collect_sorted_by_id(find_pii(create_documents(spark, texts)))
    assert [len(row.pii) for row in rows] == [0, 0, 0, 1, 3000]
    assert [span.start for span in rows[-1].pii] == list(range(2, 8 * 3000, 8))


def test_redaction_merges_overlaps_and_preserves_other_text_without_python_udfs(spark):
    texts = ["🙂 mail 1.2.3.4@x.org, password=hunter2345 or 10.0.0.1", *EDGE_CASE_TEXTS]
    redacted = redact_pii(create_documents(spark, texts))
    assert [row.text for row in collect_sorted_by_id(redacted)] == [
        "🙂 mail <EMAIL>, <SECRET> or <IP>",
        *EDGE_CASE_TEXTS,
    ]
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(redacted))


def test_redaction_preserves_text_between_many_spans(spark):
    gaps = [" é🙂\n" * (i % 150) + " " for i in range(3000)]
    (row,) = redact_pii(create_documents(spark, ["x@y.z".join(gaps)])).collect()
    assert row.text == "<EMAIL>".join(gaps)
