"""Test the timeline operators against a brute-force pairwise reference, with many ties, duplicates and shared IDs."""

import random
from collections import defaultdict
from statistics import fmean

import pytest

from authpulse.operators import cases
from tests.comparing import assert_same_rows, values
from tests.samples import DAY, MONDAY, make_request, staged


def make_overlapping_requests(seed):
    choice = random.Random(seed).choice
    timestamps = [
        None,
        *[MONDAY + days * DAY for days in (0, 1, 2, 3, 5, 30, 31, 32, 60)],
    ]
    rows = [
        make_request(
            request_id=choice([None, "R1", "R1", "R2", "R3", "R4"]),
            patient_id=choice(
                [None, "busy", f"P{choice(range(25))}", f"P{choice(range(25))}"]
            ),
            submitted_at=choice(timestamps),
            decided_at=choice(timestamps),
            status=choice(
                [None, "pending", "approved", "denied", "denied", "withdrawn"]
            ),
            denial_reason_code=choice([None, *"abcdefghij"]),
        )
        for _ in range(240)
    ]
    return rows + rows[:20]


def get_other_requests_in_case(row, rows):
    same_case = [
        other
        for other in rows
        if row["patient_id"] and other["patient_id"] == row["patient_id"]
    ]
    return [
        other
        for other in same_case
        if other["request_id"] != row["request_id"] and other["submitted_at"]
    ]


@pytest.mark.parametrize(("session", "seed"), [("spark", 1), ("cramped", 2)])
def test_overlapping_requests(request, session, seed):
    def is_open(row, as_of):
        decided_later = (
            row["status"] and row["decided_at"] and row["decided_at"] > as_of
        )
        return (
            row["request_id"]
            and row["submitted_at"] < as_of
            and (row["status"] == "pending" or decided_later)
        )

    rows = make_overlapping_requests(seed)
    expected = []
    for row in [row for row in rows if row["request_id"] and row["submitted_at"]]:
        if open_requests := [
            other
            for other in get_other_requests_in_case(row, rows)
            if is_open(other, row["submitted_at"])
        ]:
            overlap_stats = len({other["request_id"] for other in open_requests}), min(
                other["submitted_at"] for other in open_requests
            )
            expected.append(
                (
                    row["request_id"],
                    row["patient_id"],
                    row["submitted_at"],
                    *overlap_stats,
                )
            )

    overlaps = cases.find_overlapping_requests(
        staged(request.getfixturevalue(session), *rows).requests
    )
    columns = (
        "request_id",
        "patient_id",
        "submitted_at",
        "open_before",
        "earliest_open_at",
    )
    assert expected
    assert_same_rows(values(overlaps, *columns), expected)


@pytest.mark.parametrize(("session", "seed"), [("spark", 3), ("cramped", 4)])
def test_resubmission_outcomes(request, session, seed):
    rows = make_overlapping_requests(seed)
    by_reason = defaultdict(list)
    for row in [
        row
        for row in rows
        if row["patient_id"] and row["status"] == "denied" and row["decided_at"]
    ]:
        delays = [
            ((other["submitted_at"] - row["decided_at"]) / DAY, other)
            for other in get_other_requests_in_case(row, rows)
        ]
        resubmissions = [
            (days, other["status"]) for days, other in delays if 0 < days <= 30
        ]
        by_reason[row["denial_reason_code"]].append(resubmissions)

    expected = []
    for reason, denials in by_reason.items():
        first_delays = [
            min(days for days, _ in resubmissions)
            for resubmissions in denials
            if resubmissions
        ]
        approved_count = sum(
            any(status == "approved" for _, status in resubmissions)
            for resubmissions in denials
        )
        mean_delay = fmean(first_delays) if first_delays else None
        expected.append(
            ("A", reason, len(denials), len(first_delays), approved_count, mean_delay)
        )
    outcomes = cases.compute_resubmission_outcomes(
        staged(request.getfixturevalue(session), *rows).requests
    )
    assert_same_rows(outcomes.collect(), expected)
