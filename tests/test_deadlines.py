"""Boundary tests for the SLA deadline rules, with hand-computed expected values."""

from datetime import date, datetime

from authpulse.functions.deadlines import SlaPolicy
from authpulse.operators import enrichment, marts, messages, sla, trends
from tests.comparing import collect_by_key, values
from tests.samples import (
    DAY,
    HOUR,
    MONDAY,
    make_message,
    make_pending_request,
    make_request,
    staged,
    table,
)

BOUNDARY_REQUESTS = [
    make_request(request_id="at limit", elapsed_hours=72.0),
    make_request(
        request_id="late", status="denied", elapsed_hours=72.01, sla_breach_flag=True
    ),
    make_pending_request(request_id="early", days_pending=59.75),
    make_pending_request(
        request_id="warned", days_pending=60.0, approaching_breach=True
    ),
    make_pending_request(request_id="due", days_pending=72.0, approaching_breach=True),
    make_pending_request(
        request_id="urgent",
        is_urgent=True,
        sla_limit_hours=24,
        days_pending=12.0,
        approaching_breach=True,
    ),
    make_pending_request(
        request_id="overdue", status=" PENDING ", sla_limit_hours=24, days_pending=100.0
    ),
    make_pending_request(
        request_id="ageless", days_pending=None, approaching_breach=True
    ),
    make_request(request_id="blank", status=None, is_urgent=None, sla_breach_flag=None),
]


def test_sla_status_for_boundary_requests(spark):
    enriched = enrichment.with_standing(staged(spark, *BOUNDARY_REQUESTS).requests)
    assert values(
        enriched, "request_id", "sla_status", "hours_until_breach", "urgency_type"
    ) == [
        ("at limit", "Within SLA", None, "Standard"),
        ("late", "Breached", None, "Standard"),
        ("early", "On Track", 12.25, "Standard"),
        ("warned", "At Risk", 12.0, "Standard"),
        ("due", "Breached", 0.0, "Standard"),
        ("urgent", "At Risk", 12.0, "Expedited"),
        ("overdue", "Breached", -76.0, "Standard"),
        ("ageless", "At Risk", None, "Standard"),
        ("blank", "Within SLA", None, "Standard"),
    ]


def test_sla_watch_sorts_by_most_overdue_then_longest_pending(spark):
    sla_watch = marts.sort_for_serving(
        marts.SLA_WATCH, marts.build_sla_watch(staged(spark, *BOUNDARY_REQUESTS))
    )
    assert values(sla_watch, "request_id") == [
        "overdue",
        "due",
        "warned",
        "urgent",
        "ageless",
    ]


def test_derived_columns_round_before_comparing_and_preserve_nulls(spark):
    as_of = MONDAY + 60 * HOUR
    rows = [
        make_request(decided_at=MONDAY + 72.004 * HOUR),
        make_request(decided_at=MONDAY + 72.005 * HOUR),
        make_request(decided_at=MONDAY - 1.005 * HOUR, is_urgent=True),
        make_request(decided_at=None),
        make_pending_request(status="Pending"),
        make_pending_request(submitted_at=MONDAY + HOUR, is_urgent=None),
        make_request(status=None),
    ]
    assert values(
        sla.with_deadline_columns(table(spark, "pa_requests", rows), as_of),
        *sla.SLA_COLUMNS
    ) == [
        (72, 72.0, False, None, False),
        (72, 72.01, True, None, False),
        (24, -1.01, False, None, False),
        (72, None, None, None, False),
        (72, None, False, 60.0, True),
        (72, None, False, 59.0, False),
        (72, None, None, None, None),
    ]


def test_policy_sets_both_sla_limits_and_warning_window(spark):
    updates = table(
        spark,
        "request_updates",
        [
            make_message(1, status="pending"),
            make_message(2, request_id="R2", is_urgent=True),
        ],
    )
    actual = collect_by_key(
        messages.derive_current_sla_fields(
            updates, MONDAY + 45 * HOUR, SlaPolicy(48, 8, 2)
        ),
        "request_id",
    )
    assert (actual["R1"].sla_limit_hours, actual["R1"].approaching_breach) == (
        48,
        False,
    )
    assert (actual["R2"].sla_limit_hours, actual["R2"].sla_breach_flag) == (8, True)


def test_elapsed_hours_ignore_dst_transitions(spark):
    pre_dst_times = [datetime(2025, 3, 8, 2, 30), datetime(2024, 11, 2, 12)]
    requests = table(
        spark,
        "pa_requests",
        [
            make_request(submitted_at=start, decided_at=start + DAY)
            for start in pre_dst_times
        ],
    )
    assert values(sla.with_deadline_columns(requests, MONDAY), "elapsed_hours") == [
        24.0,
        24.0,
    ]


def test_sla_status_advances_with_as_of_time(spark):
    requests = staged(spark, make_pending_request(), make_request()).requests
    sla_statuses = [
        values(sla.recompute_sla_status(requests, MONDAY + age * HOUR), "sla_status")
        for age in (59, 60, 72)
    ]
    assert sla_statuses == [["On Track"], ["At Risk"], ["Breached"]]


def test_backlog_counts_request_each_midnight_from_submission_until_decision(spark):
    midnight = datetime(2025, 1, 6)
    requests = staged(
        spark,
        make_request(
            submitted_at=midnight, decided_at=midnight + 3 * DAY, is_urgent=True
        ),
    ).requests
    backlog = trends.daily_open_backlog(
        requests, date(2025, 1, 1), date(2025, 1, 31)
    ).orderBy("backlog_date")
    assert values(backlog, "backlog_date", "overdue_requests", "mean_age_hours") == [
        (date(2025, 1, 6), 0, 0.0),
        (date(2025, 1, 7), 1, 24.0),
        (date(2025, 1, 8), 1, 48.0),
    ]
