"""Check each report on a small synthetic dataset against results calculated by hand from its definition."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime

import pytest

from authpulse.queries.catalog import all_queries
from tests.comparing import assert_same_rows
from tests.samples import (
    DAY,
    HOUR,
    LOOKUPS,
    MONDAY,
    to_csv_line,
    form,
    make_file_lines,
    make_message,
    make_pending_request,
    make_request,
    write_tables,
)

NEXT_MONDAY = MONDAY + 7 * DAY
JANUARY = date(2025, 1, 1)
WEEK_1 = MONDAY.date()
WEEK_2 = NEXT_MONDAY.date()
REFRESH_TIME = datetime(2025, 3, 20, 8)
MUTUAL = "Quorathia Mutual"
SLOW = "Slow, Inc."
NORTH = "North, Ltd"
DOCS = "MISSING_DOCS"


def make_denied_request(
    hours: float = 10.0, submitted_at: datetime = MONDAY, **overrides: object
) -> dict:
    """Build a request for the frequently denied procedure, denied ``hours`` hours after submission."""
    time_fields = {
        "submitted_at": submitted_at,
        "decided_at": submitted_at + hours * HOUR,
        "elapsed_hours": hours,
    }
    return (
        make_request(
            status="denied", procedure_code="02", denial_reason_code=DOCS, **time_fields
        )
        | overrides
    )


SLOW_PAYER_FIELDS = {
    "payer_id": "B",
    "provider_npi": "N2",
    "patient_id": "P4",
    "is_urgent": True,
    "sla_limit_hours": 24,
}
UNKNOWN_KEYS = {"payer_id": "Z", "provider_npi": "N9", "patient_id": "P5"}
REQUESTS = [
    make_request(),
    make_denied_request(
        80.0,
        request_id="R2",
        patient_id="P2",
        sla_breach_flag=True,
        auto_approve_score=0.3,
    ),
    make_denied_request(
        20.0, NEXT_MONDAY, request_id="R3", provider_npi="N2", auto_approve_score=0.5
    )
    | {"status": " DENIED", "denial_reason_code": None},
    make_pending_request(
        request_id="R4",
        patient_id="P3",
        submitted_at=NEXT_MONDAY,
        created_at=NEXT_MONDAY + DAY,
    ),
    make_denied_request(
        30.0,
        request_id="R5",
        sla_breach_flag=True,
        auto_approve_score=0.35,
        **SLOW_PAYER_FIELDS
    ),
    make_pending_request(
        request_id="R6",
        days_pending=30.0,
        approaching_breach=True,
        created_at=MONDAY + 30 * HOUR,
    )
    | SLOW_PAYER_FIELDS,
    make_pending_request(
        request_id="R7", days_pending=65.0, approaching_breach=True, **UNKNOWN_KEYS
    ),
]
DUPLICATE_REQUESTS = [
    make_pending_request(created_at=MONDAY),
    make_request(),
    make_request(status="Approved "),
    make_request(request_id="R2"),
]


@dataclass(frozen=True)
class Example:
    """A query's expected ``rows`` after the ``where`` filter, with ``tables`` overriding the default inputs."""

    rows: list[tuple]
    where: str = "true"
    tables: dict[str, list[dict]] = field(default_factory=dict)


EXAMPLES = {
    "approval_trend_by_payer": Example(
        [
            ("month", "A", JANUARY, MUTUAL, 3, 1, 33.33),
            ("month", "B", JANUARY, SLOW, 1, 0, 0.0),
            ("week", "A", WEEK_1, MUTUAL, 2, 1, 50.0),
            ("week", "A", WEEK_2, MUTUAL, 1, 0, 0.0),
            ("week", "B", WEEK_1, SLOW, 1, 0, 0.0),
        ]
    ),
    "compliance_trend_by_payer": Example(
        [
            ("A", WEEK_1, 2, 1, 50.0, None, 50.0),
            ("A", WEEK_2, 1, 1, 100.0, 50.0, 200 / 3),
            ("A", WEEK_1 + 28 * DAY, 1, 0, 0.0, None, 50.0),
            ("B", WEEK_1, 1, 0, 0.0, None, 0.0),
        ],
        tables={
            "pa_requests": [
                *REQUESTS,
                make_request(submitted_at=MONDAY + 28 * DAY, sla_breach_flag=None),
            ]
        },
    ),
    "payer_rate_shifts": Example(
        [
            ("A", WEEK_1, "denial", 10, 0.1, None, None, False),
            ("A", WEEK_1, "breach", 10, 0.0, None, None, False),
            ("A", WEEK_2, "denial", 4, 1.0, 0.1, 0.55, True),
            ("A", WEEK_2, "breach", 4, 0.0, 0.0, 0.0, False),
        ],
        tables={
            "pa_requests": [
                make_denied_request(),
                *[make_request()] * 9,
                *[make_denied_request(submitted_at=NEXT_MONDAY)] * 4,
            ]
        },
    ),
    "sla_policy_comparison": Example(
        [
            *[(policy, "A", 3, 1, 100 / 3, 0) for policy in ("tight", "current")],
            *[(policy, "B", 1, 1, 100.0, 1) for policy in ("tight", "current")],
            *[(policy, "Z", 0, 0, None, 0) for policy in ("current", "loose")],
            ("tight", "Z", 0, 0, None, 1),
            ("loose", "A", 3, 0, 0.0, 0),
            ("loose", "B", 1, 0, 0.0, 0),
        ]
    ),
    "submission_time_profile": Example([(1, 9, 7, 4, 75.0, 50.0, 35.0)]),
    "time_to_decision_curve": Example(
        [
            ("A", "Standard", 12, 1, 3, 1 / 4),
            ("A", "Standard", 24, 1, 2, 1 / 4),
            *[
                ("A", "Standard", horizon, 2, 1, 1 - 3 / 4 * 1 / 2)
                for horizon in (48, 72)
            ],
            *[("A", "Standard", horizon, 3, 0, 1.0) for horizon in (168, 336)],
        ],
        tables={
            "pa_requests": [
                make_denied_request(10.0),
                make_pending_request(days_pending=24.0),
                make_denied_request(48.0),
                make_denied_request(80.0),
                make_denied_request(-1.0),
            ]
        },
    ),
    "provider_scorecard": Example(
        [
            ("N1", "Dr. Ünal", "Surgery", 3, 1, 1, 3, 33.33, 45.0, 2),
            ("N2", "Dr. Lee", "Surgery", 3, 2, 1, 2, 66.67, 25.0, 1),
            ("N3", "", None, 0, 0, 0, 0, None, None, None),
            ("IDLE", "Dr. Idle", "Surgery", 0, 0, 0, 0, None, None, None),
        ]
    ),
    "organization_rollup": Example(
        [
            ("organization", "OH", NORTH, 3, 1, 1, 1, 3),
            ("organization", "oh", NORTH, 3, 2, 1, 1, 2),
            ("organization", None, None, 1, 0, 1, 0, 1),
            ("state", "OH", None, 3, 1, 1, 1, 3),
            ("state", "oh", None, 3, 2, 1, 1, 2),
            ("state", None, None, 1, 0, 1, 0, 1),
            ("all", None, None, 7, 3, 3, 2, 5),
        ]
    ),
    "dashboard_datasets": Example(
        [
            ("B", "hours", "B", None, 30.0),
            ("B", "breaches", "B", None, 100.0),
            ("B", "reasons", "B", DOCS, 1.0),
            ("B", "procedures", "01", None, 0.0),
            ("B", "procedures", "02", None, 100.0),
            ("B", "specialties", "Radiology", None, 0.0),
            ("B", "specialties", "Surgery", None, 100.0),
            ("B", "pending", "Expedited", None, 1.0),
            ("B", "approvals", "2025-01-01", "B", 0.0),
            ("B", "compliance", "2025-01-06", None, 0.0),
            ("B", "kpis", "total_requests", None, 2.0),
            ("B", "kpis", "avg_approval_hrs", None, 30.0),
            ("B", "kpis", "denial_rate_pct", None, 50.0),
            ("B", "kpis", "total_breaches", None, 1.0),
            (None, "compliance", "2025-01-06", None, 33.33),
            (None, "compliance", "2025-01-13", None, 100.0),
        ],
        "payer_filter IN ('B', 'Z') OR payer_filter IS NULL AND chart = 'compliance'",
    ),
    "denial_rate_by_specialty": Example(
        [
            ("procedure", "Radiology", 4, 0, 0.0),
            ("procedure", "Surgery", 3, 3, 100.0),
            ("provider", "Surgery", 6, 3, 50.0),
            ("provider", None, 1, 0, 0.0),
        ]
    ),
    "denial_reason_share": Example(
        [(DOCS, "Papers missing", 2, 66.7), (None, None, 1, 33.3)]
    ),
    "denial_reasons_by_payer": Example(
        [
            ("A", DOCS, MUTUAL, 1, 50.0),
            ("A", None, MUTUAL, 1, 50.0),
            ("B", DOCS, SLOW, 1, 100.0),
        ]
    ),
    "expected_vs_actual_denials": Example(
        [
            ("A", "01", 0.1, 2, 0, 0.2, 0.0),
            ("A", "02", 0.18, 2, 2, 0.36, 2 / 0.36),
            ("B", "01", 0.4, 1, 0, 0.4, 0.0),
            ("B", "02", 0.55, 1, 1, 0.55, 1 / 0.55),
            ("Z", "01", None, 1, 0, None, None),
        ]
    ),
    "frequent_denial_sources": Example(
        [("N1", "02", 2996, 3000), ("N2", "02", 3, 3000)],
        tables={
            "pa_requests": [
                make_denied_request(provider_npi=npi)
                for npi in ["N1"] * 2996 + ["N2"] * 3 + ["N3", None]
            ]
        },
    ),
    "procedure_reason_ranking": Example(
        [("01", "b", 2, 1), ("01", "B", 1, 2), ("01", "a", 1, 3)],
        tables={
            "pa_requests": [
                make_request(denial_reason_code=code)
                for code in ("a", "b", "b", "B", None)
            ]
        },
    ),
    "monitor_kpis": Example([(7, 35.0, 42.9, 2, 1, 1, False)]),
    "serve_monitor_page": Example(
        [
            ("headline", 1, "total_requests", None, 7.0),
            ("headline", 2, "avg_approval_hrs", None, 35.0),
            ("watch", 1, "R6", "Breached", -6.0),
            ("watch", 2, "R7", "At Risk", 7.0),
            ("payers", 1, "A", MUTUAL, 36.67),
            ("payers", 2, "B", SLOW, 30.0),
            ("procedures", 1, "02", 'Knee, "total"', 100.0),
            ("procedures", 2, "01", "Scan", 0.0),
            ("trend", 1, "2025-01-06", None, 33.33),
            ("trend", 2, "2025-01-13", None, 100.0),
        ],
        "panel_rank <= 2",
    ),
    "filtered_watch_views": Example(
        [
            (
                "all",
                1,
                "R6",
                SLOW,
                "Scan",
                "Expedited",
                24,
                30.0,
                -6.0,
                "Breached",
                0.8,
            ),
            ("all", 2, "R7", None, "Scan", "Standard", 72, 65.0, 7.0, "At Risk", 0.8),
            (
                "expedited",
                1,
                "R6",
                SLOW,
                "Scan",
                "Expedited",
                24,
                30.0,
                -6.0,
                "Breached",
                0.8,
            ),
        ]
    ),
    "payers_vs_limit": Example(
        [
            ("A", MUTUAL, 1, 72.0, 100.0, 0.0, 0, 0, False, 0.48),
            ("B", SLOW, 1, 200.0, 100.0, 0.0, 0, 0, True, 1.0),
            ("Z", None, 1, None, 0.0, None, 0, 1, False, 0.0),
        ],
        tables={
            "pa_requests": [
                make_denied_request(72.0),
                make_denied_request(200.0, payer_id="B"),
                REQUESTS[-1],
            ]
        },
    ),
    "pending_by_urgency": Example(
        [("Standard", 2, 0, 1, 1), ("Expedited", 1, 1, 0, 0)]
    ),
    "watch_alert_counts": Example(
        [
            *[(SLOW, urgency, 1, 0, False) for urgency in ("All", "Expedited")],
            *[(None, urgency, 0, 1, False) for urgency in ("All", "Standard")],
            (SLOW, "Standard", 0, 0, True),
            (None, "Expedited", 0, 0, True),
        ]
    ),
    "watch_payer_choices": Example([(SLOW,)]),
    "watch_list_changes": Example(
        [
            ("nearing", "On Track", "At Risk", "entered"),
            ("worse", "At Risk", "Breached", "moved"),
            ("answered", "Breached", "Closed", "left"),
            ("heard late", "Unknown", "Breached", "entered"),
        ],
        tables={
            "request_updates": [
                make_message(
                    1,
                    request_id="calm",
                    status="pending",
                    submitted_at=REFRESH_TIME - 35 * HOUR,
                ),
                make_message(
                    2,
                    request_id="nearing",
                    status="pending",
                    submitted_at=REFRESH_TIME - 36 * HOUR,
                ),
                make_message(
                    3,
                    request_id="worse",
                    status="pending",
                    submitted_at=REFRESH_TIME - 60 * HOUR,
                ),
                make_message(4, request_id="answered", status="pending"),
                make_message(5, request_id="answered", changed_at=REFRESH_TIME + DAY),
                make_message(
                    6,
                    request_id="heard late",
                    status="pending",
                    received_at=REFRESH_TIME + HOUR,
                ),
            ]
        },
    ),
    "request_status_history": Example(
        [
            (
                "R1",
                1,
                "pending",
                False,
                None,
                MONDAY + HOUR,
                MONDAY + 3 * HOUR,
                False,
                2,
            ),
            (
                "R1",
                2,
                "denied",
                False,
                None,
                MONDAY + 3 * HOUR,
                MONDAY + 3 * HOUR,
                False,
                1,
            ),
            ("R1", 3, "pending", False, None, MONDAY + 3 * HOUR, None, True, 1),
        ],
        tables={
            "request_updates": [
                make_message(4, status="pending", changed_at=MONDAY + 3 * HOUR),
                *[make_message(2, status="Pending ")] * 2,
                make_message(3, status="denied"),
                make_message(1, status="pending"),
            ]
        },
    ),
    "infer_csv_column_types": Example(
        [
            ("procedure_code", 5, 0, 0, 1, 0, 0, 1, "string"),
            ("decided_at", 7, 1, 0, 0, 0, 1, 0, "timestamp"),
            ("is_urgent", 9, 0, 2, 0, 0, 0, 0, "boolean"),
            ("denial_reason_text", 11, 2, 0, 0, 0, 0, 0, "string"),
            ("elapsed_hours", 12, 0, 0, 1, 1, 0, 0, "double"),
            ("sla_limit_hours", 13, 0, 0, 2, 0, 0, 0, "bigint"),
        ],
        "column_position IN (5, 7, 9, 11, 12, 13)",
        {
            "request_csv_lines": make_file_lines(
                [
                    to_csv_line(make_request()),
                    to_csv_line(
                        make_pending_request(procedure_code=7, elapsed_hours=3)
                    ),
                    "x",
                ]
            )
        },
    ),
    "load_validation_report": Example([(7, 3, 2, 2, 2)]),
    "status_breakdown": Example(
        [
            ("pending", 3, 42.9),
            ("denied", 2, 28.6),
            ("approved", 1, 14.3),
            (" DENIED", 1, 14.3),
        ]
    ),
    "raw_column_profile": Example(
        [
            ("pa_requests", "status", 8, 7, 0, 4, 1),
            ("pa_requests", "elapsed_hours", 12, 7, 3, 4, 0),
            ("payers", "payer_name", 2, 5, 0, 4, 1),
        ],
        "column_name IN ('status', 'elapsed_hours', 'payer_name')",
    ),
    "duplicate_request_ids": Example(
        [("R1", 3, 2, True, MONDAY, MONDAY + DAY)],
        tables={"pa_requests": DUPLICATE_REQUESTS},
    ),
    "resolve_repeated_requests": Example(
        [("R1", MONDAY + DAY, "approved", 2), ("R2", MONDAY + DAY, "approved", 0)],
        tables={"pa_requests": DUPLICATE_REQUESTS},
    ),
    "orphan_references": Example(
        [
            ("payer_id", "Z", 1, MONDAY, MONDAY),
            ("provider_npi", "N9", 1, MONDAY, MONDAY),
        ]
    ),
    "stored_sla_audit": Example(
        [
            ("R7", "Z", "days_pending", 65.0, 24.0),
            ("R1", "A", "sla_breach_flag", 0.0, 1.0),
        ],
        tables={"pa_requests": [*REQUESTS, make_denied_request(73.0)]},
    ),
    "training_features": Example(
        [
            ("R1", 0, 0, 0, 0, 0, 30.0, 0.1, 9, 0, 0, 1),
            ("R2", 0, 1, 1, 0, 1, 30.0, 0.1, 9, 0, 0, 0),
            ("R3", 0, 1, 1, 0, 1, 30.0, 0.1, 9, 0, 0, 0),
            ("R5", 1, 1, 1, 1, 1, 96.0, 0.4, 9, 0, 0, 0),
        ]
    ),
    "scoring_features": Example(
        [
            (1, 1, 1, 1, 0, 1, 96.0, 0.4, 9, 6, 1),
            (2, 0, 0, 0, 0, 0, 72.0, 0.2, 0, 1, 0),
        ],
        tables={
            "request_forms": [
                form(1, payer_id="B", procedure_code="02", submitted_at=MONDAY - DAY),
                {"form_id": 2},
            ]
        },
    ),
    "category_encodings": Example(
        [
            *[("payer", "A", 0, 3), ("payer", "B", 1, 1)],
            *[("procedure", "01", 0, 1), ("procedure", "02", 1, 3)],
            *[("specialty", "Radiology", 0, 1), ("specialty", "Surgery", 1, 3)],
            *[("reason", DOCS, 0, 2), ("reason", "UNKNOWN", 1, 1)],
        ]
    ),
    "dropped_training_rows": Example(
        [(7, 3, 1, 1, 0, 1, 1, 1, 1)],
        tables={
            "pa_requests": [
                *REQUESTS,
                make_request(submitted_at=None),
                make_denied_request(payer_id="D"),
                make_request(procedure_code="J3"),
            ]
        },
    ),
    "label_balance_weights": Example(
        [(1, 8, 72.7, 6, 8 / 12), (0, 3, 27.3, 2, 8 / 4)],
        tables={"pa_requests": [make_request()] * 8 + [make_denied_request()] * 3},
    ),
    "feature_drift": Example(
        [
            (
                "procedure_code",
                2,
                0,
                (0.75 - 0.3) * math.log(0.75 / 0.3)
                + (0.25 - 0.7) * math.log(0.25 / 0.7),
            ),
            ("hour_of_day", 1, 0, 0.0),
            (
                "day_of_week",
                2,
                1,
                (0.25 - 0.9) * math.log(0.25 / 0.9)
                + (0.75 - 0.1) * math.log(0.75 / 0.1),
            ),
        ],
        "feature_name NOT IN ('payer_id', 'is_urgent')",
        {"request_forms": [form(1, submitted_at=MONDAY + DAY)]},
    ),
    "score_calibration": Example(
        [
            ("A", 8, 1, 0.8, 1.0, 0.04),
            ("A", 5, 1, 0.5, 0.0, 0.25),
            ("A", 3, 1, 0.3, 0.0, 0.09),
            ("B", 3, 1, 0.35, 0.0, 0.1225),
        ]
    ),
    "score_classification_report": Example(
        [
            ("Denied", 1.0, 2 / 3, 4 / 5, 3),
            ("Approved", 1 / 2, 1.0, 2 / 3, 1),
            ("accuracy", 3 / 4, 3 / 4, 3 / 4, 4),
            ("macro avg", 3 / 4, 5 / 6, 11 / 15, 4),
            ("weighted avg", 7 / 8, 3 / 4, 23 / 30, 4),
        ]
    ),
    "score_threshold_sweep": Example(
        [
            (30, 1, 3, 0, 0, 1.0, 1 / 4, 1.0),
            (31, 1, 2, 0, 1, 3 / 4, 1 / 3, 1.0),
            (81, 0, 0, 1, 3, 0.0, None, 0.0),
        ],
        "threshold_pct IN (30, 31, 81)",
    ),
    "authorization_episodes": Example(
        [
            ("P1", "A", "02", MONDAY, MONDAY + 30 * DAY, 2, 1, True, 725.0),
            ("P1", "A", "02", MONDAY + 61 * DAY, MONDAY + 61 * DAY, 1, 0, True, None),
        ],
        tables={
            "pa_requests": [
                *[make_denied_request()] * 2,
                make_denied_request(
                    5.0, MONDAY + 30 * DAY, request_id="R2", status="approved"
                ),
                make_denied_request(
                    -1.0, MONDAY + 61 * DAY, request_id="R3", status="approved"
                ),
            ]
        },
    ),
    "denial_reversals": Example(
        [("A", 3, 0, 2, 200 / 3, (20 + 4) / 2), ("B", 1, 1, 0, 0.0, None)],
        tables={
            "request_updates": [
                make_message(100, request_id="R2", payer_id="C"),
                make_message(30, request_id="R5"),
                *[
                    make_message(3, request_id="R8", status="denied"),
                    make_message(7, request_id="R8"),
                ],
                *[
                    make_message(200, request_id="R3"),
                    make_message(201, request_id="R3", status="pending"),
                ],
            ]
        },
    ),
    "track_record_at_submission": Example(
        [
            ("R1", "N1", "A", "02", MONDAY, 0, 0, 0, 0),
            ("same second", "N1", "A", "01", MONDAY + 10 * HOUR, 0, 0, 0, 0),
            ("later", None, "A", "02", NEXT_MONDAY, None, None, 1, 1),
            ("elsewhere", "N1", "B", "01", NEXT_MONDAY, 2, 1, 0, 0),
        ],
        tables={
            "pa_requests": [
                make_denied_request(),
                make_request(request_id="same second", submitted_at=MONDAY + 10 * HOUR),
                make_pending_request(
                    request_id="later",
                    provider_npi=None,
                    procedure_code="02",
                    submitted_at=NEXT_MONDAY,
                ),
                make_pending_request(
                    request_id="elsewhere", payer_id="B", submitted_at=NEXT_MONDAY
                ),
            ]
        },
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield their futures, keyed by query name."""

    def run_query(name: str, folder) -> list:
        tables = write_tables(
            folder, LOOKUPS | {"pa_requests": REQUESTS} | EXAMPLES[name].tables
        )
        return all_queries()[name](spark, tables).filter(EXAMPLES[name].where).collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
