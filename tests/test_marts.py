"""Tests for staging, marts and monitoring views."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from authpulse.operators import marts, monitor, staging
from authpulse.operators.monitor import WatchFilter
from authpulse.plans.build import publish_charts
from authpulse.queries.inputs import Inputs
from authpulse.sources.schemas import REQUEST_COLUMNS
from tests.comparing import collect_by_key, values
from tests.samples import (
    NO_BREAK_SPACE,
    make_pending_request,
    make_request,
    staged,
    table,
)


def test_staging_trims_spaces_but_not_tabs_from_status(spark):
    statuses = [
        f"{NO_BREAK_SPACE}Denied\N{IDEOGRAPHIC SPACE} ",
        "\tpending",
        "  ",
        "On Hold",
        None,
    ]
    requests_df = staged(
        spark, *[make_request(status=status) for status in statuses]
    ).requests
    assert values(requests_df, "status") == ["denied", "\tpending", "", "on hold", None]


def test_staging_casts_strings_and_rejects_schema_violations(spark):
    typed_df = table(spark, "pa_requests", [make_request()])
    string_df = typed_df.select(
        [F.col(name).cast("string") for name in REQUEST_COLUMNS]
    )
    staged_df = staging.stage_requests(
        string_df.withColumn("sla_limit_hours", F.lit("72.0"))
    )
    assert staged_df.drop("loaded_at").collect() == typed_df.collect()
    with pytest.raises(
        SparkRuntimeException, match="elapsed_hours is not a double: soon"
    ):
        staging.stage_requests(
            string_df.withColumn("elapsed_hours", F.lit("soon"))
        ).collect()
    with pytest.raises(
        SparkRuntimeException, match=r"sla_limit_hours is not a int: 72\.5"
    ):
        staging.stage_requests(
            string_df.withColumn("sla_limit_hours", F.lit("72.5"))
        ).collect()
    with pytest.raises(ValueError, match="status"):
        staging.stage_requests(typed_df.drop("status"))


def test_staged_tables_share_load_timestamp(spark):
    assert (
        len(
            {
                loaded_at
                for df in staged(spark, make_request())
                for loaded_at in values(df, "loaded_at")
            }
        )
        == 1
    )


def test_fact_keeps_unmatched_keys_and_numbers_weekdays_from_sunday(spark):
    sunday = datetime(2024, 1, 7, 23, 59)
    new_year = datetime(2026, 1, 1)
    fact_df = marts.build_request_fact(
        staged(
            spark,
            make_request(submitted_at=sunday),
            make_request(submitted_at=new_year, payer_id="a"),
        )
    )
    assert values(
        fact_df.orderBy("submitted_at"),
        "payer_name",
        "submission_week",
        "submission_dow",
    ) == [
        ("Quorathia Mutual", date(2024, 1, 1), 0),
        (None, date(2025, 12, 29), 4),
    ]


def test_denial_rate_denominator_is_all_requests_per_payer_and_decided_requests_per_week(
    spark,
):
    tables = staged(
        spark,
        make_request(status="denied", elapsed_hours=80.0, sla_breach_flag=True),
        make_request(sla_breach_flag=None),
        make_pending_request(elapsed_hours=999.0),
        make_pending_request(payer_id="B"),
    )
    payers = collect_by_key(
        marts.payer_summary(tables.requests, tables.payers), "payer_id"
    )
    assert payers["A"].denial_rate_pct == 33.33
    assert (payers["A"].avg_approval_hrs, payers["A"].sla_breach_rate_pct) == (45, 50)
    assert (payers["B"].avg_approval_hrs, payers["B"].sla_breach_rate_pct) == (
        None,
        None,
    )
    weekly_df = marts.build_weekly_compliance(tables.requests)
    assert values(
        weekly_df, "total_decided", "within_sla", "breached_sla", "denial_rate_pct"
    ) == [(2, 0, 1, 50.0)]


def test_denial_reason_and_rate_ties_break_by_lowest_code(spark):
    denials = [
        make_request(procedure_code=code, status="denied", denial_reason_code=reason)
        for code in ("02", "01", None)
        for reason in ("b", "a")
    ]
    tables = staged(spark, *denials, make_request(procedure_code="04"))
    top_df = monitor.top_denied_procedures(
        marts.build_procedure_summary(tables.requests, tables.procedures)
    )
    assert values(top_df, "denial_rank", "procedure_code", "top_denial_reason") == [
        (1, "01", "a"),
        (2, "02", "a"),
        (3, None, None),
        (4, "04", None),
    ]


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (WatchFilter(), ["A", "B", "C", "unknown"]),
        (WatchFilter(payer_names=["Slow, Inc."]), ["B", "C"]),
        (WatchFilter(payer_names=["Slow, Inc."], urgency_types=["Expedited"]), ["B"]),
        (WatchFilter(sla_statuses=["Breached"]), []),
    ],
)
def test_watch_filters_combine_and_empty_filter_keeps_all_rows(spark, selection, kept):
    rows = [
        make_pending_request(
            payer_id=key, is_urgent=key == "B", approaching_breach=True
        )
        for key in ("A", "B", "C", "unknown")
    ]
    filtered_df = monitor.filter_watch_list(
        marts.build_sla_watch(staged(spark, *rows)), selection
    )
    assert sorted(values(filtered_df, "payer_id")) == kept
    assert values(
        monitor.count_alerts(filtered_df), "breached", "at_risk", "all_clear"
    ) == [(0, len(kept), not kept)]


def test_display_view_renames_columns_and_skips_missing_ones(spark):
    watch_df = marts.build_sla_watch(staged(spark, make_pending_request())).select(
        "days_pending", "patient_id", "request_id"
    )
    assert monitor.build_display_view(marts.SLA_WATCH, watch_df).columns == [
        "Request ID",
        "Hours Pending",
    ]


def test_payer_filter_applies_to_every_chart(spark, dirty_tables, warehouse):
    inputs = Inputs(spark, dirty_tables)
    publish_charts(inputs.staged(), ["A", "B"], warehouse)
    charts = {
        name.removeprefix("chart_"): warehouse.read(name)
        for name in warehouse.snapshot().entries
    }
    statuses = values(inputs.requests.filter("payer_id IN ('A', 'B')"), "status")
    decided_count = len(statuses) - statuses.count("pending") - statuses.count(None)
    expected = {
        ("kpis", "total_requests"): len(statuses),
        ("procedures", "total_requests"): len(statuses),
        ("specialties", "total_requests"): len(statuses),
        ("reasons", "denials"): statuses.count("denied"),
        ("pending", "pending_requests"): statuses.count("pending"),
        ("approvals", "total_decided"): decided_count,
        ("compliance", "total_decided"): decided_count,
    }
    assert {
        (chart, column): sum(values(charts[chart], column))
        for chart, column in expected
    } == expected
    assert (
        sorted(values(charts["hours"], "payer_id"))
        == sorted(values(charts["breaches"], "payer_id"))
        == ["A", "B"]
    )
