"""End-to-end CLI tests, from CSV ingestion to reports."""

import pytest

from authpulse.cli import main
from authpulse.operators import marts
from authpulse.plans import export, full_run
from authpulse.scaling import scratch
from authpulse.sources.warehouse import Warehouse
from authpulse.streaming import alerts
from tests.comparing import values
from tests.samples import (
    DAY,
    LOOKUPS,
    MONDAY,
    to_csv_line,
    make_message,
    make_pending_request,
    make_request,
    write_csv_inputs,
    write_parquet,
    write_tables,
)


def test_interrupted_run_resumes_and_other_commands_read_its_warehouse(
    spark, tmp_path, warehouse, capsys
):
    source = write_csv_inputs(
        tmp_path / "delivery",
        [
            to_csv_line(make_request()),
            to_csv_line(make_pending_request(request_id="R2")),
            "bad",
        ],
    )
    (tmp_path / "delivery" / "procedure_codes.csv").rename(
        tmp_path / "delivery" / "procedures.csv"
    )
    assert full_run.run_reports(spark, source, warehouse.root, until="load") == ["load"]
    assert main(["run", source, warehouse.root]) == 0
    assert "finished: build, export" in capsys.readouterr().out
    exported = export.read_export(warehouse.snapshot(), marts.PAYER_SUMMARY)
    assert values(exported, "payer_name", "total_requests") == [("Quorathia Mutual", 2)]

    assert (
        main(
            [
                "query",
                "status_breakdown",
                warehouse.root,
                "--output",
                str(tmp_path / "statuses"),
            ]
        )
        == 0
    )
    assert sorted(values(spark.read.parquet(str(tmp_path / "statuses")), "status")) == [
        "approved",
        "pending",
    ]

    assert (
        main(
            [
                "monitor",
                warehouse.root,
                str(tmp_path / "monitor"),
                "--as-of",
                "2025-02-01",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "watch",
                str(tmp_path / "monitor"),
                "--payers",
                "Quorathia Mutual",
                "--standings",
                "Breached",
            ]
        )
        == 0
    )
    assert "R2" in capsys.readouterr().out
    assert (
        main(["show", warehouse.root, "--table", marts.WEEKLY_COMPLIANCE, "--labels"])
        == 0
    )
    assert "SLA Compliance %" in capsys.readouterr().out

    approval_update = make_message(1, request_id="R2", changed_at=MONDAY + 9 * DAY)
    write_parquet(tmp_path / "news" / "1.parquet", "request_updates", [approval_update])
    assert main(["merge", warehouse.root, str(tmp_path / "news"), warehouse.root]) == 0
    assert (
        main(
            [
                "sql",
                warehouse.root,
                "SELECT total_approved || ' approved' AS news FROM dim_payer_summary",
            ]
        )
        == 0
    )
    assert "2 approved" in capsys.readouterr().out


def test_check_sets_exit_code_and_publishes_only_current_failures(
    warehouse, empty_tables, tmp_path
):
    duplicates_dir = write_tables(
        tmp_path / "tables", LOOKUPS | {"pa_requests": [make_request(), make_request()]}
    )
    assert main(["check", duplicates_dir, "--failing-rows", warehouse.root]) == 1
    assert warehouse.read("failing_pa_requests_request_id_unique").count() == 2
    assert main(["check", empty_tables, "--failing-rows", warehouse.root]) == 0
    assert not warehouse.snapshot().entries


def test_stream_processes_new_files_and_advances_to_current_time(spark, tmp_path):
    for update_id in (1, 2):
        pending_update = make_message(
            update_id, request_id=f"R{update_id}", status="pending"
        )
        write_parquet(
            tmp_path / "inbox" / "request_updates" / f"{update_id}.parquet",
            "request_updates",
            [pending_update],
        )
        assert (
            main(
                ["stream", "alerts", str(tmp_path / "inbox"), str(tmp_path / "alerts")]
            )
            == 0
        )
        assert (
            alerts.read_active_alerts(
                Warehouse(spark, str(tmp_path / "alerts"))
            ).count()
            == 2 * update_id
        )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["train", "{folder}", "{folder}"], "'pa_requests' is missing"),
        (["export", "{folder}", "{folder}"], "is not published"),
        (["query", "nonsense", "{folder}"], "payer_summary"),
        (["stream", "scores", "{folder}", "{folder}"], "--models"),
    ],
)
def test_invalid_input_is_reported_without_traceback(
    spark, tmp_path, capsys, arguments, complaint
):
    assert main([argument.format(folder=tmp_path) for argument in arguments]) == 2
    assert complaint in capsys.readouterr().err


def test_monitor_is_served_from_marts_without_raw_tables_or_rebuild(
    spark, tmp_path, warehouse, capsys
):
    assert main(["page", "headline", warehouse.root]) == 2
    assert "is not published" in capsys.readouterr().err
    tables_dir = write_tables(
        tmp_path / "tables", LOOKUPS | {"pa_requests": [make_request(status="denied")]}
    )
    assert main(["build", tables_dir, warehouse.root]) == 0
    capsys.readouterr()
    for name, expected_text in (
        ("monitor_kpis", "100.0"),
        ("top_denied_procedures", "Scan"),
        ("payers_vs_limit", "Mutual"),
    ):
        assert (
            main(
                [
                    "query",
                    name,
                    str(tmp_path / "gone"),
                    "--using",
                    f"warehouse={warehouse.root}",
                ]
            )
            == 0
        )
        assert expected_text in capsys.readouterr().out
    assert main(["page", "trend", warehouse.root]) == 0
    assert "2025-01-06" in capsys.readouterr().out and warehouse.snapshot().number == 1
    assert main(["query", "monitor_kpis", tables_dir, "--using", "colour=red"]) == 2
    assert "it has: warehouse" in capsys.readouterr().err


def test_refresh_updates_exports_idempotently_and_cleans_up_scratch(
    spark, tmp_path, warehouse, monkeypatch
):
    unchanged_request = make_pending_request(
        request_id="R2", submitted_at=MONDAY - 40 * DAY
    )
    source = write_csv_inputs(
        tmp_path / "delivery",
        [to_csv_line(make_pending_request()), to_csv_line(unchanged_request)],
    )
    write_parquet(
        tmp_path / "news.parquet",
        "request_updates",
        [make_message(99, status="denied")],
    )
    # Use an isolated directory, since other applications may be writing to the session's checkpoint directory.
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    assert main(["run", source, warehouse.root]) == 0
    for _ in range(2):
        assert (
            main(
                [
                    "refresh",
                    warehouse.root,
                    str(tmp_path / "news.parquet"),
                    warehouse.root,
                ]
            )
            == 0
        )
        fact, sla_watch = (
            export.read_export(warehouse.snapshot(), name)
            for name in (marts.FACT, marts.SLA_WATCH)
        )
        assert sorted(values(fact, "request_id", "status")) == [
            ("R1", "denied"),
            ("R2", "pending"),
        ]
        assert values(sla_watch, "request_id", "sla_status") == [("R2", "Breached")]
    assert not list((tmp_path / "scratch").iterdir())
