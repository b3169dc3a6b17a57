"""Tests for the streaming jobs, restarted between batches of late, duplicate or out-of-order data."""

import shutil
import time
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from authpulse.ml.forest import ForestSettings
from authpulse.ml.scoring import score_approval
from authpulse.operators import marts
from authpulse.queries.inputs import Inputs
from authpulse.session import current_session_time
from authpulse.sources import files, schemas
from authpulse.sources.warehouse import Warehouse
from authpulse.streaming import (
    alerts,
    compliance,
    current_state,
    denial_windows,
    form_outcomes,
    form_scoring,
    ingest,
    monitor,
)
from authpulse.streaming.runner import publish_batches, read_parquet_stream
from tests import samples
from tests.comparing import assert_same_rows, values
from tests.samples import (
    DAY,
    HOUR,
    MONDAY,
    to_csv_line,
    form,
    make_file_lines,
    make_message,
    make_pending_request,
    make_request,
)


class FileStreamSource:
    """A landing folder for one table and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder: Path, table: str):
        self._folder = folder / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self._folder), schemas.SCHEMAS_BY_TABLE.get(table, schemas.TICKS)
        )

    def land(self, *rows: dict) -> None:
        samples.write_parquet(
            self._folder / f"{next(self._numbers)}.parquet", self._table, rows
        )


@pytest.fixture
def messages(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "request_updates")


@pytest.fixture
def forms(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "request_forms")


@pytest.fixture
def ticks(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "ticks")


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_publish(
    messages, warehouse, monkeypatch, published
):
    def append_batch(release, batch_df):
        release.append("seen", batch_df)

    def run_stream():
        publish_batches(
            messages.stream, warehouse, "copy", append_batch
        ).awaitTermination()

    def fail_publish(*args, create_text=files.create_text):
        if published:
            create_text(*args)
        raise ConnectionError("lost")

    messages.land(make_message(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", fail_publish)
        run_stream()
    messages.land(make_message(2))
    run_stream()
    assert sorted(values(warehouse.read("seen"), "update_id")) == [1, 2]


def test_ingest_accounts_for_every_line_after_compaction(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("authpulse.sources.warehouse.MERGED_AT_ONCE", 2)
    source = FileStreamSource(spark, tmp_path, "request_csv_lines")
    denied_line = to_csv_line(make_request(status=" Denied"))
    lines = make_file_lines(
        [denied_line, denied_line, "", "cut,short"]
    ) + make_file_lines([], "empty.csv", first_id=10)
    for batch in lines[2:], lines[:2]:
        source.land(*batch)
        ingest.start_ingest(source.stream, warehouse).awaitTermination()
    expected = [("a.csv", 2, 1, 2, 2, MONDAY), ("empty.csv", 0, 0, 1, 0, None)]
    assert_same_rows(ingest.build_file_report(warehouse).collect(), expected)
    assert len(warehouse.snapshot().folders("pa_requests")) == 1


def test_latest_message_replaces_entire_row_regardless_of_arrival_order(
    messages, warehouse
):
    batches = [
        [make_message(2, status="Denied")],
        [make_message(1), make_message(1)],
        [make_message(3, status=None)],
    ]
    states = []
    for batch in batches:
        messages.land(*batch)
        current_state.start_current_requests(
            messages.stream, warehouse
        ).awaitTermination()
        states += values(
            current_state.read_current_requests(warehouse), "update_id", "status"
        )
    assert states == [(2, "denied"), (2, "denied"), (3, None)]


def test_correction_retracts_previous_contribution_to_compliance_metrics(
    messages, warehouse
):
    correction = make_message(
        3, payer_id="B", status="denied", decided_at=MONDAY + 80 * HOUR
    )
    metrics = []
    for batch in (
        [make_message(2, status="pending")],
        [correction],
        [make_message(1), correction],
    ):
        messages.land(*batch)
        compliance.start_payer_compliance(messages.stream, warehouse).awaitTermination()
        metrics += values(
            warehouse.read(compliance.PAYER_COMPLIANCE),
            "payer_id",
            "total_pending",
            "breached_sla",
        )
    assert metrics == [("A", 1, 0), ("B", 0, 1), ("B", 0, 1)]


def test_ticks_raise_alerts_and_late_messages_update_or_retract_them(
    messages, ticks, warehouse
):
    def refresh_active_alerts():
        alerts.start_breach_alerts(
            messages.stream, ticks.stream, warehouse
        ).awaitTermination()
        return dict(
            values(alerts.read_active_alerts(warehouse), "alert_type", "alert_at")
        )

    messages.land(make_message(1, status="pending"))
    ticks.land({"as_of": MONDAY + 60 * HOUR})
    assert refresh_active_alerts() == {"At Risk": MONDAY + 60 * HOUR}
    ticks.land({"as_of": MONDAY + 72 * HOUR})
    assert refresh_active_alerts() == {
        "At Risk": MONDAY + 60 * HOUR,
        "Breached": MONDAY + 72 * HOUR,
    }
    messages.land(make_message(2, is_urgent=True, changed_at=MONDAY + 24 * HOUR))
    assert refresh_active_alerts() == {"At Risk": MONDAY + 12 * HOUR}


def test_sliding_windows_count_each_decision_once_and_late_arrivals_separately(
    messages, warehouse
):
    noon = datetime(2025, 3, 9, 12)
    denial = make_message(
        1, status="denied", changed_at=noon, received_at=noon + 48 * HOUR
    )
    late_decision = make_message(
        2, changed_at=noon + HOUR, received_at=noon + 50 * HOUR
    )
    for batch in [denial, denial], [
        denial,
        late_decision,
        make_message(3, status="pending"),
    ]:
        messages.land(*batch)
        denial_windows.start_denial_windows(
            messages.stream, warehouse
        ).awaitTermination()
    expected = [
        ("A", noon - offset_hours * HOUR, 1, 1, 1, 100.0)
        for offset_hours in (0, 6, 12, 18)
    ]
    assert_same_rows(warehouse.read(denial_windows.DENIAL_WINDOWS).collect(), expected)


def test_forms_join_decisions_once_regardless_of_arrival_order(
    forms, messages, warehouse
):
    delays = [0 * DAY, 14 * DAY, 15 * DAY, -HOUR]
    decisions = [
        make_message(update_id, changed_at=MONDAY + delay)
        for update_id, delay in enumerate(delays)
    ]
    for form_batch, message_batch in ([form(1)], decisions[1:]), (
        [form(2), form(3, patient_id="")],
        decisions,
    ):
        forms.land(*form_batch)
        messages.land(*message_batch)
        form_outcomes.start_form_outcomes(
            forms.stream, messages.stream, warehouse
        ).awaitTermination()
    pairs = values(
        warehouse.read(form_outcomes.FORM_OUTCOMES),
        "form_id",
        "update_id",
        "hours_to_answer",
    )
    assert sorted(pairs) == [(1, 0, 0.0), (1, 1, 336.0), (2, 0, 0.0), (2, 1, 336.0)]


def test_stream_scoring_matches_batch_scoring(spark, dirty_tables, forms, warehouse):
    bundle = (
        Inputs(spark, dirty_tables)
        .training_job(forest=ForestSettings(trees=3))
        .fit_bundle(reasons=False)
    )
    form_rows = samples.make_dirty_tables()["request_forms"]
    for batch in form_rows[:50], form_rows[50:]:
        forms.land(*batch)
        form_scoring.start_form_scoring(
            forms.stream, bundle, warehouse, as_of=MONDAY
        ).awaitTermination()
    columns = ("form_id", "approval_probability", "verdict")
    expected_df = score_approval(
        samples.table(spark, "request_forms", form_rows), bundle, MONDAY
    )
    assert_same_rows(
        values(warehouse.read(form_scoring.FORM_SCORES), *columns),
        values(expected_df, *columns),
    )


def test_monitor_rereads_requests_on_each_tick_and_ignores_stale_ticks(
    spark, ticks, warehouse
):
    requests = [make_pending_request()]
    for tick_hours in [60, 1], [60, 72]:
        ticks.land(*[{"as_of": MONDAY + hours * HOUR} for hours in tick_hours])
        monitor.start_monitor(
            lambda: samples.raw(spark, *requests), warehouse, None, ticks.stream
        ).awaitTermination()
        requests.append(make_request())
    history_df = warehouse.read(monitor.MONITOR_HISTORY).orderBy("as_of")
    assert values(
        history_df,
        "total_requests",
        "pending_on_track",
        "pending_at_risk",
        "pending_breached",
    ) == [
        (1, 1, 0, 0),
        (1, 0, 1, 0),
        (2, 0, 0, 1),
    ]
    assert values(warehouse.read(marts.SLA_WATCH), "sla_status") == ["Breached"]


def test_monitor_uses_wall_clock_by_default(spark, warehouse):
    query = monitor.start_monitor(
        lambda: samples.raw(spark, make_pending_request()), warehouse
    )
    deadline = time.monotonic() + 120
    while query.isActive and not query.recentProgress and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()
    refresh = warehouse.read(monitor.MONITOR_HISTORY).first()
    assert (
        refresh.pending_breached == 1
        and abs(current_session_time(spark) - refresh.as_of) < HOUR / 2
    )


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_batches(
    spark, messages, warehouse, tmp_path
):
    messages.land(make_message(1))
    current_state.start_current_requests(messages.stream, warehouse).awaitTermination()
    restored_root = shutil.copytree(
        warehouse.root, tmp_path / "restored", ignore=shutil.ignore_patterns("_streams")
    )
    messages.land(make_message(2))
    with pytest.raises(StreamingQueryException, match="did not make these tables"):
        current_state.start_current_requests(
            messages.stream, Warehouse(spark, str(restored_root))
        ).awaitTermination()


def test_long_running_monitor_removes_only_its_own_old_watch_lists(
    spark, tmp_path, ticks, warehouse
):
    warehouse.publish(marts.SLA_WATCH, spark.range(1))
    for day in range(4):
        ticks.land({"as_of": MONDAY + day * DAY})
        time.sleep(0.02)
    tick_stream = read_parquet_stream(
        spark, str(tmp_path / "ticks"), schemas.TICKS, files_per_batch=1
    )
    tables = samples.raw(spark, make_pending_request())
    monitor.start_monitor(
        lambda: tables, warehouse, None, tick_stream, earlier_lists=1
    ).awaitTermination()
    releases = sorted(
        folder.name.split("-")[0]
        for folder in Path(warehouse.root, marts.SLA_WATCH).iterdir()
    )
    assert releases == ["release=r000001", "release=r000004", "release=r000005"]
    assert values(warehouse.read(marts.SLA_WATCH), "sla_status") == ["Breached"]
