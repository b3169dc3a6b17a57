"""Test data builders. All patients, providers, payers and letters are synthetic, including the corrupted ones."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from authpulse.operators import staging
from authpulse.sources import schemas
from authpulse.sources.tables import CoreTables, create_small_dataframe

MONDAY = datetime(2025, 1, 6, 9)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

NO_BREAK_SPACE = "\u00a0"
SPECIAL_CHARS_LETTER = ' Dear "Zoë",\r\nsee C:\\notes\\, then\tcall.\n '

_STATUSES = (
    None,
    "",
    "approved",
    "Approved ",
    "denied",
    f"{NO_BREAK_SPACE}DENIED",
    "pending",
    "\tpending",
)


def _rows_to_dicts(table_name: str, *rows: tuple) -> list[dict]:
    return [
        dict(zip(schemas.SCHEMAS_BY_TABLE[table_name].names, row, strict=True))
        for row in rows
    ]


LOOKUPS = {
    "payers": _rows_to_dicts(
        "payers",
        ("A", f" Quorathia Mutual{NO_BREAK_SPACE}", 30.0, 0.1),
        ("B", "Slow, Inc.", 96.0, 0.4),
        ("C", "Slow, Inc.", 72.0, 0.0),
        ("D", "No Benchmarks", None, None),
        ("IDLE", "Never Asked", 50.0, 0.2),
    ),
    "procedure_codes": _rows_to_dicts(
        "procedure_codes",
        ("01", "Scan ", " Radiology", False),
        ("02", 'Knee, "total"', "Surgery", True),
        ("J3", None, None, None),
        ("04", "Check-up\nyearly", "Primary Care", False),
    ),
    "providers": _rows_to_dicts(
        "providers",
        ("N1", " Dr. Ünal", "Surgery", "OH", "North, Ltd"),
        ("N2", "Dr. Lee", "Surgery ", "oh", "North, Ltd"),
        ("N3", "", None, None, None),
        ("IDLE", "Dr. Idle", "Surgery", "TX", "South"),
    ),
    "denial_reasons": _rows_to_dicts(
        "denial_reasons",
        ("MISSING_DOCS", "Papers missing"),
        ("STEP_THERAPY", "Steps skipped"),
    ),
}


def make_request(**overrides: object) -> dict:
    """Build a request that, by default, was approved in ten hours and passes every check."""
    return {
        "request_id": "R1",
        "patient_id": "P1",
        "provider_npi": "N1",
        "payer_id": "A",
        "procedure_code": "01",
        "submitted_at": MONDAY,
        "decided_at": MONDAY + 10 * HOUR,
        "status": "approved",
        "is_urgent": False,
        "denial_reason_code": None,
        "denial_reason_text": None,
        "elapsed_hours": 10.0,
        "sla_limit_hours": 72,
        "sla_breach_flag": False,
        "approaching_breach": False,
        "days_pending": None,
        "auto_approve_score": 0.8,
        "created_at": MONDAY + DAY,
    } | overrides


def make_pending_request(**overrides: object) -> dict:
    """Build a request that has been pending for a day."""
    return (
        make_request(
            status="pending", decided_at=None, elapsed_hours=None, days_pending=24.0
        )
        | overrides
    )


def make_message(update_id: int, **overrides: object) -> dict:
    """Build a status message with no arrival delay. By default, higher update IDs have later timestamps."""
    changed_at = overrides.get("changed_at", MONDAY + update_id * HOUR)
    return (
        make_request(update_id=update_id, changed_at=changed_at, received_at=changed_at)
        | overrides
    )


def form(form_id: int, **overrides: object) -> dict:
    """Build a draft form from the default request."""
    return make_request(form_id=form_id, patient_name="Pat Example") | overrides


def to_csv_line(row: Mapping, columns: Iterable[str] = schemas.REQUEST_COLUMNS) -> str:
    """Serialize a row with ``csv.writer``, without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row[name] for name in columns)
    return buffer.getvalue().removesuffix("\r\n")


def make_file_lines(
    texts: Iterable[str], file_name: str = "a.csv", first_id: int = 0
) -> list[dict]:
    """Build the line records of a CSV file: a header followed by ``texts``."""
    lines = enumerate([",".join(schemas.REQUEST_COLUMNS), *texts], start=1)
    return [
        {
            "line_id": first_id + line_no,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in lines
    ]


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping] | None = None
) -> DataFrame:
    """Create a raw input DataFrame from ``rows``, defaulting to the lookup rows for ``name``."""
    schema = schemas.SCHEMAS_BY_TABLE[name]
    rows = LOOKUPS[name] if rows is None else rows
    return create_small_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def raw(spark: SparkSession, *requests: Mapping) -> CoreTables:
    """Build the raw core tables from ``requests`` and the default lookups."""
    return CoreTables.read(lambda name: table(spark, name, LOOKUPS.get(name, requests)))


def staged(spark: SparkSession, *requests: Mapping) -> CoreTables:
    """Build the staged core tables from ``requests`` and the default lookups."""
    return staging.stage_tables(raw(spark, *requests))


def write_parquet(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = schemas.TICKS if name == "ticks" else schemas.SCHEMAS_BY_TABLE[name]
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_tables(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write each input table as three Parquet files. Omitted tables are written empty."""
    for name in schemas.SCHEMAS_BY_TABLE:
        for part in range(3):
            write_parquet(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                rows_by_table.get(name, [])[part::3],
            )
    return str(output_dir)


def write_csv_inputs(output_dir: Path, request_lines: Iterable[str]) -> str:
    """Write request lines and the default lookups as CSV files with headers."""
    output_dir.mkdir(parents=True)
    for name in ("pa_requests", "payers", "procedure_codes", "providers"):
        columns = schemas.SCHEMAS_BY_TABLE[name].names
        lines = (
            [to_csv_line(row, columns) for row in LOOKUPS[name]]
            if name in LOOKUPS
            else request_lines
        )
        (output_dir / f"{name}.csv").write_bytes(
            "".join(f"{line}\r\n" for line in [",".join(columns), *lines]).encode()
        )
    return str(output_dir)


def make_dirty_request(rng: random.Random, start: datetime) -> dict:
    """Build a request by sampling fields independently from short lists, so ties and inconsistencies are common."""
    choice = rng.choice
    submitted_at = (
        start
        + choice([0, 1, 6, 7, 8, 9, 16, 17, 18, 30, 62]) * DAY
        + choice([0, 1.5, 2.5, 8, 20]) * HOUR
    )
    hours = choice([-3.0, 0.0, 0.25, 12.0, 24.0, 59.75, 60.0, 72.0, 72.25, 400.5])
    return {
        "request_id": choice([None, *[f"R{number}" for number in range(200)]]),
        "patient_id": choice([None, "", "P1", "P2", "P3"]),
        "provider_npi": choice([None, "N1", "N1", "N2", "N3", "N9"]),
        "payer_id": choice([None, "A", "A", "B", "B", "C", "D", "a "]),
        "procedure_code": choice([None, "01", "01", "02", "02", "04", "J3", "1"]),
        "submitted_at": choice([None, *[submitted_at] * 9]),
        "decided_at": choice([None, *[submitted_at + hours * HOUR] * 5]),
        "status": choice(_STATUSES),
        "is_urgent": choice([None, True, False, False]),
        "denial_reason_code": choice(
            [None, "MISSING_DOCS", "missing_docs", "STEP_THERAPY", "MEDICAL_NECESSITY"]
        ),
        "denial_reason_text": choice([None, "", "No.", SPECIAL_CHARS_LETTER]),
        "elapsed_hours": choice([None, hours, hours, hours]),
        "sla_limit_hours": choice([None, 24, 72, 72]),
        "sla_breach_flag": choice([None, True, False]),
        "approaching_breach": choice([None, True, False]),
        "days_pending": choice([None, hours, hours]),
        "auto_approve_score": choice([None, 0.0, 0.29, 0.46, 0.47, 0.7, 1.0]),
        "created_at": choice(
            [None, submitted_at + hours * HOUR, submitted_at + 40 * DAY]
        ),
    }


def make_dirty_tables() -> dict[str, list[dict]]:
    """Build all input tables, spanning two DST transitions and heavily skewed towards one case, one ID and one row."""
    rng = random.Random(7)
    requests_start = datetime(2024, 10, 26)
    updates_start = datetime(2025, 3, 1)
    hot_case = {
        "patient_id": "P1",
        "payer_id": "A",
        "procedure_code": "01",
        "provider_npi": "N1",
    }
    skew_overrides = [{}, hot_case, {"request_id": "R0"}, {}]
    requests = [
        make_dirty_request(rng, requests_start) | overrides
        for overrides in skew_overrides * 150
    ]
    duplicate = make_request(
        request_id="R7",
        status="denied",
        submitted_at=requests_start + DAY,
        decided_at=requests_start + 3 * DAY,
    )
    requests += [duplicate] * 150

    messages = []
    for update_id, overrides in enumerate(skew_overrides * 120):
        changed_at = updates_start + rng.randrange(120) * 6 * HOUR
        timestamps = {
            "changed_at": changed_at,
            "received_at": changed_at + rng.choice([0, 1, 48, 49, 200]) * HOUR,
        }
        messages.append(
            make_dirty_request(rng, updates_start)
            | overrides
            | timestamps
            | {"update_id": update_id}
        )
    messages += messages[:30] + messages[:1] * 100

    names = [None, "", " ", "Pat Example"]
    forms = [
        make_dirty_request(rng, updates_start)
        | {"form_id": form_id, "patient_name": rng.choice(names)}
        for form_id in range(120)
    ]

    valid_lines = [
        to_csv_line(row | {"denial_reason_text": 'Said "no", twice'}) + "\r"
        for row in requests[:40]
    ]
    invalid_lines = [
        "",
        "\r",
        "short,line",
        valid_lines[0] + ",",
        '"unclosed,' + valid_lines[1],
        to_csv_line(make_request(is_urgent="maybe")),
    ]
    return LOOKUPS | {
        "pa_requests": requests,
        "request_updates": messages,
        "request_forms": forms,
        "request_csv_lines": make_file_lines(valid_lines + invalid_lines)
        + make_file_lines(valid_lines[:3], "b.csv", first_id=1000),
    }
