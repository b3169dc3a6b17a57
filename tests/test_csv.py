"""Tests for CSV ingestion and export. The malformed lines are synthetic."""

import csv
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation

from authpulse.plans import export, load
from authpulse.sources import csv_files, csv_lines, schemas
from authpulse.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, values
from tests.samples import (
    SPECIAL_CHARS_LETTER,
    to_csv_line,
    make_file_lines,
    make_request,
    table,
    write_csv_inputs,
)

VALID_LINE = to_csv_line(make_request())


def test_each_line_is_classified_independently(spark):
    two_errors_line = to_csv_line(
        make_request(submitted_at="2025-02-30 00:00:00", is_urgent="yes")
    )
    expected = {
        VALID_LINE: ("loaded", None, None),
        VALID_LINE + "\r": ("loaded", None, None),
        ",".join(f'"{field}"' for field in VALID_LINE.split(",")): (
            "loaded",
            None,
            None,
        ),
        to_csv_line(make_request(sla_limit_hours="72.0", is_urgent="TRUE")): (
            "loaded",
            None,
            None,
        ),
        "," * 17: ("loaded", None, None),
        "": ("skipped", None, None),
        "\r": ("skipped", None, None),
        VALID_LINE + ",": ("rejected", "field_count", None),
        '"' + VALID_LINE: ("rejected", "field_count", None),
        VALID_LINE + "\r\r": ("rejected", "bad_value", "created_at"),
        two_errors_line: ("rejected", "bad_value", "submitted_at"),
        to_csv_line(make_request(decided_at="06/01/2025 09:00:00")): (
            "rejected",
            "bad_value",
            "decided_at",
        ),
        to_csv_line(make_request(is_urgent=" true")): (
            "rejected",
            "bad_value",
            "is_urgent",
        ),
        to_csv_line(make_request(elapsed_hours="1,5")): (
            "rejected",
            "bad_value",
            "elapsed_hours",
        ),
        to_csv_line(make_request(sla_limit_hours="72.5")): (
            "rejected",
            "bad_value",
            "sla_limit_hours",
        ),
        to_csv_line(make_request(days_pending="NaN")): (
            "rejected",
            "bad_value",
            "days_pending",
        ),
    }
    parsed = csv_lines.parse_lines(
        table(spark, "request_csv_lines", make_file_lines(expected))
    ).filter("line_no > 1")
    assert {
        row.line_text: (row.outcome, row.problem, row.bad_column)
        for row in parsed.collect()
    } == expected


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text('ab ,"\\\té\r', min_size=1), min_size=40, max_size=40))
def test_single_line_text_round_trips(spark, texts):
    lines = make_file_lines(
        [
            *(to_csv_line(make_request(denial_reason_text=text)) for text in texts),
            "broken",
        ]
    )
    observation = Observation()
    loaded = csv_lines.parse_valid_requests(
        table(spark, "request_csv_lines", lines), observation
    )
    assert values(loaded, "denial_reason_text") == texts
    assert observation.get == {
        "loaded_rows": 40,
        "rejected_lines": 1,
        "skipped_lines": 1,
    }


def test_load_overwrites_tables_and_numbers_rejected_lines_across_file_splits(
    spark, tmp_path
):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    warehouse = Warehouse(small_split_session, str(tmp_path / "warehouse"))
    load.load_raw_tables(
        write_csv_inputs(tmp_path / "old", [VALID_LINE, "stale"]), warehouse
    )
    load.load_raw_tables(
        write_csv_inputs(
            tmp_path / "new", ["first", *[VALID_LINE] * 30, "", "second", VALID_LINE]
        ),
        warehouse,
    )

    assert (
        warehouse.read("pa_requests").collect()
        == table(spark, "pa_requests", [make_request()] * 31).collect()
    )
    rejected = warehouse.read(load.REJECTED_LINES)
    assert sorted(values(rejected, "line_no", "line_text")) == [
        (2, "first\r"),
        (34, "second\r"),
    ]
    for name in ("payers", "procedure_codes"):
        assert_same_rows(warehouse.read(name).collect(), table(spark, name).collect())
    assert values(load.build_load_report(warehouse), "row_count", "rejected_lines") == [
        (31, 2),
        (5, 0),
        (4, 0),
        (4, 0),
    ]


def test_load_reports_all_missing_inputs(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"pa_requests\.csv.*providers\.csv"):
        load.load_raw_tables(str(tmp_path), warehouse)


def test_load_rejects_headerless_file_and_publishes_nothing(warehouse, tmp_path):
    source = write_csv_inputs(tmp_path / "delivery", [])
    Path(source, "pa_requests.csv").write_text(VALID_LINE + "\n")
    with pytest.raises(ValueError, match="header"):
        load.load_raw_tables(source, warehouse)
    assert not warehouse.snapshot().entries


def test_export_writes_standard_csv_that_round_trips(spark, warehouse):
    texts = [
        SPECIAL_CHARS_LETTER,
        "",
        None,
        " ",
        "\\",
        '"',
        "a\rb",
        "null",
        SPECIAL_CHARS_LETTER,
    ]
    tables = {
        "requests": table(
            spark,
            "pa_requests",
            [make_request(denial_reason_text=text) for text in texts],
        )
    }
    export.export_tables({"requests": tables["requests"].limit(1)}, warehouse)
    export_dir = export.export_tables(tables, warehouse)["requests"]

    records = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    assert sorted(record["denial_reason_text"] for record in records) == sorted(
        text or "" for text in texts
    )
    assert list(records[0]) == list(schemas.REQUEST_COLUMNS)
    assert (records[0]["is_urgent"], records[0]["submitted_at"]) == (
        "False",
        "2025-01-06 09:00:00",
    )
    assert_same_rows(
        export.read_export(warehouse.snapshot(), "requests").collect(),
        tables["requests"].collect(),
    )
    assert values(
        export.verify_exports(tables, warehouse), "row_count", "differing_rows"
    ) == [(9, 0)]


def test_verification_detects_changed_and_missing_rows(spark, warehouse):
    export.export_tables(
        {
            "requests": table(
                spark, "pa_requests", [make_request(), make_request(patient_id=None)]
            )
        },
        warehouse,
    )
    expected = {
        "requests": table(
            spark,
            "pa_requests",
            [make_request(), make_request(), make_request(patient_id="P2")],
        )
    }
    assert values(export.verify_exports(expected, warehouse), "differing_rows") == [2]


def test_verification_counts_nulls_without_per_column_addition(
    spark, warehouse, capsys
):
    def make_diagonal_table(offset: int):
        return {
            "wide": spark.range(3).selectExpr(
                *[f"if(id + {offset} = {i}, 7, null) AS c{i}" for i in range(30)]
            )
        }

    export.export_tables(make_diagonal_table(0), warehouse)
    report = export.verify_exports(make_diagonal_table(1), warehouse)
    report.explain()
    assert capsys.readouterr().out.count(" + cast(isnull(") == 0
    assert report.collect() == [("wide", 3, 30, 87, 1)]


def test_exported_timestamps_round_trip_for_extreme_years_and_dst_gap(spark, warehouse):
    timestamps = [
        "0001-01-01",
        "1582-10-10 12:00:00",
        "2025-03-09 02:30:00",
        "9999-12-31 23:59:59",
        "+10000-01-01",
        None,
    ]
    text_df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "text string"
    )
    tables = {
        "times": text_df.selectExpr(
            "cast(text AS timestamp_ntz) AS time", "cast(text AS date) AS day"
        )
    }
    export.export_tables(tables, warehouse)
    assert export.verify_exports(tables, warehouse).collect() == [("times", 6, 2, 2, 0)]


def test_types_are_inferred_only_without_schema(spark, tmp_path):
    path = f"{write_csv_inputs(tmp_path / 'delivery', [VALID_LINE])}/pa_requests.csv"
    assert values(csv_files.read_csv(spark, path), "procedure_code", "is_urgent") == [
        (1, False)
    ]
    assert values(
        csv_files.read_csv(spark, path, schemas.REQUESTS), "procedure_code"
    ) == ["01"]


def test_export_path_is_stable_and_contains_only_latest_rows(spark, warehouse):
    for start in (0, 10):
        paths = export.export_tables(
            {"numbers": spark.range(start, start + 3)}, warehouse
        )
    assert paths == {"numbers": f"{warehouse.root}/numbers.csv"}

    def read_exported_numbers(directory: str) -> list[str]:
        return sorted(
            line
            for file in Path(directory).rglob("*.csv")
            for line in file.read_text().split()[1:]
        )

    assert read_exported_numbers(paths["numbers"]) == ["10", "11", "12"]
    assert read_exported_numbers(warehouse.superseded_folders()[-1]) == ["0", "1", "2"]


def test_export_does_not_overwrite_unmanaged_path(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export.export_tables(
            {"numbers": spark.range(1)}, Warehouse(spark, str(tmp_path))
        )
    assert (tmp_path / "numbers.csv").read_text() == "mine"


def test_columns_are_mapped_by_header_per_file(spark, warehouse, tmp_path):
    def write_request_file(name: str, columns: list[str]) -> None:
        row = to_csv_line(make_request(note="a, b"), map(str.lower, columns))
        (tmp_path / "files" / name).write_text(f"{','.join(columns)}\n{row}\n")

    (tmp_path / "files").mkdir()
    write_request_file("backwards.csv", list(reversed(schemas.REQUEST_COLUMNS)))
    write_request_file(
        "shouting.csv", ["NOTE", *map(str.upper, schemas.REQUEST_COLUMNS)]
    )
    load.load_request_files(str(tmp_path / "files"), warehouse)
    (expected,) = table(spark, "pa_requests", [make_request()]).collect()
    loaded = warehouse.read("pa_requests").collect()
    assert sorted(loaded) == [("backwards.csv", *expected), ("shouting.csv", *expected)]

    write_request_file(
        "faulty.csv", [name for name in schemas.REQUEST_COLUMNS if name != "payer_id"]
    )
    with pytest.raises(ValueError, match=r"faulty\.csv lacks payer_id"):
        load.load_request_files(str(tmp_path / "files"), warehouse)
    write_request_file("faulty.csv", [*schemas.REQUEST_COLUMNS, "STATUS"])
    with pytest.raises(ValueError, match=r"faulty\.csv repeats status"):
        load.load_request_files(str(tmp_path / "files"), warehouse)
    assert warehouse.read("pa_requests").count() == 2


def test_lookup_file_without_multiline_fields_is_read_in_parallel(spark, tmp_path):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 80)
    warehouse = Warehouse(small_split_session, str(tmp_path / "warehouse"))
    load.load_raw_tables(write_csv_inputs(tmp_path / "delivery", []), warehouse)
    assert sorted(values(warehouse.read("providers"), "provider_npi")) == [
        "IDLE",
        "N1",
        "N2",
        "N3",
    ]
    assert len(warehouse.read("providers").inputFiles()) > 1
    assert_same_rows(
        warehouse.read("procedure_codes").collect(),
        table(spark, "procedure_codes").collect(),
    )
