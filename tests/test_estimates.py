"""Test that the sketch-based reports match exact results within their stated error bounds."""

import pytest

from authpulse.queries import payers
from authpulse.queries.statements import load_statement
from tests.comparing import run_sql


@pytest.fixture(params=["medium_tables", "dirty_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, folder):
    hours_by_group = {
        row[:2]: row[2]
        for row in run_sql(folder, load_statement("decision_hours_by_group"))[1]
    }
    actual = {
        row[:2]: row
        for row in payers.turnaround_percentiles_approx(spark, folder).collect()
    }
    assert actual.keys() == hours_by_group.keys()
    for group, hours in hours_by_group.items():
        assert actual[group].timed_decisions == len(hours)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[group][3:], strict=True):
            assert estimate in hours
            assert (
                sum(value <= estimate for value in hours)
                >= (quantile - 0.002) * len(hours) - 1
            )
            assert (
                sum(value < estimate for value in hours)
                <= (quantile + 0.002) * len(hours) + 1
            )


def test_patient_counts_are_within_five_percent(spark, folder):
    exact = {
        row[:3]: row[3:]
        for row in run_sql(folder, load_statement("exact_affected_patients"))[1]
    }
    actual = {
        row[:3]: row[3:]
        for row in payers.affected_patients_approx(spark, folder).collect()
    }
    assert actual.keys() == exact.keys()
    for group, (request_count, *patient_counts) in exact.items():
        assert actual[group][0] == request_count
        for estimate, exact_count in zip(
            actual[group][1:], patient_counts, strict=True
        ):
            assert estimate == (
                pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0
            )
