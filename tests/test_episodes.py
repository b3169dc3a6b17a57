"""Test that episodes are computed in partitions of bounded size."""

from pyspark.sql import functions as F

from authpulse.operators.histories import authorization_episodes
from authpulse.scaling import crowding
from tests.comparing import assert_same_rows, values
from tests.samples import DAY, MONDAY, make_request, staged


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(crowding, "_TASK_ROWS", 20, raising=False)
    episodes = authorization_episodes(
        staged(spark, *[make_request(patient_id=str(i)) for i in range(600)]).requests
    )
    partition_sizes = values(episodes.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 40


def test_skewed_and_unskewed_cases_are_sessionized_consistently(cramped):
    days = [*range(20), *range(50, 70)]
    rows = [
        make_request(request_id=str(day), submitted_at=MONDAY + day * DAY)
        for day in days
    ] * 2
    episodes = authorization_episodes(
        staged(cramped, *rows, make_request(patient_id="P2")).requests
    )
    expected = [("P1", MONDAY, 20), ("P1", MONDAY + 50 * DAY, 20), ("P2", MONDAY, 1)]
    assert_same_rows(values(episodes, "patient_id", "started_at", "attempts"), expected)
