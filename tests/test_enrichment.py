"""Test that the request-provider join keeps partition sizes bounded. All requests and providers are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from authpulse.operators import enrichment
from authpulse.scaling import limits
from authpulse.scaling.crowding import Crowding
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(enrichment, "_TASK_REQUESTS", 100, raising=False)


def make_requests_and_providers(spark, provider_expr: str):
    requests = spark.range(0, 4000, 1, 16).selectExpr(
        f"string({provider_expr}) AS provider_npi", "id"
    )
    attribute_exprs = [
        f"concat('{name} ', id) AS {name}" for name in enrichment.PROVIDER_COLUMNS
    ]
    return requests, spark.range(100).selectExpr(
        "string(id) AS provider_npi", *attribute_exprs
    )


@pytest.mark.parametrize(
    "provider", ["id", "CASE id % 10 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END"]
)
def test_partition_size_stays_bounded_as_input_grows(cramped, provider):
    requests, providers = make_requests_and_providers(cramped, provider)
    joined = (
        enrichment.join_providers(requests, providers)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in joined).values()) <= 300
    assert_same_rows(
        [row[:-1] for row in joined],
        requests.join(providers, "provider_npi", "left").collect(),
    )


def test_join_avoids_sort_when_providers_exceed_default_partition_capacity(
    cramped, monkeypatch
):
    requests, providers = make_requests_and_providers(cramped, "id")
    monkeypatch.setattr(
        limits, "_HASHED_BYTES_PER_TASK", limits.estimate_size_in_bytes(providers) // 20
    )
    plan = get_physical_plan(enrichment.join_providers(requests, providers))
    assert (
        "ShuffledHashJoin" in plan
        and "Sort" not in plan
        and plan.count("Exchange hashpartitioning") == 2
    )


def test_uniform_keys_are_not_flagged_as_skewed_with_small_partitions(cramped):
    skew = Crowding.measure(cramped.range(200_000), ["id"], task_rows=10)
    assert skew.partitions == 20_000 and not skew
