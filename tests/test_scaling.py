"""Skewed keys are distributed across tasks without changing results, and unskewed plans avoid extra shuffles."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from authpulse.operators import marts
from authpulse.queries.inputs import Inputs
from authpulse.scaling import limits
from authpulse.scaling.copies import (
    DUPLICATE_COUNT_COLUMN,
    deduplicate_with_counts,
    expand_copies,
)
from authpulse.scaling.crowding import TASK_COUNT_COLUMN, Crowding
from authpulse.scaling.joins import join_lookup, join_many_to_many
from authpulse.scaling.running import OrderedGroups, running_max, running_min, total
from authpulse.scaling.scratch import materialize
from authpulse.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows, get_physical_plan, values


def make_skewed_df(session, num_rows=3000):
    """Build a DataFrame where a third of the rows have key 0, a third a null key, and the rest unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return session.range(0, num_rows, 1, 12).select(key.cast("int").alias("key"), "id")


def test_only_hot_keys_are_detected_as_skewed(spark, cramped):
    assert not Crowding.measure(make_skewed_df(spark), ["key"])
    skew = Crowding.measure(make_skewed_df(cramped), ["key"])
    hot_key_counts = Counter(
        values(
            skew.mark(make_skewed_df(cramped)).filter(F.col(TASK_COUNT_COLUMN) > 1),
            "key",
        )
    )
    assert len(skew.tasks) == 2
    assert (
        hot_key_counts[0] == hot_key_counts[None] == 1000
        and hot_key_counts.total() < 2010
    )


def test_small_file_over_row_limit_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_ROWS, 1000)
    keys_df = materialize(session.range(1001))
    assert not limits.fits_broadcast(keys_df)
    assert limits.fits_broadcast(keys_df.filter("id > 0"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(cramped, how):
    skewed_df = make_skewed_df(cramped, 300)
    lookup_df = cramped.range(100).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


def test_running_aggregates_over_sliced_groups_match_brute_force(cramped):
    choice = random.Random(1).choice
    rows = [
        (choice(["hot", "hot", None, str(pos % 20)]), pos, choice([None, *range(9)]))
        for pos in range(300)
    ]
    groups = OrderedGroups(["key"], ["at"])
    prepared_df = groups.prepare(
        create_small_dataframe(cramped, rows, "key string, at int, value int")
    )
    assert max(values(prepared_df.groupBy("key", "_slice").count(), "count")) < 30
    result_df = groups.after(
        groups.before(prepared_df, summed=total("value"), top=running_max("value")),
        least=running_min("value"),
    )

    expected = []
    for key, pos, _ in rows:
        group_rows = [
            (other_pos, value)
            for other_key, other_pos, value in rows
            if other_key == key and value is not None
        ]
        preceding = [v for p, v in group_rows if p < pos]
        following = [v for p, v in group_rows if p > pos]
        expected.append(
            (
                pos,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert_same_rows(values(result_df, "at", "summed", "top", "least"), expected)


def test_duplicates_are_counted_and_expanded_across_tasks(cramped):
    df = create_small_dataframe(
        cramped, [("hot",)] * 400 + [(None,), (None,), ("rare",)], "key string"
    )
    deduplicated_df = deduplicate_with_counts(df)
    assert dict(values(deduplicated_df, "key", DUPLICATE_COUNT_COLUMN)) == {
        "hot": 400,
        None: 2,
        "rare": 1,
    }
    expanded_rows = (
        expand_copies(deduplicated_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.key for row in expanded_rows) == {"hot": 400, None: 2, "rare": 1}
    assert max(Counter(row.task for row in expanded_rows).values()) < 130


def test_fact_table_avoids_shuffle_when_lookups_are_small(spark, small_tables):
    plan = get_physical_plan(
        marts.build_request_fact(Inputs(spark, small_tables).staged())
    )
    assert plan.count("BroadcastHashJoin") == 3
    assert not re.search(r"\bExchange|Python", plan)


def test_payer_mart_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, small_tables
):
    inputs = Inputs(spark, small_tables)
    plan = get_physical_plan(marts.payer_summary(inputs.requests, inputs.payers))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        "payer_id",
        "status",
        "elapsed_hours",
        "sla_breach_flag",
        "approaching_breach",
    ]
    assert len(re.findall(r"\bExchange", plan)) == 1 and "partial_count" in plan


@pytest.mark.parametrize(("lefts", "rights"), [(200, 1), (1, 200), (30, 30)])
def test_skewed_many_to_many_join_distributes_all_pairs_across_tasks(
    cramped, lefts, rights
):
    def make_join_side(id_column: str, num_hot_rows: int):
        return cramped.range(-3, num_hot_rows).selectExpr(
            "least(id, 0) AS key", f"id AS {id_column}"
        )

    joined_df = join_many_to_many(
        make_join_side("form", lefts), make_join_side("answer", rights), ["key"]
    )
    pairs = joined_df.selectExpr(
        "form", "answer", "spark_partition_id() AS task"
    ).collect()
    hot_key_pairs = [
        (form, answer) for form in range(lefts) for answer in range(rights)
    ]
    assert sorted(pair[:2] for pair in pairs) == [
        (-3, -3),
        (-2, -2),
        (-1, -1),
        *hot_key_pairs,
    ]
    assert len({pair.task for pair in pairs if pair.form >= 0}) >= 4


@pytest.mark.parametrize("key", ["key", "id"])
def test_much_smaller_lookup_uses_shuffled_hash_join_without_sort(cramped, key):
    skewed_df = make_skewed_df(cramped)
    lookup_df = cramped.range(100).select(
        F.col("id").alias(key), F.lit(1).alias("value")
    )
    joined_df = join_lookup(skewed_df, lookup_df, [key])
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "Sort" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, key, "left").collect()
    )


def test_hash_join_is_not_used_when_lookup_may_exceed_memory(spark):
    assert not limits.fits_hash_join(spark.range(10**9), spark.range(10**11))
    assert not limits.fits_hash_join(spark.range(1000), spark.range(1000))
