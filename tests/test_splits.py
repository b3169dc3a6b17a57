"""Random splits have exact sizes, preserve every row and depend only on the seed."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from authpulse.ml import splits
from authpulse.queries import training
from authpulse.queries.statements import load_statement
from tests.comparing import assert_same_rows, run_sql, values


@pytest.mark.parametrize("tables", ["medium_tables", "dirty_tables"])
def test_stratified_split_holds_out_20_percent_per_label_evenly_over_time(
    request, spark, tables
):
    folder = request.getfixturevalue(tables)
    rows = training.stratified_split(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        run_sql(folder, load_statement("labelled_examples"))[1],
    )
    holdout_rows = [row for row in rows if row.split_name == "test"]
    assert Counter(row.target for row in holdout_rows) == {
        target: round(size / 5)
        for target, size in Counter(row.target for row in rows).items()
    }
    for month, size in Counter(row.submitted_at.month for row in rows).items():
        assert (
            size < 2000
            or 0.16
            <= sum(row.submitted_at.month == month for row in holdout_rows) / size
            <= 0.24
        )


def test_reason_training_set_holds_out_20_percent_of_denials_rounded_up(
    spark, dirty_tables
):
    rows = training.reason_training_set(spark, dirty_tables).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        run_sql(dirty_tables, load_statement("encoded_denials"))[1],
    )
    assert sum(row.split_name == "test" for row in rows) == (len(rows) + 4) // 5


def test_split_depends_on_seed_not_row_order(spark):
    def get_holdout_ids(df, seed):
        return set(
            values(
                splits.train_test_split(df, 0.3, seed).filter(splits.is_held_out()),
                "id",
            )
        )

    holdout_ids = get_holdout_ids(spark.range(1000), 1)
    assert len(holdout_ids) == 300
    assert (
        get_holdout_ids(spark.range(999, -1, -1, 5), 1)
        == holdout_ids
        != get_holdout_ids(spark.range(1000), 2)
    )


def test_duplicate_rows_are_split_proportionally(cramped):
    df = cramped.range(3000).select(F.greatest("id", F.lit(999)).alias("id"))
    holdout_counts = Counter(
        values(splits.train_test_split(df).filter(splits.is_held_out()), "id")
    )
    assert holdout_counts.total() == 600
    assert holdout_counts[999] in (199, 200)


def test_folds_are_balanced_and_contain_each_row_once(spark):
    rows = splits.assign_folds(spark.range(100), 3).collect()
    assert sorted(row.id for row in rows) == list(range(100))
    assert sorted(Counter(row.fold for row in rows).values()) == [33, 33, 34]


def test_rejects_holdout_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.train_test_split(spark.range(1), 20)
