"""Tests that trees trained on aggregated counts use every row and match MLlib. All examples are synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from authpulse.ml import growing, validation
from authpulse.ml.forest import ForestSettings, fit_forest_on_counts
from authpulse.ml.instances import (
    BINS,
    LEARNER_COLUMNS,
    as_instances,
    count_examples,
    predict,
)
from authpulse.ml.tree_models import build_random_forest_model
from authpulse.plans.training import TrainingJob
from authpulse.scaling.copies import DUPLICATE_COUNT_COLUMN
from tests.comparing import values
from tests.samples import make_request, staged


@pytest.fixture(scope="module")
def examples(spark):
    """Return rows whose label depends on three features plus noise. One feature has more distinct values than bins."""

    def hash_bucket(salt: int, num_buckets: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    wide = hash_bucket(1, 150)
    narrow = hash_bucket(2, 7)
    flag = hash_bucket(3, 2)
    score = wide + 20 * narrow * flag + hash_bucket(4, 400)
    return spark.range(8000).select(
        F.struct(
            wide.alias("wide"), (narrow / 4).alias("narrow"), flag.alias("flag")
        ).alias("features"),
        (score > 330).cast("int").alias("label"),
        F.floor(score / 230).cast("string").alias("reason_code"),
    )


def predict_probabilities(examples, model) -> np.ndarray:
    return np.array(
        values(predict(examples.select("features"), model, "chance"), "chance")
    )


def make_separable_examples(spark, duplicate_count: int):
    """Return one aggregated row for each of two labels, with the given duplicate count."""
    return (
        spark.range(2)
        .selectExpr("struct(id) AS features", "id AS label")
        .withColumn(DUPLICATE_COUNT_COLUMN, F.lit(duplicate_count))
    )


def test_forest_trains_on_all_rows_above_row_threshold(spark, tmp_path):
    forest = fit_forest_on_counts(
        make_separable_examples(spark, 500_000), ForestSettings(trees=3, most_rows=1000)
    )
    forest.save(str(tmp_path / "forest"))
    roots_df = spark.read.parquet(str(tmp_path / "forest/data")).filter(
        "nodeData.id = 0"
    )
    sample_sizes = values(roots_df.select("nodeData.rawCount"), "rawCount")
    assert (
        sample_sizes == pytest.approx([1_000_000] * 3, rel=0.01)
        and len(set(sample_sizes)) == 3
    )
    assert list(predict_probabilities(make_separable_examples(spark, 1), forest)) == [
        0,
        1,
    ]


@pytest.mark.parametrize("bins_per_job", [growing._BINS_PER_JOB, 1000])
def test_count_based_tree_matches_mllib_without_sampling(
    spark, examples, monkeypatch, bins_per_job
):
    monkeypatch.setattr(growing, "_BINS_PER_JOB", bins_per_job)
    monkeypatch.setattr(growing, "_BLOCK_ROWS", 200)
    params = {
        "numTrees": 1,
        "maxDepth": 5,
        "minInstancesPerNode": 100,
        "featureSubsetStrategy": "all",
    }
    estimator = RandomForestClassifier(
        **LEARNER_COLUMNS, **params, maxBins=BINS, bootstrap=False
    )
    expected = estimator.fit(
        as_instances(examples.withColumn("weight", F.lit(1)), 2)
    ).copy()

    thresholds, blocks = growing.bin_examples(count_examples(examples, "label"), [0, 1])
    settings = growing.TreeSettings(5, 100, 3, 3, meaning=[(1, 1, 0), (1, 1, 1)])
    trees = growing.grow_trees(
        blocks, lambda block: [block[1]], 1, settings, np.random.default_rng(0)
    )
    actual = build_random_forest_model(spark, estimator, trees, thresholds)
    assert actual.totalNumNodes == expected.totalNumNodes > 10
    np.testing.assert_allclose(
        predict_probabilities(examples, actual),
        predict_probabilities(examples, expected),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        atol=1e-9,
    )


def test_count_based_balanced_forest_matches_mllib_within_sampling_noise(examples):
    counts_df = count_examples(examples, "label")
    settings = ForestSettings(trees=100, max_depth=3, features_per_split=2)
    expected, actual = (
        fit_forest_on_counts(counts_df, config)
        for config in (settings, replace(settings, most_rows=0))
    )
    assert (
        actual.getNumTrees,
        actual.getMaxDepth(),
        actual.getMinInstancesPerNode(),
    ) == (100, 3, 20)
    assert (
        np.abs(
            predict_probabilities(examples, actual)
            - predict_probabilities(examples, expected)
        ).mean()
        < 0.02
    )


def test_cross_validation_trains_on_counts_when_total_trial_rows_exceed_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "authpulse.ml.forest.expand_copies",
        lambda _: pytest.fail("a trial expanded its rows"),
    )
    outcomes = [("A", "approved"), ("B", "denied")] * 100
    rows = [
        make_request(request_id=str(i), payer_id=payer, status=status)
        for i, (payer, status) in enumerate(outcomes)
    ]
    job = TrainingJob(*staged(spark, *rows)[:3])
    settings = ForestSettings(2, features_per_split=10, most_rows=150)
    trials_df = validation.cross_validate(
        job.examples, job.space, settings, [1], [5], folds=2
    )
    assert trials_df.collect() == [(1, 5, 200, 1.0, 1.0, 1.0, True)]


def test_correlated_features_are_bundled(spark):
    features = "struct(id % 40 AS payer, id div 40 AS procedure, id % 40 % 7 AS hours, id div 400 AS specialty)"
    df = spark.range(2400).selectExpr(f"{features} AS features", "id % 2 AS label")
    (((codes, (bundles, bins)), _),) = growing.bin_examples(
        count_examples(df, "label"), [0, 1]
    ).blocks.collect()
    assert codes.shape == (2, 2400) and list(bundles) == [0, 1, 0, 1]
    decoded = zip(
        *(
            bin_lookup[codes[bundle]]
            for bin_lookup, bundle in zip(bins, bundles, strict=True)
        ),
        strict=True,
    )
    assert sorted(decoded) == sorted(df.select("features.*").collect())


def test_wide_tree_leaf_stats_match_row_by_row_traversal(examples, monkeypatch):
    monkeypatch.setattr(growing, "_BLOCK_ROWS", 100)
    thresholds, blocks = growing.bin_examples(count_examples(examples, "label"), [0, 1])
    settings = growing.TreeSettings(12, 2, 3, 3, meaning=[(1, 1, 0), (1, 1, 1)])
    (tree,) = growing.grow_trees(
        blocks, lambda block: [block[1]], 1, settings, np.random.default_rng(0)
    )
    assert sum(node.depth == 11 for node in tree) > 64
    expected_stats = np.zeros((len(tree), 2))
    for features, label, _ in examples.collect():
        node_id = 0
        while (node := tree[node_id]).left is not None:
            node_id = node.left + (
                features[node.feature] > thresholds[node.feature][node.last_bin]
            )
        expected_stats[node_id] += 1, label
    assert expected_stats.tolist() == [
        [node.rows, node.total] if node.left is None else [0, 0] for node in tree
    ]


@pytest.mark.parametrize(("trees", "most_per_task"), [(200, 125_000), (1000, 25_000)])
def test_mllib_rows_per_task_decrease_as_tree_count_increases(
    spark, monkeypatch, trees, most_per_task
):
    rows_per_task = []

    def record_rows_per_task(weighted_df, tasks):
        rows_per_task.append(weighted_df.count() / tasks)
        raise InterruptedError

    monkeypatch.setattr("authpulse.ml.forest.as_instances", record_rows_per_task)
    with pytest.raises(InterruptedError):
        fit_forest_on_counts(
            make_separable_examples(spark, ForestSettings.most_rows // 2),
            ForestSettings(trees=trees),
        )
    assert 0 < rows_per_task[0] <= most_per_task
