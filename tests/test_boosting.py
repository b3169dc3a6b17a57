"""Test that jointly trained ensembles match those MLlib fits separately. All data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from authpulse.ml import boosting
from authpulse.ml.instances import predict, score_distinct_features
from authpulse.ml.reasons import BoostingSettings, ReasonModel


def make_denials(spark, num_rows: int, num_procedures: int, num_reasons: int):
    """Generate denials whose reason code depends on three features plus noise."""

    def hash_bucket(salt: int, num_buckets: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    procedure = hash_bucket(1, num_procedures)
    day = hash_bucket(2, 7)
    urgent = hash_bucket(3, 2)
    reason = (
        F.floor(procedure / 60 + day * urgent / 5 + hash_bucket(4, 100) / 50)
        % num_reasons
    )
    features = F.struct(
        procedure.alias("procedure"), day.alias("day"), urgent.alias("urgent")
    )
    return spark.range(num_rows).select(
        features.alias("features"), reason.cast("string").alias("reason_code")
    )


def risks(model: ReasonModel, df) -> dict:
    exploded = model.with_risks(df.select("features").distinct()).select(
        "features", F.inline("risks")
    )
    return {row[:2]: row.reason_probability for row in exploded.collect()}


def test_jointly_trained_ensembles_match_mllib_before_and_after_reload(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    denials = make_denials(spark, 8000, 150, 3)
    settings = BoostingSettings(iterations=4, max_depth=3)
    joint_model = ReasonModel.fit(denials, replace(settings, most_rows=0))
    with warehouse.release() as release:
        joint_model.save(release, "reasons")
    actual = risks(joint_model, denials)
    assert actual == pytest.approx(
        risks(ReasonModel.fit(denials, settings), denials), abs=1e-9
    )
    assert actual == risks(ReasonModel.load(warehouse.snapshot(), "reasons"), denials)


def test_large_training_set_is_not_cached_and_scanned_per_reason(spark, monkeypatch):
    monkeypatch.setattr(
        "authpulse.ml.reasons.as_instances",
        lambda *_: pytest.fail("a reason got its own copy"),
    )
    model = ReasonModel.fit(
        make_denials(spark, 200_000, 10_000, 3),
        BoostingSettings(iterations=2, max_depth=2),
    )
    assert [
        (booster.getNumTrees, booster.totalNumNodes) for booster in model.boosters
    ] == [(2, 14)] * 3


def test_features_are_scored_in_sorted_order_within_partitions(spark):
    def add_row_position(distinct_df):
        return distinct_df.withColumns(
            {"task": F.spark_partition_id(), "turn": F.monotonically_increasing_id()}
        )

    scored = (
        score_distinct_features(make_denials(spark, 2000, 150, 3), add_row_position)
        .orderBy("turn")
        .select("task", "features")
        .collect()
    )
    assert len(scored) == 2000 and scored == sorted(scored)


@pytest.mark.parametrize("depth", [0, 7])
def test_single_pass_ensemble_scoring_matches_mllib_probabilities(
    spark, monkeypatch, depth
):
    model = ReasonModel.fit(
        make_denials(spark, 1000, 150, 3),
        BoostingSettings(iterations=3, max_depth=depth),
    )
    # Half-integer values fall exactly on split thresholds.
    features = "struct(if(id = 0, double('nan'), id % 401 / 2) AS procedure, id % 15 / 2 AS day, id % 2 AS urgent)"
    scored = df = spark.range(20_000).selectExpr(f"{features} AS features")
    for reason, booster in zip(model.reasons, model.boosters, strict=True):
        scored = predict(scored, booster, f"score_{reason}")
    expected = {
        (row.features, reason): row[f"score_{reason}"] / sum(row[1:])
        for row in scored.collect()
        if row.features.procedure >= 0
        for reason in model.reasons
    }
    _, *nan_row_scores = scored.first()

    monkeypatch.setattr(
        GBTClassificationModel,
        "transform",
        lambda *_: pytest.fail("an ensemble was walked alone"),
    )
    assert risks(model, df.filter(~F.isnan("features.procedure"))) == pytest.approx(
        expected, abs=1e-12
    )
    nan_row_risks = dict(model.rank_reasons(df.limit(1)).first().risks)
    assert [
        nan_row_risks[reason] * sum(nan_row_scores) for reason in model.reasons
    ] == pytest.approx(nan_row_scores, abs=1e-12)
