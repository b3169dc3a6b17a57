"""Tests that evaluating a reloaded bundle on grouped examples still counts every row. All requests are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from authpulse.ml.bundle import Bundle
from authpulse.ml.evaluation import roc_auc
from authpulse.ml.features import FeatureSpace
from authpulse.ml.forest import ForestSettings
from authpulse.ml.reasons import BoostingSettings
from authpulse.plans.training import TrainingJob, train_bundle
from tests.comparing import values
from tests.samples import DAY, HOUR, MONDAY, make_request, staged


def test_reports_count_every_holdout_row_without_row_level_score_join(
    spark, warehouse, monkeypatch
):
    outcomes = [("A", "approved", None)] * 3 + [
        ("A", "denied", "X"),
        ("B", "approved", None),
    ]
    outcomes += [("B", "denied", "X")] + [("B", "denied", "Y")] * 5
    rows = [
        make_request(
            request_id=str(i), payer_id=payer, status=status, denial_reason_code=reason
        )
        | {"submitted_at": MONDAY + i % 3 * 7 * DAY + i % 2 * HOUR}
        for i, (payer, status, reason) in enumerate(outcomes * 60)
    ]
    forest = ForestSettings(2, max_depth=1, features_per_split=10)
    boosting = BoostingSettings(2, max_depth=1)
    job = TrainingJob(*staged(spark, *rows)[:3], forest, boosting)
    original_load = FeatureSpace.load

    def load_without_encodings(snapshot):
        return replace(original_load(snapshot), encodings=job.space.encodings.limit(0))

    # Without encodings, payer B is treated as payer A, so all of B's rows and no others score differently.
    monkeypatch.setattr(FeatureSpace, "load", load_without_encodings)
    with monkeypatch.context() as patch:
        patch.setattr(
            "authpulse.ml.instances.join_summary",
            lambda *_: pytest.fail("scores were joined to the rows"),
        )
        summary_df = train_bundle(job, warehouse).orderBy("model_name")

    bundle = Bundle.load(warehouse.snapshot())
    test_dfs = [
        split.filter("split_name = 'test'")
        for split in (job.approval_split, job.reason_split)
    ]
    expected_counts = [
        (df.count(), df.filter("payer_id = 'B'").count()) for df in test_dfs
    ]
    assert values(summary_df, "test_rows", "reload_mismatches") == expected_counts
    examples_df, denials_df = map(bundle.space.with_features, test_dfs)
    auc = (
        roc_auc(bundle.with_approval_probability(examples_df), "approval_probability")
        .first()
        .roc_auc
    )
    correct_df = bundle.with_risks(denials_df).filter(
        F.col("risks")[0]["reason_code"] == F.col("reason_code")
    )
    assert values(summary_df, "metric_value") == pytest.approx(
        [auc, correct_df.count() / denials_df.count()], abs=1e-12
    )
