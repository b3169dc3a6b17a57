"""Tests for training and scoring. Models must match simple baselines on held-out rows."""

from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from authpulse.cli import main
from authpulse.ml import auditing, validation
from authpulse.ml.bundle import APPROVAL_MODEL, REASON_MODEL, Bundle
from authpulse.ml.features import FEATURES
from authpulse.ml.forest import ForestSettings, fit_forest
from authpulse.ml.instances import with_probability
from authpulse.ml.reasons import BoostingSettings
from authpulse.operators.denials import with_expected_denial_rate
from authpulse.plans import promotion, training
from authpulse.plans.scoring import (
    APPROVALS_BY_VERDICT,
    PREDICTED_DENIALS,
    FORM_AUDIT,
    FORM_RISKS,
    SCORED_FORMS,
)
from authpulse.queries import scoring
from authpulse.queries.inputs import Inputs
from authpulse.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_by_key, values
from tests.samples import (
    DAY,
    HOUR,
    LOOKUPS,
    MONDAY,
    form,
    make_message,
    make_request,
    staged,
    table,
    write_tables,
)

NEW_YEAR = datetime(2025, 1, 1)

# Lightweight settings for tests that fit several models or check only the shape of a result.
SMALL_FOREST = ForestSettings(trees=30)
SHORT_BOOSTING = BoostingSettings(iterations=2)


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def compute_baseline_auc(features_df) -> float:
    baseline_pdf = (
        with_expected_denial_rate(features_df)
        .select("expected_denial_rate", "target")
        .toPandas()
    )
    return compute_auc(-baseline_pdf.expected_denial_rate.round(6), baseline_pdf.target)


@pytest.fixture(scope="module")
def job(spark, medium_tables):
    return Inputs(spark, medium_tables).training_job()


@pytest.fixture(scope="module")
def models(spark, job, tmp_path_factory):
    """Train the full-size model bundle once and return its warehouse."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("models")))
    training.train_bundle(job, warehouse)
    return warehouse


@pytest.fixture(scope="module")
def summary(models):
    return collect_by_key(models.read(training.TRAINING_SUMMARY), "model_name")


@pytest.fixture(scope="module")
def scored_forms(spark, medium_tables, models):
    return (
        scoring.score_request_forms(spark, medium_tables, models.root)
        .toPandas()
        .set_index("form_id")
    )


@pytest.fixture(scope="module")
def forms(medium_tables):
    forms_pdf, payers_pdf = (
        pd.read_parquet(f"{medium_tables}/{name}.parquet")
        for name in ("request_forms", "payers")
    )
    return forms_pdf.merge(payers_pdf, "left", "payer_id").set_index("form_id")


@pytest.fixture(scope="module")
def denials(job):
    return job.reason_split.toPandas()


def test_bundle_has_expected_hyperparameters_and_round_trips(job, models, summary):
    bundle = Bundle.load(models.snapshot())
    assert (bundle.approval.getNumTrees, bundle.approval.getMaxDepth()) == (200, 8)
    booster_params = [
        (booster.getNumTrees, booster.getMaxDepth())
        for booster in bundle.reasons.boosters
    ]
    assert booster_params == [(100, 4)] * len(bundle.reasons.reasons)
    nodes_df = models.spark.read.parquet(
        f"{models.snapshot().folders(APPROVAL_MODEL)[0]}/data"
    )
    assert nodes_df.agg(F.min("nodeData.rawCount")).first()[0] >= 20
    for row in summary.values():
        assert row.reload_mismatches == 0
        assert row.train_rows + row.test_rows == row.usable_rows
    assert (
        summary["approval"].usable_rows + summary["approval"].dropped_rows
        == job.dropped.first().decided_rows
    )


def test_forest_holdout_auc_is_comparable_to_baseline(job, models, summary):
    holdout_df = job.held_out(job.approval_split)
    scored_pdf = (
        Bundle.load(models.snapshot())
        .with_approval_probability(holdout_df)
        .drop("features")
        .toPandas()
    )
    reported_auc = summary["approval"].metric_value
    assert reported_auc == pytest.approx(
        compute_auc(scored_pdf.approval_probability, scored_pdf.target)
    )
    assert reported_auc >= compute_baseline_auc(holdout_df) - 0.02
    # Balanced class weights centre the scores on 0.5, even though most requests are approved.
    assert scored_pdf.groupby(
        "target"
    ).approval_probability.mean().mean() == pytest.approx(0.5, abs=0.03)


def test_reason_model_accuracy_is_comparable_to_per_payer_mode_baseline(
    summary, denials
):
    train, test = (denials[denials.split_name == split] for split in ("train", "test"))
    mode_by_payer = train.groupby("payer_id").reason_code.agg(
        lambda codes: codes.mode()[0]
    )
    assert (
        summary["reason"].metric_value
        >= (test.payer_id.map(mode_by_payer) == test.reason_code).mean() - 0.04
    )


def test_feature_importances_sum_to_one_and_rank_denial_drivers_first(models):
    importances_pdf = (
        models.read(training.FEATURE_IMPORTANCES)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert list(importances_pdf.sort_values("feature_position").feature_name) == list(
        FEATURES
    )
    assert (
        importances_pdf.importance.sum() == pytest.approx(1)
        and importances_pdf.importance.is_monotonic_decreasing
    )
    assert {"base_denial_rate", "high_denial"} <= set(importances_pdf.feature_name[:3])


def test_every_form_is_scored_and_high_denial_payers_score_lower(scored_forms, forms):
    probabilities = scored_forms.approval_probability
    assert (
        sorted(scored_forms.index) == sorted(forms.index)
        and probabilities.between(0, 1).all()
    )
    assert probabilities.corr(forms.base_denial_rate) < -0.3
    assert (scored_forms.approval_pct == (probabilities * 100).astype(int)).all()
    verdicts = np.select(
        [probabilities >= 0.70, probabilities >= 0.47],
        ["likely_approval", "borderline"],
        "high_denial_risk",
    )
    assert (scored_forms.verdict == verdicts).all()
    needs_letter = scored_forms.actions.str.contains("physician_letter")
    assert (needs_letter == (scored_forms.top_reason == "MEDICAL_NECESSITY")).all()


def test_scores_blank_forms_and_unseen_categories_without_training_data(
    spark, models, tmp_path
):
    unseen_form = form(
        2, patient_name="", payer_id="new", procedure_code="new", is_urgent=True
    )
    data_dir = write_tables(
        tmp_path,
        LOOKUPS
        | {
            "request_forms": [{"form_id": 1}, unseen_form, unseen_form | {"form_id": 3}]
        },
    )
    scored = collect_by_key(
        scoring.score_request_forms(spark, data_dir, models.root), "form_id"
    )
    assert scored[1][1:7] == ("—", None, None, "Standard", 72, 72.0)
    assert scored[2][1:7] == ("P1", None, None, "Expedited", 24, 72.0)
    assert scored[2][1:] == scored[3][1:] and scored[2].actions.endswith(
        "state_urgency"
    )
    assert 0 <= scored[1].approval_probability <= 1


def test_top_three_risks_are_ranked_and_include_most_frequent_payer_reason(
    spark, medium_tables, models, scored_forms, forms, denials
):
    risks_pdf = scoring.top_denial_risks(spark, medium_tables, models.root).toPandas()
    probabilities, codes = (
        risks_pdf.pivot(index="form_id", columns="risk_rank", values=name)
        for name in ("reason_probability", "reason_code")
    )
    assert (
        (probabilities[1] >= probabilities[2])
        & (probabilities[2] >= probabilities[3])
        & (probabilities.sum(axis=1) <= 1)
    ).all()
    assert (codes[1] == scored_forms.top_reason.sort_index()).all()
    assert (
        risks_pdf.severity
        == np.select(
            [risks_pdf.risk_pct > 40, risks_pdf.risk_pct > 20],
            ["high", "medium"],
            "low",
        )
    ).all()

    by_payer = denials[denials.split_name == "train"].groupby("payer_id").reason_code
    payer_modes = forms.payer_id.map(
        by_payer.agg(lambda reasons: reasons.mode()[0])[by_payer.size() >= 100]
    ).dropna()
    assert codes.loc[payer_modes.index].eq(payer_modes, axis=0).any(axis=1).mean() > 0.8


def test_feature_contributions_and_baseline_sum_to_form_score(
    spark, medium_tables, models, scored_forms
):
    contributions_pdf = scoring.explain_form_scores(
        spark, medium_tables, models.root
    ).toPandas()
    by_form = contributions_pdf.sort_values("influence_rank").groupby("form_id")
    assert (by_form.size() == len(FEATURES)).all()
    assert by_form.contribution.agg(
        lambda contributions: contributions.abs().is_monotonic_decreasing
    ).all()
    reconstructed_scores = (
        by_form.contribution.sum() + by_form.baseline_probability.first()
    )
    np.testing.assert_allclose(
        reconstructed_scores, scored_forms.approval_probability.sort_index(), atol=1e-9
    )


def test_every_pending_request_is_rescored(spark, dirty_tables, models):
    rescored_pdf = scoring.rescore_pending_requests(
        spark, dirty_tables, models.root
    ).toPandas()
    assert (
        len(rescored_pdf)
        == Inputs(spark, dirty_tables).requests.where("status = 'pending'").count()
    )
    assert (
        rescored_pdf.approval_probability.between(0, 1).all()
        and rescored_pdf.on_watch_list.notna().all()
    )


def test_predictions_cover_every_example_in_dirty_tables(
    cramped, dirty_tables, tmp_path
):
    job = Inputs(cramped, dirty_tables).training_job(
        forest=ForestSettings(trees=3), boosting=SHORT_BOOSTING
    )
    models = Warehouse(cramped, str(tmp_path))
    approvals_pdf = training.train_approval_model(job, models).toPandas()
    assert len(approvals_pdf) == job.approval_split.count()
    assert (approvals_pdf.predicted == (approvals_pdf.approval_probability > 0.5)).all()
    assert (
        max(values(models.read(training.APPROVAL_REPORT), "support"))
        == (approvals_pdf.split_name == "test").sum()
    )

    reasons_pdf = training.train_reason_model(
        job, Warehouse(cramped, str(tmp_path / "reasons"))
    ).toPandas()
    assert len(reasons_pdf) == job.reason_split.count() and set(
        reasons_pdf.predicted_reason
    ) <= set(reasons_pdf.reason_code)
    assert reasons_pdf.reason_probability.between(
        1 / reasons_pdf.reason_code.nunique(), 1
    ).all()


def test_newly_fitted_forest_scores_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    examples_df = spark.range(100).select(
        F.struct("id").alias("features"), (F.col("id") < 50).cast("int").alias("low")
    )
    scored_df = with_probability(
        examples_df, fit_forest(examples_df, "low", ForestSettings(trees=2)), "chance"
    )
    probabilities = values(scored_df.orderBy("features"), "chance")
    assert probabilities[0] > 0.5 > probabilities[-1]


def test_training_handles_single_label_and_single_reason(spark, warehouse):
    tables = staged(
        spark, *[make_request(request_id=str(i), status="denied") for i in range(5)]
    )
    job = training.TrainingJob(
        *tables[:3], forest=ForestSettings(trees=2), boosting=SHORT_BOOSTING
    )
    summary_df = training.train_bundle(job, warehouse).orderBy("model_name")
    assert values(summary_df, "classes", "test_rows", "metric_value") == [
        (1, 1, None),
        (1, 1, 1.0),
    ]


def test_training_raises_on_empty_or_missing_inputs(spark, empty_tables, tmp_path):
    with pytest.raises(ValueError, match="no example"):
        Inputs(spark, empty_tables).training_job().fit_approval()
    with pytest.raises(FileNotFoundError, match="pa_requests"):
        Inputs(spark, str(tmp_path)).training_job()


def test_cross_validation_scores_every_row_once_and_selects_deeper_forest(job):
    trials_df = validation.cross_validate(
        job.examples, job.space, replace(SMALL_FOREST, trees=5), [1, 5], [20], folds=2
    )
    stump, deeper = trials_df.orderBy("max_depth").collect()
    assert stump.scored_rows == deeper.scored_rows == job.examples.count()
    assert 0.5 < deeper.min_auc <= deeper.mean_auc <= deeper.max_auc
    assert (stump.is_best, deeper.is_best) == (False, True)


def test_backtest_auc_is_comparable_to_baseline_in_later_months(job):
    months = validation.backtest(
        job.examples, job.space, SMALL_FOREST, NEW_YEAR
    ).collect()
    holdout_df = job.space.with_features(job.examples).where(
        F.year("submitted_at") >= NEW_YEAR.year
    )
    assert sum(month.scored_rows for month in months) == holdout_df.count()
    assert months[0].benchmark_auc == pytest.approx(
        compute_baseline_auc(holdout_df.where(F.month("submitted_at") == 1))
    )
    assert all(
        month.model_auc >= month.benchmark_auc - 0.03
        for month in months
        if month.scored_rows >= 2000
    )


def test_breach_model_matches_baseline_auc_and_is_calibrated_on_average(
    job, warehouse, medium_tables
):
    scored_pdf = training.train_breach_model(job, warehouse, NEW_YEAR).toPandas()
    scored_pdf = scored_pdf.merge(
        pd.read_parquet(f"{medium_tables}/payers.parquet"), on="payer_id"
    )
    model_auc = compute_auc(scored_pdf.breach_probability, scored_pdf.breached)
    baseline_auc = compute_auc(scored_pdf.avg_response_hrs, scored_pdf.breached)
    assert (
        scored_pdf.submitted_at.min() >= NEW_YEAR and model_auc >= baseline_auc - 0.01
    )
    assert scored_pdf.breach_probability.mean() == pytest.approx(
        scored_pdf.breached.mean(), abs=0.05
    )
    assert Bundle.load(warehouse.snapshot()).breach is not None


@pytest.mark.parametrize("most_rows", [ForestSettings.most_rows, 2000])
def test_forest_predicts_separable_duplicate_rows_with_high_confidence(
    spark, most_rows
):
    df = spark.range(20_000).select(
        F.struct((F.col("id") % 2).alias("flag")).alias("features")
    )
    df = df.withColumn("target", F.col("features.flag"))
    forest = fit_forest(
        df, "target", ForestSettings(features_per_split=1, most_rows=most_rows)
    )
    probabilities = dict(
        values(with_probability(df, forest, "chance").distinct(), "target", "chance")
    )
    assert probabilities[0] < 0.05 and probabilities[1] > 0.95


def test_renaming_reason_codes_preserves_train_test_split(job):
    renamed_job = replace(
        job,
        requests=job.requests.withColumn(
            "denial_reason_code", F.reverse("denial_reason_code")
        ),
    )
    splits = [
        values(variant.split_denials(), "request_id", "submitted_at", "split_name")
        for variant in (job, renamed_job)
    ]
    assert_same_rows(*splits)


def test_rejects_too_many_denial_reasons(job):
    with pytest.raises(ValueError, match="more than 3 denial reasons"):
        replace(job, boosting=BoostingSettings(most_reasons=3)).fit_reasons()


def test_saving_one_model_does_not_unpublish_the_others(job, models):
    published = Bundle.load(models.snapshot())
    with pytest.raises(
        ValueError, match="would unpublish model_approval, model_reasons"
    ):
        training.publish_bundle(Bundle(job.space, breach=published.approval), models)
    assert APPROVAL_MODEL in models.snapshot()


def test_grid_search_covers_all_combinations_and_best_forest_matches_baseline(job):
    trials = validation.cross_validate(job.examples, job.space, SMALL_FOREST).collect()
    assert sorted(trial[:2] for trial in trials) == [
        (4, 20),
        (4, 100),
        (8, 20),
        (8, 100),
    ]
    (best,) = [trial for trial in trials if trial.is_best]
    assert best.mean_auc == max(trial.mean_auc for trial in trials)
    assert (
        best.mean_auc
        >= compute_baseline_auc(job.space.with_features(job.examples)) - 0.02
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_form_joins_to_first_matching_decision_within_two_weeks(request, session):
    spark = request.getfixturevalue(session)
    decided_at = MONDAY + HOUR
    submission_times = [
        decided_at,
        decided_at - 14 * DAY,
        MONDAY - 14 * DAY,
        decided_at + HOUR,
        MONDAY + DAY,
        None,
    ]
    forms = [
        form(form_id, submitted_at=submitted_at)
        for form_id, submitted_at in enumerate(submission_times)
    ]
    forms += [form(6, patient_id=""), form(7, payer_id=None)]
    messages = [
        make_message(1),
        *[make_message(2, status=" Denied", changed_at=decided_at)] * 2,
        make_message(3, status="pending"),
    ]
    messages += [
        make_message(4),
        make_message(5, patient_id=""),
        make_message(6, payer_id=None),
    ]
    joined_df = auditing.with_first_decision(
        table(spark, "request_forms", forms), table(spark, "request_updates", messages)
    )
    denied = (2, "denied", "UNKNOWN")
    approved = (4, "approved", None)
    unmatched = (None, None, None)
    decisions = values(
        joined_df.orderBy("form_id"), "answer_update_id", "outcome", "actual_reason"
    )
    assert decisions == [denied, denied, unmatched, approved, *[unmatched] * 4]


def test_audit_shows_predictions_are_consistent_with_actual_outcomes(
    models, medium_tables, warehouse
):
    assert (
        main(
            [
                "audit",
                models.root,
                medium_tables,
                warehouse.root,
                "--as-of",
                "2025-04-01",
            ]
        )
        == 0
    )
    audit_pdf, risks_pdf = (
        warehouse.read(name).toPandas() for name in (FORM_AUDIT, FORM_RISKS)
    )
    assert sorted(audit_pdf.form_id) == sorted(
        pd.read_parquet(f"{medium_tables}/request_forms.parquet").form_id
    )
    mean_probabilities = audit_pdf.groupby("outcome").approval_probability.mean()
    assert mean_probabilities["approved"] > mean_probabilities["denied"]
    hits_pdf = audit_pdf.merge(
        risks_pdf,
        left_on=["form_id", "actual_reason"],
        right_on=["form_id", "reason_code"],
    )
    assert (
        len(risks_pdf) == 3 * len(audit_pdf)
        and (hits_pdf.actual_reason_rank == hits_pdf.risk_rank).all()
    )
    hit_rate = warehouse.read(PREDICTED_DENIALS).first().foreseen_share
    assert (
        hit_rate == pytest.approx(len(hits_pdf) / (audit_pdf.outcome == "denied").sum())
        and hit_rate >= 0.45
    )
    approval_rates = dict(
        values(warehouse.read(APPROVALS_BY_VERDICT), "verdict", "approved_share")
    )
    assert approval_rates["borderline"] > approval_rates["high_denial_risk"]


def test_cli_labels_risks_from_saved_bundle_without_training_data(
    spark, models, warehouse, tmp_path
):
    codes = models.snapshot().notes[REASON_MODEL]
    reason_labels = [
        {"denial_reason_code": code, "reason_label": code.lower()} for code in codes
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        {"request_forms": [form(1)], "denial_reasons": reason_labels},
    )
    forms_path, reasons_path, output_path = (
        f"{data_dir}/{name}.parquet"
        for name in ("request_forms", "denial_reasons", "risks")
    )
    assert (
        main(
            [
                "score",
                models.root,
                forms_path,
                warehouse.root,
                "--reasons",
                reasons_path,
            ]
        )
        == 0
    )
    settings = [f"models={models.root}", "as_of=2025-05-01"]
    assert (
        main(
            [
                "query",
                "top_denial_risks",
                data_dir,
                "--using",
                *settings,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    (risks,) = values(warehouse.read(SCORED_FORMS), "risks")
    assert sorted(spark.read.parquet(output_path).drop("form_id").collect()) == risks
    assert all(
        risk.reason_label == risk.reason_code.lower()
        and risk.risk_pct
        and risk.severity
        for risk in risks
    )


def test_review_promotes_only_better_models_and_is_idempotent(job, warehouse):
    strong_job, constant_job = (
        replace(job, forest=replace(SMALL_FOREST, max_depth=depth)) for depth in (8, 0)
    )
    september, november, december = (date(2024, month, 1) for month in (9, 11, 12))
    for candidate, month in [
        (strong_job, september),
        (constant_job, november),
        (strong_job, december),
        (constant_job, NEW_YEAR.date()),
    ]:
        promotion.review_month(candidate, month, warehouse)
    promotion.review_month(strong_job, november, warehouse)
    reviews = warehouse.read(promotion.REVIEWS).orderBy("review_month").collect()
    assert [review[5:] for review in reviews] == [
        (False, None),
        (True, november),
        (True, december),
        (False, december),
    ]
    assert [review[3:5] for review in reviews[:2]] == [(None, None), (0.5, None)]
    assert reviews[3].train_rows == reviews[2].train_rows + reviews[2].review_rows

    january_df = job.examples.where(F.month("submitted_at") == 1)
    for model_warehouse in (
        warehouse,
        promotion.get_candidate_warehouse(warehouse, december),
    ):
        bundle = Bundle.load(model_warehouse.snapshot())
        scored_pdf = bundle.with_approval_probability(
            bundle.space.with_features(january_df)
        ).toPandas()
        assert reviews[3].serving_auc == pytest.approx(
            compute_auc(scored_pdf.approval_probability, scored_pdf.target)
        )
