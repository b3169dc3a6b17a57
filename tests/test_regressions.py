"""Tests that the regressions satisfy their optimality conditions, computed from row-level data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from authpulse.ml.logistic import fit_log_odds
from authpulse.ml.ridge import fit_adjusted_means
from authpulse.queries import denials, payers
from authpulse.queries.statements import load_statement
from tests.comparing import collect_by_key, run_sql


def build_design_matrix(data_dir, sql):
    """Return the outcome vector and a design matrix with one indicator column per term."""
    outcomes, terms = zip(*run_sql(data_dir, sql)[1], strict=True)
    return np.array(outcomes), pd.DataFrame(
        [dict.fromkeys(filter(None, row), 1.0) for row in terms]
    ).fillna(0.0)


@pytest.fixture(params=["small_tables", "dirty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_adjusted_hours_match_dense_ridge_solution(spark, folder):
    hours, design = build_design_matrix(folder, load_statement("timed_decision_terms"))
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (hours - hours.mean()),
    )
    rows = payers.case_mix_adjusted_turnaround(spark, folder).collect()
    actual = {f"{row.factor_name}={row.level_value}": row[2:] for row in rows}
    assert len(rows) == len(design.columns)
    expected = np.column_stack(
        [design.sum(), design.T @ hours / design.sum(), hours.mean() + effects]
    )
    np.testing.assert_allclose([actual[term] for term in design], expected, rtol=1e-9)


def test_penalised_likelihood_gradient_is_zero_at_fitted_odds_ratios(spark, folder):
    denied, design = build_design_matrix(
        folder, load_statement("decision_outcome_terms")
    )
    actual = collect_by_key(denials.denial_odds_ratios(spark, folder), "term")
    assert actual.keys() == set(design)
    assert [actual[term][1:3] for term in design] == list(
        zip(design.sum(), design.T @ denied, strict=True)
    )
    weights = np.log([actual[term].odds_ratio for term in design])
    gradient = design.T @ (1 / (1 + np.exp(-design @ weights)) - denied) + weights
    assert np.abs(gradient).max() < 1e-8


def test_empty_input_returns_no_terms(spark, empty_tables):
    assert payers.case_mix_adjusted_turnaround(spark, empty_tables).isEmpty()
    assert denials.denial_odds_ratios(spark, empty_tables).isEmpty()


def test_both_regressions_converge_with_high_cardinality_factors(spark):
    rng, num_rows = np.random.default_rng(0), 60_000
    cardinalities = {"payer": 40, "procedure": 5000, "provider": 300}
    factors_pdf = pd.DataFrame(
        {
            name: rng.integers(0, count, num_rows).astype(str) + name
            for name, count in cardinalities.items()
        }
    )
    pdf = factors_pdf.assign(
        hours=rng.exponential(50, num_rows), denied=rng.random(num_rows) < 0.3
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))

    def compute_gradient(
        effects: pd.Series, factor_names: list[str], residual_fn, penalty: float
    ) -> pd.Series:
        residuals = residual_fn(
            sum(factors_pdf[name].map(effects) for name in factor_names)
        )
        return (
            pd.concat(
                [residuals.groupby(factors_pdf[name]).sum() for name in factor_names]
            )
            + penalty * effects
        )

    centred_hours = pdf.hours - pdf.hours.mean()
    means_pdf = (
        fit_adjusted_means(df, "hours", ["payer", "procedure"], "provider", 10.0)
        .toPandas()
        .set_index("term")
    )
    ridge_grad = compute_gradient(
        means_pdf.adjusted_mean - pdf.hours.mean(),
        list(cardinalities),
        lambda fitted: fitted - centred_hours,
        10.0,
    )
    log_odds_pdf = (
        fit_log_odds(df, "denied", ["payer", "procedure"], 1.0)
        .toPandas()
        .set_index("term")
    )
    logistic_grad = compute_gradient(
        log_odds_pdf.effect,
        ["payer", "procedure"],
        lambda logits: 1 / (1 + np.exp(-logits)) - pdf.denied,
        1.0,
    )
    assert (
        len(ridge_grad) == 5340
        and (ridge_grad.abs() < 1e-7).all()
        and (logistic_grad.abs() < 1e-8).all()
    )
