"""Logistic regression fitted with Newton's method. A row's log-odds are the sum of its terms' weights.

Every weight is reported, so fitting continues until the weights themselves converge, including those of rare terms.
The solver uses counts per combination of terms, aggregated in a single pass over the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.ml.design import Design
from authpulse.sources.tables import create_small_dataframe

# Newton's method converges quadratically, so the error left after a step this small is far below the tolerance.
_STEP_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def fit_log_odds(
    df: DataFrame, outcome_col: str, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Fit the model and return each ``term`` with its row count (``rows``), positives (``hits``) and weight (``effect``).

    The weights minimise the negative log-likelihood plus an L2 term, ``penalty / 2`` times the sum of their squares.
    Each factor is a column that holds a term or null.
    """
    cells = df.groupBy(*factors).agg(
        F.count("*").alias("rows"), F.count_if(outcome_col).alias("hits")
    )
    design = Design.gather(cells, factors)
    term_counts = [design.per_term(design.cells[name]) for name in ("rows", "hits")]
    term_rows = zip(design.terms, *term_counts, _fit(design, penalty), strict=True)
    return create_small_dataframe(
        df.sparkSession,
        term_rows,
        "term string, rows bigint, hits bigint, effect double",
    )


def _fit(design: Design, penalty: float) -> np.ndarray:
    row_counts = design.cells["rows"].to_numpy()
    positive_counts = design.cells["hits"].to_numpy()
    weights = np.zeros(len(design.terms))
    for _ in range(_MAX_ITERATIONS):
        probability = 1 / (1 + np.exp(-design.per_cell(weights)))
        gradient = (
            design.per_term(positive_counts - row_counts * probability)
            - penalty * weights
        )
        step = design.solve(
            row_counts * probability * (1 - probability), penalty, gradient
        )
        step_norm = np.abs(step).max(initial=0.0)
        # Far from the optimum a full step can overshoot, so damp it to change no weight by more than 1.
        weights += step / max(step_norm, 1.0)
        if (
            step_norm
            < _STEP_TOLERANCE + np.finfo(float).eps * row_counts.sum() / penalty
        ):
            return weights
    raise ArithmeticError(f"the odds did not converge in {_MAX_ITERATIONS} steps")
