"""Sufficient statistics and a matrix-free solver for regression on a few low-cardinality factors.

A term is one level of a factor, such as one payer, and a cell is a combination of terms. Spark aggregates the rows
per cell. The lookup tables bound the number of cells regardless of row count, and ``Design.gather`` enforces a limit.
All later work is linear in the number of cells, so thousands of unknown codes add little cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

type Operator = Callable[[np.ndarray], np.ndarray]

# This many cells take about 300 MB.
_MAX_CELLS = 2_000_000

_RELATIVE_TOLERANCE = 1e-13
_MAX_ITERATIONS = 5000


def conjugate_gradients(
    matvec: Operator, rhs: np.ndarray, preconditioner: Operator
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite operator using preconditioned conjugate gradients."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = preconditioner(residual)
    initial_error = error = residual @ direction
    for _ in range(_MAX_ITERATIONS):
        if error <= initial_error * _RELATIVE_TOLERANCE**2:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = preconditioner(residual)
        prev_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / prev_error * direction
    raise ArithmeticError(
        f"the regression did not converge in {_MAX_ITERATIONS} iterations"
    )


@dataclass(frozen=True)
class Design:
    """A sparse design matrix over aggregated ``cells`` and sorted ``terms``.

    ``places`` holds each cell's term index for each factor, with ``len(terms)`` representing null.
    """

    cells: pd.DataFrame
    terms: np.ndarray
    places: np.ndarray

    @classmethod
    def gather(cls, cells: DataFrame, factors: Sequence[str]) -> "Design":
        """Collect cells whose ``factors`` columns hold a term or null; raise ``ValueError`` if there are too many."""
        cells_pdf = cells.limit(_MAX_CELLS + 1).toArrow().to_pandas()
        if len(cells_pdf) > _MAX_CELLS:
            raise ValueError(
                f"{', '.join(factors)} form over {_MAX_CELLS} combinations; quarantine the unknown keys"
            )
        term_indices, terms = pd.factorize(
            cells_pdf[list(factors)].to_numpy().T.ravel(), sort=True
        )
        return cls(
            cells_pdf, terms, term_indices.reshape(len(factors), -1) % (len(terms) + 1)
        )

    def per_term(self, values: np.ndarray | pd.Series) -> np.ndarray:
        """Sum the per-cell ``values`` by term."""
        sums = np.zeros(len(self.terms) + 1, dtype=values.dtype)
        for term_indices in self.places:
            np.add.at(sums, term_indices, np.asarray(values))
        return sums[:-1]

    def per_cell(self, effects: np.ndarray) -> np.ndarray:
        """Sum the effects of each cell's terms."""
        return np.append(effects, 0.0)[self.places].sum(axis=0)

    def multiply(
        self, weights: np.ndarray, penalty: float, effects: np.ndarray
    ) -> np.ndarray:
        """Evaluate the left-hand side of the regularized normal equations for the given cell weights."""
        return self.per_term(weights * self.per_cell(effects)) + penalty * effects

    def solve(self, weights: np.ndarray, penalty: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the regularized normal equations for the effects, given the right-hand side ``rhs``."""
        diagonal = self.per_term(weights) + penalty
        return conjugate_gradients(
            lambda effects: self.multiply(weights, penalty, effects),
            rhs,
            lambda residual: residual / diagonal,
        )
