"""Logistic regression with shared passes: one aggregation per Newton step covers all penalties and folds."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tabwright.features.persistence import Saveable
from tabwright.functions.logistic import (
    CandidateCoefficients,
    block_derivatives,
    linear_margins,
    newton_step,
    sigmoid,
)
from tabwright.models.pacing import throttle_checkpoints
from tabwright.models.passes import TrainingMatrix, SharedPasses
from tabwright.models.settings import Logistic

# The Hessian for this many features takes 128 MB.
MAX_DENSE_FEATURES = 4000


@dataclass(eq=False)
class LinearModel(Saveable):
    """Fitted ``coefficients`` (intercept first) and their ``objective``, the penalised log loss summed over all rows."""

    coefficients: list[float]
    objective: float

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        coefficients = self.coefficients
        return lambda values: sigmoid(linear_margins(values, coefficients))

    def influences(self) -> np.ndarray:
        return np.abs(self.coefficients[1:])


class NewtonFit:
    """Training state of one logistic model. ``start`` is the initial intercept, in log odds."""

    def __init__(
        self,
        matrix: TrainingMatrix,
        settings: Logistic,
        start: float,
        positive_weight: float,
    ):
        if matrix.width > MAX_DENSE_FEATURES:
            raise ValueError(
                f"over {MAX_DENSE_FEATURES} features call for tabwright.models.sparse"
            )
        self.matrix, self.settings = matrix, settings
        self.guess = CandidateCoefficients(
            np.append(start, np.zeros(matrix.width)),
            1 / settings.inverse_penalty,
            positive_weight,
        )
        self.best = LinearModel(self.guess.coefficients.tolist(), math.inf)
        self.n_passes, self.is_done = 0, False

    def take(
        self, objective: float, step: np.ndarray, expected_decrease: float
    ) -> None:
        """Take the Newton step if the candidate is no worse than the best so far; otherwise halve the previous step."""
        coefficients, self.n_passes = self.guess.coefficients, self.n_passes + 1
        if objective <= self.best.objective:
            self.best, coefficients = (
                LinearModel(coefficients.tolist(), objective),
                coefficients + step,
            )
            if expected_decrease <= self.settings.tolerance * objective:
                # The quadratic approximation holds this close to the minimum, so the final step needs no check.
                self.best, self.is_done = (
                    LinearModel(coefficients.tolist(), objective - expected_decrease),
                    True,
                )
        else:
            coefficients = (coefficients + self.best.coefficients) / 2
        if self.n_passes >= self.settings.max_iterations and not self.is_done:
            raise ArithmeticError(
                f"a logistic model has not converged after {self.n_passes} passes"
            )
        self.guess = self.guess._replace(coefficients=coefficients)

    def model(self) -> LinearModel:
        return self.best


def fit_logistic_models(
    fits: Sequence[NewtonFit], on_checkpoint: Callable[[], object] = tuple
) -> list[LinearModel]:
    """Run all fits to convergence, using one Spark job per step of the slowest fit.

    ``on_checkpoint`` is called whenever a checkpoint is due and may consume the fits that have converged.
    """
    if fits:
        save_if_due = throttle_checkpoints(on_checkpoint)
        with SharedPasses([fit.matrix for fit in fits]) as passes:
            while candidates := {
                index: fit.guess for index, fit in enumerate(fits) if not fit.is_done
            }:
                for index, result in passes.run(
                    candidates, block_derivatives, newton_step
                ).items():
                    fits[index].take(*result)
                save_if_due()
    return [fit.model() for fit in fits]
