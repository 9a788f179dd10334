"""Log loss on NumPy arrays, and the Newton step of L2-regularised logistic regression from per-block sums."""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cap exponents to avoid overflow in exp().
_MAX_EXPONENT = 700.0
# Accumulate the Hessian in chunks small enough to fit in the CPU cache.
_CHUNK_ROWS = 2_048
_ROWS_PER_LOGARITHM = 16


def sigmoid(margins: np.ndarray) -> np.ndarray:
    odds = np.negative(margins, dtype=float)
    if not odds.max(initial=0) <= _MAX_EXPONENT:
        np.minimum(odds, _MAX_EXPONENT, out=odds)
    np.exp(odds, out=odds)
    odds += 1
    return np.divide(1, odds, out=odds)


def log_losses(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.maximum((1 - 2 * labels) * margins, 0) + np.log1p(
        np.exp(-np.abs(margins))
    )


def total_log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of ``log_losses``, using log1p(a) + log1p(b) = log1p(a + b + ab) to compute fewer logarithms."""
    odds = np.zeros(math.ceil(len(margins) / _ROWS_PER_LOGARITHM) * _ROWS_PER_LOGARITHM)
    np.exp(-np.abs(margins), out=odds[: len(margins)])
    acc, *chunks = np.split(odds, _ROWS_PER_LOGARITHM)
    for chunk in chunks:
        acc += chunk * (1 + acc)
    return np.maximum((1 - 2 * labels) * margins, 0).sum() + np.log1p(acc).sum()


def linear_margins(values: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    """Compute the linear predictor, with the intercept as the first coefficient.

    Identical rows get identical margins, which a matrix product does not guarantee.
    """
    return coefficients[0] + (values * coefficients[1:]).sum(axis=1)


class CandidateCoefficients(NamedTuple):
    """Coefficients to evaluate (intercept first), with the objective's L2 penalty and positive class weight."""

    coefficients: np.ndarray
    penalty: float
    positive_weight: float


def design_block(
    keys: np.ndarray, labels: np.ndarray, watched: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transposed design matrix (a row of ones, then one row per feature) and the labels."""
    design = np.ones((values.shape[1] + 1, len(values)))
    design[1:] = values.T
    return design, labels


def block_derivatives(
    block: tuple[np.ndarray, np.ndarray], _: None, guess: CandidateCoefficients
) -> list[np.ndarray]:
    """Compute a block's total weighted log loss, gradient and Hessian."""
    design, labels = block
    margins = guess.coefficients @ design
    weights = np.where(labels == 1, guess.positive_weight, 1.0)
    probs = sigmoid(margins)
    scales = np.sqrt(weights * probs * (1 - probs))
    hessian = np.zeros((len(design), len(design)))
    for start in range(0, len(labels), _CHUNK_ROWS):
        scaled = (
            design[:, start : start + _CHUNK_ROWS] * scales[start : start + _CHUNK_ROWS]
        )
        hessian += scaled @ scaled.T
    return [
        weights @ log_losses(margins, labels),
        design @ (weights * (probs - labels)),
        hessian,
    ]


def newton_step(
    sums: Sequence[np.ndarray], guess: CandidateCoefficients
) -> tuple[float, np.ndarray, float]:
    """Return the objective at ``guess``, the Newton step, and the decrease predicted by the quadratic model."""
    loss, gradient, hessian = sums
    penalties = guess.penalty * (np.arange(len(gradient)) > 0)
    gradient = gradient + penalties * guess.coefficients
    hessian = hessian + np.diag(penalties)
    scales = np.maximum(np.diag(hessian), sys.float_info.epsilon) ** -0.5
    step = (
        -scales
        * np.linalg.lstsq(hessian * np.outer(scales, scales), gradient * scales)[0]
    )
    return (
        float(loss + penalties @ np.square(guess.coefficients) / 2),
        step,
        float(-gradient @ step / 2),
    )
