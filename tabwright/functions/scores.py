"""Column expressions for labels, probabilities, blended predictions and per-row errors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, try_divide, when

from tabwright.functions.columns import ColumnOrName, column, columns, require_choice
from tabwright.functions.numeric import sum_columns, clamp, finite

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking logarithms.
PROBABILITY_EPSILON = 1e-15
DECISION_THRESHOLD = 0.5
# Added to the actual value so the percentage error is very large rather than undefined when that value is 0.
PERCENTAGE_OFFSET = 1e-10

ERROR_TYPES = {
    "absolute": lambda residual, actual: F.abs(residual),
    "squared": lambda residual, actual: residual * residual,
    "percentage": lambda residual, actual: F.abs(
        try_divide(residual, actual + PERCENTAGE_OFFSET)
    )
    * 100,
}


def binary_label(value: ColumnOrName) -> Column:
    """Return the label as the integer 0 or 1, or null for any other value."""
    number = column(value).cast("double")
    return when(number == 1, 1).when(number == 0, 0)


def is_probability(value: ColumnOrName) -> Column:
    return column(value).between(0.0, 1.0)


def probability(value: ColumnOrName) -> Column:
    """Return the value if it is in [0, 1], otherwise null."""
    return when(is_probability(value), column(value))


def predicted_class(score: ColumnOrName, inclusive: bool = False) -> Column:
    """Return 1 if the score exceeds the decision threshold (or equals it, if ``inclusive``), otherwise 0."""
    score = column(score)
    return (
        score >= DECISION_THRESHOLD if inclusive else score > DECISION_THRESHOLD
    ).cast("int")


def log_loss(label: Column | int, score: Column) -> Column:
    clipped = clamp(score, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    if isinstance(label, int):
        return -log(clipped if label else 1 - clipped)
    return -log(when(label == 1, clipped).when(label == 0, 1 - clipped))


def prediction_error(error_type: str, residual: Column, actual: Column) -> Column:
    require_choice("error type", error_type, ERROR_TYPES)
    return finite(ERROR_TYPES[error_type](residual, actual))


def blend_predictions(
    models: Sequence[str], weights: Mapping[str, float | Column] | None = None
) -> Column:
    """Return the mean of the model columns, or their weighted sum given ``weights`` keyed by model name."""
    if weights is None:
        return sum_columns(columns(models)) / len(models)
    if set(weights) != set(models):
        raise ValueError(
            f"weights are for {sorted(weights)}, but the models are {sorted(models)}"
        )
    return sum_columns(column(model) * weights[model] for model in models)
