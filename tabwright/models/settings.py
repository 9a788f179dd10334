"""Hyperparameters for boosted trees and logistic regression, and their aliases in parameter files."""

import dataclasses
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from tabwright.operators.curves import DEFAULT_PATIENCE
from tabwright.problem import DEFAULT_SEED

# Equivalent hyperparameter names used in the parameter files of other boosting libraries.
PARAMETER_ALIASES = {
    "rounds": ("iterations", "n_estimators", "num_boost_round"),
    "max_depth": ("depth",),
    "min_leaf_rows": ("min_data_in_leaf", "min_child_samples", "min_child_weight"),
    "row_fraction": ("subsample", "bagging_fraction"),
    "feature_fraction": ("colsample_bytree",),
    "min_split_gain": ("gamma",),
    "leaf_penalty": ("l2_leaf_reg", "lambda_l2", "reg_lambda"),
    "patience": ("early_stopping_rounds",),
    "seed": ("random_state", "random_seed"),
}


def _integer_validator(
    min_value: int, max_value: int = 2**31 - 1
) -> Callable[[float], bool]:
    return lambda value: min_value <= value <= max_value and value == int(value)


PARAMETER_VALIDATORS = {
    "rounds": _integer_validator(1),
    "max_depth": _integer_validator(1, 30),
    "num_leaves": _integer_validator(2, 2**30),
    "learning_rate": lambda value: 0 < value <= 2,
    "min_leaf_rows": lambda value: 1 <= value < 2**31,
    "row_fraction": lambda value: 0 < value <= 1,
    "feature_fraction": lambda value: 0 < value <= 1,
    "min_split_gain": lambda value: value >= 0,
    "leaf_penalty": lambda value: value >= 0,
    "max_bins": _integer_validator(2),
    "balance_classes": _integer_validator(0, 1),
    "patience": _integer_validator(0),
    "seed": _integer_validator(0, 2**53),
}


def resolve_parameter_alias(parameter: str) -> str:
    """Return the canonical name for a parameter alias, or the name unchanged if it is not an alias."""
    return next(
        (name for name, aliases in PARAMETER_ALIASES.items() if parameter in aliases),
        parameter,
    )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees, with squared loss for regression and log loss for classification.

    Rows and features are subsampled independently for each tree. ``leaf_penalty`` is an L2 penalty on leaf values.
    ``balance_classes`` weights positive rows by the negative-to-positive ratio. A ``patience`` above 0 enables
    early stopping: some training rows are held out for validation, and ``rounds`` becomes an upper bound.
    """

    family: ClassVar[str] = "boosted"

    rounds: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    min_split_gain: float = 0.0
    leaf_penalty: float = 1.0
    max_bins: int = 32
    balance_classes: bool = False
    patience: int = 0
    seed: int = DEFAULT_SEED

    def updated(self, parameters: Mapping[str, Any], strict: bool = True) -> Self:
        """Return a copy with ``parameters`` applied. Unsupported or invalid ones raise if ``strict``, else are skipped."""
        rejected = self.rejected(parameters)
        if strict and rejected:
            errors = (
                f"{reason.replace('_', ' ')} for: {name}"
                for name, reason in rejected.items()
            )
            raise ValueError(f"boosted trees have {'; '.join(errors)}")
        valid_params = {
            name: value
            for name, value in parameters.items()
            if value is not None and name not in rejected
        }
        overrides = {
            resolve_parameter_alias(name): value for name, value in valid_params.items()
        }
        if "num_leaves" in overrides:
            implied_depth = math.ceil(math.log2(overrides.pop("num_leaves")))
            overrides["max_depth"] = min(
                implied_depth, overrides.get("max_depth", implied_depth)
            )
        types = {field.name: field.type for field in dataclasses.fields(self)}
        return dataclasses.replace(
            self, **{name: types[name](value) for name, value in overrides.items()}
        )

    @staticmethod
    def rejected(parameters: Mapping[str, Any]) -> dict[str, str]:
        """Map each unsupported or invalid parameter to its rejection reason. Null values are treated as unset."""
        reasons = {}
        for name, value in parameters.items():
            validator = PARAMETER_VALIDATORS.get(resolve_parameter_alias(name))
            if value is not None and (
                validator is None or isinstance(value, str) or not validator(value)
            ):
                reasons[name] = (
                    "no_counterpart" if validator is None else "no_usable_value"
                )
        return reasons


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression.

    The objective is ``inverse_penalty`` times the total log loss plus half the sum of squared coefficients.
    The fit converges when the expected relative decrease from a Newton step falls below ``tolerance``.
    """

    family: ClassVar[str] = "logistic"

    inverse_penalty: float = 1.0
    max_iterations: int = 200
    tolerance: float = 1e-10
    balance_classes: bool = False


EARLY_STOPPING_SETTINGS = BoostedTrees(rounds=1000, patience=DEFAULT_PATIENCE)

type Settings = BoostedTrees | Logistic
