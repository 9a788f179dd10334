"""Row-level derived features. Undefined or non-finite results are null."""

import operator
from abc import abstractmethod
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, combinations_with_replacement, zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    get,
    lit,
    log1p,
    shiftright,
    sort_array,
    sqrt,
    substring,
    substring_index,
    try_divide,
    zeroifnull,
)

from tabwright.features.base import FeatureTransformer
from tabwright.functions.columns import require_choice
from tabwright.functions.numeric import EPSILON, sum_columns, finite, ratio
from tabwright.functions.text import cross_categories, text

TRANSFORMS = {
    "log": lambda x: log1p(x + EPSILON),
    "sqrt": lambda x: sqrt(x + EPSILON),
    "square": lambda x: x * x,
    "reciprocal": lambda x: ratio(lit(1.0), x),
}
# Binary operations on numeric columns, as (infix used in the feature name, function).
OPERATIONS = {
    "multiply": ("x", operator.mul),
    "divide": ("div", ratio),
    "add": ("add", operator.add),
    "subtract": ("subtract", operator.sub),
}
POWER_SUFFIXES = {1: "", 2: "_squared", 3: "_cubed"}
MONTHS_PER_YEAR = 12


class Formula(NamedTuple):
    name: str
    inputs: Sequence[str]
    compute: Callable[..., Column]


@dataclass(eq=False)
class RowFeatures(FeatureTransformer):
    """Add one column per formula. A formula may reference the output of an earlier one."""

    @abstractmethod
    def formulas(self) -> Iterator[Formula]: ...

    def clean(self, value: Column | str) -> Column:
        """Sanitize a column. Applied to every formula input and output."""
        return finite(value)

    @property
    def outputs(self) -> list[str]:
        return [formula.name for formula in self.formulas()]

    def _transform(self, df: DataFrame) -> DataFrame:
        pending, cleaned = {}, {}
        for name, inputs, compute in self.formulas():
            if pending.keys() & set(inputs):
                df, pending = df.withColumns(pending), {}
            if len(self.usable(df, inputs)) == len(inputs):
                cleaned |= {
                    source: self.clean(source)
                    for source in inputs
                    if source not in cleaned
                }
                pending[name] = self.clean(
                    compute(*(cleaned[source] for source in inputs))
                )
        return df.withColumns(pending)


@dataclass(eq=False)
class NumericTransforms(RowFeatures):
    """Add ``{column}_{kind}`` for each requested transform: log, sqrt, square or reciprocal."""

    names: Sequence[str]
    kinds: Sequence[str] = ("log", "sqrt")

    def __post_init__(self):
        super().__post_init__()
        for kind in self.kinds:
            require_choice("transformation", kind, TRANSFORMS)

    def formulas(self) -> Iterator[Formula]:
        return (
            Formula(f"{name}_{kind}", [name], TRANSFORMS[kind])
            for name in self.names
            for kind in self.kinds
        )


@dataclass(eq=False)
class LogRescale(RowFeatures):
    """Replace skewed numeric columns with ln(1 + x)."""

    names: Sequence[str]

    def formulas(self) -> Iterator[Formula]:
        return (Formula(name, [name], log1p) for name in self.names)


@dataclass(eq=False)
class Interactions(RowFeatures):
    """Add ``{a}_{operation}_{b}_fe`` for each column pair. Takes one operation per pair, defaulting to multiply."""

    pairs: Sequence[Sequence[str]]
    operations: Sequence[str] | None = None

    def __post_init__(self):
        super().__post_init__()
        if self.operations is None:
            self.operations = ["multiply"] * len(self.pairs)
        if len(self.operations) != len(self.pairs):
            raise ValueError(
                f"{len(self.pairs)} pairs need as many operations, not {len(self.operations)}"
            )
        for operation in self.operations:
            require_choice("operation", operation, OPERATIONS)

    def formulas(self) -> Iterator[Formula]:
        for (left, right), operation in zip(self.pairs, self.operations, strict=True):
            infix, compute = OPERATIONS[operation]
            yield Formula(f"{left}_{infix}_{right}_fe", [left, right], compute)


@dataclass(eq=False)
class Ratios(RowFeatures):
    """Add the ratio of each (numerator, denominator) pair, named from ``names`` or ``{a}_{b}{suffix}`` by default."""

    pairs: Sequence[Sequence[str]]
    names: Sequence[str] = ()
    suffix: str = "_ratio"

    def formulas(self) -> Iterator[Formula]:
        for pair, name in zip_longest(self.pairs, self.names[: len(self.pairs)]):
            yield Formula(name or "_".join(pair) + self.suffix, pair, ratio)


@dataclass(eq=False)
class Polynomials(RowFeatures):
    """Add polynomial features up to ``degree``, with names such as ``a_squared`` and ``a_x_b``."""

    names: Sequence[str]
    degree: int = 2
    interactions_only: bool = False

    def formulas(self) -> Iterator[Formula]:
        combine = (
            combinations if self.interactions_only else combinations_with_replacement
        )
        for degree in range(1, self.degree + 1):
            for factors in combine(self.names, degree):
                name_parts = (
                    name + POWER_SUFFIXES.get(power, f"_power_{power}")
                    for name, power in Counter(factors).items()
                )
                yield Formula(
                    "_x_".join(name_parts),
                    factors,
                    lambda *values: reduce(operator.mul, values),
                )


def _row_count(*values: Column) -> Column:
    return sum_columns(value.isNotNull().cast("int") for value in values)


def _row_sum(*values: Column) -> Column:
    return sum_columns(map(zeroifnull, values))


def _row_std(*values: Column) -> Column:
    # Compute the sample variance from pairwise differences to avoid rounding error in the mean.
    sum_squares = _row_sum(
        lit(0.0), *((left - right) ** 2 for left, right in combinations(values, 2))
    )
    n = _row_count(*values)
    return sqrt(try_divide(sum_squares, n * (n - 1)))


def _row_median(*values: Column) -> Column:
    nulls_last = sort_array(array(*values), asc=False)
    n = _row_count(*values)
    return (
        get(nulls_last, shiftright(n - 1, 1)) + get(nulls_last, shiftright(n, 1))
    ) / 2


ROW_STATISTICS = {
    "mean": lambda *values: try_divide(_row_sum(*values), _row_count(*values)),
    "std": _row_std,
    "max": lambda *values: array_max(array(*values)),
    "min": lambda *values: array_min(array(*values)),
    "median": _row_median,
    "sum": _row_sum,
}


@dataclass(eq=False)
class RowStatistics(RowFeatures):
    """Add row-wise statistics of each column group's non-null values, named after the group's first two columns."""

    groups: Sequence[Sequence[str]]
    statistics: Sequence[str] = ("mean", "std", "max", "min")

    def __post_init__(self):
        super().__post_init__()
        for statistic in self.statistics:
            require_choice("statistic", statistic, ROW_STATISTICS)

    def formulas(self) -> Iterator[Formula]:
        for group in self.groups:
            for statistic in self.statistics:
                yield Formula(
                    "_".join([*group[:2], statistic]), group, ROW_STATISTICS[statistic]
                )


@dataclass(eq=False)
class Affordability(RowFeatures):
    """Add loan affordability features, such as payment-to-income ratio. The fields name the input columns."""

    income: str = "annual_income"
    amount: str = "loan_amount"
    rate: str = "interest_rate"
    debt_ratio: str = "debt_to_income_ratio"
    credit_score: str = "credit_score"

    def formulas(self) -> Iterator[Formula]:
        yield Formula(
            "monthly_income", [self.income], lambda income: income / MONTHS_PER_YEAR
        )
        yield Formula(
            "estimated_monthly_payment",
            [self.amount, self.rate],
            lambda amount, rate: amount * rate / MONTHS_PER_YEAR,
        )
        yield Formula(
            "pti_ratio", ["estimated_monthly_payment", "monthly_income"], ratio
        )
        yield Formula(
            "debt_to_monthly_income", [self.debt_ratio, "monthly_income"], ratio
        )
        yield Formula("dti_to_interest_rate", [self.debt_ratio, self.rate], ratio)
        yield Formula("credit_div_ratio", [self.credit_score, self.debt_ratio], ratio)


@dataclass(eq=False)
class TextFeatures(RowFeatures):
    def clean(self, value: Column | str) -> Column:
        return text(value)


@dataclass(eq=False)
class CategoryCrosses(TextFeatures):
    """Cross each pair of categorical columns. Outputs are named from ``names`` or ``{a}{separator}{b}`` by default."""

    pairs: Sequence[Sequence[str]]
    names: Sequence[str] = ()
    separator: str = "_"

    def formulas(self) -> Iterator[Formula]:
        for pair, name in zip_longest(self.pairs, self.names[: len(self.pairs)]):
            yield Formula(
                name or self.separator.join(pair),
                pair,
                lambda *values: cross_categories(values, self.separator),
            )


@dataclass(eq=False)
class CategoryPrefix(TextFeatures):
    """Extract a category prefix: the text before the first ``delimiter`` if set, else the first ``length`` characters."""

    source: str
    name: str
    delimiter: str | None = None
    length: int = 1

    def formulas(self) -> Iterator[Formula]:
        if self.delimiter is None:
            yield Formula(
                self.name, [self.source], partial(substring, pos=1, len=self.length)
            )
        else:
            yield Formula(
                self.name,
                [self.source],
                partial(substring_index, delim=self.delimiter, count=1),
            )
