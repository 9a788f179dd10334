"""Column arithmetic that returns null for undefined results instead of NaN, infinity or an error."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expr,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tabwright.functions.columns import ColumnOrName, quoted

# Added to denominators and to the arguments of roots and logarithms so that zero is a valid input.
EPSILON = 1e-6


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    if isinstance(value, str):
        # A SQL expression takes one JVM call instead of five, which adds up on wide tables.
        number = f"double({quoted(value)})"
        return expr(f"IF(abs({number}) < double('inf'), {number}, NULL)")
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, terms)


def ratio(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator, denominator + EPSILON)


def clamp(value: Column, lower: float | None, upper: float | None) -> Column:
    """Cap the value at ``upper``, then floor it at ``lower``. Nulls are preserved; None means unbounded."""
    return when(value.isNotNull(), greatest(least(value, lit(upper)), lit(lower)))


def bin_index(
    value: Column, inner_edges: Sequence[float], right_closed: bool = False
) -> Column:
    """Return the 0-based bin index. A value on an edge falls in the upper bin, or the lower if ``right_closed``."""
    index = when(value.isNull(), lit(None).cast("int"))
    for position, edge in enumerate(inner_edges):
        index = index.when(value <= edge if right_closed else value < edge, position)
    return index.otherwise(len(inner_edges))


def percent(part: Column, total: Column) -> Column:
    return try_divide(100.0 * part, total)


def is_non_constant(value: Column) -> Column:
    """Aggregate: check whether any two values differ. Unlike testing variance > 0, this is immune to rounding error."""
    return F.min(value) < F.max(value)


def stable_mean(value: Column) -> Column:
    """Aggregate: compute the mean, with no rounding error for a constant column."""
    return when(is_non_constant(value), avg(value)).otherwise(F.min(value))


def stable_stddev(value: Column) -> Column:
    """Aggregate: compute the population standard deviation, which is exactly 0 for a constant column."""
    return when(is_non_constant(value), stddev_pop(value)).otherwise(0.0)
