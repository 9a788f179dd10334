"""Exact, linearly interpolated quantiles without a global sort or loading a column into memory.

Both the global and grouped variants count values per range, then refine only the ranges that contain a target rank.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile_approx, when

from tabwright.functions.columns import columns
from tabwright.functions.numeric import finite
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import (
    BLOCK_COL,
    compute_range_boundaries,
    with_block_id,
)
from tabwright.operators.value_histogram import ValueHistogram

type Level = float | Fraction

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def level_as_fraction(level: Level) -> Fraction:
    """Convert a quantile level to an exact fraction, so floating-point error cannot shift integer positions."""
    if not 0 <= level <= 1:
        raise ValueError(f"a quantile level must lie in [0, 1], not {level}")
    return Fraction(str(level))


def quantiles(
    df: DataFrame, levels: Mapping[str, Sequence[Level]], relative_error: float = 0.0
) -> dict[str, list[float]]:
    """Compute each column's quantiles over its finite values, omitting columns that have none.

    If ``relative_error`` is above 0, quantiles are approximated in a single scan, within that relative rank error.
    """
    levels = {
        name: [level_as_fraction(level) for level in col_levels]
        for name, col_levels in levels.items()
        if col_levels
    }
    if not levels:
        return {}
    results = (
        _approx_quantiles(df, levels, relative_error)
        if relative_error
        else _exact_quantiles(df, levels)
    )
    return {
        name: values for name, values in zip(levels, results, strict=True) if values
    }


def _approx_quantiles(
    df: DataFrame, levels: Mapping[str, list[Fraction]], relative_error: float
) -> Sequence[list[float]]:
    accuracy = math.ceil(1 / relative_error)
    agg_exprs = [
        percentile_approx(finite(name), list(map(float, col_levels)), accuracy)
        for name, col_levels in levels.items()
    ]
    return df.agg(*agg_exprs).first()


def _exact_quantiles(
    df: DataFrame, levels: Mapping[str, list[Fraction]]
) -> list[list[float]]:
    histogram = ValueHistogram(df, [finite(name) for name in levels])
    positions = [
        [level * (n - 1) for level in col_levels] if n else []
        for col_levels, n in zip(levels.values(), histogram.counts(), strict=True)
    ]
    ranks = [
        [round_fn(pos) for pos in col_positions for round_fn in (math.floor, math.ceil)]
        for col_positions in positions
    ]
    return [
        [
            lower + (upper - lower) * float(pos % 1)
            for pos, lower, upper in zip(
                col_positions, bounds[::2], bounds[1::2], strict=True
            )
        ]
        for col_positions, bounds in zip(
            positions, histogram.values_at(ranks), strict=True
        )
    ]


def group_quantiles(
    df: DataFrame, group_cols: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with the named quantiles of non-null ``value``. Scales to any group count or size."""
    blocked_df = with_block_id(
        df.select(*columns(group_cols), "value"),
        "value",
        compute_range_boundaries(df, "value"),
    )
    positions = {name: (col("__size") - 1) * level for name, level in levels.items()}
    group_window = Window.partitionBy(*columns(group_cols))
    rank_ranges_df = (
        blocked_df.groupBy(*columns(group_cols), BLOCK_COL)
        .agg(count("*").alias("__n"))
        .withColumns(
            {
                "__size": F.sum("__n").over(group_window),
                "__end": F.sum("__n").over(group_window.orderBy(BLOCK_COL)),
            }
        )
        .withColumn("__start", col("__end") - col("__n"))
    )
    contains_rank = [
        (col("__start") <= ceil(pos)) & (col("__end") > floor(pos))
        for pos in positions.values()
    ]
    target_blocks = LookupTable.of(
        rank_ranges_df.filter(reduce(operator.or_, contains_rank)).drop("__n", "__end")
    )
    block_window = Window.partitionBy(*columns(group_cols), BLOCK_COL).orderBy("value")
    ranked_df = (
        target_blocks.attach(blocked_df, [*group_cols, BLOCK_COL], "inner")
        .groupBy(*columns(group_cols), BLOCK_COL, "__size", "__start", "value")
        .agg(count("*").alias("__n"))
        .withColumn("__end", col("__start") + F.sum("__n").over(block_window))
    )

    def interpolate(position: Column) -> Column:
        lower = F.min(when(col("__end") > floor(position), col("value")))
        upper = F.min(when(col("__end") > ceil(position), col("value")))
        return lower + (upper - lower) * F.max(position % 1)

    return ranked_df.groupBy(*columns(group_cols)).agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )
