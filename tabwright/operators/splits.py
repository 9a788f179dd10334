"""Reproducible random holdouts, folds and samples.

Rows are assigned by a seeded hash of their id, so results are independent of row order,
partitioning and task retries. For exact sizes, a few counting scans find the hash values at the split boundaries;
assigning rows is then a projection, and the table is never shuffled. Ids must be unique.
Distinct integer ids never produce a hash collision.
"""

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

from tabwright.functions.columns import column
from tabwright.functions.numeric import bin_index
from tabwright.functions.text import text
from tabwright.operators.quantiles import ValueHistogram, level_as_fraction
from tabwright.problem import DEFAULT_SEED

MAX_CLASSES = 100
_RANDOM_BITS = 62


def with_holdout(
    df: DataFrame, fraction: float = 0.2, seed: int = DEFAULT_SEED, id_col: str = "id"
) -> DataFrame:
    """Add a ``held_out`` column that is true for exactly ``fraction`` of the rows, rounded up."""
    exact_fraction = level_as_fraction(fraction)
    split_index = _assign_random_split(
        df,
        id_col,
        seed,
        None,
        lambda counts: [[math.ceil(exact_fraction * n)] for n in counts],
    )
    return df.withColumn("held_out", split_index == 0)


def with_stable_holdout(
    df: DataFrame, fraction: float = 0.2, seed: int = DEFAULT_SEED, id_col: str = "id"
) -> DataFrame:
    """Add a ``held_out`` column that is true with probability ``fraction``. Triggers no job and supports streaming.

    Assignment depends only on the seed and the id as a string, so it is stable if the table grows or the id type widens.
    """
    id_hash = shiftrightunsigned(xxhash64(lit(seed), text(id_col)), 64 - _RANDOM_BITS)
    return df.withColumn(
        "held_out", id_hash < math.ceil(level_as_fraction(fraction) * 2**_RANDOM_BITS)
    )


def with_folds(
    df: DataFrame,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    stratify_by: str | None = None,
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes differ by at most one, overall and within each class."""
    if n_folds < 2:
        raise ValueError("at least two folds are needed")

    def compute_fold_sizes(counts: list[int]) -> list[list[int]]:
        # Distribute remainder rows round-robin, with each class continuing where the previous one stopped.
        return [
            [
                n // n_folds + ((fold - offset) % n_folds < n % n_folds)
                for fold in range(n_folds)
            ]
            for n, offset in zip(counts, accumulate(counts, initial=0), strict=False)
        ]

    return df.withColumn(
        "fold",
        _assign_random_split(df, id_col, seed, stratify_by, compute_fold_sizes) + 1,
    )


def sample_rows(
    df: DataFrame,
    size: int,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    stratify_by: str | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer. Class quotas use the largest remainder method."""
    if size < 0:
        raise ValueError("a sample size cannot be negative")

    def allocate_quotas(counts: list[int]) -> list[list[int]]:
        total = sum(counts)
        if total <= size:
            return [[n] for n in counts]
        base_quotas = [size * n // total for n in counts]
        by_remainder = sorted(
            range(len(counts)), key=lambda index: -(size * counts[index] % total)
        )
        round_up_indices = set(by_remainder[: size - sum(base_quotas)])
        return [
            [quota + (index in round_up_indices)]
            for index, quota in enumerate(base_quotas)
        ]

    return df.filter(
        _assign_random_split(df, id_col, seed, stratify_by, allocate_quotas) == 0
    )


def _assign_random_split(
    df: DataFrame,
    id_col: str,
    seed: int,
    stratify_by: str | None,
    sizes_fn: Callable[[list[int]], list[list[int]]],
) -> Column:
    """Return each row's 0-based split index. ``sizes_fn`` maps class row counts to each class's leading split sizes."""
    id_hash = xxhash64(lit(seed), column(id_col))
    if stratify_by is None:
        class_hashes = [id_hash]
    else:
        class_hashes = [
            when(column(stratify_by).eqNullSafe(value), id_hash)
            for value in _distinct_classes(df, stratify_by) or [None]
        ]
    histogram = ValueHistogram(df, class_hashes)
    counts = histogram.counts()
    boundary_ranks = [
        [rank for rank in accumulate(sizes) if rank < n]
        for sizes, n in zip(sizes_fn(counts), counts, strict=True)
    ]
    return coalesce(*map(bin_index, class_hashes, histogram.values_at(boundary_ranks)))


def _distinct_classes(df: DataFrame, name: str) -> list:
    rows = (
        df.select(column(name))
        .distinct()
        .orderBy(column(name))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(rows) > MAX_CLASSES:
        raise ValueError(
            f"{name} has more than {MAX_CLASSES} values, so it is no class label"
        )
    return [value for (value,) in rows]
