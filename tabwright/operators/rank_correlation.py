"""Exact Spearman and Kendall correlations, computed from value counts rather than from sorted rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    product,
    sqrt,
    try_divide,
)

from tabwright.functions.columns import collection_literal
from tabwright.functions.numeric import clamp, finite
from tabwright.operators.correlation import column_pair_values, correlate, name_pairs
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import (
    compute_range_boundaries,
    concordance,
    with_prefix_sums,
)
from tabwright.runtime import checkpoint

# Bits per radix digit when decomposing a column's ranks for Kendall's tau.
DIGIT_BITS = 3


def _select_indexed_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if len(names) < 2:
        raise ValueError("at least two columns are needed")
    return df.select(
        *[
            (finite(name) + 0.0).alias(f"value_{slot}")
            for slot, name in enumerate(names)
        ]
    )


def _value_counts(values_df: DataFrame) -> DataFrame:
    """For each column index ``slot`` and distinct ``value``, count the rows ``n_k`` where column k is also non-null."""
    return (
        values_df.select(
            "*", posexplode(array(*values_df.columns)).alias("slot", "value")
        )
        .filter("value IS NOT NULL")
        .groupBy("slot", "value")
        .agg(
            *[
                count(name).alias(f"n_{slot}")
                for slot, name in enumerate(values_df.columns)
            ]
        )
    )


def _join_ranks(
    values_df: DataFrame, ranks_df: DataFrame, slots: Sequence[int]
) -> DataFrame:
    """Join the rank columns of ``ranks_df`` on each slot's value, suffixing their names with ``_{slot}``."""
    ranked_df = values_df
    rank_cols = ranks_df.drop("slot", "value").columns
    for slot, lookup in LookupTable.per(ranks_df, "slot", slots).items():
        renamed_lookup = lookup.select(
            *[col(name).alias(f"{name}_{slot}") for name in ("value", *rank_cols)]
        )
        ranked_df = renamed_lookup.attach(
            ranked_df, [f"value_{slot}"], row_keys=values_df
        )
    return ranked_df


def spearman_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Spearman's coefficient for each unordered column pair, ranking over pairwise-complete rows."""
    values_df = _select_indexed_values(df, names)
    slots = range(len(names))
    prefix_sums_df = with_prefix_sums(
        _value_counts(values_df),
        ["slot"],
        ["value"],
        {f"below_{k}": col(f"n_{k}") for k in slots},
    )
    mid_ranks_df = prefix_sums_df.selectExpr(
        "slot",
        "value",
        *[f"below_{k} + (n_{k} + 1) / 2 AS beside_{k}_rank" for k in slots],
    )
    pairs = [
        (col(f"beside_{b}_rank_{a}"), col(f"beside_{a}_rank_{b}"))
        for a, b in combinations(slots, 2)
    ]
    return name_pairs(
        correlate(_join_ranks(values_df, mid_ranks_df, slots), pairs),
        list(combinations(names, 2)),
    )


def kendall_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Kendall's tau-b for each unordered column pair in O(n log n) time.

    The dense ranks of one column are decomposed into base-8 digits. Any two rows that differ in that
    column have exactly one first differing digit. Among rows with the same prefix, that digit is an
    ordinal category, so ``concordance`` can count its agreement with the other column.
    Summing over all digit positions counts each row pair once without materializing the pairs.
    """
    values_df = _select_indexed_values(df, names)
    slots = range(len(names))
    counts_df = checkpoint(_value_counts(values_df))
    n_distinct = dict.fromkeys(slots, 0) | dict(
        counts_df.groupBy("slot").count().collect()
    )
    # Decompose the lower-cardinality column of each pair into digits.
    pairs = [sorted(pair, key=n_distinct.get) for pair in combinations(slots, 2)]
    radix_slots = sorted({a for a, _ in pairs})

    radix_values_df = counts_df.filter(col("slot").isin(radix_slots)).select(
        "slot", "value"
    )
    ranked_df = _join_ranks(
        values_df,
        with_prefix_sums(radix_values_df, ["slot"], ["value"], {"rank": lit(1)}),
        radix_slots,
    )
    pair_values_df = column_pair_values(
        ranked_df, [(col(f"rank_{a}"), col(f"value_{b}")) for a, b in pairs]
    )
    shifts = [
        list(range(0, max(1, n_distinct[a] - 1).bit_length(), DIGIT_BITS))
        for a, _ in pairs
    ]
    shifts = collection_literal(shifts, "array<array<int>>")[col("pair")]
    concordance_df = _digit_concordance(
        pair_values_df, shifts, compute_range_boundaries(counts_df, "value")
    )

    tau = clamp(try_divide("concordance", sqrt("untied")), -1.0, 1.0).alias(
        "correlation"
    )
    result_df = (
        _count_untied_pairs(counts_df, pairs, slots)
        .join(broadcast(concordance_df), "pair")
        .select("pair", "n", tau)
    )
    return name_pairs(result_df, list(combinations(names, 2)))


def _digit_concordance(
    pair_values_df: DataFrame, shifts: Column, boundaries: Sequence[float]
) -> DataFrame:
    """For each ``pair``, count concordant minus discordant row pairs between dense rank ``x`` and value ``y``."""
    base = 1 << DIGIT_BITS
    group_cols = ["pair", "shift", "prefix"]
    digit_cols = [f"digit_{digit}" for digit in range(base)]
    counts_df = (
        pair_values_df.groupBy("pair", "x", "y")
        .count()
        .withColumn("shift", explode(shifts))
        .selectExpr(
            "*",
            f"shiftright(x, shift + {DIGIT_BITS}) AS prefix",
            f"shiftright(x, shift) % {base} AS digit",
        )
        .groupBy(*group_cols, "y")
        .agg(
            *[
                expr(f"sum(IF(digit = {digit}, count, 0)) AS {name}")
                for digit, name in enumerate(digit_cols)
            ]
        )
    )
    return (
        concordance(counts_df, group_cols, "y", digit_cols, boundaries)
        .groupBy("pair")
        .agg(F.sum("concordance").alias("concordance"))
    )


def _count_untied_pairs(
    counts_df: DataFrame, pairs: Sequence[Sequence[int]], slots: Sequence[int]
) -> DataFrame:
    """Return each ``pair``'s row count ``n`` and ``untied``, the product of its columns' untied row-pair counts."""
    pair_ids = {frozenset(pair): pair_id for pair_id, pair in enumerate(pairs)}
    pair_id_matrix = collection_literal(
        [[pair_ids.get(frozenset((a, b))) for b in slots] for a in slots],
        "array<array<int>>",
    )
    return (
        counts_df.select(
            "slot", posexplode(array(*[f"n_{k}" for k in slots])).alias("other", "n")
        )
        .withColumn("pair", pair_id_matrix[col("slot")][col("other")])
        .filter("pair IS NOT NULL")
        .groupBy("pair", "slot")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("(pow(sum(n), 2) - sum(pow(n, 2))) / 2 AS untied"),
        )
        .groupBy("pair")
        .agg(F.max("n_rows").alias("n"), product("untied").alias("untied"))
    )
