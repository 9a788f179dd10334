"""Ranks, prefix sums and pair counts within groups that may be too large for one task.

A window partitioned only by the group key would send a skewed group to a single task. Instead,
each group is range-partitioned into blocks: window functions run within each block, and only the
per-block totals are combined afterwards.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tabwright.functions.columns import ColumnOrName, column, columns
from tabwright.functions.numeric import sum_columns, finite
from tabwright.operators.value_histogram import ValueHistogram
from tabwright.runtime import checkpoint, get_shuffle_partitions

BLOCK_COL = "__block"
# Target rows per block, increased if it would produce more than BLOCKS_PER_TASK blocks per shuffle task.
MIN_BLOCK_ROWS = 2_000
BLOCKS_PER_TASK = 4

_BLOCK_INPUT_COL = "__block_input"


def compute_range_boundaries(df: DataFrame, value: ColumnOrName) -> list[float]:
    """Return boundaries that split a numeric column into similarly sized blocks, regardless of its distribution.

    The boundaries only affect load balancing. Results are the same with any boundaries, or none.
    """
    histogram = ValueHistogram(df, [finite(value)])
    block_rows = max(
        MIN_BLOCK_ROWS,
        histogram.counts()[0]
        // (BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)),
    )
    while not (
        oversized_bins := histogram.cells(0).query(f"n > {block_rows} and low < high")
    ).empty:
        histogram.split(oversized_bins)
    bins = histogram.cells(0)
    block_ids = (bins["n"].cumsum() - bins["n"]) // block_rows
    return bins["low"][block_ids.diff() > 0].tolist()


def with_block_id(
    df: DataFrame, value: ColumnOrName, cuts: Sequence[float]
) -> DataFrame:
    """Add ``BLOCK_COL``, a block ID that is non-decreasing in ``value``."""
    if not cuts:
        return df.withColumn(BLOCK_COL, lit(0))
    # Adding 0.0 normalises -0.0 to 0.0, which Bucketizer would otherwise treat as different values.
    splits = [-math.inf, *(cut + 0.0 for cut in cuts), math.inf]
    input_df = df.withColumn(_BLOCK_INPUT_COL, column(value).cast("double") + 0.0)
    blocked = Bucketizer(
        splits=splits, inputCol=_BLOCK_INPUT_COL, outputCol=BLOCK_COL
    ).transform(input_df)
    # Cast to int because windows cannot reuse an existing partitioning on a floating-point column.
    return blocked.withColumn(BLOCK_COL, col(BLOCK_COL).cast("int")).drop(
        _BLOCK_INPUT_COL
    )


def preceding_rows_window(
    by: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*columns(by))
        .orderBy(*columns(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def block_offsets(
    blocked: DataFrame, by: Sequence[str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Sum each expression over all preceding blocks in the group, omitting each group's first block."""
    totals = blocked.groupBy(*columns(by), BLOCK_COL).agg(
        *[F.sum(value).alias(name) for name, value in sum_exprs.items()]
    )
    preceding_window = preceding_rows_window(by, [BLOCK_COL])
    offsets = {name: F.sum(name).over(preceding_window) for name in sum_exprs}
    return (
        totals.withColumns(
            {**offsets, "__follows": count("*").over(preceding_window) > 0}
        )
        .filter("__follows")
        .drop("__follows")
    )


def with_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add the exclusive prefix sum of each named expression per group. ``order`` must be unique within a group."""
    range_partitioned = df.repartitionByRange(*columns(by), *columns(order))
    blocked = checkpoint(range_partitioned.withColumn(BLOCK_COL, spark_partition_id()))
    key_aliases = {
        key: f"__offset_key_{index}" for index, key in enumerate([*by, BLOCK_COL])
    }
    offset_cols = {name: f"__offset_{index}" for index, name in enumerate(sum_exprs)}
    offsets = block_offsets(
        blocked, by, {offset_cols[name]: value for name, value in sum_exprs.items()}
    )
    # Only the first group in a range partition can continue from an earlier partition, so there is
    # at most one offset row per partition to broadcast.
    joined = blocked.join(
        broadcast(offsets.withColumnsRenamed(key_aliases)),
        [column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()],
        "left",
    )
    block_window = preceding_rows_window([*by, BLOCK_COL], order)
    return joined.withColumns(
        {
            name: zeroifnull(offset_cols[name])
            + zeroifnull(F.sum(value).over(block_window))
            for name, value in sum_exprs.items()
        }
    ).drop(BLOCK_COL, *key_aliases.values(), *offset_cols.values())


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group."""
    return with_prefix_sums(df, by, order, {"place": lit(1)}).withColumn(
        "place", col("place") + 1
    )


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number as ``place``.

    Up to its window group limit threshold, Spark keeps only ``k`` rows per group in each task before
    the shuffle, so skew is not a problem. For larger ``k``, rows are ranked block by block.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*columns(by)).orderBy(*columns(order))
            ),
        )
    else:
        ranked = with_row_number(df, by, order)
    return ranked.filter(col("place") <= k).withColumn(
        "place", col("place").cast("int")
    )


def concordance(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    class_cols: Sequence[str],
    cuts: Sequence[float],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Count concordant minus discordant pairs between a value and an ordinal class, without a self-join.

    ``counts`` has one row per group and distinct ``value``. Its ``class_cols``, in ascending class
    order, hold each class's weight at that value. The result has one row per group with the sums of
    ``class_cols`` and ``totals``, plus ``concordance``: the number of pairs in which the higher class
    has the higher value, minus those in which it has the lower. AUC, Kendall's tau and the Gini
    coefficient are all rescalings of this count. Leave ``cuts`` empty only for groups of bounded size.
    """
    counts = counts.withColumn("concordance", lit(0.0))
    if cuts:
        counts = _merge_pair_counts(
            with_block_id(counts, value, cuts),
            [*by, BLOCK_COL],
            value,
            class_cols,
            totals,
        )
        value = BLOCK_COL
    return _merge_pair_counts(counts, by, value, class_cols, totals)


def _merge_pair_counts(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    class_cols: Sequence[str],
    totals: Sequence[str],
) -> DataFrame:
    """Aggregate each group into one row, adding the between-row pair counts to the within-row pair counts."""
    preceding_window = preceding_rows_window(by, [value])
    class_weights = [column(name).cast("double") for name in class_cols]
    pair_counts = [col("concordance")]
    for rank, weight in enumerate(class_weights):
        lower_minus_higher = sum_columns(
            [*class_weights[:rank], *(-higher for higher in class_weights[rank + 1 :])]
        )
        pair_counts.append(
            weight * zeroifnull(F.sum(lower_minus_higher).over(preceding_window))
        )
    return (
        counts.withColumn("concordance", sum_columns(pair_counts))
        .groupBy(*columns(by))
        .agg(
            *[
                F.sum(column(name)).alias(name)
                for name in [*class_cols, *totals, "concordance"]
            ]
        )
    )
