"""Aggregations for bar charts and histograms: counts per category, class, bin and group."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tabwright.functions.columns import ColumnOrName, columns, unpivot_columns, quoted
from tabwright.functions.numeric import bin_index, finite, percent
from tabwright.functions.scores import binary_label
from tabwright.functions.text import text
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import with_row_number
from tabwright.operators.quantiles import group_quantiles
from tabwright.runtime import checkpoint, create_local_df

EDGE_DECIMALS = 2


def unpivot_numeric(
    df: DataFrame, col_names: Sequence[str], keep_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, keeping only finite values."""
    return unpivot_columns(
        df, {name: finite(name) for name in col_names}, keep_cols
    ).filter("value IS NOT NULL")


def unpivot_categorical(
    df: DataFrame, col_names: Sequence[str], keep_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``column_name`` and ``category``, dropping nulls."""
    return unpivot_columns(
        df, {name: text(name) for name in col_names}, keep_cols, value="category"
    ).filter("category IS NOT NULL")


def value_ranges(
    df: DataFrame, col_names: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum finite value of each column, omitting columns that have none."""
    ranges = (
        unpivot_numeric(df, col_names)
        .groupBy("column_name")
        .agg(F.min("value"), F.max("value"))
    )
    return {name: (low, high) for name, low, high in ranges.collect()}


def _with_column_percent(
    df: DataFrame, counts: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: ``n`` as a percentage of the total for its ``column_name`` in ``counts``.

    The totals have only one row per column, so they are safe to broadcast.
    """
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    return (
        df.join(broadcast(totals), "column_name")
        .withColumn(output_col, percent(col("n"), col("total")))
        .drop("total")
    )


def value_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the count ``n``, ``percent`` and descending frequency rank ``place`` of each non-null category."""
    counts = checkpoint(
        unpivot_categorical(df, col_names)
        .groupBy("column_name", "category")
        .agg(count("*").alias("n"))
    )
    ranked = with_row_number(counts, ["column_name"], [desc("n"), "category"])
    return _with_column_percent(ranked, counts, "percent").select(
        "column_name", "category", "n", "percent", col("place").cast("int")
    )


def class_counts(df: DataFrame, col_names: Sequence[str], label: str) -> DataFrame:
    """Return the row count ``n`` per category and binary ``label``."""
    values = unpivot_categorical(
        df, col_names, [binary_label(label).alias("label")]
    ).filter("label IS NOT NULL")
    return values.groupBy("column_name", "category", "label").agg(count("*").alias("n"))


def class_rates(df: DataFrame, col_names: Sequence[str], label: str) -> DataFrame:
    """Return each category's class counts, ``negative_percent`` and ``share_percent`` of the column total."""
    counts = checkpoint(
        class_counts(df, col_names, label)
        .groupBy("column_name", "category")
        .agg(
            expr("sum(n * label) AS n_positive"),
            expr("sum(n * (1 - label)) AS n_negative"),
            expr("sum(n) AS n"),
        )
        .withColumn("negative_percent", percent(col("n_negative"), col("n")))
    )
    return _with_column_percent(counts, counts, "share_percent").drop("n")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the row count ``n`` and ``percent`` for each of the two classes."""
    counts = df.select(binary_label(label).alias("label")).agg(
        expr("array(count_if(label = 0), count_if(label = 1)) AS counts"),
        count("label").alias("total"),
    )
    per_class = counts.select(posexplode("counts").alias("label", "n"), "total")
    return per_class.select(
        "label", "n", percent(col("n"), col("total")).alias("percent")
    )


def group_stats(df: DataFrame, col_names: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count, mean, exact median, sample standard deviation, min and max of ``value_col`` per category."""
    by = ["column_name", "category"]
    values = unpivot_categorical(
        df, col_names, [finite(value_col).alias("value")]
    ).filter("value IS NOT NULL")
    stats = values.groupBy(*by).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    medians = group_quantiles(values, by, {"median": 0.5})
    return stats.join(medians, by).select(
        *by, "n", "mean", "median", "std", "min_value", "max_value"
    )


def _rounded_bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    """Return equal-width bin edges, with the inner edges rounded for display.

    The outer edges are not rounded, so every value still falls in a bin.
    """
    inner_edges = np.round(
        low + np.arange(1, n_bins) * ((high - low) / n_bins), EDGE_DECIMALS
    )
    return [
        low,
        *sorted({edge for edge in inner_edges.tolist() if low < edge < high}),
        high,
    ]


def range_counts(
    df: DataFrame,
    col_names: Sequence[str],
    n_bins: int = 10,
    edges: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Return the count ``n`` and ``percent`` per right-closed bin, including empty bins.

    Columns listed in ``edges`` use those ascending edges, and their out-of-range values are not counted.
    The first bin also includes its lower edge.
    """
    edges = {
        name: list(col_edges)
        for name, col_edges in (edges or {}).items()
        if name in col_names
    }
    if any(
        len(col_edges) < 2 or col_edges != sorted(set(col_edges))
        for col_edges in edges.values()
    ):
        raise ValueError("edges must be at least two ascending numbers")
    if auto_binned_cols := [name for name in col_names if name not in edges]:
        edges |= {
            name: _rounded_bin_edges(*bounds, n_bins)
            for name, bounds in value_ranges(df, auto_binned_cols).items()
        }

    def assign_bin(name: str) -> Column:
        if name not in edges:
            return lit(None).cast("int")
        value, (low, *inner_edges, high) = finite(name), edges[name]
        return when(
            value.between(low, high), bin_index(value, inner_edges, right_closed=True)
        )

    bins = unpivot_columns(
        df, {name: assign_bin(name) for name in col_names}, value="bin"
    )
    counts = bins.groupBy("column_name", "bin").agg(count("*").alias("n"))
    ranges = [
        (name, index, *bounds)
        for name in edges
        for index, bounds in enumerate(pairwise(edges[name]))
    ]
    ranges = create_local_df(
        df.sparkSession,
        ranges,
        "column_name string, bin int, lower_edge double, upper_edge double",
    )
    return (
        ranges.join(broadcast(counts), ["column_name", "bin"], "left")
        .fillna(0, ["n"])
        .withColumn(
            "percent",
            percent(col("n"), F.sum("n").over(Window.partitionBy("column_name"))),
        )
    )


def histogram(
    df: DataFrame, col_names: Sequence[str], by: Sequence[str] = (), n_bins: int = 30
) -> DataFrame:
    """Compute the count ``n`` and ``density`` of equal-width, left-closed bins over each group's own range.

    The last bin also includes the maximum, empty bins are kept, and rows with a null group key are dropped.
    A constant group gets a range of width 1 centred on its value.
    """
    keys = ["column_name", *by]
    values = unpivot_numeric(df, col_names, by).dropna(subset=list(map(quoted, keys)))
    padding = expr("IF(min(value) = max(value), 0.5D, 0D)")
    ranges = LookupTable.of(
        values.groupBy(*columns(keys)).agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
        )
    )
    value = col("value")
    low = col("low")
    high = col("high")
    width = (high - low) / n_bins

    def bin_edge(index: Column) -> Column:
        return when(index == n_bins, high).otherwise(low + index * width)

    # Division gives the correct bin for almost every value. Fall back to a linear search of the edges
    # for the few that floating-point rounding puts in the wrong bin.
    estimated_bin = col("guess")
    fallback_bin = (
        size(
            F.filter(
                sequence(lit(0), lit(n_bins - 1)),
                lambda index: bin_edge(index) <= value,
            )
        )
        - 1
    )
    counts = (
        ranges.attach(values, keys, "inner")
        .withColumn("guess", floor(try_divide(value - low, width)).try_cast("int"))
        .withColumn(
            "bin",
            when(
                (bin_edge(estimated_bin) <= value)
                & (value < least(bin_edge(estimated_bin + 1), high)),
                estimated_bin,
            ).otherwise(fallback_bin),
        )
        .groupBy(*columns(keys), "low", "high", "bin")
        .count()
        .groupBy(*columns(keys), "low", "high")
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
            F.sum("count").alias("size"),
        )
    )
    index = col("bin")
    n = zeroifnull(try_element_at("counts", index))
    return counts.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1)))).select(
        *columns(keys),
        index,
        bin_edge(index).alias("lower_edge"),
        bin_edge(index + 1).alias("upper_edge"),
        n.alias("n"),
        try_divide(n, col("size") * width).alias("density"),
    )
