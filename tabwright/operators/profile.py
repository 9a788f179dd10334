"""Data profiling: column types, row counts, distinct counts and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    stack,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from tabwright.functions.columns import (
    column,
    is_categorical,
    is_numeric,
    collection_literal,
)
from tabwright.functions.numeric import finite
from tabwright.operators.quantiles import QUARTILES, quantiles
from tabwright.problem import Problem
from tabwright.runtime import create_local_df

PREVIEW_ROWS = 5
# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_ACCURACY = 1000


def _normalised_value(field: StructField) -> Column:
    """Return the column with non-finite values replaced by null and -0.0 normalised to 0.0."""
    return (
        finite(field.name) + 0.0
        if isinstance(field.dataType, DoubleType | FloatType)
        else column(field.name)
    )


def _comparison_type(field: StructField) -> str:
    """Return the SQL type to cast the column to for lossless comparison."""
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    return "double" if isinstance(field.dataType, DoubleType | FloatType) else "string"


def preview(df: DataFrame, id_col: str = "id", n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows ordered by ``id_col``."""
    return df.orderBy(column(id_col)).limit(n)


def column_roles(df: DataFrame, problem: Problem) -> DataFrame:
    """Return each column's modelling role: id, target, numeric, categorical or unused."""

    def infer_role(field: StructField) -> str:
        default_role = (
            "numeric"
            if is_numeric(field)
            else "categorical" if is_categorical(field) else "unused"
        )
        return {problem.id_col: "id", problem.label: "target"}.get(
            field.name, default_role
        )

    return create_local_df(
        df.sparkSession,
        [(field.name, infer_role(field)) for field in df.schema],
        "column_name string, role string",
    )


def profile(df: DataFrame) -> DataFrame:
    """Return ``data_type``, ``n_rows``, ``n_present`` and the exact ``n_distinct`` for each column."""
    sql_types = sorted({_comparison_type(field) for field in df.schema})
    stack_args = []
    for index, field in enumerate(df.schema):
        stack_args += [
            lit(index),
            *(
                (
                    _normalised_value(field)
                    if sql_type == _comparison_type(field)
                    else lit(None)
                ).cast(sql_type)
                for sql_type in sql_types
            ),
        ]
    is_present = expr(
        " OR ".join(f"`{sql_type}` IS NOT NULL" for sql_type in sql_types)
    )
    counts = (
        df.select(stack(lit(len(df.columns)), *stack_args).alias("slot", *sql_types))
        .groupBy("slot", *sql_types)
        .count()
        .groupBy("slot")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_present, col("count"))).alias("n_present"),
            count_if(is_present).alias("n_distinct"),
        )
    )
    column_metadata = [
        (index, field.name, field.dataType.simpleString())
        for index, field in enumerate(df.schema)
    ]
    column_metadata = create_local_df(
        df.sparkSession,
        column_metadata,
        "slot int, column_name string, data_type string",
    )
    return (
        column_metadata.join(broadcast(counts), "slot", "left").drop("slot").fillna(0)
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Profile each column in a single scan, using fixed-size sketches for the distinct count and quartiles.

    ``n_present`` is exact.
    """

    def summarise_column(field: StructField) -> Column:
        value = _normalised_value(field)
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
        )
        quartiles = lit(None).cast("array<double>")
        if is_numeric(field):
            quartiles = percentile_approx(
                value.cast("double"), list(QUARTILES.values()), QUANTILE_SKETCH_ACCURACY
            )
        return struct(
            lit(field.name).alias("column_name"),
            count(value).alias("n_present"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
            quartiles.alias("quartiles"),
        )

    return _expand_quartiles(
        df.agg(array(*map(summarise_column, df.schema)).alias("columns")).select(
            inline("columns")
        )
    )


def describe(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    quartiles = quantiles(df, dict.fromkeys(col_names, list(QUARTILES.values())))

    def summarise_column(name: str) -> Column:
        value = finite(name)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            collection_literal(quartiles.get(name, []), "array<double>").alias(
                "quartiles"
            ),
        )

    summaries = df.agg(
        array(*map(summarise_column, col_names)).alias("columns")
    ).select(inline("columns"))
    return _expand_quartiles(summaries).select(
        "column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def _expand_quartiles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: get("quartiles", index) for index, name in enumerate(QUARTILES)}
    ).drop("quartiles")
