"""Helpers for DataFrames that may have duplicate ids and arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex

from tabwright.functions.columns import column


def has_duplicates(df: DataFrame, col_name: str) -> bool:
    """Return whether a column has duplicate values, treating nulls as equal. Only that column is read."""
    return (
        not df.groupBy(column(col_name).alias("key"))
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text, treating null as an empty string."""
    return unhex(sha2(coalesce(text.cast("string"), lit("")), 256))


def make_temp_column_name(df: DataFrame, purpose: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names, name = {name.lower() for name in df.columns}, f"__{purpose}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and expand its fields into columns, replacing existing columns with the same names."""
    temp_col = make_temp_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
