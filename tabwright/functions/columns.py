"""Helpers for referencing, validating, classifying and reshaping columns."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

type ColumnOrName = Column | str

# Column metadata keys: the original feature name, if the column had to be renamed,
# and the number of categories in an index-encoded column.
FEATURE_NAME = "feature_name"
CATEGORY_COUNT = "category_count"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a column by its exact name, even if the name contains dots, spaces or backticks."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def columns(names: Iterable[ColumnOrName]) -> list[Column]:
    return [column(name) for name in names]


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a constant array or map from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(value)), data_type)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def require_choice(option_name: str, value: object, choices: Iterable) -> None:
    choices = list(choices)
    if value not in choices:
        raise ValueError(f"unknown {option_name} {value!r}; expected one of {choices}")


def feature_name(field: StructField) -> str:
    return field.metadata.get(FEATURE_NAME, field.name)


def is_categorical(field: StructField) -> bool:
    return (
        isinstance(field.dataType, StringType | BooleanType)
        or CATEGORY_COUNT in field.metadata
    )


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType) and not is_categorical(field)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        field.name
        for field in df.schema
        if is_numeric(field) and field.name not in exclude
    ]


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        field.name
        for field in df.schema
        if is_categorical(field) and field.name not in exclude
    ]


def unpivot_columns(
    df: DataFrame,
    values: Mapping[str, Column],
    id_columns: Sequence[ColumnOrName] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, so a single aggregation can cover many columns."""
    if not values:
        raise ValueError("at least one column is needed")
    return df.unpivot(
        columns(id_columns),
        [expr.alias(key) for key, expr in values.items()],
        name,
        value,
    )


def union_with_key(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union the tables by column name, adding each table's key as column ``name``. Missing columns become null."""
    keyed_dfs = (df.select(lit(key).alias(name), "*") for key, df in tables.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), keyed_dfs
    )
