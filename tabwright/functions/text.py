"""String expressions for categorical values. Values are not trimmed, case-folded or normalised."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit

from tabwright.functions.columns import ColumnOrName, column

# Placeholder used when null must be treated as a separate category.
MISSING_CATEGORY = "nan"


def text(value: ColumnOrName) -> Column:
    return column(value).cast("string")


def category(value: ColumnOrName) -> Column:
    return coalesce(text(value), lit(MISSING_CATEGORY))


def cross_categories(values: Iterable[ColumnOrName], separator: str = "_") -> Column:
    return concat_ws(separator, *map(category, values))
