"""Lookups of learned per-category values, applied as map literals or joins depending on cardinality."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, desc

from tabwright.features.persistence import Saveable
from tabwright.functions.columns import ColumnOrName, collection_literal
from tabwright.operators.joins import LookupTable
from tabwright.runtime import checkpoint

# Lookups with at most this many categories in total are inlined as literals to avoid a join.
INLINE_CATEGORIES = 1000

# Builds output columns from an input column's name and the values looked up for the row's category.
type Derive = Callable[[str, Column], Mapping[str, Column]]


def collect_if_small(
    df: DataFrame, order: ColumnOrName, n_lookups: int = 1
) -> list[Row] | None:
    """Collect all rows sorted by ``order``, or return None if there are too many to inline."""
    rows = df.orderBy(order).limit(n_lookups * INLINE_CATEGORIES + 1).collect()
    return rows if len(rows) <= n_lookups * INLINE_CATEGORIES else None


@dataclass(eq=False)
class CategoryTable(Saveable):
    """A lookup table of ``category`` and ``numbers`` for the column ``name``, with its size in bytes."""

    name: str
    frame: DataFrame
    n_bytes: int


@dataclass(eq=False)
class CategoryLookup(Saveable):
    """Maps each column and category to a numeric array, stored either ``inline`` or in ``tables`` to be joined."""

    inline: Mapping[str, Mapping[str, Sequence[float | None]]] = field(
        default_factory=dict
    )
    tables: list[CategoryTable] = field(default_factory=list)

    @classmethod
    def of_entries(
        cls, entries: Iterable[tuple[str, str, Sequence[float | None]]]
    ) -> Self:
        inline = {}
        for name, category, values in entries:
            inline.setdefault(name, {})[category] = values
        return cls(inline)

    @classmethod
    def of_table(cls, df: DataFrame, names: Sequence[str]) -> Self:
        """Build a join-based lookup from a DataFrame of ``column_name``, ``category`` and ``numbers``."""
        entries_df = df.select(
            "column_name", "category", col("numbers").cast("array<double>")
        )
        lookup_tables = LookupTable.per(entries_df, "column_name", names)
        return cls(
            tables=[
                CategoryTable(name, table.frame, table.n_bytes)
                for name, table in lookup_tables.items()
            ]
        )

    @classmethod
    def learn(
        cls, categories: DataFrame, names: Sequence[str], aggregates: Sequence[Column]
    ) -> Self:
        """Aggregate by ``column_name`` and ``category``. Inlined categories are matched most frequent first."""
        values = array(*aggregates).alias("numbers")
        entries_df = categories.groupBy("column_name", "category").agg(
            values, count("*").alias("n")
        )
        rows = collect_if_small(entries_df, desc("n"))
        return (
            cls.of_table(entries_df, names)
            if rows is None
            else cls.of_entries(row[:3] for row in rows)
        )

    @classmethod
    def per_fold(
        cls,
        stats_df: DataFrame,
        names: Sequence[str],
        values: Column,
        folds: Sequence[int],
    ) -> dict[int, Self]:
        """Build one lookup per fold by evaluating ``values`` on the output of ``SharedFoldRows.statistics``."""
        entries_df = stats_df.select(
            "column_name", "category", values.alias("numbers"), "n", "fold"
        )
        if (rows := collect_if_small(entries_df, desc("n"), len(folds))) is not None:
            return {
                fold: cls.of_entries(row[:3] for row in rows if row.fold == fold)
                for fold in folds
            }
        checkpointed_df = checkpoint(entries_df)
        return {
            fold: cls.of_table(checkpointed_df.filter(col("fold") == fold), names)
            for fold in folds
        }

    def apply(
        self, df: DataFrame, keys: Mapping[str, Column], derive: Derive
    ) -> DataFrame:
        """Add the columns returned by ``derive`` for each entry in ``keys``. Unseen categories look up as null."""
        lookup_tables = {
            table.name: LookupTable(table.frame, table.n_bytes) for table in self.tables
        }
        result_df, derived_cols, temp_cols = df, {}, []
        for index, (name, key) in enumerate(keys.items()):
            if name in lookup_tables:
                key_col = f"__category_{index}"
                values_col = f"__numbers_{index}"
                lookup = lookup_tables[name].select(
                    col("category").alias(key_col), col("numbers").alias(values_col)
                )
                result_df = lookup.attach(
                    result_df.withColumn(key_col, key),
                    [key_col],
                    row_keys=df.select(key.alias(key_col)),
                )
                derived_cols |= derive(name, col(values_col))
                temp_cols += [key_col, values_col]
            else:
                derived_cols |= derive(
                    name,
                    collection_literal(
                        self.inline.get(name, {}), "map<string, array<double>>"
                    )[key],
                )
        result_df = result_df.withColumns(derived_cols)
        return result_df.drop(*temp_cols) if temp_cols else result_df
