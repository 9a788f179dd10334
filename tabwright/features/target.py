"""Smoothed target encoding that avoids leaking a row's own label.

Training rows are encoded with the ordered target statistics of Prokhorenkova et al. (2018).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tabwright.features.base import FeatureTransformer, MergeableEstimator
from tabwright.features.folds import SharedFoldRows
from tabwright.features.lookup import CategoryLookup
from tabwright.functions.columns import column, unpivot_columns, require_columns
from tabwright.functions.numeric import finite
from tabwright.functions.text import category
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import (
    BLOCK_COL,
    compute_range_boundaries,
    block_offsets,
    preceding_rows_window,
    with_block_id,
)

_LABEL_COL = "__label"


@dataclass(eq=False)
class TargetModel(FeatureTransformer):
    """Add target encodings. New rows use the full training set, while training rows use only preceding rows."""

    names: Sequence[str]
    label: str
    id_col: str
    seed: int | None
    output: str
    prior: float | None
    sums_and_counts: CategoryLookup

    def _smoothed(self, total: Column, n: Column) -> Column:
        return (total + lit(self.prior)) / (n + 1)

    def _keys(self, df: DataFrame) -> dict[str, Column]:
        return {name: category(name) for name in self.usable(df, self.names)}

    def _transform(self, df: DataFrame) -> DataFrame:
        def encode(name: str, stats: Column) -> dict[str, Column]:
            total, n = stats[0], stats[1]
            return {
                self.output.format(column=name): when(
                    n > 1, self._smoothed(total, n)
                ).otherwise(self.prior)
            }

        return self.sums_and_counts.apply(df, self._keys(df), encode)

    def is_row_wise(self) -> bool:
        return False

    def transform_training(self, df: DataFrame) -> DataFrame:
        """Encode each row using only the preceding rows of the same category.

        Rows are range-partitioned into blocks by sort key and joined to their category's cumulative totals
        from earlier blocks. A single shuffle by block then covers every column, regardless of category skew.
        """
        keys = self._keys(df)
        if not keys:
            return df
        sort_key = (
            column(self.id_col)
            if self.seed is None
            else xxhash64(column(self.id_col), lit(self.seed))
        )
        blocked_df = with_block_id(
            df, sort_key, compute_range_boundaries(df, sort_key)
        ).withColumn(_LABEL_COL, finite(self.label))
        addends = {
            "total": col(_LABEL_COL),
            "n": col(_LABEL_COL).isNotNull().cast("long"),
        }
        long_df = unpivot_columns(
            blocked_df, keys, [BLOCK_COL, _LABEL_COL], value="category"
        )
        offsets = LookupTable.per(
            block_offsets(long_df, ["column_name", "category"], addends),
            "column_name",
            keys,
        )

        joined_df = blocked_df
        encoded_cols = {}
        temp_cols = [BLOCK_COL, _LABEL_COL]
        for index, (name, key) in enumerate(keys.items()):
            aliases = {field: f"__{field}_{index}" for field in ("category", *addends)}
            join_keys = [BLOCK_COL, aliases["category"]]
            lookup = offsets[name].select(
                BLOCK_COL,
                *[col(field).alias(alias) for field, alias in aliases.items()],
            )
            joined_df = lookup.attach(
                joined_df.withColumn(join_keys[1], key),
                join_keys,
                row_keys=blocked_df.withColumn(join_keys[1], key),
            )
            window = preceding_rows_window(join_keys, [sort_key, self.id_col])
            running_sums = [
                zeroifnull(aliases[field])
                + zeroifnull(F.sum(addends[field]).over(window))
                for field in addends
            ]
            encoded_cols[self.output.format(column=name)] = self._smoothed(
                *running_sums
            )
            temp_cols += aliases.values()
        return (
            joined_df.repartition(BLOCK_COL).withColumns(encoded_cols).drop(*temp_cols)
        )


@dataclass(eq=False)
class TargetEncoder(MergeableEstimator):
    """Encode each category as (label sum + prior) / (count + 1), where the prior is the mean training label.

    Null is treated as a category. New rows get the prior if their category has fewer than two training rows.
    Training rows are ordered by ascending numeric id, or in a reproducible random order if ``seed`` is set.
    """

    names: Sequence[str]
    label: str
    id_col: str = "id"
    seed: int | None = None
    output: str = "{column}_target"

    def inputs(self, df: DataFrame) -> list[str]:
        require_columns(df, [self.label])
        return [*self.usable(df, self.names), self.label]

    def learn(self, df: DataFrame) -> TargetModel:
        require_columns(df, [self.label])
        names = self.usable(df, self.names)
        label = finite(self.label)
        lookup = CategoryLookup()
        if keys := {name: category(name) for name in names}:
            long_df = unpivot_columns(
                df, keys, [label.alias("label")], value="category"
            )
            lookup = CategoryLookup.learn(
                long_df, names, [F.sum("label"), count("label")]
            )
        prior = df.agg(avg(label)).first()[0]
        return TargetModel(
            names, self.label, self.id_col, self.seed, self.output, prior, lookup
        )

    def learn_folds(self, rows: SharedFoldRows) -> dict[int, TargetModel]:
        names = self.usable(rows.frame, self.names)
        labels = [finite(self.label)]
        stats_df = rows.statistics({name: category(name) for name in names}, labels)
        lookups = CategoryLookup.per_fold(
            stats_df, names, concat("totals", "counts"), rows.folds
        )
        priors = dict(
            rows.statistics(None, labels).selectExpr("fold", "means[0]").collect()
        )
        return {
            fold: TargetModel(
                names,
                self.label,
                self.id_col,
                self.seed,
                self.output,
                priors.get(fold),
                lookups[fold],
            )
            for fold in rows.folds
        }
