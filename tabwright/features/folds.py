"""Out-of-fold statistics for all folds, computed in the same number of scans as for a single table.

Rows are partially aggregated by fold, and each fold then merges the aggregates of the other folds. Nothing is
subtracted from a total, so a fold's own values cannot leak into its statistics, even through rounding error.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from tabwright.features.row_versions import ORIGINAL_COL, RowVersions
from tabwright.functions.columns import columns, unpivot_columns
from tabwright.functions.numeric import finite
from tabwright.functions.text import MISSING_CATEGORY, category
from tabwright.operators.ordering import with_row_number
from tabwright.runtime import checkpoint

TRAIN_FOLDS_COL = "__serves"
# Grouping key for the global aggregate over all rows.
ALL_COLUMNS = "*"
MAX_FOLDS = 1000

type Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SharedFoldRows:
    """A DataFrame shared by all ``folds``. ``TRAIN_FOLDS_COL`` lists the folds that use each row for training."""

    frame: DataFrame
    folds: Sequence[int]

    @classmethod
    def outside(cls, rows: DataFrame, folds: Sequence[int]) -> Self:
        """Assign each row to the training set of every fold except the one in its nullable ``fold`` column."""
        return cls(
            rows.withColumn(TRAIN_FOLDS_COL, _other_folds(col("fold"), folds)), folds
        )

    def statistics(
        self, keys: Mapping[str, Column] | None, measures: Sequence[Column] = ()
    ) -> DataFrame:
        """Aggregate training rows by ``fold``, key name (``column_name``) and non-null key value (``category``).

        ``n`` is the row count. If measures are given, the arrays ``counts``, ``totals``, ``means`` and ``deviations``
        (population stddev) summarize their non-null values. Without keys, each fold has one group, ``ALL_COLUMNS``.
        """
        group_cols = ["column_name", "category"]
        values = array(*measures).cast("array<double>").alias("values")
        long_df = unpivot_columns(
            self.frame,
            keys or {ALL_COLUMNS: lit(ALL_COLUMNS)},
            [TRAIN_FOLDS_COL, values],
            value="category",
        )
        long_df = long_df.filter("category IS NOT NULL")
        if not measures:
            counts_df = (
                long_df.groupBy(TRAIN_FOLDS_COL, *group_cols)
                .count()
                .withColumn("fold", explode(TRAIN_FOLDS_COL))
            )
            return counts_df.groupBy("fold", *group_cols).agg(F.sum("count").alias("n"))
        return (
            long_df.selectExpr(
                TRAIN_FOLDS_COL,
                *group_cols,
                "posexplode_outer(values) AS (slot, value)",
            )
            .groupBy(TRAIN_FOLDS_COL, *group_cols, "slot")
            .agg(count("*").alias("n"), expr(f"{_PARTIAL_STATS_SQL} AS part"))
            .withColumn("fold", explode(TRAIN_FOLDS_COL))
            .repartition(*group_cols)
            # Each group has at most one partial aggregate per fold. Sort them for a deterministic summation order.
            .groupBy("fold", *group_cols, "slot")
            .agg(
                F.sum("n").alias("n"),
                expr(
                    "sort_array(collect_list(part) FILTER (WHERE part.n > 0)) AS parts"
                ),
            )
            .groupBy("fold", *group_cols, "n")
            .agg(
                expr(
                    f"sort_array(collect_list(struct(slot, {_MERGED_STATS_SQL}))) AS merged"
                )
            )
            .select(
                "fold",
                *group_cols,
                "n",
                "merged.counts",
                "merged.totals",
                "merged.means",
                "merged.deviations",
            )
        )

    def side_by_side(
        self, measures: Sequence[str]
    ) -> tuple[DataFrame, dict[tuple[int, str], str]]:
        """Return a wide DataFrame with a column of finite training values per (fold, measure), and the column names."""
        aliases = {
            (fold, name): f"values_{fold}_{index}"
            for fold in self.folds
            for index, name in enumerate(measures)
        }
        masked_cols = [
            when(array_contains(TRAIN_FOLDS_COL, fold), finite(name)).alias(
                aliases[fold, name]
            )
            for fold, name in aliases
        ]
        return self.frame.select(*masked_cols), aliases

    def per_fold(self, rows: Sequence[Row]) -> dict[int, list[Row]]:
        """Group collected statistics rows by fold."""
        return {fold: [row for row in rows if row.fold == fold] for fold in self.folds}


_PARTIAL_STATS_SQL = "struct(count(value) n, sum(value) total, min(value) low, max(value) high, var_pop(value) variance)"
_COUNT_SQL = "aggregate(parts.n, 0D, (sum, n) -> sum + n)"
_TOTAL_SQL = (
    "aggregate(parts.total, double(NULL), (sum, total) -> coalesce(sum + total, total))"
)
_SUM_SQUARES_SQL = f"aggregate(parts, 0D, (sum, p) -> sum + p.n * (p.variance + pow(p.total / p.n - {_TOTAL_SQL} / {_COUNT_SQL}, 2)))"
# Special-case constant groups to avoid rounding error: the mean is the exact value and the deviation is zero.
_IS_NON_CONSTANT_SQL = "array_min(parts.low) < array_max(parts.high)"
_MERGED_STATS_SQL = f"""{_COUNT_SQL} AS counts, {_TOTAL_SQL} AS totals, IF({_IS_NON_CONSTANT_SQL}, {_TOTAL_SQL} / {_COUNT_SQL}, array_min(parts.low)) AS means,
    IF({_IS_NON_CONSTANT_SQL}, sqrt({_SUM_SQUARES_SQL} / {_COUNT_SQL}), 0D) AS deviations"""


def _other_folds(holdout_fold: Column, folds: Sequence[int]) -> Column:
    all_folds = lit(list(folds)).cast("array<int>")
    return coalesce(array_remove(all_folds, holdout_fold.cast("int")), all_folds)


def compute_out_of_fold_stats(
    rows: DataFrame, categorical_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute encoder and imputer statistics for each distinct ``fold``, from rows with a different or null fold.

    Returns one row per fold, ``column_name`` and ``category``, with its one-hot index ``slot``, row count ``n`` and
    ``{measure}_mean`` over finite values. An extra ``ALL_COLUMNS`` row per fold holds the overall statistics.
    """
    rows = checkpoint(
        rows.select(*columns(dict.fromkeys(["fold", *categorical_cols, *measures])))
    )
    folds = sorted(
        fold for (fold,) in rows.select("fold").dropna().distinct().take(MAX_FOLDS + 1)
    )
    if len(folds) > MAX_FOLDS:
        raise ValueError(f"there are more than {MAX_FOLDS} folds")
    keys = {name: category(name) for name in categorical_cols} | {
        ALL_COLUMNS: lit(ALL_COLUMNS)
    }
    stats_df = checkpoint(
        SharedFoldRows.outside(rows, folds).statistics(
            keys, list(map(finite, measures))
        )
    )
    ranked_df = with_row_number(
        stats_df,
        ["fold", "column_name"],
        [col("category") == MISSING_CATEGORY, "category"],
    )
    slot = (
        when(col("column_name") != ALL_COLUMNS, col("place") - 1)
        .cast("int")
        .alias("slot")
    )
    means = [
        col("means")[index].alias(f"{measure}_mean")
        for index, measure in enumerate(measures)
    ]
    return ranked_df.select("fold", "column_name", "category", slot, "n", *means)


class FoldTrainingData:
    """Each fold's training rows, with its pipeline steps so far applied. Query plans are built lazily."""

    def __init__(self, rows: DataFrame, folds: Sequence[int]):
        self.spark = rows.sparkSession
        self.folds = list(folds)
        # Row-wise steps shared by all folds are applied to the common DataFrame. From the first step that is
        # fold-specific or not row-wise, steps are recorded and applied later.
        self._common = rows
        self._steps = []
        self._is_row_wise = True

    def advance(self, steps: Mapping[int, Step], is_row_wise: bool) -> None:
        """Add the next step for each fold. ``is_row_wise`` means a row's output does not depend on other rows."""
        first_step = steps[self.folds[0]]
        if (
            is_row_wise
            and not self._steps
            and all(step == first_step for step in steps.values())
        ):
            self._common = first_step(self._common)
        else:
            self._steps.append(steps)
            self._is_row_wise &= is_row_wise

    def own(self, fold: int) -> DataFrame:
        """Return one fold's training rows as a separate DataFrame."""
        return self._after_steps(
            fold, self._common.filter(~col("fold").eqNullSafe(fold))
        )

    def shared(self, names: Sequence[str]) -> SharedFoldRows:
        """Return the given columns for all folds, in a single scan if every step is row-wise.

        Once the folds' steps diverge, each row appears once per fold that uses it for training.
        """
        if not self._steps:
            df = SharedFoldRows.outside(self._common, self.folds).frame.select(
                TRAIN_FOLDS_COL, *columns(names)
            )
        elif self._is_row_wise:
            # Each version passes through the steps of all later folds, so prune it to the requested columns.
            versions = RowVersions.of(self._common, self.folds)
            for fold in self.folds:
                versions = versions.changed(
                    fold, partial(self._after_steps, fold), only=names
                )
            df = versions.frame.withColumn(
                TRAIN_FOLDS_COL,
                explode(_other_folds(col(ORIGINAL_COL)["fold"], self.folds)),
            )
            df = df.selectExpr(
                f"array({TRAIN_FOLDS_COL}) AS {TRAIN_FOLDS_COL}",
                *[versions.chosen(TRAIN_FOLDS_COL, name) for name in names],
            )
        else:
            fold_dfs = (
                self.own(fold).select(
                    lit([fold]).alias(TRAIN_FOLDS_COL), *columns(names)
                )
                for fold in self.folds
            )
            df = reduce(DataFrame.union, fold_dfs)
        return SharedFoldRows(df, self.folds)

    def _after_steps(self, fold: int, rows: DataFrame) -> DataFrame:
        return reduce(lambda df, steps: steps[fold](df), self._steps, rows)
