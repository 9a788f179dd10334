"""Feature importance concentration metrics, by feature and by category, and the warnings derived from them."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tabwright.functions.columns import columns
from tabwright.functions.numeric import percent
from tabwright.operators.importance import top_features
from tabwright.operators.ordering import concordance, compute_range_boundaries

TOP_K_SIZES = (1, 3, 5, 10)

# Rules evaluated for each run, as (finding name, statistic, comparison operator, threshold).
FINDING_RULES = (
    ("top_1_warning", "avg_top_1_ratio", operator.gt, 40.0),
    ("top_1_caution", "avg_top_1_ratio", operator.gt, 30.0),
    ("low_entropy", "avg_normalized_entropy", operator.lt, 0.7),
    ("original_heavy", "original", operator.gt, 0.5),
    ("few_interactions", "interaction", operator.lt, 0.2),
    ("few_ratios", "ratio", operator.lt, 0.1),
    ("weak_one_hot", "one_hot", operator.lt, 0.15),
)
AVERAGED_METRICS = ("top_1_ratio", "top_3_ratio", "normalized_entropy")


def concentration(importances: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the top-k shares, Gini coefficient and entropy of the cleaned importances per group and model.

    These metrics are null when all of a model's importances are 0. ``importances`` is scanned three times.
    """
    keys = [*by, "model"]
    importance_counts = importances.groupBy(*columns(keys), "importance").agg(
        count("*").alias("total_features"),
        F.sum("importance").alias("total_importance"),
        expr("sum(importance * log2(importance)) AS weighted_logs"),
    )
    # The concordance of feature count and importance is the sum of all pairwise differences: the Gini numerator.
    class_cols = ["total_features", "total_importance"]
    gini_stats = concordance(
        importance_counts,
        keys,
        "importance",
        class_cols,
        compute_range_boundaries(importances, "importance"),
        ["weighted_logs"],
    )
    top_k_stats = (
        top_features(importances, by, max(TOP_K_SIZES))
        .groupBy(*columns(keys))
        .agg(
            *[
                expr(f"sum(IF(place <= {k}, importance, 0)) AS top_{k}")
                for k in TOP_K_SIZES
            ],
            expr(
                "array_join(sort_array(collect_list(struct(place, feature))).feature, '|') AS top_features"
            ),
        )
    )
    n = col("total_features")
    total = col("total_importance")
    entropy = when(
        col("top_1") < total,
        greatest(log2(total) - col("weighted_logs") / total, lit(0.0)),
    )
    entropy = entropy.when(total > 0, 0.0)
    return gini_stats.join(top_k_stats, keys).select(
        *columns(keys),
        n,
        total,
        col("top_1").alias("top_1_importance"),
        *[percent(col(f"top_{k}"), total).alias(f"top_{k}_ratio") for k in TOP_K_SIZES],
        try_divide("concordance", n * total).alias("gini_coefficient"),
        entropy.alias("entropy"),
        try_divide(entropy, log2(n)).alias("normalized_entropy"),
        "top_features",
    )


@dataclass(frozen=True)
class FeatureCategoryRule:
    """A rule that assigns features to ``category`` by name.

    A name matches if it contains a substring in ``contains`` or is listed in ``equals``, and also
    contains ``requires``.
    """

    category: str
    contains: Sequence[str] = ()
    equals: Sequence[str] = ()
    requires: str = ""

    def matches(self, feature_name: Column) -> Column:
        conditions = [
            feature_name.isin(list(self.equals)),
            *(feature_name.contains(substring) for substring in self.contains),
        ]
        return reduce(operator.or_, conditions) & feature_name.contains(self.requires)


def default_category_rules(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> list[FeatureCategoryRule]:
    """Return the default rules for features derived from the given raw numeric and categorical columns."""
    return [
        FeatureCategoryRule("interaction", contains=["_x_"]),
        FeatureCategoryRule("ratio", contains=["_div_", "ratio"]),
        FeatureCategoryRule("frequency", contains=["_freq"]),
        FeatureCategoryRule("original", equals=numeric_cols),
        FeatureCategoryRule("ordinal", contains=categorical_cols, requires="_encoded"),
        FeatureCategoryRule("one_hot", contains=categorical_cols),
    ]


def category_totals(
    common_features: DataFrame,
    rules: Sequence[FeatureCategoryRule],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the importance of each run's common features by category.

    The first matching rule sets the category. Unmatched features fall back to ``other``.
    """
    category = coalesce(
        *[when(rule.matches(col("feature")), rule.category) for rule in rules],
        lit("other"),
    )
    total = col("total_importance")
    return (
        common_features.groupBy(*columns(by), category.alias("category"))
        .agg(
            count("*").alias("n_features"),
            F.sum("average_importance").alias("total_importance"),
            avg("average_importance").alias("mean_importance"),
        )
        .withColumn(
            "share_percent",
            percent(total, F.sum(total).over(Window.partitionBy(*columns(by)))),
        )
    )


def _run_statistics(
    concentration_stats: DataFrame, category_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per run with the statistics used by ``FINDING_RULES``.

    A missing category is null, except for ``one_hot``, which defaults to 0.
    """

    def category_importance(category: str) -> Column:
        return F.max(when(col("category") == category, col("total_importance")))

    return (
        concentration_stats.select(*columns(by), *AVERAGED_METRICS)
        .unionByName(category_stats, allowMissingColumns=True)
        .groupBy(*columns(by))
        .agg(
            *[avg(name).alias(f"avg_{name}") for name in AVERAGED_METRICS],
            *[
                category_importance(category).alias(category)
                for category in ("original", "interaction", "ratio")
            ],
            zeroifnull(category_importance("one_hot")).alias("one_hot"),
        )
    )


def _finding_conditions() -> dict[str, Column]:
    return {
        name: coalesce(compare(col(statistic), threshold), lit(False))
        for name, statistic, compare, threshold in FINDING_RULES
    }


def flag_runs(
    concentration_stats: DataFrame, category_stats: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run with its average concentration metrics and finding flags.

    The inputs are the results of ``concentration`` and ``category_totals``.
    """
    flags = _finding_conditions()
    severity = (
        when(flags.pop("top_1_warning"), "warning")
        .when(flags.pop("top_1_caution"), "caution")
        .when(col("avg_top_1_ratio").isNotNull(), "ok")
    )
    return _run_statistics(concentration_stats, category_stats, by).select(
        *columns(by),
        *[f"avg_{name}" for name in AVERAGED_METRICS],
        severity.alias("top_1_level"),
        *[flag.alias(name) for name, flag in flags.items()],
    )


def findings(
    concentration_stats: DataFrame, category_stats: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run and triggered ``finding``, with the ``value`` that crossed the ``threshold``."""
    flags = _finding_conditions()
    flags["top_1_caution"] &= ~flags["top_1_warning"]
    entries = [
        when(
            flags[name],
            struct(
                lit(name).alias("finding"),
                col(statistic).alias("value"),
                lit(threshold).alias("threshold"),
            ),
        )
        for name, statistic, _, threshold in FINDING_RULES
    ]
    return _run_statistics(concentration_stats, category_stats, by).select(
        *columns(by), inline(array_compact(array(*entries)))
    )
