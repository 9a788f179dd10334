"""Queries that analyse the saved feature importances of each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.concentration import (
    FeatureCategoryRule,
    category_totals,
    concentration,
    flag_runs,
)
from tabwright.operators.importance import (
    PARETO_PLACES,
    clean_lists,
    common_features,
    side_by_side,
    top_features,
    with_running_share,
)
from tabwright.plans import exam
from tabwright.plans.importance_report import (
    report_common_features,
    report_concentration,
)
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import RUN_KEYS, load, resolve_output_dir
from tabwright.runtime import checkpoint

_RANKED_IMPORTANCES_SQL = """(
    SELECT run_id, model, feature, max(importance) AS importance,
           (row_number() OVER (PARTITION BY run_id, model ORDER BY max(importance) DESC, feature))::INT AS place
    FROM feature_importances WHERE isfinite(importance) AND importance >= 0 GROUP BY run_id, model, feature)"""


def _load_ranked_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lists(load(spark, data_dir, "feature_importances"), RUN_KEYS)


def top_features_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features for each run and model."""
    return top_features(_load_ranked_importances(spark, data_dir), RUN_KEYS, 20)


TOP_FEATURES_PER_MODEL_SQL = f"SELECT run_id, model, place, feature, importance FROM {_RANKED_IMPORTANCES_SQL} WHERE place <= 20"


def pareto_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of importance within the top 15 features of each run and model."""
    return with_running_share(
        top_features(
            _load_ranked_importances(spark, data_dir), RUN_KEYS, PARETO_PLACES
        ),
        [*RUN_KEYS, "model"],
        "importance",
    )


PARETO_SHARE_SQL = f"""
    SELECT run_id, model, place, feature, importance,
           100 * sum(importance) OVER (own ORDER BY place) / nullif(sum(importance) OVER own, 0) AS cumulative_percent
    FROM {_RANKED_IMPORTANCES_SQL} WHERE place <= 15 WINDOW own AS (PARTITION BY run_id, model)
"""


def common_top_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the features that rank in the top 30 for every model in a run."""
    return report_common_features(
        load(spark, data_dir, "feature_importances"),
        resolve_output_dir(spark, output_dir, "common-features"),
        RUN_KEYS,
    )


COMMON_TOP_FEATURES_SQL = f"""
    SELECT *, CASE WHEN place <= 15 THEN 100 * sum(average_importance) OVER (run ORDER BY place)
                   / nullif(sum(average_importance) FILTER (place <= 15) OVER run, 0) END AS cumulative_percent
    FROM (
        SELECT run_id, feature,
               (row_number() OVER (PARTITION BY run_id ORDER BY round(avg(importance), 10) DESC, feature))::INT
                   AS place,
               avg(importance) AS average_importance
        FROM (SELECT *, count(DISTINCT model) OVER (PARTITION BY run_id) AS n_lists FROM {_RANKED_IMPORTANCES_SQL}) lists
        WHERE lists.place <= 30 GROUP BY run_id, feature, n_lists HAVING count(*) = n_lists)
    WINDOW run AS (PARTITION BY run_id)
"""


def union_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare importances across each run's models for 30 features from the union of their top 30s."""
    return side_by_side(_load_ranked_importances(spark, data_dir), RUN_KEYS)


UNION_TOP_FEATURES_SQL = f"""
    WITH lists AS {_RANKED_IMPORTANCES_SQL},
    grid AS (
        SELECT run_id, feature, model, coalesce(importance, 0) AS importance, coalesce(place <= 30, false) AS in_top
        FROM (SELECT DISTINCT run_id, feature FROM lists WHERE place <= 30)
        JOIN (SELECT DISTINCT run_id, model FROM lists) USING (run_id)
        LEFT JOIN lists USING (run_id, model, feature)),
    kept AS (
        SELECT run_id, feature,
               (row_number() OVER (PARTITION BY run_id ORDER BY arg_min(importance, model) DESC, feature))::INT AS place
        FROM grid GROUP BY run_id, feature QUALIFY place <= 30)
    SELECT run_id, feature, model, place, importance, in_top FROM grid JOIN kept USING (run_id, feature)
"""


def importance_category_rollup(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[FeatureCategoryRule] = exam.FEATURE_CATEGORY_RULES,
) -> DataFrame:
    """Aggregate the importance of each run's common top features by feature category."""
    return category_totals(
        common_features(_load_ranked_importances(spark, data_dir), RUN_KEYS),
        rules,
        RUN_KEYS,
    )


IMPORTANCE_CATEGORY_ROLLUP_SQL = f"""
    SELECT run_id, category, count(*) AS n_features, sum(average_importance) AS total_importance,
           avg(average_importance) AS mean_importance,
           100 * total_importance / nullif(sum(total_importance) OVER (PARTITION BY run_id), 0) AS share_percent
    FROM (
        SELECT *, CASE WHEN contains(feature, '_x_') THEN 'interaction'
                       WHEN contains(feature, '_div_') OR contains(feature, 'ratio') THEN 'ratio'
                       WHEN contains(feature, '_freq') THEN 'frequency'
                       WHEN feature IN {sql.string_list_literal(exam.NUMERIC_COLS)} THEN 'original'
                       WHEN {sql.render_each("contains(feature, '{c}')", exam.CATEGORICAL_COLS, " OR ")}
                       THEN if(contains(feature, '_encoded'), 'ordinal', 'one_hot')
                       ELSE 'other' END AS category
        FROM ({COMMON_TOP_FEATURES_SQL}))
    GROUP BY run_id, category
"""


def importance_concentration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the importance concentration report, and return the statistics for each run and model."""
    importances_df = load(spark, data_dir, "feature_importances")
    output_path = resolve_output_dir(spark, output_dir, "concentration")
    return report_concentration(
        importances_df, exam.FEATURE_CATEGORY_RULES, output_path, RUN_KEYS
    )


_TOP_RATIO_TEMPLATE = "100 * sum(share) FILTER (place <= {c}) AS top_{c}_ratio"

IMPORTANCE_CONCENTRATION_SQL = f"""
    SELECT run_id, model, n AS total_features, sum(importance) AS total_importance,
           max(importance) AS top_1_importance, {sql.render_each(_TOP_RATIO_TEMPLATE, ["1", "3", "5", "10"])},
           2 * sum((n + 1 - place) * share) / n - (n + 1) / n AS gini_coefficient,
           -sum(CASE WHEN share > 0 THEN share * log2(share) END) AS entropy,
           entropy / nullif(log2(n), 0) AS normalized_entropy,
           string_agg(feature, '|' ORDER BY place) FILTER (place <= 10) AS top_features
    FROM (SELECT *, count(*) OVER own AS n, importance / nullif(sum(importance) OVER own, 0) AS share
          FROM {_RANKED_IMPORTANCES_SQL} WINDOW own AS (PARTITION BY run_id, model))
    GROUP BY run_id, model, n
"""


def concentration_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose importance is concentrated in too few features or is too low for a feature category."""
    ranked_df = checkpoint(_load_ranked_importances(spark, data_dir))
    return flag_runs(
        concentration(ranked_df, RUN_KEYS),
        category_totals(
            common_features(ranked_df, RUN_KEYS), exam.FEATURE_CATEGORY_RULES, RUN_KEYS
        ),
        RUN_KEYS,
    )


CONCENTRATION_FLAGS_SQL = f"""
    SELECT run_id, avg_top_1_ratio, avg_top_3_ratio, avg_normalized_entropy,
           CASE WHEN avg_top_1_ratio > 40 THEN 'warning' WHEN avg_top_1_ratio > 30 THEN 'caution'
                WHEN avg_top_1_ratio IS NOT NULL THEN 'ok' END AS top_1_level,
           coalesce(avg_normalized_entropy < 0.7, false) AS low_entropy,
           count(*) FILTER (category = 'original' AND total_importance > 0.5) > 0 AS original_heavy,
           count(*) FILTER (category = 'interaction' AND total_importance < 0.2) > 0 AS few_interactions,
           count(*) FILTER (category = 'ratio' AND total_importance < 0.1) > 0 AS few_ratios,
           count(*) FILTER (category = 'one_hot' AND total_importance >= 0.15) = 0 AS weak_one_hot
    FROM (SELECT run_id, {sql.render_each("avg({c}) AS avg_{c}", ["top_1_ratio", "top_3_ratio", "normalized_entropy"])}
          FROM ({IMPORTANCE_CONCENTRATION_SQL}) GROUP BY run_id)
    LEFT JOIN ({IMPORTANCE_CATEGORY_ROLLUP_SQL}) USING (run_id) GROUP BY ALL
"""
