"""Compare every query expressible in SQL with its DuckDB reference, on typical and edge-case data."""

import pytest

from tabwright.queries import (
    blends,
    cleaning,
    derived,
    encodings,
    errors,
    feature_tables,
    importances,
    profiles,
    scores,
    splits,
    streams,
)
from tests.support import assert_same_rows, connect_duckdb

REFERENCE_SQL_BY_QUERY = {
    profiles.table_profile: profiles.TABLE_PROFILE_SQL,
    profiles.numeric_describe: profiles.NUMERIC_DESCRIBE_SQL,
    profiles.role_projection: profiles.ROLE_PROJECTION_SQL,
    profiles.value_counts: profiles.VALUE_COUNTS_SQL,
    profiles.target_crosstab: profiles.TARGET_CROSSTAB_SQL,
    profiles.iqr_profile: profiles.IQR_PROFILE_SQL,
    profiles.box_stats_by_class: profiles.BOX_STATS_BY_CLASS_SQL,
    profiles.extreme_outliers: profiles.EXTREME_OUTLIERS_SQL,
    profiles.histogram_by_group: profiles.HISTOGRAM_BY_GROUP_SQL,
    profiles.group_stats: profiles.GROUP_STATS_SQL,
    profiles.exam_distribution_report: profiles.RANGE_COUNTS_SQL,
    profiles.loan_exploration_report: profiles.REPAYMENT_BY_CATEGORY_SQL,
    cleaning.iqr_filter: cleaning.IQR_FILTER_SQL,
    cleaning.quantile_clip: cleaning.QUANTILE_CLIP_SQL,
    cleaning.floor_cap_clip: cleaning.FLOOR_CAP_CLIP_SQL,
    cleaning.mean_impute: cleaning.MEAN_IMPUTE_SQL,
    cleaning.standard_scale: cleaning.STANDARD_SCALE_SQL,
    derived.numeric_transforms: derived.NUMERIC_TRANSFORMS_SQL,
    derived.log_rescale: derived.LOG_RESCALE_SQL,
    derived.interaction_and_ratio_features: derived.INTERACTION_AND_RATIO_FEATURES_SQL,
    derived.affordability: derived.AFFORDABILITY_SQL,
    derived.row_statistics: derived.ROW_STATISTICS_SQL,
    derived.category_crosses: derived.CATEGORY_CROSSES_SQL,
    derived.category_prefix: derived.CATEGORY_PREFIX_SQL,
    derived.polynomial_features: derived.POLYNOMIAL_FEATURES_SQL,
    derived.bin_quantile: derived.BIN_QUANTILE_SQL,
    derived.bin_uniform: derived.BIN_UNIFORM_SQL,
    derived.configured_features: derived.CONFIGURED_FEATURES_SQL,
    encodings.one_hot_encode: encodings.ONE_HOT_ENCODE_SQL,
    encodings.ordinal_encode: encodings.ORDINAL_ENCODE_SQL,
    encodings.encoder_save_and_apply: encodings.ENCODED_SLOTS_SQL,
    encodings.frequency_encode: encodings.FREQUENCY_ENCODE_SQL,
    encodings.group_mean_deviation: encodings.GROUP_MEAN_DEVIATION_SQL,
    encodings.target_encode: encodings.TARGET_ENCODE_SQL,
    encodings.ordered_target_encode: encodings.ORDERED_TARGET_ENCODE_SQL,
    splits.out_of_fold_statistics: splits.OUT_OF_FOLD_STATISTICS_SQL,
    splits.class_weights: splits.CLASS_WEIGHTS_SQL,
    scores.align_scores: scores.ALIGNED_SCORES_SQL,
    scores.regression_metrics: scores.REGRESSION_METRICS_SQL,
    scores.cv_scores: scores.CV_SCORES_SQL,
    scores.classification_metrics: scores.CLASSIFICATION_METRICS_SQL,
    scores.classification_report: scores.CLASSIFICATION_REPORT_SQL,
    scores.early_stopping_rounds: scores.EARLY_STOPPING_ROUNDS_SQL,
    errors.top_errors: errors.TOP_ERRORS_SQL,
    errors.exam_error_analysis: errors.HIGH_ERROR_ROWS_SQL,
    errors.high_error_histogram: errors.HIGH_ERROR_HISTOGRAM_SQL,
    errors.common_hard_rows: errors.COMMON_HARD_ROWS_SQL,
    errors.error_summary: errors.ERROR_SUMMARY_SQL,
    importances.top_features_per_model: importances.TOP_FEATURES_PER_MODEL_SQL,
    importances.pareto_share: importances.PARETO_SHARE_SQL,
    importances.common_top_features: importances.COMMON_TOP_FEATURES_SQL,
    importances.union_top_features: importances.UNION_TOP_FEATURES_SQL,
    importances.importance_category_rollup: importances.IMPORTANCE_CATEGORY_ROLLUP_SQL,
    importances.importance_concentration_report: importances.IMPORTANCE_CONCENTRATION_SQL,
    importances.concentration_flags: importances.CONCENTRATION_FLAGS_SQL,
    blends.score_correlation: blends.SCORE_CORRELATION_SQL,
    blends.average_blend: blends.AVERAGE_BLEND_SQL,
    blends.blend_weights_inverse_loss: blends.INVERSE_LOSS_WEIGHTS_SQL,
    feature_tables.exam_feature_table: feature_tables.EXAM_FEATURE_TABLE_SQL,
    feature_tables.exam_model_views: feature_tables.EXAM_MODEL_VIEWS_SQL,
    feature_tables.loan_feature_table: feature_tables.LOAN_FEATURE_TABLE_SQL,
    feature_tables.loan_model_matrices: feature_tables.LOAN_MODEL_MATRICES_SQL,
    streams.stream_csv_upsert: streams.UPSERTED_EXAMS_SQL,
    streams.stream_score_metrics: streams.DAILY_METRICS_SQL,
    streams.stream_blend_scores: streams.COMPLETED_BLENDS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_matches_reference_sql_on_typical_data(spark, small_dir, query):
    assert_same_rows(
        query(spark, small_dir).toArrow(),
        connect_duckdb(small_dir).sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table(),
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_large_table_code_paths_match_reference_sql_on_edge_case_data(
    spark, odd_dir, query
):
    assert_same_rows(
        query(spark, odd_dir).toArrow(),
        connect_duckdb(odd_dir).sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table(),
    )
