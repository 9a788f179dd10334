"""Error analysis queries for the saved exam predictions."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.scores import ERROR_TYPES
from tabwright.operators.errors import (
    error_tails,
    high_errors,
    shared_high_errors,
    worst_predictions,
)
from tabwright.plans import exam
from tabwright.plans.error_report import (
    ENSEMBLE,
    error_histogram,
    report_saved_errors,
    with_ensemble,
)
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import (
    SAVED_MODELS,
    load_labelled_predictions,
    load,
    resolve_output_dir,
)
from tabwright.runtime import checkpoint

KEY_COLS = ("id", "fold")
COMMON_ERRORS_TOP_K = 50


def top_errors(
    spark: SparkSession, data_dir: str, min_error: float | None = None
) -> DataFrame:
    """Return each model's 100 worst predictions for each error type: absolute, squared and percentage."""
    predictions_df = load_labelled_predictions(spark, data_dir)
    return worst_predictions(
        predictions_df,
        exam.PROBLEM.label,
        SAVED_MODELS,
        KEY_COLS,
        error_types=list(ERROR_TYPES),
        min_error=min_error,
    )


TOP_ERRORS_SQL = f"""
    SELECT model, error_type,
           (row_number() OVER (PARTITION BY model, error_type ORDER BY error DESC, id, fold))::INT AS place,
           id, fold, actual, predicted, residual, error
    FROM (SELECT *, unnest(['absolute', 'squared', 'percentage']) AS error_type,
                 unnest([abs(residual), residual * residual, abs(residual / (actual + 1e-10)) * 100]) AS error
          FROM {sql.RESIDUALS})
    WHERE isfinite(error) QUALIFY place <= 100
"""


def exam_error_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the error report for the saved models and their mean ensemble, and return high-error rows with features."""
    saved_df = load(spark, data_dir, "exam_predictions")
    source_df = load(spark, data_dir, "exam_train")
    return report_saved_errors(
        saved_df,
        source_df,
        exam.PROBLEM,
        SAVED_MODELS,
        resolve_output_dir(spark, output_dir, "errors"),
    )


_HIGH_ERRORS_SQL = f"""(
    WITH errors AS (
        SELECT *, abs(actual - predicted) AS error, actual - predicted AS residual
        FROM (SELECT id, fold, actual, unnest(['birch', 'oak', 'pine', 'ensemble']) AS model,
                     unnest([birch, oak, pine, (birch + oak + pine) / 3]) AS predicted
              FROM {sql.LABELLED_PREDICTIONS} WHERE {sql.render_each("isfinite({c})", SAVED_MODELS, " AND ")}))
    SELECT model, (row_number() OVER (PARTITION BY model ORDER BY error DESC, id, fold))::INT AS place,
           id, fold, actual, predicted, error, residual, threshold
    FROM (SELECT *, (SELECT avg(error) + 2 * stddev_pop(error) FROM errors WHERE model = 'ensemble') AS threshold
          FROM errors)
    WHERE error >= threshold)"""

HIGH_ERROR_ROWS_SQL = f"""
    SELECT * EXCLUDE (exam_score) REPLACE ({sql.render_each(sql.finite_or_null("{c}") + " AS {c}", exam.NUMERIC_COLS[1:])})
    FROM {_HIGH_ERRORS_SQL} JOIN exam_train USING (id) WHERE place <= 100
"""


def high_error_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the error report and return a histogram of high errors for each model and the mean ensemble."""
    return error_histogram(exam_error_analysis(spark, data_dir, output_dir))


HIGH_ERROR_HISTOGRAM_SQL = f"""
    WITH spans AS (
        SELECT model, list(error) AS errors, if(min(error) = max(error), 0.5::DOUBLE, 0) AS margin,
               min(error) - margin AS lo, max(error) + margin AS hi, (hi - lo) / 30 AS width
        FROM {_HIGH_ERRORS_SQL} WHERE place <= 100 GROUP BY model),
    bins AS (
        SELECT *, lo + bin * width AS lower_edge, if(bin = 29, hi, lo + (bin + 1) * width) AS upper_edge
        FROM (SELECT *, unnest(range(30))::INT AS bin FROM spans))
    SELECT model, bin, lower_edge, upper_edge,
           len(list_filter(errors, lambda e: e >= lower_edge AND (e < upper_edge OR bin = 29))) AS n,
           n / (len(errors) * width) AS density
    FROM bins
"""


def common_hard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exams in the top 50 high errors of every model and the mean ensemble. These are often mislabelled."""
    saved_df = load(spark, data_dir, "exam_predictions")
    source_df = load(spark, data_dir, "exam_train")
    predictions_df = with_ensemble(saved_df, source_df, exam.PROBLEM, SAVED_MODELS)
    errors_df = high_errors(
        predictions_df,
        exam.PROBLEM.label,
        SAVED_MODELS,
        KEY_COLS,
        COMMON_ERRORS_TOP_K,
        ENSEMBLE,
    )
    return shared_high_errors(
        errors_df, [*SAVED_MODELS, ENSEMBLE], KEY_COLS, COMMON_ERRORS_TOP_K
    )


_MODEL_PIVOT_SQL = "max(predicted) FILTER (model = '{c}') AS {c}_predicted, max(error) FILTER (model = '{c}') AS {c}_error"

COMMON_HARD_ROWS_SQL = f"""
    SELECT id, fold, actual, {sql.render_each(_MODEL_PIVOT_SQL, [*SAVED_MODELS, ENSEMBLE])}
    FROM {_HIGH_ERRORS_SQL} WHERE place <= 50 GROUP BY ALL HAVING count(*) = 4
"""


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the upper tail of each model's error distribution, using a per-model threshold."""
    return error_tails(
        checkpoint(load_labelled_predictions(spark, data_dir).drop(*KEY_COLS)),
        exam.PROBLEM.label,
        SAVED_MODELS,
    )


ERROR_SUMMARY_SQL = f"""
    SELECT model, count(*) AS n, threshold, count(*) FILTER (error >= threshold) AS n_high,
           avg(error) FILTER (error >= threshold AND place <= 100) AS top_mean_error,
           stddev_samp(error) FILTER (error >= threshold AND place <= 100) AS top_std_error
    FROM (
        SELECT model, abs(residual) AS error, avg(error) OVER own + 2 * stddev_pop(error) OVER own AS threshold,
               row_number() OVER (own ORDER BY error DESC) AS place
        FROM {sql.RESIDUALS} WINDOW own AS (PARTITION BY model))
    GROUP BY ALL
"""
