"""Evaluation queries over the saved predictions, the scoring log and the saved learning curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.operators import metrics
from tabwright.operators.alignment import (
    missing_value_report,
    is_complete,
    pivot_scores_by_model,
    join_labels,
)
from tabwright.operators.curves import stopping_points
from tabwright.operators.ordering import compute_range_boundaries
from tabwright.plans import exam, loan
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import (
    RUN_KEYS,
    SAVED_MODELS,
    load_labelled_predictions,
    labelled_scores,
    load,
    resolve_output_dir,
)
from tabwright.runtime import checkpoint
from tabwright.sources.reports import ReportWriter

RUN_MODEL_KEYS = (*RUN_KEYS, "model")


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(
        load(spark, data_dir, "loan_scores"), load(spark, data_dir, "loan_train")
    )


def align_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per run and loan with the label and each model's probability.

    Also writes a missing value report per run. With ``strict``, any missing value raises an error.
    """
    scores_df = load(spark, data_dir, "loan_scores")
    pivoted_df = pivot_scores_by_model(scores_df, [*RUN_KEYS, "id"], SAVED_MODELS)
    labelled_df = join_labels(
        pivoted_df, load(spark, data_dir, "loan_train"), loan.PROBLEM, "left", scores_df
    )
    required_cols = ["label", *SAVED_MODELS]
    aligned_df = checkpoint(
        labelled_df.select(
            *RUN_KEYS, "id", col(loan.PROBLEM.label).alias("label"), *SAVED_MODELS
        )
    )
    ReportWriter(spark, resolve_output_dir(spark, output_dir, "alignment")).write_csv(
        "gaps", missing_value_report(aligned_df, RUN_KEYS, required_cols, strict)
    )
    return aligned_df.withColumn("is_complete", is_complete(required_cols))


_MODEL_SCORE_TEMPLATE = (
    "max(probability) FILTER (model = '{c}' AND probability BETWEEN 0 AND 1) AS {c}"
)

ALIGNED_SCORES_SQL = f"""
    SELECT run_id, id, label, birch, oak, pine, label + birch + oak + pine IS NOT NULL AS is_complete
    FROM (SELECT run_id, id, {sql.render_each(_MODEL_SCORE_TEMPLATE, SAVED_MODELS)} FROM loan_scores GROUP BY ALL)
    LEFT JOIN {sql.LABELLED_LOANS} USING (id)
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each model's saved exam predictions."""
    predictions_df = load_labelled_predictions(spark, data_dir)
    return metrics.regression_scores(
        predictions_df, exam.PROBLEM.label, SAVED_MODELS
    ).drop("mse")


REGRESSION_METRICS_SQL = sql.union(
    f"""SELECT '{{c}}' AS model, count(*) AS n, sqrt(avg(residual ^ 2)) AS rmse, avg(abs(residual)) AS mae,
               CASE WHEN min(actual) < max(actual) THEN 1 - avg(residual ^ 2) / var_pop(actual) END AS r2
        FROM {sql.RESIDUALS} r WHERE r.model = '{{c}}'""",
    SAVED_MODELS,
)


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-fold RMSE, its standard deviation across folds and the pooled out-of-fold RMSE."""
    fold_scores_df = metrics.fold_scores(
        load_labelled_predictions(spark, data_dir), exam.PROBLEM, SAVED_MODELS
    )
    return fold_scores_df.withColumnsRenamed(
        {"fold_score": "fold_rmse", "pooled_score": "pooled_rmse"}
    )


CV_SCORES_SQL = f"""
    SELECT model, fold, n, sqrt(squares / n) AS fold_rmse,
           sqrt(sum(squares) OVER own / sum(n) OVER own) AS pooled_rmse,
           stddev_pop(sqrt(squares / n)) OVER own AS fold_std
    FROM (SELECT model, fold, count(*) AS n, sum(residual ^ 2) AS squares FROM {sql.RESIDUALS} GROUP BY ALL)
    WINDOW own AS (PARTITION BY model)
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, accuracy and log loss for each run and model in the scoring log."""
    scores_df = load(spark, data_dir, "loan_scores")
    labelled_df = labelled_scores(scores_df, load(spark, data_dir, "loan_train"))
    metrics_df = metrics.classification_scores(
        labelled_df,
        loan.PROBLEM.label,
        by=RUN_MODEL_KEYS,
        cuts=compute_range_boundaries(scores_df, "probability"),
    )
    return metrics_df.drop("n_predicted_positive")


CLASSIFICATION_METRICS_SQL = f"""
    SELECT run_id, model, count(*) AS n, auc, avg(((probability > 0.5)::INT = label)::INT) AS accuracy,
           avg({sql.log_loss("probability")}) AS log_loss
    FROM {sql.LABELLED_SCORES}
    JOIN ({sql.auc(sql.LABELLED_SCORES, "run_id, model", "probability")}) USING (run_id, model) GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1 for each run and model in the scoring log."""
    return metrics.class_report(
        _load_labelled_scores(spark, data_dir), loan.PROBLEM.label, by=RUN_MODEL_KEYS
    )


_PER_CLASS_METRICS = ("precision_score", "recall_score", "f1_score")

CLASSIFICATION_REPORT_SQL = f"""
    WITH confusion AS (
        SELECT run_id, model, class, count(*) FILTER (label = class) AS support,
               count(*) FILTER (predicted = class) AS claimed,
               count(*) FILTER (label = class AND predicted = class) AS hits, avg((label = predicted)::INT) AS accuracy
        FROM (SELECT *, (probability > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM {sql.LABELLED_SCORES})
        GROUP BY ALL),
    classes AS (
        SELECT run_id, model, class::VARCHAR AS entry, coalesce(hits / nullif(claimed, 0), 0) AS precision_score,
               coalesce(hits / nullif(support, 0), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
               support, accuracy
        FROM confusion)
    FROM classes
    UNION ALL
    SELECT run_id, model, 'macro', {sql.render_each("avg({c})", _PER_CLASS_METRICS)}, sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT run_id, model, 'weighted', {sql.render_each("sum({c} * support) / sum(support)", _PER_CLASS_METRICS)},
           sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY ALL
"""


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of each run and model to within 0.002, using fixed-size summaries."""
    auc_df = metrics.estimated_auc(
        _load_labelled_scores(spark, data_dir), loan.PROBLEM.label, by=RUN_MODEL_KEYS
    )
    return auc_df.withColumnsRenamed({"n_positive": "n_paid", "n_negative": "n_unpaid"})


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved fit's best round and stopping round under early stopping with a patience of 100."""
    return stopping_points(load(spark, data_dir, "learning_curves"))


EARLY_STOPPING_ROUNDS_SQL = """
    WITH losses AS (SELECT DISTINCT fit_id, round_no, valid_loss FROM learning_curves WHERE isfinite(valid_loss)),
    improving AS (
        SELECT *, max(round_no) OVER (PARTITION BY fit_id) AS last_round FROM losses
        QUALIFY valid_loss < coalesce(min(valid_loss) OVER (
            PARTITION BY fit_id ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf')),
    stalled AS (
        FROM improving
        QUALIFY count(*) OVER (PARTITION BY fit_id ORDER BY round_no RANGE BETWEEN 1 FOLLOWING AND 100 FOLLOWING) = 0)
    SELECT fit_id, min(round_no) AS best_round, arg_min(valid_loss, round_no) AS best_loss,
           least(last_round, best_round + 100) AS stop_round, last_round >= best_round + 100 AS stopped_early,
           min(valid_loss) AS lowest_loss
    FROM stalled GROUP BY fit_id, last_round
"""
