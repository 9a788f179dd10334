"""Queries that blend saved model predictions and optimise the blend weights."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.scores import blend_predictions, predicted_class
from tabwright.operators.auc_weights import auc_weights
from tabwright.operators.blending import (
    inverse_loss_weights,
    model_correlations,
    rmse_weights,
)
from tabwright.operators.log_loss_weights import log_loss_weights
from tabwright.operators.metrics import classification_scores
from tabwright.operators.ordering import compute_range_boundaries
from tabwright.plans import exam, loan
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import (
    RUN_KEYS,
    SAVED_MODELS,
    complete_scores,
    load_labelled_predictions,
    load,
    resolve_output_dir,
)
from tabwright.sources.reports import ReportWriter

MIN_WEIGHTS = (0.0, 0.33)


def _load_complete_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_scores(
        load(spark, data_dir, "loan_scores"), load(spark, data_dir, "loan_train")
    )


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of model predictions per run. Highly correlated models gain least from blending."""
    return model_correlations(load(spark, data_dir, "loan_scores"), RUN_KEYS)


SCORE_CORRELATION_SQL = f"""
    SELECT run_id, model_1, model_2, count(*) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT run_id, id, model AS model_1, probability AS x FROM {sql.VALID_SCORES})
    JOIN (SELECT run_id, id, model AS model_2, probability AS y FROM {sql.VALID_SCORES}) USING (run_id, id)
    WHERE model_1 < model_2 GROUP BY ALL
"""


def average_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Write each loan's blended probability and predicted class, and return the metrics for each run.

    The blend is a simple mean unless ``weights`` is given.
    """
    label = loan.PROBLEM.label
    blends_df = _load_complete_scores(spark, data_dir).select(
        *RUN_KEYS,
        "id",
        label,
        blend_predictions(SAVED_MODELS, weights).alias("probability"),
    )
    writer = ReportWriter(spark, resolve_output_dir(spark, output_dir, "blend"))
    blends_df = writer.write_table(
        "blends",
        blends_df.withColumn(
            "predicted", predicted_class("probability", inclusive=True)
        ),
    )
    metrics_df = classification_scores(
        blends_df,
        label,
        by=RUN_KEYS,
        inclusive=True,
        cuts=compute_range_boundaries(blends_df, "probability"),
    )
    return metrics_df.selectExpr(
        *RUN_KEYS,
        "n",
        "n_predicted_positive AS n_predicted_paid",
        "accuracy",
        "auc",
        "log_loss",
    )


AVERAGE_BLEND_SQL = f"""
    WITH blends AS (
        SELECT run_id, label, (birch + oak + pine) / 3 AS p
        FROM {sql.PIVOTED_SCORES} JOIN {sql.LABELLED_LOANS} USING (id))
    SELECT run_id, count(*) AS n, count(*) FILTER (p >= 0.5) AS n_predicted_paid,
           avg(((p >= 0.5)::INT = label)::INT) AS accuracy, auc, avg({sql.log_loss("p")}) AS log_loss
    FROM blends JOIN ({sql.auc("blends", "run_id", "p")}) USING (run_id) GROUP BY ALL
"""


def blend_weights_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blend weights that minimise out-of-fold RMSE, for minimum weights of 0 and 0.33."""
    return rmse_weights(
        load_labelled_predictions(spark, data_dir),
        exam.PROBLEM.label,
        SAVED_MODELS,
        MIN_WEIGHTS,
    )


def blend_weights_inverse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each run's models by inverse log loss, computed on the loans scored by every model in the run."""
    log_df = load(spark, data_dir, "loan_scores")
    loans_df = load(spark, data_dir, "loan_train")
    return inverse_loss_weights(log_df, loans_df, loan.PROBLEM, RUN_KEYS)


INVERSE_LOSS_WEIGHTS_SQL = f"""
    SELECT *, 1 / (log_loss + 1e-10) / sum(1 / (log_loss + 1e-10)) OVER (PARTITION BY run_id) AS weight
    FROM (
        SELECT run_id, model, count(*) AS n, avg({sql.log_loss("probability")}) AS log_loss
        FROM (FROM {sql.LABELLED_SCORES}
              QUALIFY count(*) OVER (PARTITION BY run_id, id) = count(DISTINCT model) OVER (PARTITION BY run_id))
        GROUP BY ALL)
"""


def blend_weights_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blend weights that minimise each run's log loss, for minimum weights of 0 and 0.33."""
    return log_loss_weights(
        _load_complete_scores(spark, data_dir),
        loan.PROBLEM.label,
        SAVED_MODELS,
        RUN_KEYS,
        MIN_WEIGHTS,
    )


def blend_weights_auc(
    spark: SparkSession, data_dir: str, n_candidates: int = 3000
) -> DataFrame:
    """Find the blend weights with the highest exact AUC for each run, using a seeded random search."""
    return auc_weights(
        _load_complete_scores(spark, data_dir),
        loan.PROBLEM.label,
        SAVED_MODELS,
        RUN_KEYS,
        n_candidates,
    )
