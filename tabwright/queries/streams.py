"""Streaming jobs that run until all available input is processed. Rerun with the same ``output_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.models.settings import BoostedTrees
from tabwright.plans import exam, loan
from tabwright.plans.loan_scoring import (
    has_saved_model,
    train_and_save_model,
    score_stream,
)
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import (
    SAVED_MODELS,
    SCHEMAS,
    load,
    resolve_output_dir,
    table_path,
)
from tabwright.queries.files import EXAM_TYPES, PARSED_LINES
from tabwright.queries.training import DEFAULT_TREE_PARAMS
from tabwright.sources.reports import ReportWriter
from tabwright.streaming.blending import BlendTable
from tabwright.streaming.monitoring import DailyMetrics
from tabwright.streaming.scoring import ScoreTable
from tabwright.streaming.streams import read_stream
from tabwright.streaming.upserts import DeliveryUpsertTable


def _load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_csv_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered CSV records into the exam training table and return the result."""
    table = DeliveryUpsertTable(
        spark, resolve_output_dir(spark, output_dir, "upserts"), exam.TRAIN_SCHEMA
    )
    table.follow(
        _load_stream(spark, data_dir, "exam_csv_lines"),
        load(spark, data_dir, "exam_train"),
    ).awaitTermination()
    return table.read()


_DOUBLE_COLUMNS = [
    name for name, data_type in EXAM_TYPES.items() if data_type == "double"
]

UPSERTED_EXAMS_SQL = f"""
    WITH winners AS (
        FROM {PARSED_LINES} WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1)
    SELECT {sql.render_each("{c}", EXAM_TYPES)}, if(id IN (SELECT id FROM exam_train), 'updated', 'inserted') AS origin,
           exported_at
    FROM winners
    UNION ALL
    SELECT * REPLACE ({sql.render_each(sql.finite_or_null("{c}") + " AS {c}", _DOUBLE_COLUMNS)}), 'kept', NULL
    FROM exam_train ANTI JOIN winners USING (id)
"""


def stream_loan_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Predict the repayment probability of each incoming loan with a saved model, trained on the first run."""
    writer = ReportWriter(spark, resolve_output_dir(spark, output_dir, "scoring"))
    if not has_saved_model(writer):
        train_and_save_model(load(spark, data_dir, "loan_train"), writer, settings)
    score_stream(_load_stream(spark, data_dir, "loan_test"), writer).awaitTermination()
    return ScoreTable(spark, writer.path).read()


def stream_score_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the daily row count, invalid score count, accuracy and log loss for each model."""
    metrics = DailyMetrics(spark, resolve_output_dir(spark, output_dir, "monitoring"))
    scores_stream = _load_stream(spark, data_dir, "loan_scores")
    loans_df = load(spark, data_dir, "loan_train")
    metrics.follow(scores_stream, loans_df, loan.PROBLEM).awaitTermination()
    return metrics.read()


DAILY_METRICS_SQL = f"""
    SELECT scored_at::DATE AS score_date, model, count(*) AS n_rows, count(*) FILTER (NOT valid) AS n_invalid,
           count(label) FILTER (valid) AS n_labelled,
           avg(((probability > 0.5)::INT = label)::INT) FILTER (valid) AS accuracy,
           avg({sql.log_loss("probability")}) FILTER (valid) AS log_loss
    FROM (SELECT DISTINCT *, coalesce(probability BETWEEN 0 AND 1, false) AS valid FROM loan_scores)
    LEFT JOIN {sql.LABELLED_LOANS} USING (id) GROUP BY ALL
"""


def stream_blend_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean probability per run and loan once all three model scores have arrived."""
    blend_table = BlendTable(spark, resolve_output_dir(spark, output_dir, "blending"))
    blend_table.follow(
        _load_stream(spark, data_dir, "loan_scores"), SAVED_MODELS
    ).awaitTermination()
    return blend_table.read()


COMPLETED_BLENDS_SQL = f"""
    SELECT run_id, id, (birch + oak + pine) / 3 AS probability, (probability >= 0.5)::INT AS predicted, completed_at
    FROM {sql.PIVOTED_SCORES}
"""
