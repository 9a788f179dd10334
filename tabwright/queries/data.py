"""Schemas and loaders for the tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.features.base import Stage
from tabwright.functions.scores import is_probability
from tabwright.operators.alignment import (
    SCORING_LOG_SCHEMA,
    is_complete,
    pivot_scores_by_model,
    join_labels,
)
from tabwright.plans import exam, loan
from tabwright.plans.feature_tables import FeatureTables
from tabwright.plans.inputs import union_splits
from tabwright.runtime import TUNING_DEFAULTS, new_scratch_path, apply_default_settings
from tabwright.sources.deliveries import LINES_SCHEMA
from tabwright.sources.parameters import PARAMETER_SAVES_SCHEMA
from tabwright.sources.tables import read_table

SCHEMAS = {
    "exam_train": exam.TRAIN_SCHEMA,
    "exam_test": exam.TEST_SCHEMA,
    "exam_template": "id bigint, exam_score double",
    "loan_train": loan.TRAIN_SCHEMA,
    "loan_test": loan.TEST_SCHEMA,
    "loan_template": "id bigint, loan_paid_back double",
    "exam_predictions": "id bigint, fold int, birch double, oak double, pine double",
    "loan_scores": SCORING_LOG_SCHEMA,
    "feature_importances": "run_id bigint, model string, feature string, importance double, importance_std double",
    "learning_curves": "fit_id bigint, round_no int, train_loss double, valid_loss double",
    "parameter_files": PARAMETER_SAVES_SCHEMA,
    "exam_csv_lines": LINES_SCHEMA,
}

# Models with predictions saved by earlier runs, and the key column that identifies a run in the logs.
SAVED_MODELS = ("birch", "oak", "pine")
RUN_KEYS = ("run_id",)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its schema. Also applies the tuning defaults for any unset session configs."""
    apply_default_settings(spark, TUNING_DEFAULTS)
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    return output_dir or new_scratch_path(spark, purpose)


def transform_train_and_test(
    spark: SparkSession, data_dir: str, dataset: str, *stages: Stage
) -> DataFrame:
    """Fit the stages on the training set, then union the transformed train and test rows with a ``split`` column."""
    tables = FeatureTables.build(
        stages,
        load(spark, data_dir, f"{dataset}_train"),
        load(spark, data_dir, f"{dataset}_test"),
    )
    return union_splits(train=tables.train, test=tables.test).drop(
        exam.PROBLEM.label, loan.PROBLEM.label
    )


def load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved out-of-fold exam predictions, deduplicate them and join them to their finite labels."""
    log_df = load(spark, data_dir, "exam_predictions")
    return join_labels(
        log_df.distinct(), load(spark, data_dir, "exam_train"), exam.PROBLEM, log=log_df
    )


def labelled_scores(log_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Deduplicate the valid rows of the scoring log and join them to their loans' binary labels."""
    valid_df = log_df.filter(is_probability("probability")).drop("scored_at").distinct()
    return join_labels(valid_df, loans_df, loan.PROBLEM, log=log_df)


def complete_scores(log_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Pivot the scoring log to one row per run and labelled loan, keeping loans scored by every saved model."""
    complete_df = pivot_scores_by_model(log_df, [*RUN_KEYS, "id"], SAVED_MODELS).filter(
        is_complete(SAVED_MODELS)
    )
    return join_labels(complete_df, loans_df, loan.PROBLEM, log=log_df)
