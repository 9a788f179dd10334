"""Queries for reproducible holdout splits, cross-validation folds, samples and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright.features.cleaning import replace_non_finite_with_null
from tabwright.features.folds import compute_out_of_fold_stats
from tabwright.functions.columns import union_with_key
from tabwright.models.training import with_class_weights
from tabwright.operators.splits import (
    sample_rows,
    with_folds,
    with_holdout,
    with_stable_holdout,
)
from tabwright.plans import exam, loan
from tabwright.problem import DEFAULT_SEED
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import load
from tabwright.runtime import checkpoint
from tabwright.sources.deliveries import IS_OK, filter_data_lines, parse_lines

SAMPLE_SIZE = 5000


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loan ids, with exactly 20% randomly assigned to the holdout set."""
    return with_holdout(load(spark, data_dir, "loan_train").select("id"))


def growing_table_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a holdout split to the exam ids before and after ingesting all CSV deliveries.

    Each ``snapshot`` is split independently, and an exam gets the same assignment in both.
    """
    before_df = load(spark, data_dir, "exam_train").select("id")
    parsed_df = parse_lines(
        filter_data_lines(load(spark, data_dir, "exam_csv_lines")), exam.TRAIN_SCHEMA
    )
    after_df = before_df.union(
        checkpoint(parsed_df.select("id", "status")).filter(IS_OK).select("id")
    ).distinct()
    snapshots = {"before": before_df, "after": after_df}
    return union_with_key(
        {
            name: with_stable_holdout(ids_df, seed=seed)
            for name, ids_df in snapshots.items()
        },
        "snapshot",
    )


def out_of_fold_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fold of the saved run, compute vocabularies, counts and means from the exams outside that fold."""
    folds_df = (
        load(spark, data_dir, "exam_predictions")
        .groupBy("id")
        .agg(F.min("fold").alias("fold"))
    )
    exams_df = load(spark, data_dir, "exam_train").join(folds_df, "id", "left")
    return compute_out_of_fold_stats(exams_df, exam.CATEGORICAL_COLS, exam.NUMERIC_COLS)


_FIT_CATEGORIES_TEMPLATE = (
    "SELECT '{c}' AS column_name, coalesce({c}, 'nan') AS category, * FROM fitting"
)

OUT_OF_FOLD_STATISTICS_SQL = f"""
    WITH folds AS (SELECT id, min(fold) AS own FROM exam_predictions SEMI JOIN exam_train USING (id) GROUP BY id),
    exams AS (FROM exam_train LEFT JOIN folds USING (id)),
    fitting AS (FROM (SELECT DISTINCT own AS fold FROM folds) JOIN exams ON own IS DISTINCT FROM fold),
    groups AS (
        SELECT fold, column_name, category, count(*) AS n,
               {sql.render_each(f"avg({sql.finite_or_null('{c}')}) AS {{c}}_mean", exam.NUMERIC_COLS)}
        FROM ({sql.union(_FIT_CATEGORIES_TEMPLATE, exam.CATEGORICAL_COLS)} UNION ALL SELECT '*', '*', * FROM fitting)
        GROUP BY ALL)
    SELECT fold, column_name, category,
           if(column_name = '*', NULL, row_number() OVER in_order - 1)::INT AS slot, n, COLUMNS('_mean$')
    FROM groups WINDOW in_order AS (PARTITION BY fold, column_name ORDER BY category = 'nan', category)
"""


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each exam to one of five equal-sized folds."""
    return with_folds(load(spark, data_dir, "exam_train").select("id"))


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each labelled loan to one of five folds, stratified by label."""
    loans_df = loan.PROBLEM.labelled(load(spark, data_dir, "loan_train")).select(
        "id", col(loan.PROBLEM.label).alias("label")
    )
    return with_folds(loans_df, stratify_by="label")


def sample_exact(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a random sample of exactly ``size`` exams, drawn from the whole table."""
    return replace_non_finite_with_null(
        sample_rows(load(spark, data_dir, "exam_train"), size)
    )


def sample_stratified(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a random sample of exactly ``size`` labelled loans, stratified by label."""
    label_col = loan.PROBLEM.label
    sample_df = sample_rows(
        loan.PROBLEM.labelled(load(spark, data_dir, "loan_train")),
        size,
        stratify_by=label_col,
    )
    return replace_non_finite_with_null(sample_df).withColumn(
        label_col, col(label_col).cast("double")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled loan's class weight, so that repaid and unpaid loans have equal total weight."""
    weighted_df = with_class_weights(load(spark, data_dir, "loan_train"), loan.PROBLEM)
    return weighted_df.select("id", col(loan.PROBLEM.label).alias("label"), "weight")


CLASS_WEIGHTS_SQL = f"""
    SELECT id, label, if(label = 0, 1, sum(1 - label) OVER () / sum(label) OVER ()) AS weight FROM {sql.LABELLED_LOANS}
"""
