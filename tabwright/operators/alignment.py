"""Align predictions with each other and with their labels, always by key rather than by row position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, when

from tabwright.functions.columns import column, columns, quoted
from tabwright.functions.scores import is_probability, probability
from tabwright.operators.joins import LookupTable
from tabwright.problem import Problem

SCORING_LOG_SCHEMA = "run_id bigint, model string, id bigint, probability double, scored_at timestamp_ntz"


def join_labels(
    predictions_df: DataFrame,
    source_df: DataFrame,
    problem: Problem,
    how: str = "inner",
    log: DataFrame | None = None,
) -> DataFrame:
    """Join valid labels from ``source_df`` on non-null ids. With ``how="left"``, unmatched predictions are kept.

    Predictions for a hot id are spread across many tasks to avoid skew. If the ``log`` that the predictions
    derive from is given, hot ids are detected there, which avoids computing the predictions twice.
    """
    labels_df = problem.labelled(
        source_df.select(*columns(problem.id_and_label))
    ).filter(column(problem.id_col).isNotNull())
    return LookupTable.in_place(labels_df).attach(
        predictions_df, [problem.id_col], how, row_keys=log
    )


def model_score(model: str) -> Column:
    """Return an aggregate over a scoring log that gives the model's highest valid probability, aliased to its name."""
    return F.max(when(col("model") == model, probability("probability"))).alias(model)


def pivot_scores_by_model(
    log: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Pivot a log of ``model`` and ``probability`` into one row per key and one column per model.

    Duplicate log rows are reduced to the highest score. Scores that are missing or outside [0, 1] become null.
    """
    return log.groupBy(*columns(keys)).agg(*map(model_score, models))


def is_complete(cols: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in cols))


def missing_value_report(
    aligned_df: DataFrame,
    group_cols: Sequence[str],
    cols: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Count rows, incomplete rows and nulls per column for each group. With ``strict``, raise on any null."""
    report_df = aligned_df.groupBy(*columns(group_cols)).agg(
        count("*").alias("n_rows"),
        count_if(~is_complete(cols)).alias("n_incomplete"),
        *[count_if(column(name).isNull()).alias(f"n_missing_{name}") for name in cols],
    )
    if strict and (
        worst_group := report_df.filter("n_incomplete > 0")
        .orderBy(desc("n_incomplete"))
        .first()
    ):
        raise ValueError(
            f"predictions have gaps, most of all in {worst_group.asDict()}"
        )
    return report_df


def valid_scores(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a scoring log to the highest ``probability`` per key and ``model``, ignoring values outside [0, 1]."""
    valid_df = log.filter(is_probability("probability"))
    return valid_df.groupBy(*columns(keys), "model").agg(
        F.max("probability").alias("probability")
    )
