"""Exploratory data analysis (EDA) reports: summary tables for charting a training set."""

from pyspark.sql import DataFrame

from tabwright.functions.columns import (
    categorical_columns,
    numeric_columns,
    require_columns,
)
from tabwright.operators.distributions import (
    class_balance,
    class_rates,
    group_stats,
    histogram,
    range_counts,
    value_counts,
)
from tabwright.operators.outliers import box_stats
from tabwright.operators.profile import describe, preview, profile
from tabwright.problem import Problem
from tabwright.sources.reports import ReportWriter

FEATURE_HISTOGRAM_BINS = 50


def explore_regression(
    df: DataFrame, problem: Problem, group_col: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write and return reports on each column's distribution and the label distribution by ``group_col``."""
    require_columns(df, [problem.label, group_col])
    numeric_cols = numeric_columns(df, [problem.id_col])
    return ReportWriter(df.sparkSession, output_dir).build_csvs(
        {
            "range_counts": lambda: range_counts(df, numeric_cols),
            "outliers": lambda: box_stats(df, numeric_cols),
            "value_counts": lambda: value_counts(
                df, categorical_columns(df, problem.reserved)
            ),
            "label_by_group": lambda: group_stats(df, [group_col], problem.label),
            "label_histogram_by_group": lambda: histogram(
                df, [problem.label], [group_col]
            ),
        }
    )


def explore_classification(
    df: DataFrame, problem: Problem, output_dir: str
) -> dict[str, DataFrame]:
    """Write and return reports that profile the data and compare each feature between the two classes."""
    numeric_cols = numeric_columns(df, problem.reserved)
    labelled_df = problem.labelled(df)
    return ReportWriter(df.sparkSession, output_dir).build_csvs(
        {
            "box_stats_by_class": lambda: box_stats(
                labelled_df, numeric_cols, [problem.label]
            ),
            "box_stats": lambda: box_stats(df, numeric_cols),
            "categories": lambda: class_rates(
                df, categorical_columns(df, problem.reserved), problem.label
            ),
            "histograms": lambda: histogram(
                df, numeric_cols, n_bins=FEATURE_HISTOGRAM_BINS
            ),
            "numeric_summary": lambda: describe(
                df, numeric_columns(df, [problem.id_col])
            ),
            "profile": lambda: profile(df),
            "class_balance": lambda: class_balance(df, problem.label),
            "preview": lambda: preview(df, problem.id_col),
        }
    )
