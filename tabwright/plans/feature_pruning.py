"""Feature selection job: drop redundant features until no high correlation or variance inflation (VIF) remains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright.features.base import Stage
from tabwright.functions.columns import numeric_columns
from tabwright.operators.collinearity import HIGH_VIF, STATUS_KEPT, FeatureMoments
from tabwright.operators.correlation import TIE_DECIMALS
from tabwright.plans.collinearity_audit import fill_missing_with_zero
from tabwright.plans.feature_tables import FeatureTables
from tabwright.problem import Problem
from tabwright.runtime import create_local_df, run_concurrently
from tabwright.sources.reports import ReportWriter

WEAK_CORRELATION_THRESHOLD = 0.1
DECISIONS_SCHEMA = (
    "feature string, place int, target_correlation double, status string, vif double"
)


def prune_features(
    train_df: DataFrame,
    test_df: DataFrame,
    problem: Problem,
    stages: Sequence[Stage],
    output_dir: str,
    max_correlation: float = 0.8,
    max_vif: float = HIGH_VIF,
) -> DataFrame:
    """Fit and apply the feature stages, then write ``train`` and ``test`` with only the selected numeric features.

    Features are evaluated in descending order of absolute label correlation, recorded as ``place``. The ``decisions``
    report, which is also returned, gives each feature's ``status`` and its ``vif`` among the kept features. Kept features
    with weak label correlation are listed in ``weak_features``. Selection takes a single scan of the training data.
    """
    spark = train_df.sparkSession
    tables = FeatureTables.build(stages, train_df, test_df)
    feature_cols = numeric_columns(tables.train, problem.reserved)
    moments, labelled_moments = FeatureMoments.without_and_with(
        fill_missing_with_zero(tables.train, feature_cols), feature_cols, problem.label
    )
    label_correlations = labelled_moments.correlations_with(problem.label)

    def sort_key(index: int) -> tuple:
        return (
            label_correlations[index] is None,
            -round(abs(label_correlations[index] or 0), TIE_DECIMALS),
            moments.features[index],
        )

    order = sorted(range(len(feature_cols)), key=sort_key)
    outcomes = dict(
        zip(order, moments.prune(order, max_correlation, max_vif), strict=True)
    )
    rows = [
        (moments.features[index], rank, label_correlations[index], *outcomes[index])
        for rank, index in enumerate(order, 1)
    ]
    decisions_df = create_local_df(spark, rows, DECISIONS_SCHEMA).coalesce(1)
    selected_cols = {
        feature_cols[index]
        for index, (status, _) in outcomes.items()
        if status == STATUS_KEPT
    }
    weak_features_df = decisions_df.filter(
        (col("status") == STATUS_KEPT)
        & (F.abs("target_correlation") < WEAK_CORRELATION_THRESHOLD)
    )
    run_concurrently(
        spark,
        lambda: tables.view(lambda field: field.name in selected_cols, problem).write(
            output_dir
        ),
        lambda: ReportWriter(spark, output_dir).write_csvs(
            {"decisions": decisions_df, "weak_features": weak_features_df}
        ),
    )
    return decisions_df
