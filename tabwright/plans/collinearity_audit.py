"""Collinearity audit: report redundant features and the features most correlated with the label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tabwright.features.base import Stage, fit_stages
from tabwright.features.routing import View
from tabwright.functions.columns import (
    column,
    feature_name,
    collection_literal,
    numeric_columns,
)
from tabwright.operators.collinearity import HIGH_VIF, FeatureMoments
from tabwright.operators.correlation import high_correlations
from tabwright.problem import Problem
from tabwright.sources.reports import ReportWriter

# Absolute correlation thresholds for counting feature pairs. Pairs below the lowest are not reported.
CORRELATION_BANDS = (0.7, 0.8, 0.9, 0.95)


def fill_missing_with_zero(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fill remaining nulls with zero, as the models do. An all-null feature is then treated as constant."""
    nullable_cols = [
        field.name
        for field in df.schema
        if field.nullable and field.name in feature_cols
    ]
    return df.withColumns({name: zeroifnull(column(name)) for name in nullable_cols})


def audit_collinearity(
    train_df: DataFrame,
    problem: Problem,
    stages: Sequence[Stage],
    views: Mapping[str, View],
    output_dir: str,
    bands: Sequence[float] = CORRELATION_BANDS,
    vif_threshold: float = HIGH_VIF,
) -> DataFrame:
    """Fit and apply the feature stages, write the reports, and return the highly correlated feature pairs.

    Each pair has its ``correlation``, the highest ``band`` it reaches, and an ``in_{view}_view`` flag per view.
    """
    spark = train_df.sparkSession
    _, features_df = fit_stages(stages, train_df)
    feature_cols = numeric_columns(features_df, problem.reserved)
    moments, labelled_moments = FeatureMoments.without_and_with(
        fill_missing_with_zero(features_df, feature_cols), feature_cols, problem.label
    )
    matrix_df = moments.matrix()

    abs_correlation = F.abs("correlation")
    pairs_df = high_correlations(matrix_df, min(bands)).withColumn(
        "band",
        array_max(F.filter(lit(list(bands)), lambda band: abs_correlation >= band)),
    )
    for name, view in views.items():
        view_features = collection_literal(
            [feature_name(field) for field in features_df.schema if view(field)],
            "array<string>",
        )
        pairs_df = pairs_df.withColumn(
            f"in_{name}_view",
            array_contains(view_features, col("feature_1"))
            & array_contains(view_features, col("feature_2")),
        )
    band_counts = [
        struct(
            lit(band).alias("threshold"),
            count_if(abs_correlation >= band).alias("n_pairs"),
        )
        for band in sorted(bands, reverse=True)
    ]
    has_high_vif = coalesce(col("vif") >= vif_threshold, col("level") == "high")

    # These reports have at most one row per feature pair, so each fits in a single sorted file.
    sorted_pairs_df = pairs_df.coalesce(1).sortWithinPartitions(
        abs_correlation.desc(), "feature_1", "feature_2"
    )
    ReportWriter(spark, output_dir).write_csvs(
        {
            "target_correlations": labelled_moments.most_correlated(
                problem.label
            ).coalesce(1),
            "correlation_matrix": matrix_df.coalesce(1),
            "pair_counts": pairs_df.agg(array(*band_counts).alias("counts")).select(
                inline("counts")
            ),
            "pairs": sorted_pairs_df,
            **{
                f"pairs_{name}_view": sorted_pairs_df.filter(f"in_{name}_view")
                for name in views
            },
            "variance_inflation": moments.variance_inflation()
            .withColumn("flagged", has_high_vif)
            .coalesce(1),
        }
    )
    return pairs_df
