"""Fit feature stages on the training data and write the train and test feature tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tabwright.features.base import FittedStages, Stage, fit_stages
from tabwright.features.routing import View, get_view_columns
from tabwright.functions.columns import column, columns, feature_name, is_categorical
from tabwright.problem import Problem
from tabwright.runtime import checkpoint, map_concurrently, create_local_df
from tabwright.sources.reports import ReportWriter


@dataclass(frozen=True)
class FeatureTables:
    """Train and test DataFrames with the same feature columns, and the ``fitted`` stages that produced them."""

    fitted: FittedStages
    train: DataFrame
    test: DataFrame

    @classmethod
    def build(
        cls, stages: Sequence[Stage], train_df: DataFrame, test_df: DataFrame
    ) -> Self:
        """Fit the stages on the training data only, to avoid leakage, and transform both splits."""
        fitted, train_features_df = fit_stages(stages, train_df)
        return cls(fitted, train_features_df, fitted.transform(test_df))

    @property
    def splits(self) -> dict[str, DataFrame]:
        return {"train": self.train, "test": self.test}

    def write(self, output_dir: str) -> Self:
        """Write the ``train`` and ``test`` tables and return a copy backed by the written data."""
        return replace(
            self,
            **ReportWriter(self.train.sparkSession, output_dir).write_tables(
                self.splits
            ),
        )

    def materialized(self) -> Self:
        """Return a checkpointed copy, so features that need a shuffle are not recomputed for each view."""
        train_df, test_df = map_concurrently(
            self.train.sparkSession, checkpoint, self.splits.values()
        )
        return replace(self, train=train_df, test=test_df)

    def view(self, view: View, problem: Problem) -> Self:
        """Select the id, the label (train only) and the view's features, in the same order for both splits."""
        feature_cols = columns(get_view_columns(self.train, view, problem.reserved))
        id_col, label_col = columns(problem.id_and_label)
        return replace(
            self,
            train=self.train.select(id_col, label_col, *feature_cols),
            test=self.test.select(id_col, *feature_cols),
        )

    def write_views(
        self, views: Mapping[str, View], problem: Problem, output_dir: str
    ) -> dict[str, Self]:
        """Write each view's train and test tables to a subdirectory named after it, and return the written tables."""

        def write_view(name: str) -> Self:
            return self.view(views[name], problem).write(f"{output_dir}/{name}")

        return dict(
            zip(
                views,
                map_concurrently(self.train.sparkSession, write_view, views),
                strict=True,
            )
        )

    def inventory(self, problem: Problem) -> DataFrame:
        """List each ``feature`` with its ``role`` and its non-null counts ``n_train`` and ``n_test``."""
        fields = [
            field for field in self.test.schema if field.name not in problem.reserved
        ]
        count_exprs = [count(column(field.name)) for field in fields]
        split_counts = map_concurrently(
            self.train.sparkSession,
            lambda df: df.agg(*count_exprs).first(),
            self.splits.values(),
        )
        rows = [
            (
                feature_name(field),
                "categorical" if is_categorical(field) else "numeric",
                n_train,
                n_test,
            )
            for field, n_train, n_test in zip(fields, *split_counts, strict=True)
        ]
        return create_local_df(
            self.train.sparkSession,
            rows,
            "feature string, role string, n_train bigint, n_test bigint",
        )
