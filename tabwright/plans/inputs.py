"""Input tables for a prediction task, and the submission step shared by all training jobs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.functions.columns import union_with_key
from tabwright.problem import Problem
from tabwright.runtime import checkpoint
from tabwright.sources.reports import ReportWriter
from tabwright.sources.submission import on_template, write_submission
from tabwright.sources.tables import Source, read_table

TEMPLATE_SCHEMA = "id bigint"


@dataclass(frozen=True)
class Inputs:
    """Labelled training data, test data to score, and the template of ids that a submission must contain."""

    train: DataFrame
    test: DataFrame
    template: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        train: tuple[Source, str],
        test: tuple[Source, str],
        template: Source,
    ) -> Self:
        """Read and validate the input tables. ``train`` and ``test`` are ``(source, schema)`` pairs."""
        sources = [train, test, (template, TEMPLATE_SCHEMA)]
        return cls(*(read_table(spark, source, schema) for source, schema in sources))

    def submit(
        self, predictions_df: DataFrame, problem: Problem, writer: ReportWriter
    ) -> DataFrame:
        """Write the ``blend`` column as the submission and return the predictions, one row per template id."""
        submission_df = checkpoint(
            on_template(self.template, predictions_df, problem.id_col)
        )
        write_submission(
            submission_df.withColumn(problem.label, col("blend")), problem, writer
        )
        return submission_df


def union_splits(**splits: DataFrame) -> DataFrame:
    """Union the given DataFrames, recording each one's name in a ``split`` column."""
    return union_with_key(splits, "split")
