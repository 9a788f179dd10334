"""Prediction problem definition: label column, task type and ID column."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from tabwright.functions.columns import column, require_columns
from tabwright.functions.numeric import finite
from tabwright.functions.scores import binary_label

DEFAULT_SEED = 42
SPLIT_COLUMNS = ("fold", "held_out")


class Task(StrEnum):
    REGRESSION = "regression"
    CLASSIFICATION = "classification"


@dataclass(frozen=True)
class Problem:
    label: str
    task: Task
    id_col: str = "id"

    @property
    def is_classification(self) -> bool:
        return self.task == Task.CLASSIFICATION

    @property
    def id_and_label(self) -> tuple[str, str]:
        return self.id_col, self.label

    @property
    def reserved(self) -> tuple[str, ...]:
        """The ID, label and split columns, which are never used as features."""
        return *self.id_and_label, *SPLIT_COLUMNS

    @property
    def stratify_by(self) -> str | None:
        """The column used to stratify folds and samples, if any."""
        return self.label if self.is_classification else None

    def labelled(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a valid label: a finite number for regression, or 0 or 1 for classification."""
        require_columns(df, [self.label])
        label = (
            binary_label(self.label) if self.is_classification else finite(self.label)
        )
        return df.filter(column(self.label).isNotNull() & label.isNotNull()).withColumn(
            self.label, label
        )
