"""Route columns to multiple encoders and select the preprocessed columns each model uses."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tabwright.features.base import FeatureEstimator, FittedStages
from tabwright.features.folds import FoldTrainingData
from tabwright.functions.columns import feature_name, is_categorical, is_numeric
from tabwright.runtime import map_concurrently

ENCODED_SUFFIX = "_encoded"

# A view is a predicate that selects which preprocessed columns a model uses as features.
type View = Callable[[StructField], bool]


def every_feature(field: StructField) -> bool:
    return is_numeric(field) or is_categorical(field)


def native_view(field: StructField) -> bool:
    """Select all features except encoded columns, for models with native categorical support."""
    return every_feature(field) and not feature_name(field).endswith(ENCODED_SUFFIX)


def numeric_view(field: StructField) -> bool:
    """Select numeric features only, for models that cannot handle raw categorical columns."""
    return is_numeric(field)


def make_block_view(*blocks: str) -> View:
    """Return a view that selects columns named ``{block}__{feature}`` for any of the given blocks."""
    prefixes = tuple(f"{block}__" for block in blocks)
    return lambda field: field.name.startswith(prefixes)


def get_view_columns(
    df: DataFrame, view: View, reserved_cols: Sequence[str]
) -> list[str]:
    """Return the view's columns in schema order, excluding ``reserved_cols`` such as the id and label."""
    return [
        field.name
        for field in df.schema
        if field.name not in reserved_cols and view(field)
    ]


@dataclass(eq=False)
class Router(FeatureEstimator):
    """Fit encoders concurrently. They may share input columns but must not depend on each other's output."""

    encoders: Sequence[FeatureEstimator]

    def learn(self, df: DataFrame) -> FittedStages:
        return FittedStages(
            map_concurrently(
                df.sparkSession, lambda encoder: encoder.fit(df), self.encoders
            )
        )

    def fit_folds(self, rows: FoldTrainingData) -> dict[int, FittedStages]:
        fitted = map_concurrently(
            rows.spark, lambda encoder: encoder.fit_folds(rows), self.encoders
        )
        return {
            fold: FittedStages([models_by_fold[fold] for models_by_fold in fitted])
            for fold in rows.folds
        }
