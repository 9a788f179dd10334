"""Pipeline stage that applies a fitted model to named feature columns and adds a prediction column."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import DoubleType, FloatType, StructField

from tabwright.features.base import FeatureTransformer
from tabwright.functions.columns import quoted, require_columns
from tabwright.models.boosting import TreeModel
from tabwright.models.linear import LinearModel


def feature_array(df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Assemble the columns into an array of doubles. Models need finite inputs, so null, NaN and infinity become 0."""
    require_columns(df, feature_cols)
    fields = {field.name: field for field in df.schema}

    def build_feature_sql(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, DoubleType | FloatType):
            return f"IF(abs({name}) < double('inf'), {name}, 0D)"
        return f"coalesce(double({name}), 0D)" if field.nullable else f"double({name})"

    return expr(
        f"array({', '.join(build_feature_sql(fields[name]) for name in feature_cols)})"
    )


@dataclass(eq=False)
class Predictor(FeatureTransformer):
    """Adds the ``output`` column: the predicted value, or the probability of class 1.

    ``inputs`` are the feature columns and ``features`` are their display names in reports. If the training data
    is degenerate (for example, it has a single class), ``model`` is None and ``constant`` is predicted instead.
    """

    inputs: Sequence[str]
    features: Sequence[str]
    output: str
    model: TreeModel | LinearModel | None
    constant: float

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.score(df, feature_array(df, self.inputs))

    def score(self, df: DataFrame, feature_values: Column) -> DataFrame:
        """Add the prediction column, computed from an array column of feature values."""
        return df.withColumn(self.output, predictions([self], feature_values)[0])

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores a feature matrix and can run on executors without this package installed."""
        constant = float(self.constant)
        return (
            self.model.scorer()
            if self.model
            else lambda matrix: np.full(len(matrix), constant)
        )

    def split_gains(self) -> list[float]:
        """Return each feature's fraction of the total split gain, or all zeros if the model has no splits."""
        gains = self.model.influences() if self.model else np.zeros(len(self.inputs))
        return (gains / (gains.sum() or 1)).tolist()

    def used_slots(self) -> list[int]:
        """Return the indices of the input features that can affect a prediction."""
        return np.flatnonzero(self.model.influences()).tolist() if self.model else []


def predictions(predictors: Sequence[Predictor], feature_values: Column) -> Column:
    """Return an array with one prediction per model, for models with the same inputs. Null rows skip scoring and stay null."""
    scorers = [predictor.scorer() for predictor in predictors]
    n_features = len(predictors[0].inputs)

    @arrow_udf("array<double>")
    def predict(rows: pa.Array) -> pa.Array:
        matrix = rows.flatten().to_numpy().reshape(-1, n_features)
        scores = np.column_stack([score(matrix) for score in scorers])
        offsets = rows.is_valid().to_numpy(zero_copy_only=False).cumsum() * len(scorers)
        return pa.ListArray.from_arrays(
            np.append(0, offsets).astype(np.int32), scores.ravel(), mask=rows.is_null()
        )

    return predict(feature_values)
