"""Base classes for feature estimators and transformers.

Stages are both dataclasses and standard ``pyspark.ml`` stages. A transformer stores all of its state in its fields.
"""

from abc import abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from tabwright.features.folds import FoldTrainingData, SharedFoldRows
from tabwright.features.persistence import Saveable
from tabwright.functions.columns import require_choice, require_columns
from tabwright.runtime import map_concurrently


@dataclass(eq=False)
class _InputColumnsMixin:
    """Handles missing input columns per ``on_missing``: ``"raise"`` an error or ``"skip"`` the dependent features."""

    on_missing: str = field(default="raise", kw_only=True)

    def __post_init__(self):
        super().__init__()
        require_choice("on_missing option", self.on_missing, ("raise", "skip"))

    def usable(self, df: DataFrame, columns: Iterable[str]) -> list[str]:
        columns = list(columns)
        if self.on_missing == "raise":
            require_columns(df, columns)
        return [name for name in columns if name in df.columns]


@dataclass(eq=False)
class FeatureTransformer(_InputColumnsMixin, Transformer, Saveable):
    def transform_training(self, df: DataFrame) -> DataFrame:
        """Transform the data this stage was fitted on. Differs from ``transform`` only to prevent target leakage."""
        return self.transform(df)

    def is_row_wise(self) -> bool:
        """Return whether ``transform_training`` processes each row independently of all other rows."""
        return True


@dataclass(eq=False)
class FeatureEstimator(_InputColumnsMixin, Estimator):
    @abstractmethod
    def learn(self, df: DataFrame) -> FeatureTransformer:
        """Return a transformer fitted on the training data."""

    def _fit(self, df: DataFrame) -> FeatureTransformer:
        return replace(self.learn(df), on_missing=self.on_missing)

    def fit_transform(self, df: DataFrame) -> DataFrame:
        """Fit on ``df``, then transform it."""
        return self.fit(df).transform_training(df)

    def fit_folds(self, fold_data: FoldTrainingData) -> dict[int, FeatureTransformer]:
        """Fit one transformer per fold, holding out that fold's rows."""
        return dict(
            map_concurrently(
                fold_data.spark,
                lambda fold: (fold, self.fit(fold_data.own(fold))),
                fold_data.folds,
            )
        )


@dataclass(eq=False)
class MergeableEstimator(FeatureEstimator):
    """An estimator that fits any number of folds with the same number of scans as a single fit."""

    @abstractmethod
    def inputs(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` to fit on. If there are none, fitting must not require any rows."""

    @abstractmethod
    def learn_folds(self, fold_data: SharedFoldRows) -> dict[int, FeatureTransformer]:
        """Return the equivalent of ``learn`` on each fold's training rows. The data has only the ``inputs`` columns."""

    def fit_folds(self, fold_data: FoldTrainingData) -> dict[int, FeatureTransformer]:
        train_dfs = {fold: fold_data.own(fold) for fold in fold_data.folds}
        columns, *other_fold_columns = (
            list(dict.fromkeys(self.inputs(train_df)))
            for train_df in train_dfs.values()
        )
        if any(other != columns for other in other_fold_columns):
            return super().fit_folds(fold_data)
        if not columns:
            return {fold: self.fit(train_df) for fold, train_df in train_dfs.items()}
        models = self.learn_folds(fold_data.shared(columns))
        return {
            fold: replace(model, on_missing=self.on_missing)
            for fold, model in models.items()
        }


type Stage = FeatureEstimator | FeatureTransformer


@dataclass(eq=False)
class FittedStages(FeatureTransformer):
    """A pipeline of fitted transformers, applied in order."""

    stages: list[FeatureTransformer]

    def _transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df

    def transform_training(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform_training(df)
        return df

    def is_row_wise(self) -> bool:
        return all(stage.is_row_wise() for stage in self.stages)

    def find[T](self, stage_type: type[T]) -> T | None:
        """Return the first stage of the given type, searching nested pipelines recursively."""
        candidates = (
            stage.find(stage_type) if isinstance(stage, FittedStages) else stage
            for stage in self.stages
        )
        return next(
            (stage for stage in candidates if isinstance(stage, stage_type)), None
        )


def fit_stages(
    stages: Sequence[Stage], train_df: DataFrame
) -> tuple[FittedStages, DataFrame]:
    """Fit the stages in order and return the fitted pipeline and the transformed training data."""
    fitted = []
    for stage in stages:
        fitted.append(stage.fit(train_df) if isinstance(stage, Estimator) else stage)
        train_df = fitted[-1].transform_training(train_df)
    return FittedStages(fitted), train_df


def fit_stages_per_fold(
    stages: Sequence[Stage], df: DataFrame, folds: Sequence[int]
) -> dict[int, tuple[FittedStages, DataFrame]]:
    """Return the equivalent of ``fit_stages`` with each ``fold`` held out in turn, sharing scans across folds."""
    fold_data = FoldTrainingData(df, folds)
    fitted = []
    for stage in stages:
        fitted.append(
            stage.fit_folds(fold_data)
            if isinstance(stage, Estimator)
            else dict.fromkeys(folds, stage)
        )
        transforms = {
            fold: model.transform_training for fold, model in fitted[-1].items()
        }
        fold_data.advance(
            transforms, all(model.is_row_wise() for model in fitted[-1].values())
        )
    train_dfs = zip(
        folds, map_concurrently(df.sparkSession, fold_data.own, folds), strict=True
    )
    return {
        fold: (FittedStages([stage[fold] for stage in fitted]), train_df)
        for fold, train_df in train_dfs
    }
