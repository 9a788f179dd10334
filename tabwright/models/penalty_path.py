"""Logistic regression regularisation path, with each penalty cross-validated and also fitted on the full dataset."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at

from tabwright.features.base import Stage
from tabwright.features.routing import View, every_feature
from tabwright.functions.columns import collection_literal
from tabwright.models.search import Trials
from tabwright.models.settings import Logistic
from tabwright.models.training import ModelSpec, TrainedPipeline, fit_models
from tabwright.models.validation import CrossValidation, folded, training_sets
from tabwright.problem import DEFAULT_SEED, Problem

INVERSE_PENALTIES = tuple(np.geomspace(0.001, 10, 50).tolist())
_NO_FOLD = 0


@dataclass(frozen=True)
class RegularisationPath:
    """Cross-validation AUCs (``trials``) and full-dataset models (``fitted``) for each penalty, in the same order."""

    trials: Trials
    fitted: TrainedPipeline

    def best(self, output: str = "probability") -> TrainedPipeline:
        """Return the full-dataset model with the highest mean AUC, or the first model if no AUC is defined."""
        return self.fitted.only(self.trials.best_index, output)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``step``, with the full-dataset ``objective``, the AUCs and ``is_best``."""
        objectives = [
            predictor.model and predictor.model.objective
            for predictor in self.fitted.predictors
        ]
        steps_df = self.trials.table(spark, "inverse_penalty double").withColumnRenamed(
            "trial", "step"
        )
        objective = element_at(
            collection_literal(objectives, "array<double>"), col("step")
        ).alias("objective")
        steps_df = steps_df.withColumn(
            "is_best", col("is_best") & col("mean_auc").isNotNull()
        )
        return steps_df.select(*steps_df.columns[:2], objective, *steps_df.columns[2:])


def fit_regularisation_path(
    labelled_df: DataFrame,
    problem: Problem,
    stages: Sequence[Stage],
    view: View = every_feature,
    inverse_penalties: Sequence[float] = INVERSE_PENALTIES,
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> RegularisationPath:
    """Cross-validate each penalty and fit it on the full dataset. All fits share about ten passes over the data.

    A fold has no AUC if either its validation split or its training split is missing a class.
    """
    specs = {
        f"step_{step}": ModelSpec(Logistic(value), view)
        for step, value in enumerate(inverse_penalties, 1)
    }
    folds_df = folded(labelled_df, problem, n_folds, seed)
    train_sets = training_sets(
        folds_df, problem, stages, specs.values(), range(_NO_FOLD, n_folds + 1)
    )
    pipelines = fit_models(train_sets, specs)
    full_data_pipeline = pipelines.pop(_NO_FOLD)
    scores = [
        [
            auc if train_sets[fold].is_learnable else None
            for fold, auc in zip(pipelines, aucs, strict=True)
        ]
        for aucs in CrossValidation(problem, folds_df, pipelines)
        .selection_scores()
        .values()
    ]
    return RegularisationPath(
        Trials(problem, list(specs.values()), scores), full_data_pipeline
    )
