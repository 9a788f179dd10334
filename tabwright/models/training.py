"""Fit feature stages and any number of models on one or more training sets at once."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tabwright.features.base import FittedStages, Stage, fit_stages
from tabwright.features.cleaning import MeanImputer
from tabwright.features.indexing import CategoryIndexer
from tabwright.features.persistence import Saveable
from tabwright.features.routing import Router, View, every_feature, get_view_columns
from tabwright.functions.columns import (
    CATEGORY_COUNT,
    column,
    columns,
    feature_name,
    numeric_columns,
)
from tabwright.functions.logistic import design_block
from tabwright.functions.scores import DECISION_THRESHOLD
from tabwright.functions.tree_growth import BoostingConfig, binned_block
from tabwright.models.boosting import (
    Booster,
    TreeModel,
    compute_bin_edges,
    fit_boosters,
)
from tabwright.models.linear import LinearModel, NewtonFit, fit_logistic_models
from tabwright.models.passes import TrainingMatrix, pack_into_batches
from tabwright.models.predictor import Predictor, feature_array, predictions
from tabwright.models.settings import BoostedTrees, Settings
from tabwright.operators.curves import DEFAULT_PATIENCE
from tabwright.problem import Problem
from tabwright.runtime import checkpoint, create_local_df

# Models with early stopping hold out one in this many training rows for validation.
VALIDATION_ONE_IN = 5
# Gradients are quantised to this many bits of the label range, leaving the other half of the mantissa for exact sums.
GRADIENT_BITS = 26

LEARNING_CURVE_SCHEMA = (
    "round_no int, train_loss double, valid_loss double, is_best boolean"
)


@dataclass(frozen=True)
class ModelSpec:
    """A model's hyperparameters, and the view that selects its features from the preprocessed columns."""

    settings: Settings
    view: View = every_feature

    def with_settings(self, **overrides) -> Self:
        return replace(self, settings=replace(self.settings, **overrides))


def override_boosting_settings(
    specs: Mapping[str, ModelSpec], **overrides
) -> dict[str, ModelSpec]:
    """Return all specs, with ``overrides`` applied to the boosted-tree ones."""
    boosted_specs = {
        name: spec
        for name, spec in specs.items()
        if isinstance(spec.settings, BoostedTrees)
    }
    return {
        **specs,
        **{
            name: spec.with_settings(**overrides)
            for name, spec in boosted_specs.items()
        },
    }


def raw_column_stages(
    df: DataFrame, problem: Problem, categorical_cols: Sequence[str] | None = None
) -> list[Stage]:
    """Build the minimal preprocessing for tree models. Categorical columns are inferred from the schema unless given."""
    numeric_cols = numeric_columns(df, [*problem.reserved, *(categorical_cols or ())])
    return [
        Router([MeanImputer(numeric_cols), CategoryIndexer(problem, categorical_cols)])
    ]


@dataclass(frozen=True)
class LabelSummary:
    n_rows: int
    total: float
    span: float

    @classmethod
    def of(cls, labelled_df: DataFrame, label_col: str) -> Self:
        label = column(label_col).cast("double")
        return cls(
            *labelled_df.agg(
                count("*"),
                *map(zeroifnull, [F.sum(label), F.max(label) - F.min(label)]),
            ).first()
        )

    @classmethod
    def of_packs(cls, batches_df: DataFrame) -> Self:
        aggregates = [F.sum("n_rows"), F.sum("total"), F.max("high") - F.min("low")]
        return cls(*batches_df.agg(*map(zeroifnull, aggregates)).first())

    @property
    def balancing_weight(self) -> float:
        """The positive-class weight that gives both classes the same total weight."""
        return (self.n_rows - self.total) / (self.total or 1)

    def leave_something_to_learn(self, problem: Problem) -> bool:
        return (
            0 < self.total < self.n_rows
            if problem.is_classification
            else self.n_rows > 1
        )

    def constant(self, problem: Problem) -> float:
        """Return the baseline prediction: the mean label, or a default if there are no rows."""
        default = DECISION_THRESHOLD if problem.is_classification else 0.0
        return self.total / self.n_rows if self.n_rows else default


def with_class_weights(df: DataFrame, problem: Problem) -> DataFrame:
    """Return the labelled rows with a ``weight`` column that balances the two classes."""
    labelled_df = problem.labelled(df)
    pos_weight = LabelSummary.of(labelled_df, problem.label).balancing_weight
    return labelled_df.withColumn(
        "weight", when(column(problem.label) == 1, pos_weight).otherwise(1.0)
    )


@dataclass(eq=False)
class TrainedPipeline(Saveable):
    """Fitted feature stages, and the models fitted on their output."""

    preparation: FittedStages
    predictors: list[Predictor]

    @property
    def pipeline(self) -> FittedStages:
        """The feature stages and predictors combined into a single pipeline that can be saved."""
        return FittedStages([*self.preparation.stages, *self.predictors])

    @property
    def outputs(self) -> list[str]:
        return [predictor.output for predictor in self.predictors]

    def only(self, index: int, output: str) -> Self:
        """Return a copy with only the predictor at ``index``, writing to the ``output`` column."""
        return replace(
            self, predictors=[replace(self.predictors[index], output=output)]
        )

    @property
    def groups(self) -> dict[str, list[Predictor]]:
        """Predictors grouped by input columns, keyed by the name of the feature array column added by ``with_values``."""
        groups = {}
        for predictor in self.predictors:
            groups.setdefault(tuple(predictor.inputs), []).append(predictor)
        return {
            f"__values_{index}": group for index, group in enumerate(groups.values())
        }

    def with_values(self, df: DataFrame) -> DataFrame:
        """Apply the feature stages to raw rows and add one feature array column per predictor group."""
        features_df = self.preparation.transform(df)
        return features_df.withColumns(
            {
                name: feature_array(features_df, group[0].inputs)
                for name, group in self.groups.items()
            }
        )

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score raw rows, returning ``keep_cols`` and one prediction column per model."""
        groups = self.groups
        scores = [
            predictions(group, col(name)).alias(name) for name, group in groups.items()
        ]
        output_exprs = {
            predictor.output: col(name)[index]
            for name, group in groups.items()
            for index, predictor in enumerate(group)
        }
        scored_df = self.with_values(df).select(*columns(keep_cols), *scores)
        return scored_df.select(
            *columns(keep_cols),
            *[output_exprs[output].alias(output) for output in self.outputs],
        )


class TrainingSet:
    """Preprocessed training data, checkpointed once with the features needed by every spec's view.

    Early stopping uses the raw labelled rows in ``validation_df`` if given, or else a holdout from the training rows.
    """

    def __init__(
        self,
        preparation: FittedStages,
        features_df: DataFrame,
        problem: Problem,
        specs: Iterable[ModelSpec],
        validation_df: DataFrame | None = None,
    ):
        self.preparation, self.problem, self._schema, specs = (
            preparation,
            problem,
            features_df.schema,
            list(specs),
        )
        self.inputs = {
            spec.view: get_view_columns(features_df, spec.view, problem.reserved)
            for spec in specs
        }
        if not all(self.inputs.values()):
            raise ValueError("a model needs at least one feature")
        self._slots = {
            name: index
            for index, name in enumerate(dict.fromkeys(chain(*self.inputs.values())))
        }
        if validation_df is None:
            is_validation = (
                pmod(xxhash64(column(problem.id_col)), lit(VALIDATION_ONE_IN)) == 0
            )
            self.rows = train_batches_df = checkpoint(
                self._stored(features_df, is_validation)
            )
        else:
            validation_batches_df = self._stored(
                preparation.transform(validation_df), lit(True)
            )
            self.rows = checkpoint(
                self._stored(features_df, lit(False)).union(validation_batches_df)
            )
            train_batches_df = self.rows.filter("n_watched = 0")
        self.labels = LabelSummary.of_packs(train_batches_df)
        self._n_stored = (
            self.labels if validation_df is None else LabelSummary.of_packs(self.rows)
        ).n_rows
        self.is_learnable = self.labels.leave_something_to_learn(problem)
        boosting_settings = [
            spec.settings
            for spec in specs
            if isinstance(spec.settings, BoostedTrees) and self.is_learnable
        ]
        self._edges = {
            max_bins: self._bin_edges(max_bins)
            for max_bins in {settings.max_bins for settings in boosting_settings}
        }
        has_both_splits_df = self.rows.selectExpr(
            "any(n_watched > 0) AND any(n_watched < n_rows)"
        )
        self.can_watch = (
            any(settings.patience for settings in boosting_settings)
            and has_both_splits_df.first()[0]
        )
        self._matrices = {}

    def _stored(self, features_df: DataFrame, is_validation: Column) -> DataFrame:
        assembled_df = features_df.select(
            xxhash64(column(self.problem.id_col), lit("key")).alias("key"),
            column(self.problem.label).cast("double").alias("label"),
            is_validation.alias("watched"),
            feature_array(features_df, list(self._slots)).alias("values"),
        )
        return pack_into_batches(assembled_df)

    def _n_categories(self, name: str) -> int:
        return self._schema[name].metadata.get(CATEGORY_COUNT, 0)

    def _bin_edges(self, max_bins: int) -> dict[str, list[float]]:
        """Compute bin edges: quantile bins for numeric features, and one bin per category for categorical ones."""
        numeric_exprs = {
            name: col("values")[index]
            for name, index in self._slots.items()
            if not self._n_categories(name)
        }
        category_edges = {
            name: [code - 0.5 for code in range(1, self._n_categories(name))]
            for name in self._slots
        }
        return category_edges | dict(
            zip(
                numeric_exprs,
                compute_bin_edges(self.rows, list(numeric_exprs.values()), max_bins),
                strict=True,
            )
        )

    def _matrix(self, view: View, max_bins: int | None) -> TrainingMatrix:
        """Return the view's training matrix, binned unless ``max_bins`` is None. Cached so that models share its blocks."""
        if (view, max_bins) not in self._matrices:
            feature_cols = self.inputs[view]
            values = expr(
                f"array({', '.join(f'values[{self._slots[name]}]' for name in feature_cols)})"
            )
            edges = max_bins and [self._edges[max_bins][name] for name in feature_cols]
            to_block = partial(binned_block, edges=edges) if max_bins else design_block
            view_df = self.rows.withColumn("values", values)
            self._matrices[view, max_bins] = TrainingMatrix(
                view_df, self._n_stored, len(feature_cols), to_block
            )
        return self._matrices[view, max_bins]

    def learner(self, spec: ModelSpec) -> Booster | NewtonFit:
        """Create an untrained learner for the spec."""
        settings = spec.settings
        feature_cols = self.inputs[spec.view]
        is_logistic = self.problem.is_classification
        categorical_indices = tuple(
            index
            for index, name in enumerate(feature_cols)
            if self._n_categories(name) > 1
        )
        quantisation_step = math.ldexp(
            1, math.frexp(self.labels.span)[1] - GRADIENT_BITS
        )
        pos_weight = (
            self.labels.balancing_weight
            if is_logistic and settings.balance_classes
            else 1.0
        )
        if is_logistic:
            base_margin = math.log(pos_weight / self.labels.balancing_weight)
        else:
            base_margin = (
                round(self.labels.constant(self.problem) / quantisation_step)
                * quantisation_step
            )
        if not isinstance(settings, BoostedTrees):
            if categorical_indices or not is_logistic:
                raise ValueError(
                    "a logistic model needs a 0/1 label, and categories encoded as numbers"
                )
            return NewtonFit(
                self._matrix(spec.view, None), settings, base_margin, pos_weight
            )
        edges = [self._edges[settings.max_bins][name] for name in feature_cols]
        bin_counts = tuple(len(feature_edges) + 1 for feature_edges in edges)
        use_validation = settings.patience > 0 and self.can_watch
        tree_params = {
            name: value
            for name, value in asdict(settings).items()
            if name in BoostingConfig._fields
        }
        config = BoostingConfig(
            is_logistic,
            base_margin,
            quantisation_step,
            pos_weight,
            use_validation,
            bin_counts,
            categorical_indices,
            **tree_params,
        )
        return Booster(
            self._matrix(spec.view, settings.max_bins),
            edges,
            config,
            settings.rounds,
            settings.patience,
        )

    def predictor(
        self, output: str, spec: ModelSpec, model: TreeModel | LinearModel | None
    ) -> Predictor:
        features = [feature_name(self._schema[name]) for name in self.inputs[spec.view]]
        return Predictor(
            self.inputs[spec.view],
            features,
            output,
            model,
            self.labels.constant(self.problem),
        )


def fit_models[K](
    train_sets: Mapping[K, TrainingSet],
    specs: Mapping[str, ModelSpec],
    progress_dir: str | None = None,
    on_finished: Callable[[dict[K, TrainedPipeline]], None] | None = None,
) -> dict[K, TrainedPipeline]:
    """Fit every model on every training set, sharing passes over the data. Output columns are named after the specs.

    If ``progress_dir`` is given, boosted models checkpoint their rounds there and resume from existing checkpoints.
    ``on_finished`` receives each model once, soon after it finishes on all sets, while others may still be training.
    The callback must persist anything it needs, because the final rounds of those models are not checkpointed.
    """
    trainable_keys = [
        key for key, train_set in train_sets.items() if train_set.is_learnable
    ]
    learners = {
        name: {key: train_sets[key].learner(spec) for key in trainable_keys}
        for name, spec in specs.items()
    }
    pending, reported = dict(learners), set()

    def build_pipeline(key: K, names: Iterable[str]) -> TrainedPipeline:
        train_set = train_sets[key]
        models = {
            name: learners[name][key].model() if key in trainable_keys else None
            for name in names
        }
        return TrainedPipeline(
            train_set.preparation,
            [
                train_set.predictor(name, specs[name], model)
                for name, model in models.items()
            ],
        )

    def report_finished() -> set[Booster | NewtonFit]:
        finished = [
            name
            for name, spec_learners in pending.items()
            if all(learner.is_done for learner in spec_learners.values())
        ]
        if on_finished and finished:
            on_finished({key: build_pipeline(key, finished) for key in train_sets})
            reported.update(*(pending.pop(name).values() for name in finished))
        return reported

    all_learners = [
        spec_learners[key]
        for key in trainable_keys
        for spec_learners in learners.values()
    ]
    fit_logistic_models(
        [learner for learner in all_learners if isinstance(learner, NewtonFit)],
        report_finished,
    )
    fit_boosters(
        [learner for learner in all_learners if isinstance(learner, Booster)],
        progress_dir,
        report_finished,
    )
    report_finished()
    return {key: build_pipeline(key, specs) for key in train_sets}


def train(
    labelled_df: DataFrame,
    problem: Problem,
    stages: Sequence[Stage],
    specs: Mapping[str, ModelSpec],
    progress_dir: str | None = None,
) -> TrainedPipeline:
    """Fit the feature stages and then every model on the same labelled rows."""
    train_set = TrainingSet(*fit_stages(stages, labelled_df), problem, specs.values())
    return fit_models({0: train_set}, specs, progress_dir)[0]


def train_with_early_stopping(
    labelled_df: DataFrame,
    validation_df: DataFrame,
    problem: Problem,
    stages: Sequence[Stage],
    spec: ModelSpec,
    max_rounds: int = 1000,
    patience: int = DEFAULT_PATIENCE,
    progress_dir: str | None = None,
) -> tuple[TrainedPipeline, DataFrame]:
    """Train boosted trees with early stopping on ``validation_df``. Return the best round's model and the learning curve.

    The model's output column is ``prediction``. The curve has ``round_no``, ``train_loss``, ``valid_loss``
    and ``is_best``, and is empty if the training data is degenerate or there are no validation rows. Passing the
    ``progress_dir`` of an earlier call resumes training, with the same result as a single uninterrupted fit.
    """
    specs = {"prediction": spec.with_settings(rounds=max_rounds, patience=patience)}
    train_set = TrainingSet(
        *fit_stages(stages, labelled_df), problem, specs.values(), validation_df
    )
    pipeline = TrainedPipeline(
        train_set.preparation, [train_set.predictor("prediction", spec, None)]
    )
    curve = []
    if train_set.can_watch:
        pipeline = fit_models({0: train_set}, specs, progress_dir)[0]
        model = pipeline.predictors[0].model
        curve = [
            (round_no, *losses, round_no == len(model.trees))
            for round_no, losses in enumerate(model.curve, 1)
        ]
    return pipeline, create_local_df(
        labelled_df.sparkSession, curve, LEARNING_CURVE_SCHEMA
    )
