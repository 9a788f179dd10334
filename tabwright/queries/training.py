"""Queries that train, tune and explain models on the exam and loan tables.

These queries train on the full data. Round and trial counts are configurable because each boosting round runs a
Spark job, so on small tables the runtime depends on the number of rounds rather than the number of rows.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabwright.features.base import Stage
from tabwright.functions.scores import predicted_class
from tabwright.models.ensemble import fold_mean
from tabwright.models.explain import (
    across_folds,
    shuffle_importance,
    split_gain_importance,
)
from tabwright.models.penalty_path import INVERSE_PENALTIES, fit_regularisation_path
from tabwright.models.search import Integer, SearchInterrupted, Tuning
from tabwright.models.settings import EARLY_STOPPING_SETTINGS, BoostedTrees, Logistic
from tabwright.models.training import (
    ModelSpec,
    raw_column_stages,
    override_boosting_settings,
    train,
    train_with_early_stopping,
)
from tabwright.models.validation import CrossValidation, cross_validate
from tabwright.operators.metrics import (
    classification_scores,
    fold_scores,
    regression_scores,
)
from tabwright.operators.splits import with_holdout
from tabwright.plans import (
    exam,
    exam_ensemble,
    exam_retraining,
    exam_training,
    exam_tuning,
    loan,
    loan_selection,
    loan_sparse,
    loan_training,
    loan_validation,
)
from tabwright.plans.importance_report import write_importances
from tabwright.plans.inputs import Inputs, union_splits
from tabwright.plans.model_choice import Experiment
from tabwright.problem import Problem
from tabwright.queries.data import load, resolve_output_dir
from tabwright.queries.files import delivered_lines
from tabwright.runtime import checkpoint
from tabwright.sources.deliveries import IS_OK, parse_lines
from tabwright.sources.reports import ReportWriter

DEFAULT_TREE_PARAMS = BoostedTrees(rounds=40, max_depth=5, learning_rate=0.2)
# Boosting rounds for every trial of a hyperparameter search, and therefore also for the best model.
SEARCH_ROUNDS = 100


def _load_inputs(spark: SparkSession, data_dir: str, dataset: str) -> Inputs:
    return Inputs(
        *(
            load(spark, data_dir, f"{dataset}_{table}")
            for table in ("train", "test", "template")
        )
    )


def exam_train_and_submit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = EARLY_STOPPING_SETTINGS.rounds,
) -> DataFrame:
    """Run the end-to-end regression job and return the predictions of three models and their blend.

    Each model uses early stopping and trains for at most ``rounds`` rounds.
    """
    inputs = _load_inputs(spark, data_dir, "exam")
    job_dir = resolve_output_dir(spark, output_dir, "exam-training")
    return exam_training.train_and_submit(
        inputs,
        job_dir,
        models=override_boosting_settings(exam_training.MODELS, rounds=rounds),
    )


def exam_ensemble_save_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = EARLY_STOPPING_SETTINGS.rounds,
) -> DataFrame:
    """Run the end-to-end scoring job: train, save and reload the fold models, then score each valid delivered line."""
    job_dir = resolve_output_dir(spark, output_dir, "ensemble")
    models = override_boosting_settings(exam_training.MODELS, rounds=rounds)
    exam_ensemble.train_and_save(
        load(spark, data_dir, "exam_train"), job_dir, models=models
    )
    parsed_df = checkpoint(
        parse_lines(delivered_lines(spark, data_dir), exam.TRAIN_SCHEMA).drop(
            "raw_line"
        )
    )
    exams_df = parsed_df.filter(IS_OK).withColumnRenamed(exam.PROBLEM.label, "actual")
    scored_df = exam_ensemble.score(
        spark,
        exams_df,
        job_dir,
        job_dir,
        carry="file_id bigint, line_no int, actual double",
    )
    leading_cols = ["file_id", "line_no", "model_no", "id", "actual"]
    return scored_df.select(*leading_cols, *scored_df.drop(*leading_cols).columns)


def exam_tune_and_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning: Tuning = Tuning(n_trials=12),
    searched_rounds: Integer = Integer(50, 200),
    fixed_rounds: int = SEARCH_ROUNDS,
) -> DataFrame:
    """Run the end-to-end tuning job, interrupt it after half of its trials, and resume it.

    Returns every trial, with a flag for those reused from the interrupted run.
    """
    exams_df = load(spark, data_dir, "exam_train")
    job_dir = resolve_output_dir(spark, output_dir, "tuning")
    rounds_kwargs = {"searched_rounds": searched_rounds, "fixed_rounds": fixed_rounds}
    with suppress(SearchInterrupted):
        exam_tuning.tune_models(
            exams_df,
            job_dir,
            tuning=replace(tuning, budget=3 * tuning.n_trials // 2),
            **rounds_kwargs,
        )
    params_schema = "rounds int, max_depth int, learning_rate double, row_fraction double, feature_fraction double"
    trial_dfs = [
        trials.table(spark, params_schema).withColumns(
            {"model_no": lit(model_no), "reused": col("trial").isin(trials.reused)}
        )
        for model_no, trials in enumerate(
            exam_tuning.tune_models(
                exams_df, job_dir, tuning=tuning, **rounds_kwargs
            ).values(),
            1,
        )
    ]
    fraction_exprs = [
        f"IF(model_no > 1, {name}, NULL) AS {name}"
        for name in ("row_fraction", "feature_fraction")
    ]
    return reduce(DataFrame.union, trial_dfs).selectExpr(
        "model_no",
        "trial",
        "rounds",
        "max_depth",
        "learning_rate",
        *fraction_exprs,
        "mean_mse",
        "reused",
        "is_best",
    )


def loan_train_and_submit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = DEFAULT_TREE_PARAMS.rounds,
) -> DataFrame:
    """Run the end-to-end classification job and return repayment probabilities from three models and their blend."""
    inputs = _load_inputs(spark, data_dir, "loan")
    job_dir = resolve_output_dir(spark, output_dir, "loan-training")
    models = override_boosting_settings(
        loan_training.MODELS,
        rounds=rounds,
        learning_rate=DEFAULT_TREE_PARAMS.learning_rate,
    )
    return loan_training.train_and_submit(inputs, job_dir, models=models)


def loan_cross_validate_and_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rounds: int = EARLY_STOPPING_SETTINGS.rounds,
) -> DataFrame:
    """Run the end-to-end cross-validation job: train three early-stopped classifiers and blend them to maximise AUC."""
    inputs = _load_inputs(spark, data_dir, "loan")
    job_dir = resolve_output_dir(spark, output_dir, "loan-validation")
    models = override_boosting_settings(loan_validation.MODELS, rounds=max_rounds)
    return loan_validation.cross_validate_and_submit(inputs, job_dir, models=models)


def exam_retrain_from_parameter_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = "exam-nightly",
) -> DataFrame:
    """Run the end-to-end retraining job and return out-of-fold predictions for each model saved in the experiment."""
    exams_df = load(spark, data_dir, "exam_train")
    saves_df = load(spark, data_dir, "parameter_files")
    return exam_retraining.retrain(
        exams_df,
        experiment,
        resolve_output_dir(spark, output_dir, "retraining"),
        saves=saves_df,
    )


def loan_select_and_submit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = SEARCH_ROUNDS,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Run the end-to-end model selection job, tuning one logistic and two boosted models.

    Returns each model's probabilities and their mean.
    """
    inputs = _load_inputs(spark, data_dir, "loan")
    job_dir = resolve_output_dir(spark, output_dir, "loan-selection")
    models = override_boosting_settings(loan_selection.MODELS, rounds=rounds)
    return loan_selection.select_and_submit(
        inputs, job_dir, models=models, tuning=tuning
    )


def _predict_with_holdout(
    df: DataFrame,
    problem: Problem,
    stages: Sequence[Stage],
    output_col: str,
    spec: ModelSpec,
) -> DataFrame:
    """Train a model with 20% of the labelled rows held out, then score all labelled rows."""
    labelled_df = with_holdout(problem.labelled(df))
    model = train(
        labelled_df.filter("NOT held_out"), problem, stages, {output_col: spec}
    )
    return checkpoint(
        model.predict(labelled_df, [problem.id_col, "held_out", problem.label])
    )


def boosted_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Predict exam scores with boosted trees on numerically encoded columns, and write the holdout metrics."""
    problem = exam.PROBLEM
    spec = ModelSpec(settings, exam.VIEWS["numeric"])
    scored_df = _predict_with_holdout(
        load(spark, data_dir, "exam_train"),
        problem,
        exam.plain_stages(),
        "prediction",
        spec,
    )
    writer = ReportWriter(spark, resolve_output_dir(spark, output_dir, "regression"))
    writer.write_csv(
        "holdout_scores",
        regression_scores(scored_df.filter("held_out"), problem.label, ["prediction"]),
    )
    return scored_df.withColumnRenamed(problem.label, "actual")


def boosted_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Predict repayment probabilities with class-weighted boosted trees, and write the holdout metrics."""
    problem = loan.PROBLEM
    spec = ModelSpec(replace(settings, balance_classes=True))
    loans_df = load(spark, data_dir, "loan_train")
    scored_df = _predict_with_holdout(
        loans_df, problem, raw_column_stages(loans_df, problem), "probability", spec
    )
    writer = ReportWriter(
        spark, resolve_output_dir(spark, output_dir, "classification")
    )
    writer.write_csv(
        "holdout_scores",
        classification_scores(scored_df.filter("held_out"), problem.label),
    )
    return scored_df.withColumnRenamed(problem.label, "label").withColumn(
        "predicted", predicted_class("probability")
    )


def boosted_native_categories(
    spark: SparkSession, data_dir: str, settings: BoostedTrees = DEFAULT_TREE_PARAMS
) -> DataFrame:
    """Predict train and test exam scores with trees that use native categorical splits on the raw string columns."""
    problem = exam.PROBLEM
    exams_df = load(spark, data_dir, "exam_train")
    labelled_df = with_holdout(problem.labelled(exams_df))
    stages = raw_column_stages(exams_df, problem)
    specs = {"prediction": ModelSpec(settings)}
    model = train(labelled_df.filter("NOT held_out"), problem, stages, specs)
    test_df = load(spark, data_dir, "exam_test").withColumn("held_out", lit(False))
    scored_df = model.predict(
        union_splits(train=labelled_df, test=test_df),
        ["split", "id", "held_out", problem.label],
    )
    return scored_df.withColumnRenamed(problem.label, "actual")


def logistic_regression(
    spark: SparkSession, data_dir: str, inverse_penalty: float = 1.0
) -> DataFrame:
    """Predict repayment probabilities for the test loans with regularised logistic regression."""
    labelled_df = loan.PROBLEM.labelled(load(spark, data_dir, "loan_train"))
    specs = {"probability": ModelSpec(Logistic(inverse_penalty), loan.SIMPLE_VIEW)}
    model = train(labelled_df, loan.PROBLEM, [loan.simple_encoder()], specs)
    return model.predict(load(spark, data_dir, "loan_test"), ["id"])


def sparse_one_hot_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model on thousands of one-hot features; return each test loan's active features and probability."""
    train_df, test_df = (
        load(spark, data_dir, name) for name in ("loan_train", "loan_test")
    )
    scored_df, n_features = loan_sparse.encode_and_score(
        train_df, test_df, resolve_output_dir(spark, output_dir, "sparse")
    )
    return scored_df.selectExpr(
        "id",
        f"{n_features}L AS width",
        "array_join(active, '|') AS active",
        "probability",
    )


def logistic_penalty_path(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inverse_penalties: Sequence[float] = INVERSE_PENALTIES,
    n_folds: int = 3,
) -> DataFrame:
    """Return the logistic loan model's objective and cross-validated AUC for each penalty, and save the best model."""
    labelled_df = loan.PROBLEM.labelled(load(spark, data_dir, "loan_train"))
    stages = [loan.simple_encoder()]
    reg_path = fit_regularisation_path(
        labelled_df, loan.PROBLEM, stages, loan.SIMPLE_VIEW, inverse_penalties, n_folds
    )
    ReportWriter(
        spark, resolve_output_dir(spark, output_dir, "penalty-path")
    ).save_model("model", reg_path.best().pipeline)
    return reg_path.table(spark)


def early_stopping_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rounds: int = EARLY_STOPPING_SETTINGS.rounds,
) -> DataFrame:
    """Train boosted trees with early stopping, save the model from the best round, and return the learning curve.

    If ``output_dir`` holds an interrupted run or a run with a lower round limit, only the remaining rounds are fitted.
    """
    problem = exam.PROBLEM
    exams_df = load(spark, data_dir, "exam_train")
    labelled_df = with_holdout(problem.labelled(exams_df))
    stages = raw_column_stages(exams_df, problem)
    writer = ReportWriter(
        spark, resolve_output_dir(spark, output_dir, "early-stopping")
    )
    spec = ModelSpec(EARLY_STOPPING_SETTINGS)
    train_df = labelled_df.filter("NOT held_out")
    validation_df = labelled_df.filter("held_out")
    model, learning_curve_df = train_with_early_stopping(
        train_df,
        validation_df,
        problem,
        stages,
        spec,
        max_rounds,
        progress_dir=writer.rounds_dir,
    )
    writer.save_model("model", model.pipeline)
    return learning_curve_df.withColumnsRenamed(
        {"train_loss": "train_rmse", "valid_loss": "valid_rmse"}
    )


def continued_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_rounds: int = 30,
) -> DataFrame:
    """Train for up to ``first_rounds`` rounds, resume until early stopping triggers, and return the learning curve."""
    job_dir = resolve_output_dir(spark, output_dir, "continued-boosting")
    n_saved_rounds = early_stopping_fit(spark, data_dir, job_dir, first_rounds).count()
    return early_stopping_fit(spark, data_dir, job_dir).withColumn(
        "reused", col("round_no") <= n_saved_rounds
    )


def _run_cross_validation(
    df: DataFrame, problem: Problem, output_col: str, settings: BoostedTrees
) -> CrossValidation:
    stages = raw_column_stages(df, problem)
    return cross_validate(
        problem.labelled(df), problem, stages, {output_col: ModelSpec(settings)}
    )


def cross_validated_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Return one out-of-fold probability per labelled loan and five per test loan, and write the per-fold metrics."""
    problem = loan.PROBLEM
    cv_result = _run_cross_validation(
        load(spark, data_dir, "loan_train"), problem, "probability", settings
    )
    predictions = cv_result.predict(load(spark, data_dir, "loan_test"))
    writer = ReportWriter(
        spark, resolve_output_dir(spark, output_dir, "cross-validation")
    )
    writer.write_csv(
        "fold_scores", fold_scores(predictions.out_of_fold, problem, ["probability"])
    )

    probabilities = col("probability")
    split = when(col("fold").isNull(), "test").otherwise("train")
    return predictions.by_fold.select(
        split.alias("split"),
        "id",
        col(problem.label).alias("label"),
        "fold",
        *[probabilities[fold - 1].alias(f"prob_{fold}") for fold in cv_result.fits],
        fold_mean(probabilities, len(cv_result.fits)).alias("probability"),
    )


def parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = SEARCH_ROUNDS,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Tune boosted-tree hyperparameters for the exam score and return each trial's cross-validated error.

    Saves the best hyperparameters for later runs.
    """
    problem = exam.PROBLEM
    exams_df = load(spark, data_dir, "exam_train")
    writer = ReportWriter(spark, resolve_output_dir(spark, output_dir, "search"))
    specs = {"boosted": ModelSpec(BoostedTrees(rounds))}
    search_spaces = {"boosted": exam_training.SEARCH_SPACE}
    trials = Experiment("exam", problem, writer).search(
        problem.labelled(exams_df),
        raw_column_stages(exams_df, problem),
        specs,
        search_spaces,
        tuning,
    )
    return trials["boosted"].table(
        spark,
        "max_depth int, learning_rate double, min_leaf_rows int, row_fraction double, feature_fraction double",
    )


def model_family_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = SEARCH_ROUNDS,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Compare logistic and boosted loan classifiers by cross-validated AUC, and save the best, refitted on all rows."""
    loans_df = load(spark, data_dir, "loan_train")
    job_dir = resolve_output_dir(spark, output_dir, "family-selection")
    trials = loan_selection.select_family(
        loans_df, job_dir, boosted=BoostedTrees(rounds), tuning=tuning
    )
    return trials.table(
        spark,
        "family string, inverse_penalty double, max_depth int, learning_rate double",
    )


def _build_importance_table(
    per_fold_df: DataFrame,
    cv_result: CrossValidation,
    output_dir: str | None,
    report_name: str,
) -> DataFrame:
    importances_df = across_folds(per_fold_df, list(cv_result.fits))
    write_importances(
        importances_df,
        resolve_output_dir(per_fold_df.sparkSession, output_dir, "importance"),
        report_name,
    )
    return importances_df.drop("model")


def tree_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Write and return each raw exam column's share of the split gain across five fold models."""
    cv_result = _run_cross_validation(
        load(spark, data_dir, "exam_train"), exam.PROBLEM, "boosted", settings
    )
    gains_df = split_gain_importance(spark, cv_result.fits)
    return _build_importance_table(
        gains_df, cv_result, output_dir, "feature_importance"
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Write and return the increase in each fold model's validation error when one raw exam column is permuted."""
    cv_result = _run_cross_validation(
        load(spark, data_dir, "exam_train"), exam.PROBLEM, "boosted", settings
    )
    error_increases_df = shuffle_importance(cv_result)
    return _build_importance_table(
        error_increases_df, cv_result, output_dir, "permutation_importance"
    ).drop("importance_sample_std")
