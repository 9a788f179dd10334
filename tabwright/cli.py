"""Command-line interface: ``python -m tabwright JOB ...``. Tables are Parquet or CSV (with header) files or folders."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tabwright.features.config import Config
from tabwright.functions.columns import numeric_columns
from tabwright.models.penalty_path import INVERSE_PENALTIES, fit_regularisation_path
from tabwright.models.search import Integer, Tuning
from tabwright.models.settings import BoostedTrees
from tabwright.models.training import override_boosting_settings
from tabwright.operators.alignment import SCORING_LOG_SCHEMA
from tabwright.operators.wide_correlation import correlated_pairs
from tabwright.plans import (
    exam,
    exam_ensemble,
    exam_training,
    loan,
    loan_selection,
    loan_training,
    loan_validation,
)
from tabwright.plans.candidate_screening import screen_candidates, write_pairs
from tabwright.plans.collinearity_audit import audit_collinearity
from tabwright.plans.error_report import report_saved_errors
from tabwright.plans.exam_retraining import retrain
from tabwright.plans.exam_tuning import tune_models
from tabwright.plans.exploration import explore_classification, explore_regression
from tabwright.plans.feature_pruning import prune_features
from tabwright.plans.importance_report import report_concentration
from tabwright.plans.loan_scoring import train_and_save_model, score_stream
from tabwright.plans.loan_sparse import encode_and_score
from tabwright.plans.model_choice import ModelChoice
from tabwright.problem import Problem, Task
from tabwright.runtime import build_session
from tabwright.sources.deliveries import LINES_SCHEMA, load_lines, read_lines
from tabwright.sources.parameters import PARAMETER_SAVES_SCHEMA
from tabwright.sources.quoted_csv import load_records
from tabwright.sources.reports import ReportWriter
from tabwright.sources.tables import read_table
from tabwright.streaming.blending import BlendTable
from tabwright.streaming.monitoring import DailyMetrics
from tabwright.streaming.streams import read_stream
from tabwright.streaming.upserts import DeliveryUpsertTable

type Job = Callable[[SparkSession, argparse.Namespace], None]
type AddCommand = Callable[..., argparse.ArgumentParser]


def _get_param_overrides(options: argparse.Namespace) -> dict[str, int]:
    overrides = {"rounds": options.rounds, "patience": options.patience}
    return {name: value for name, value in overrides.items() if value is not None}


def _build_tuning_config(options: argparse.Namespace) -> Tuning:
    return Tuning(options.trials or Tuning.n_trials, sample_size=options.sample_size)


def _build_model_choice(options: argparse.Namespace, reuse_saved: bool) -> ModelChoice:
    return ModelChoice(
        _build_tuning_config(options) if options.trials else None,
        options.parameters,
        reuse_saved,
        _get_param_overrides(options),
    )


def _load_encoding_config(
    spark: SparkSession, options: argparse.Namespace, default: Config
) -> Config:
    return (
        json.loads(spark.read.text(options.encoding, wholetext=True).first().value)
        if options.encoding
        else default
    )


def _run_exam_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cross-validate, blend and explain three exam-score models, and write the submission."""
    build_stages = exam.plain_stages if options.plain_features else exam.feature_stages
    exam_training.train_and_submit(
        exam.read_inputs(spark, options.train, options.test, options.template),
        options.output,
        stages=build_stages(
            _load_encoding_config(spark, options, exam.ENCODING_CONFIG)
        ),
        choice=_build_model_choice(options, reuse_saved=not options.ignore_saved),
        shuffle_repeats=options.shuffle_repeats,
    )


def _run_exam_retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cross-validate every model in a parameter file or saved experiment, and write a new parameter file."""
    retrain(
        read_table(spark, options.train, exam.TRAIN_SCHEMA),
        options.source,
        options.output,
        saves=(
            read_table(spark, options.saves, PARAMETER_SAVES_SCHEMA)
            if options.saves
            else None
        ),
        encoding=_load_encoding_config(spark, options, exam.ENCODING_CONFIG),
    )


def _run_exam_tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune hyperparameters for three exam-score models, resuming any interrupted search, and write a parameter file."""
    tune_models(
        read_table(spark, options.train, exam.TRAIN_SCHEMA),
        options.output,
        tuning=_build_tuning_config(options),
        searched_rounds=Integer(*options.searched_rounds),
        fixed_rounds=options.rounds,
    )


def _run_exam_ensemble(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cross-validate three exam-score models, and save all fitted models with their features and blend weights."""
    models = override_boosting_settings(
        exam_training.MODELS, **_get_param_overrides(options)
    )
    exam_ensemble.train_and_save(
        read_table(spark, options.train, exam.TRAIN_SCHEMA),
        options.output,
        models=models,
    )


def _run_exam_score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score exams with an ensemble saved by exam-ensemble or exam-train."""
    exam_ensemble.score(spark, options.exams, options.model, options.output)


def _run_loan_penalties(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cross-validate a logistic repayment model along a regularisation path, and save the best model."""
    labelled_df = loan.PROBLEM.labelled(
        read_table(spark, options.train, loan.TRAIN_SCHEMA)
    )
    stages = [loan.simple_encoder()]
    writer = ReportWriter(spark, options.output)
    reg_path = fit_regularisation_path(
        labelled_df,
        loan.PROBLEM,
        stages,
        loan.SIMPLE_VIEW,
        options.inverse_penalties,
        options.folds,
    )
    writer.write_csv("penalty_path", reg_path.table(spark).coalesce(1))
    writer.save_model("model", reg_path.best().pipeline)


def _run_loan_sparse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a linear repayment model on sparse one-hot categories and feature crosses, and score the test loans."""
    train_df = read_table(spark, options.train, loan.TRAIN_SCHEMA)
    test_df = read_table(spark, options.test, loan.TEST_SCHEMA)
    scored_df, _ = encode_and_score(
        train_df, test_df, options.output, strict=options.strict
    )
    ReportWriter(spark, options.output).write_csv(
        "scores", scored_df.select("id", "probability")
    )


def _run_loan_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and blend three repayment models, and write the submission."""
    loan_training.train_and_submit(
        loan.read_inputs(spark, options.train, options.test, options.template),
        options.output,
        choice=_build_model_choice(options, reuse_saved=not options.ignore_saved),
    )


def _run_loan_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cross-validate three repayment models, blend them by AUC, and write the submission."""
    loan_validation.cross_validate_and_submit(
        loan.read_inputs(spark, options.train, options.test, options.template),
        options.output,
        encoding=_load_encoding_config(spark, options, loan.ENCODING),
        choice=_build_model_choice(options, reuse_saved=False),
    )


def _run_loan_select(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune one logistic and two boosted repayment models, and submit their mean prediction."""
    loan_selection.select_and_submit(
        loan.read_inputs(spark, options.train, options.test, options.template),
        options.output,
        models=override_boosting_settings(
            loan_selection.MODELS, **_get_param_overrides(options)
        ),
        tuning=_build_tuning_config(options),
    )


def _run_explore_regression(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the distributions of any table with a numeric label."""
    problem = Problem(options.label, Task.REGRESSION, options.id)
    explore_regression(
        read_table(spark, options.table), problem, options.group, options.output
    )


def _run_explore_classification(
    spark: SparkSession, options: argparse.Namespace
) -> None:
    """Profile any table with a 0/1 label, and compare its two classes."""
    problem = Problem(options.label, Task.CLASSIFICATION, options.id)
    explore_classification(read_table(spark, options.table), problem, options.output)


def _run_exam_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report collinearity among the engineered exam features."""
    train_df = read_table(spark, options.train, exam.TRAIN_SCHEMA)
    audit_collinearity(
        train_df, exam.PROBLEM, exam.feature_stages(), exam.VIEWS, options.output
    )


def _run_exam_prune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop redundant features from the exam tables and write the result."""
    train_df = read_table(spark, options.train, exam.TRAIN_SCHEMA)
    test_df = read_table(spark, options.test, exam.TEST_SCHEMA)
    thresholds = options.max_correlation, options.max_vif
    prune_features(
        train_df,
        test_df,
        exam.PROBLEM,
        exam.feature_stages(),
        options.output,
        *thresholds,
    )


def _run_correlated_pairs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report all highly correlated pairs of numeric columns in a table of any width."""
    df = read_table(spark, options.table)
    numeric_cols = numeric_columns(df, [options.id, *options.categories])
    if options.categories:
        screen_candidates(
            df, numeric_cols, options.categories, options.output, options.threshold
        )
    else:
        write_pairs(
            correlated_pairs(df, numeric_cols, options.threshold), options.output
        )


def _run_load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV files with multiline quoted fields into a typed table, including each record's position."""
    ReportWriter(spark, options.output).write_table(
        "rows", load_records(spark, options.files, options.schema)
    )


def _run_exam_errors(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the exams with the largest errors in saved out-of-fold predictions."""
    train_df = read_table(spark, options.train, exam.TRAIN_SCHEMA)
    report_saved_errors(
        read_table(spark, options.predictions),
        train_df,
        exam.PROBLEM,
        options.models,
        options.output,
    )


def _run_exam_concentration(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report how concentrated saved feature importances are in the top features."""
    report_concentration(
        read_table(spark, options.importances),
        exam.FEATURE_CATEGORY_RULES,
        options.output,
        options.by,
    )


def _run_exam_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of delivered exam CSV files into a typed table, quarantining invalid lines."""
    load_lines(
        read_lines(spark, options.deliveries, exam.TRAIN_SCHEMA),
        exam.TRAIN_SCHEMA,
        options.output,
    )


def _run_deliveries_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a stream of CSV lines into a copy of the exam training table."""
    lines_df = read_stream(spark, options.lines, LINES_SCHEMA)
    initial_df = read_table(spark, options.train, exam.TRAIN_SCHEMA)
    DeliveryUpsertTable(spark, options.output, exam.TRAIN_SCHEMA).follow(
        lines_df, initial_df, options.every
    ).awaitTermination()


def _run_loans_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a stream of loans with the saved model, training a new one first if a training table is given."""
    writer = ReportWriter(spark, options.output)
    if options.train:
        train_and_save_model(
            read_table(spark, options.train, loan.TRAIN_SCHEMA),
            writer,
            BoostedTrees(options.rounds),
        )
    score_stream(
        read_stream(spark, options.loans, loan.TEST_SCHEMA), writer, options.every
    ).awaitTermination()


def _run_metrics_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update each model's daily metrics from the scoring log."""
    log_df = read_stream(spark, options.log, SCORING_LOG_SCHEMA)
    labels_df = read_table(spark, options.train, loan.TRAIN_SCHEMA)
    DailyMetrics(spark, options.output).follow(
        log_df, labels_df, loan.PROBLEM, options.every
    ).awaitTermination()


def _run_blends_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Blend each loan's predicted probabilities once the scoring log has one from every model."""
    log_df = read_stream(spark, options.log, SCORING_LOG_SCHEMA)
    BlendTable(spark, options.output).follow(
        log_df, options.models, interval=options.every
    ).awaitTermination()


def _add_training_commands(add_command: AddCommand) -> None:
    tables = ("train", "test", "template")
    exam_train = add_command("exam-train", _run_exam_train, *tables)
    loan_train = add_command("loan-train", _run_loan_train, *tables)
    loan_validate = add_command("loan-validate", _run_loan_validate, *tables)
    exam_retrain = add_command("exam-retrain", _run_exam_retrain, "train")
    exam_retrain.add_argument(
        "--source",
        required=True,
        help="a JSON parameter file, or an experiment of --saves",
    )
    exam_retrain.add_argument(
        "--saves", metavar="PATH", help="a table of saved parameter files"
    )
    tunable_parsers = (
        exam_train,
        loan_train,
        loan_validate,
        add_command("loan-select", _run_loan_select, *tables),
    )
    for subparser in (
        *tunable_parsers,
        add_command("exam-ensemble", _run_exam_ensemble, "train"),
    ):
        subparser.add_argument(
            "--rounds", type=int, help="boosting rounds per model, or their limit"
        )
        subparser.add_argument(
            "--patience",
            type=int,
            help="stop boosting after this many rounds without a gain",
        )
    add_command("exam-score", _run_exam_score, "exams", "model")
    exam_tune = add_command("exam-tune", _run_exam_tune, "train")
    exam_tune.add_argument(
        "--searched-rounds",
        type=int,
        nargs=2,
        default=(500, 2000),
        help="range of the first model",
    )
    exam_tune.add_argument(
        "--rounds",
        type=int,
        default=100,
        help="boosting rounds of the other two models",
    )
    for subparser in (*tunable_parsers, exam_tune):
        subparser.add_argument(
            "--trials", type=int, help="search this many settings per model"
        )
        subparser.add_argument(
            "--sample-size",
            type=int,
            help="search on a random sample of this many rows",
        )
    for subparser in (exam_train, loan_train, loan_validate):
        subparser.add_argument(
            "--parameters",
            metavar="FILE",
            help="take the settings from this JSON parameter file",
        )
    for subparser in (exam_train, exam_retrain, loan_validate):
        subparser.add_argument(
            "--encoding",
            metavar="FILE",
            help="a JSON file that says how to encode the text columns",
        )
    for subparser in (exam_train, loan_train):
        subparser.add_argument(
            "--ignore-saved",
            action="store_true",
            help="do not reuse an earlier run's settings",
        )
    exam_train.add_argument(
        "--plain-features",
        action="store_true",
        help="only encode and fill the raw columns",
    )
    exam_train.add_argument(
        "--shuffle-repeats",
        type=int,
        default=0,
        help="repeats of permutation importance",
    )


def _add_linear_commands(add_command: AddCommand) -> None:
    penalties_parser = add_command("loan-penalties", _run_loan_penalties, "train")
    penalties_parser.add_argument(
        "--inverse-penalties",
        type=float,
        nargs="+",
        default=INVERSE_PENALTIES,
        metavar="C",
    )
    penalties_parser.add_argument("--folds", type=int, default=3)
    sparse_parser = add_command("loan-sparse", _run_loan_sparse, "train", "test")
    sparse_parser.add_argument(
        "--strict", action="store_true", help="fail on values that training never saw"
    )


def _add_report_commands(add_command: AddCommand) -> None:
    regression_parser = add_command(
        "explore-regression", _run_explore_regression, "table"
    )
    regression_parser.add_argument(
        "--group", required=True, help="the text column to compare the label by"
    )
    for subparser in (
        regression_parser,
        add_command("explore-classification", _run_explore_classification, "table"),
    ):
        subparser.add_argument("--label", required=True)
        subparser.add_argument("--id", default="id")
    add_command("exam-load", _run_exam_load, "deliveries")
    load_parser = add_command("load-csv", _run_load_csv, "files")
    load_parser.add_argument(
        "--schema", required=True, help='such as "id long, note string"'
    )
    add_command("exam-audit", _run_exam_audit, "train")
    prune_parser = add_command("exam-prune", _run_exam_prune, "train", "test")
    prune_parser.add_argument("--max-correlation", type=float, default=0.8)
    prune_parser.add_argument("--max-vif", type=float, default=10.0)
    pairs_parser = add_command("correlated-pairs", _run_correlated_pairs, "table")
    pairs_parser.add_argument("--threshold", type=float, default=0.7)
    pairs_parser.add_argument("--id", default="id")
    pairs_parser.add_argument(
        "--categories",
        nargs="*",
        default=[],
        help="add their indicators, and products with those",
    )
    errors_parser = add_command("exam-errors", _run_exam_errors, "predictions", "train")
    errors_parser.add_argument(
        "--models", nargs="+", required=True, help="the prediction columns"
    )
    concentration_parser = add_command(
        "exam-concentration", _run_exam_concentration, "importances"
    )
    concentration_parser.add_argument(
        "--by", nargs="*", default=[], help="the columns that name a run"
    )


def _add_stream_commands(add_command: AddCommand) -> None:
    deliveries_parser = add_command(
        "follow-deliveries", _run_deliveries_stream, "lines", "train"
    )
    loans_parser = add_command("follow-loans", _run_loans_stream, "loans")
    loans_parser.add_argument("--train", metavar="PATH")
    loans_parser.add_argument(
        "--rounds",
        type=int,
        default=BoostedTrees.rounds,
        help="boosting rounds of a new model",
    )
    metrics_parser = add_command("follow-metrics", _run_metrics_stream, "log", "train")
    blends_parser = add_command("follow-blends", _run_blends_stream, "log")
    blends_parser.add_argument(
        "--models", nargs="+", required=True, help="the models to wait for"
    )
    for subparser in (deliveries_parser, loans_parser, metrics_parser, blends_parser):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, with a batch every "1 minute" or so',
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Job, *tables: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for table in tables:
            subparser.add_argument(f"--{table}", required=True, metavar="PATH")
        subparser.add_argument("--output", required=True, metavar="FOLDER")
        return subparser

    _add_training_commands(add_command)
    _add_linear_commands(add_command)
    _add_report_commands(add_command)
    _add_stream_commands(add_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    writer = ReportWriter(spark, options.output)
    previous_paths = writer.latest_paths()
    options.job(spark, options)
    print(f"Results are in {options.output}")
    for name, path in writer.latest_paths().items():
        if path != previous_paths.get(name):
            print(f"{name}: {path}")
