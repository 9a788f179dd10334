import json
from pathlib import Path

import pandas as pd
import pytest

from tabwright.cli import main
from tabwright.plans import exam
from tabwright.sources.reports import ReportWriter
from tabwright.sources.stored import AppendOnlyTable
from tests.support import report, stored

REPORTS = {
    "explore-regression --table exam_train --label exam_score --group course": (
        "range_counts outliers value_counts label_by_group label_histogram_by_group"
    ),
    "explore-classification --table loan_train --label loan_paid_back": (
        "profile preview numeric_summary class_balance histograms box_stats box_stats_by_class categories"
    ),
    "exam-audit --train exam_train": (
        "correlation_matrix pair_counts pairs pairs_native_view pairs_numeric_view"
        " variance_inflation target_correlations"
    ),
    "exam-errors --predictions exam_predictions --train exam_train --models birch oak": (
        "error_metrics high_errors common_high_errors high_error_spread high_error_histogram"
    ),
    "correlated-pairs --table loan_train --threshold 0.1": "correlated_pairs",
    "exam-concentration --importances feature_importances --by run_id": "concentration category_totals findings",
}

pytestmark = pytest.mark.usefixtures("spark")


def run(command, data_dir, output_dir, suffix="parquet"):
    """Run a CLI command, replacing table names with their paths in ``data_dir``."""
    table_paths = {path.stem: str(path) for path in Path(data_dir).glob(f"*.{suffix}")}
    main(
        [
            *(table_paths.get(arg, arg) for arg in command.split()),
            "--output",
            str(output_dir),
        ]
    )


@pytest.mark.parametrize("command", REPORTS, ids=lambda command: command.split()[0])
def test_report_jobs_write_all_expected_reports(small_dir, tmp_path, command):
    run(command, small_dir, tmp_path)
    assert {path.name for path in tmp_path.iterdir()} == set(REPORTS[command].split())
    assert not any(report(tmp_path, name).empty for name in REPORTS[command].split())


def test_exam_train_reuses_hyperparameters_tuned_on_csv_input(spark, odd_dir, tmp_path):
    for name in ("exam_train", "exam_test", "exam_template"):
        pdf = stored(odd_dir, name)
        pdf.astype({"age": "Int64"} if "age" in pdf else {}).to_csv(
            tmp_path / f"{name}.csv", index=False
        )
    command = "exam-train --train exam_train --test exam_test --template exam_template --plain-features"
    run(f"{command} --rounds 1 --trials 2", tmp_path, tmp_path / "out", "csv")
    run(f"{command} --shuffle-repeats 1", odd_dir, tmp_path / "out")

    tuned_run, next_run = (
        AppendOnlyTable(spark, f"{tmp_path}/out/history")
        .read()
        .orderBy("finished_at")
        .collect()
    )
    assert [model.parameters for model in next_run.models] == [
        model.parameters for model in tuned_run.models
    ]
    assert json.loads(next_run.models[0].parameters)["rounds"] == 1
    assert len(report(tmp_path / "out", "submission")) == len(
        stored(odd_dir, "exam_template")
    )
    assert set(report(tmp_path / "out", "permutation_importance")["model"]) == {
        "pred_1",
        "pred_2",
        "pred_3",
    }

    run(
        f"exam-score --exams exam_test --model {tmp_path}/out",
        tmp_path,
        tmp_path / "scored",
        "csv",
    )
    assert report(tmp_path / "scored", "scores")["exam_score"].count() == len(
        stored(odd_dir, "exam_test")
    )


@pytest.mark.parametrize(
    "job", ["loan-train", "loan-validate", "loan-select --trials 1"]
)
def test_loan_jobs_handle_edge_case_data(odd_dir, tmp_path, job):
    run(
        f"{job} --train loan_train --test loan_test --template loan_template --rounds 1",
        odd_dir,
        tmp_path,
    )
    probs = report(tmp_path, "submission")["loan_paid_back"]
    assert probs.dropna().between(0, 1).all()
    assert probs.isna().sum() == len(report(tmp_path, "unscored_ids")) == 6


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "loan-penalties --train loan_train --inverse-penalties 0.1 1 --folds 2",
            "penalty_path",
        ),
        ("loan-sparse --train loan_train --test loan_test", "scores"),
        ("exam-prune --train exam_train --test exam_test --max-vif 5", "decisions"),
    ],
    ids=lambda value: value.split()[0],
)
def test_linear_and_pruning_jobs_handle_edge_case_data(
    odd_dir, tmp_path, command, written
):
    run(command, odd_dir, tmp_path)
    assert not report(tmp_path, written).empty


def test_exported_csv_loads_without_quarantined_rows(spark, small_dir, tmp_path):
    exams = stored(small_dir, "exam_train")
    exams.to_csv(tmp_path / "exams.csv", index=False)
    run("exam-load --deliveries exams", tmp_path, tmp_path / "out", "csv")
    writer = ReportWriter(spark, str(tmp_path / "out"))
    assert (
        writer.read_table("rows").count(),
        writer.read_table("quarantine").count(),
    ) == (len(exams), 0)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("follow-deliveries --lines exam_csv_lines --train exam_train", "table"),
        ("follow-loans --loans loan_test --train loan_train --rounds 1", "scores"),
        ("follow-metrics --log loan_scores --train loan_train", "metrics"),
        ("follow-blends --log loan_scores --models birch oak", "blends"),
    ],
    ids=lambda value: value.split()[0],
)
def test_streaming_jobs_process_available_data_and_stop(
    small_dir, tmp_path, command, table
):
    run(command, small_dir, tmp_path)
    assert not pd.read_parquet(tmp_path / table).empty
