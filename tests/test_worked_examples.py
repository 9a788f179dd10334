"""Tests that check queries on small synthetic inputs against hand-computed values."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.queries import derived, errors, importances, profiles, scores
from tabwright.queries.data import SCHEMAS
from tests.support import INF, NAN


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a query on partially specified tables and returns the sorted rows.

    Ids default to a sequence starting at 0, and other omitted columns are filled with nulls.
    """

    def run_query(query, **tables):
        for name, columns in tables.items():
            schema, n_rows = to_arrow_schema(StructType.fromDDL(SCHEMAS[name])), len(
                next(iter(columns.values()))
            )
            columns = {"id": list(range(n_rows))} | columns
            table = pa.table(
                {
                    column: columns.get(column, [None] * n_rows)
                    for column in schema.names
                },
                schema,
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return sorted(map(tuple, query(spark, str(tmp_path)).collect()))

    return run_query


def approx_rows(*rows):
    def approx_if_numeric(value):
        return (
            pytest.approx(value, rel=1e-5) if isinstance(value, int | float) else value
        )

    return [tuple(map(approx_if_numeric, row)) for row in rows]


def test_classification_report(result_of):
    scoring_log = {
        "run_id": [1] * 6,
        "model": ["m"] * 6,
        "probability": [0.9, 0.8, 0.5, 0.6, 0.1, 1.5],
    }
    loans = {"loan_paid_back": [1, 1, 1, 0, 1, 0]}
    assert result_of(
        scores.classification_report, loan_scores=scoring_log, loan_train=loans
    ) == approx_rows(
        (1, "m", "0", 0, 0, 0, 1, 0.4),
        (1, "m", "1", 2 / 3, 1 / 2, 4 / 7, 4, 0.4),
        (1, "m", "macro", 1 / 3, 1 / 4, 2 / 7, 5, 0.4),
        (1, "m", "weighted", 8 / 15, 2 / 5, 16 / 35, 5, 0.4),
    )


HARD_EXAM_TABLES = {
    "exam_train": {"exam_score": [50] * 20},
    "exam_predictions": {
        "fold": [1] * 20,
        "birch": [50] * 18 + [80, 50],
        "oak": [50] * 18 + [77, 95],
        "pine": [50] * 18 + [83, 95],
    },
}


def test_common_hard_rows(result_of):
    # The mean prediction has an error of 30 on 2 of 20 rows, so the threshold is 3 + 2 * 9.
    # The last row is excluded because the birch model predicts it correctly.
    assert result_of(errors.common_hard_rows, **HARD_EXAM_TABLES) == [
        (18, 1, 50, 80, 30, 77, 27, 83, 33, 80, 30)
    ]


def test_high_error_histogram(result_of):
    bins = result_of(errors.high_error_histogram, **HARD_EXAM_TABLES)
    assert len(bins) == 120
    assert [row for row in bins if row[4]] == approx_rows(
        ("birch", 15, 30, 30 + 1 / 30, 1, 30),
        ("ensemble", 15, 30, 30 + 1 / 30, 2, 30),
        ("oak", 0, 27, 27.6, 1, 1 / 1.2),
        ("oak", 29, 44.4, 45, 1, 1 / 1.2),
        ("pine", 0, 33, 33.4, 1, 1 / 0.8),
        ("pine", 29, 44.6, 45, 1, 1 / 0.8),
    )


def test_extreme_outliers(result_of):
    # The quartiles are 2 and 6, so the IQR fences are -4 and 12.
    assert result_of(
        profiles.extreme_outliers,
        loan_train={"loan_amount": [50, -4, 2, 3, 4, 5, 6, 50, -5, NAN]},
    ) == [
        ("loan_amount", "high", 1, 0, 50, 12),
        ("loan_amount", "high", 2, 7, 50, 12),
        ("loan_amount", "low", 1, 8, -5, -4),
    ]


def test_repayment_by_category(result_of):
    loans = {
        "gender": ["a", "a", "a", "A", None, "a"],
        "loan_paid_back": [1, 1, 0, 1, 0, 0.5],
    }
    expected_counts = [
        ("gender", "A", 1, 1),
        ("gender", "a", 0, 1),
        ("gender", "a", 1, 2),
    ]
    assert result_of(profiles.target_crosstab, loan_train=loans) == expected_counts
    expected_shares = approx_rows(
        ("gender", "A", 1, 0, 0, 25), ("gender", "a", 2, 1, 100 / 3, 75)
    )
    assert (
        result_of(profiles.loan_exploration_report, loan_train=loans) == expected_shares
    )


def test_pareto_share(result_of):
    importance_data = {
        "run_id": [1] * 5,
        "model": ["m"] * 5,
        "feature": list("cbaad"),
        "importance": [1, 1, 6, 2, -1],
    }
    expected = [
        (1, "m", 1, "a", 6, 75),
        (1, "m", 2, "b", 1, 87.5),
        (1, "m", 3, "c", 1, 100),
    ]
    assert (
        result_of(importances.pareto_share, feature_importances=importance_data)
        == expected
    )


def test_numeric_transforms(result_of):
    exams = {"study_hours": [4], "class_attendance": [-2], "sleep_hours": [INF]}
    expected = (
        0,
        math.log(5),
        2,
        16,
        0.25,
        None,
        None,
        4,
        -0.5,
        None,
        None,
        None,
        None,
    )
    assert result_of(derived.numeric_transforms, exam_train=exams) == approx_rows(
        expected
    )


def test_derived_loan_features(result_of):
    loan = {
        "annual_income": [2400],
        "loan_amount": [-120],
        "interest_rate": [5],
        "debt_to_income_ratio": [2],
        "credit_score": [700],
        "grade_subgrade": ["C3"],
        "employment_status": ["self_employed_abroad"],
    }
    assert result_of(derived.affordability, loan_train=loan) == approx_rows(
        (0, 200, -50, -0.25, 0.01, 0.4, 350)
    )
    assert result_of(derived.category_prefix, loan_train=loan) == [(0, "C", "self")]
    rescaled = result_of(
        derived.log_rescale, loan_train=loan, loan_test={"annual_income": [0]}
    )
    assert rescaled == approx_rows(
        ("test", 0, 0, None), ("train", 0, math.log(2401), None)
    )


def test_role_projection(result_of):
    exams = {
        "age": [20, 20, 21],
        "gender": ["a", "A", None],
        "exam_score": [1, NAN, None],
    }
    roles = {
        row[0]: row[1:] for row in result_of(profiles.role_projection, exam_train=exams)
    }
    expected = {
        "id": ("id", 3),
        "age": ("numeric", 2),
        "gender": ("categorical", 2),
        "exam_score": ("target", 1),
    }
    assert (len(roles), roles.items() >= expected.items()) == (13, True)
