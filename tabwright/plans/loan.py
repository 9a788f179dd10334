"""Schemas, credit features and model matrices for the loan-repayment classification task."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabwright.features.base import Stage
from tabwright.features.cleaning import Clipper, ClipRule, Standardizer
from tabwright.features.derived import (
    Affordability,
    CategoryCrosses,
    CategoryPrefix,
    LogRescale,
)
from tabwright.features.encoding import OneHotEncoder, OrdinalEncoder
from tabwright.features.routing import Router, View, make_block_view
from tabwright.features.target import TargetEncoder
from tabwright.functions.numeric import EPSILON
from tabwright.plans.inputs import Inputs
from tabwright.problem import Problem, Task
from tabwright.sources.tables import Source

PROBLEM = Problem("loan_paid_back", Task.CLASSIFICATION)

TEST_SCHEMA = (
    "id bigint, annual_income double, debt_to_income_ratio double, credit_score bigint, loan_amount double,"
    " interest_rate double, gender string, marital_status string, education_level string,"
    " employment_status string, loan_purpose string, grade_subgrade string"
)
TRAIN_SCHEMA = f"{TEST_SCHEMA}, loan_paid_back double"

MEASURES = (
    "annual_income",
    "debt_to_income_ratio",
    "credit_score",
    "loan_amount",
    "interest_rate",
)
SKEWED_COLS = ("annual_income", "loan_amount")
CATEGORIES = (
    "gender",
    "marital_status",
    "education_level",
    "employment_status",
    "loan_purpose",
    "grade_subgrade",
)
UNORDERED = ("gender", "marital_status", "loan_purpose")

# Levels of each ordinal column, from lowest to highest.
ORDERS = {
    "education_level": ("High School", "Other", "Bachelor's", "Master's", "PhD"),
    "grade_subgrade": tuple(
        f"{grade}{subgrade}" for grade in "GFEDCBA" for subgrade in (5, 4, 3, 2, 1)
    ),
    "head_grade": ("G", "F", "E", "D", "C", "B", "A"),
}
ENCODING = {
    "onehot_cols": (*UNORDERED, "employment_status"),
    "ordinal_cols": (*ORDERS, "employment_loan_purpose"),
    "ordinal_params": {
        "category_orders": ORDERS,
        "handle_unknown": "use_encoded_value",
        "unknown_value": -1,
    },
}
FEATURE_CROSSES = {
    "employment_status_grade_subgrade": ("employment_status", "grade_subgrade"),
    "education_loan_purpose": ("education_level", "loan_purpose"),
    "employment_loan_purpose": ("employment_status", "loan_purpose"),
    "education_grade_subgrade": ("education_level", "grade_subgrade"),
}

# Clipping bounds for the numeric columns and the ratios derived from them.
NUMERIC_CLIP_RULES = {
    "annual_income": ClipRule(upper=0.995, floor=EPSILON),
    "debt_to_income_ratio": ClipRule(upper=0.99),
    "credit_score": ClipRule(lower=0.01, upper=0.99, floor=300.0),
    "loan_amount": ClipRule(upper=0.995, floor=EPSILON),
    "interest_rate": ClipRule(upper=0.995, floor=EPSILON),
}
RATIO_CLIP_RULES = dict.fromkeys(
    ("pti_ratio", "debt_to_monthly_income", "dti_to_interest_rate", "credit_div_ratio"),
    ClipRule(upper=0.995, floor=0.0),
)

NUMERIC_FEATURES = (
    *MEASURES,
    "monthly_income",
    "estimated_monthly_payment",
    *RATIO_CLIP_RULES,
)
DERIVED_CATEGORICAL_COLS = ("head_grade", "employment_loan_purpose")

# The blocks of encoded columns that make up each model matrix.
MATRIX_BLOCKS = {
    "ordinal": ("num", "cat"),
    "mixed": ("num", "onehot", "ordinal", "target"),
    "one_hot": ("num", "onehot", "target"),
}
VIEWS: dict[str, View] = {
    name: make_block_view(*blocks) for name, blocks in MATRIX_BLOCKS.items()
}
SIMPLE_VIEW = make_block_view("num", "onehot", "cat")


def read_inputs(
    spark: SparkSession, train: Source, test: Source, template: Source
) -> Inputs:
    return Inputs.read(spark, (train, TRAIN_SCHEMA), (test, TEST_SCHEMA), template)


def build_crosses(names: Sequence[str] = tuple(FEATURE_CROSSES)) -> CategoryCrosses:
    return CategoryCrosses([FEATURE_CROSSES[name] for name in names], names)


def feature_stages() -> list[Stage]:
    """Build stages that log-scale and clip numeric columns, then add affordability ratios, a cross and a grade prefix."""
    return [
        LogRescale(SKEWED_COLS),
        Clipper(NUMERIC_CLIP_RULES),
        Affordability(),
        Clipper(RATIO_CLIP_RULES),
        build_crosses(["employment_loan_purpose"]),
        CategoryPrefix("grade_subgrade", "head_grade"),
    ]


def matrix_encoder(matrices: Sequence[str] = tuple(MATRIX_BLOCKS)) -> Router:
    """Build an encoder for the output of ``feature_stages`` that computes each block the named matrices need once."""
    encoders = {
        "num": Standardizer(NUMERIC_FEATURES, "num__{column}", fill=0.0),
        "cat": OrdinalEncoder(
            [*CATEGORIES, *DERIVED_CATEGORICAL_COLS], output="cat__{column}"
        ),
        "ordinal": OrdinalEncoder(list(ORDERS), ORDERS, "ordinal__{column}"),
        "target": TargetEncoder(
            ["employment_status", "employment_loan_purpose"],
            PROBLEM.label,
            output="target__{column}",
        ),
        "onehot": OneHotEncoder(
            [*UNORDERED, "employment_loan_purpose"], "onehot__{column}_{value}"
        ),
    }
    return Router(
        [
            encoder
            for block, encoder in encoders.items()
            if any(block in MATRIX_BLOCKS[name] for name in matrices)
        ]
    )


def simple_encoder(
    numeric_cols: Sequence[str] = MEASURES, categorical_cols: Sequence[str] = CATEGORIES
) -> Router:
    """Build the ``SIMPLE_VIEW`` encoder: standardize numerics, one-hot encode nominals and ordinal-encode the rest."""
    return Router(
        [
            Standardizer(numeric_cols, "num__{column}", fill=0.0),
            OneHotEncoder(UNORDERED, "onehot__{column}_{value}"),
            OrdinalEncoder(
                [name for name in categorical_cols if name not in UNORDERED],
                output="cat__{column}",
            ),
        ]
    )
