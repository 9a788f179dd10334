"""Schemas and feature pipelines for the exam-score regression task."""

from pyspark.sql import SparkSession

from tabwright.features.base import Stage
from tabwright.features.cleaning import Clipper, MeanImputer
from tabwright.features.config import Config, encoding_stages
from tabwright.features.derived import Interactions, Ratios
from tabwright.features.group_statistics import GroupMeanEncoder
from tabwright.features.routing import ENCODED_SUFFIX, Router, native_view, numeric_view
from tabwright.operators.concentration import default_category_rules
from tabwright.plans.inputs import Inputs
from tabwright.problem import Problem, Task
from tabwright.sources.tables import Source

PROBLEM = Problem("exam_score", Task.REGRESSION)

TEST_SCHEMA = (
    "id bigint, age bigint, gender string, course string, study_hours double, class_attendance double,"
    " internet_access string, sleep_hours double, sleep_quality string, study_method string,"
    " facility_rating string, exam_difficulty string"
)
TRAIN_SCHEMA = f"{TEST_SCHEMA}, exam_score double"

NUMERIC_COLS = ("age", "study_hours", "class_attendance", "sleep_hours")
NOMINAL_COLS = ("gender", "course", "internet_access", "study_method")
# Levels of each ordinal column, from lowest to highest.
ORDINAL_LEVELS = {
    "sleep_quality": ("poor", "average", "good"),
    "facility_rating": ("low", "medium", "high"),
    "exam_difficulty": ("easy", "moderate", "hard"),
}
CATEGORICAL_COLS = (*NOMINAL_COLS, *ORDINAL_LEVELS)
# (numeric, ordinal) column pairs to multiply. A pair is used only if its second column is ordinal-encoded.
ORDINAL_INTERACTION_PAIRS = (
    ("class_attendance", "sleep_quality"),
    ("study_hours", "sleep_quality"),
    ("study_hours", "facility_rating"),
    ("study_hours", "exam_difficulty"),
)

ENCODING_CONFIG = {
    "onehot_cols": NOMINAL_COLS,
    "ordinal_cols": tuple(ORDINAL_LEVELS),
    "ordinal_params": {
        "category_orders": ORDINAL_LEVELS,
        "handle_unknown": "use_encoded_value",
        "unknown_value": -1,
    },
    "drop_original": False,
}
FEATURE_CATEGORY_RULES = tuple(default_category_rules(NUMERIC_COLS, CATEGORICAL_COLS))
VIEWS = {"native": native_view, "numeric": numeric_view}


def read_inputs(
    spark: SparkSession, train: Source, test: Source, template: Source
) -> Inputs:
    return Inputs.read(spark, (train, TRAIN_SCHEMA), (test, TEST_SCHEMA), template)


def _build_encoders(encoding: Config) -> list[Stage]:
    return encoding_stages({"drop_original": False, **encoding}, ENCODED_SUFFIX)


def plain_stages(encoding: Config = ENCODING_CONFIG) -> list[Stage]:
    """Build stages that encode categorical columns and mean-impute numeric ones, with no derived features."""
    return [Router([*_build_encoders(encoding), MeanImputer(NUMERIC_COLS)])]


def effort_interactions() -> Interactions:
    return Interactions(
        [("class_attendance", "study_hours"), ("study_hours", "sleep_hours")],
        ["multiply", "add"],
    )


def feature_stages(encoding: Config = ENCODING_CONFIG) -> list[Stage]:
    """Build stages that clip numeric columns, derive interaction, group and ratio features, and impute nulls.

    Raw string columns are kept alongside their encodings so that each model can select the view it needs.
    """
    numeric_interactions = effort_interactions()
    group_encoder = GroupMeanEncoder(
        ["course", "study_method"], ["study_hours", "class_attendance", "sleep_hours"]
    )
    ordinal_cols = encoding.get("ordinal_cols", ())
    ordinal_interactions = Interactions(
        [
            (numeric_col, f"{name}_encoded")
            for numeric_col, name in ORDINAL_INTERACTION_PAIRS
            if name in ordinal_cols
        ]
    )
    ratios = Ratios([("class_attendance", "study_hours")])
    derived_cols = [
        *numeric_interactions.outputs,
        *group_encoder.mean_columns,
        *group_encoder.deviation_columns,
        *ordinal_interactions.outputs,
        *ratios.outputs,
    ]
    return [
        Clipper.both_tails(NUMERIC_COLS, default=0.99),
        numeric_interactions,
        Router([group_encoder, *_build_encoders(encoding)]),
        ordinal_interactions,
        ratios,
        MeanImputer(
            [*NUMERIC_COLS, *derived_cols], centred=group_encoder.deviation_columns
        ),
    ]
