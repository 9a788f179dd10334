"""Queries for row-level derived features and binning."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from tabwright.features.base import Stage, fit_stages
from tabwright.features.binning import Binner
from tabwright.features.config import feature_stages
from tabwright.features.derived import (
    Affordability,
    CategoryPrefix,
    Interactions,
    LogRescale,
    NumericTransforms,
    Polynomials,
    Ratios,
    RowStatistics,
)
from tabwright.plans import exam, loan
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import load, resolve_output_dir, transform_train_and_test
from tabwright.sources.reports import ReportWriter

HABIT_COLS = ("study_hours", "class_attendance", "sleep_hours")
EFFORT_COLS = ("study_hours", "class_attendance")
KMEANS_COLS = ("credit_score", "loan_amount", "interest_rate")

ALL_STEPS_CONFIG = {
    "clip_outliers": {"flag": True},
    "transform_numeric": {"flag": True},
    "create_interactions": {"flag": True, "feature_pairs": [EFFORT_COLS]},
    "create_ratios": {
        "flag": True,
        "numerator_cols": ["study_hours"],
        "denominator_cols": ["class_attendance"],
    },
    "create_statistical": {"flag": True, "feature_groups": [EFFORT_COLS]},
    "create_categorical_interactions": {
        "flag": True,
        "categorical_pairs": [("gender", "course")],
    },
    "create_frequency": {"flag": True},
    "create_binning": {"flag": True, "min_bin_width": 0.0},
}


def _select_added_columns(df: DataFrame, *stages: Stage) -> DataFrame:
    """Fit and apply the stages, returning only ``id`` and the columns they add."""
    return fit_stages(stages, df)[1].drop(*df.drop("id").columns)


def numeric_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log, square root, square and reciprocal of the study habit columns, with null where undefined."""
    return _select_added_columns(
        load(spark, data_dir, "exam_train"),
        NumericTransforms(HABIT_COLS, ["log", "sqrt", "square", "reciprocal"]),
    )


_FINITE_EXAMS_SQL = f"(SELECT * REPLACE ({sql.render_each(sql.finite_or_null('{c}') + ' AS {c}', exam.NUMERIC_COLS)}) FROM exam_train)"
_LOG_AND_SQRT_SQL = """
    CASE WHEN {c} + 1e-6 > -1 THEN ln(1 + ({c} + 1e-6)) END AS {c}_log,
    CASE WHEN {c} + 1e-6 >= 0 THEN sqrt({c} + 1e-6) END AS {c}_sqrt"""
_POWERS_SQL = f"{sql.finite_or_null('{c} * {c}')} AS {{c}}_square, {sql.finite_or_null('1 / ({c} + 1e-6)')} AS {{c}}_reciprocal"

NUMERIC_TRANSFORMS_SQL = f"SELECT id, {sql.render_each(f'{_LOG_AND_SQRT_SQL}, {_POWERS_SQL}', HABIT_COLS)} FROM {_FINITE_EXAMS_SQL}"


def log_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log1p to the income and loan amount of train and test loans."""
    return transform_train_and_test(
        spark, data_dir, "loan", LogRescale(loan.SKEWED_COLS)
    ).select("split", "id", *loan.SKEWED_COLS)


LOG_COLUMNS_SQL = sql.render_each(
    "CASE WHEN isfinite({c}) AND {c} > -1 THEN ln(1 + {c}) END AS {c}", loan.SKEWED_COLS
)

LOG_RESCALE_SQL = (
    f"SELECT split, id, {LOG_COLUMNS_SQL} FROM {sql.union_train_test('loan')}"
)


def interaction_and_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four arithmetic interactions of numeric exam columns and two ratios, one dividing by the derived sum."""
    interactions = Interactions(
        [
            ("class_attendance", "study_hours"),
            ("study_hours", "age"),
            ("study_hours", "sleep_hours"),
            ("sleep_hours", "study_hours"),
        ],
        ["multiply", "divide", "add", "subtract"],
    )
    study_share = Ratios(
        [("study_hours", "study_hours_add_sleep_hours_fe")], ["study_share"]
    )
    return _select_added_columns(
        load(spark, data_dir, "exam_train"),
        interactions,
        Ratios([("class_attendance", "study_hours")]),
        study_share,
    )


INTERACTION_AND_RATIO_FEATURES_SQL = f"""
    SELECT id, {sql.finite_or_null("class_attendance * study_hours")} AS class_attendance_x_study_hours_fe,
           {sql.finite_or_null("study_hours / (age + 1e-6)")} AS study_hours_div_age_fe,
           {sql.finite_or_null("study_hours + sleep_hours")} AS study_hours_add_sleep_hours_fe,
           {sql.finite_or_null("sleep_hours - study_hours")} AS sleep_hours_subtract_study_hours_fe,
           {sql.finite_or_null("class_attendance / (study_hours + 1e-6)")} AS class_attendance_study_hours_ratio,
           {sql.finite_or_null("study_hours / (study_hours_add_sleep_hours_fe + 1e-6)")} AS study_share
    FROM {_FINITE_EXAMS_SQL}
"""


def affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly income, monthly payment and four affordability ratios from each training loan's raw values."""
    return _select_added_columns(load(spark, data_dir, "loan_train"), Affordability())


AFFORDABILITY_COLUMNS_SQL = f"""
    annual_income / 12 AS monthly_income, {sql.finite_or_null("loan_amount * interest_rate / 12")} AS estimated_monthly_payment,
    {sql.finite_or_null("estimated_monthly_payment / (monthly_income + 1e-6)")} AS pti_ratio,
    {sql.finite_or_null("debt_to_income_ratio / (monthly_income + 1e-6)")} AS debt_to_monthly_income,
    {sql.finite_or_null("debt_to_income_ratio / (interest_rate + 1e-6)")} AS dti_to_interest_rate,
    {sql.finite_or_null("credit_score / (debt_to_income_ratio + 1e-6)")} AS credit_div_ratio"""

AFFORDABILITY_SQL = f"""
    SELECT id, {AFFORDABILITY_COLUMNS_SQL}
    FROM (SELECT id, {sql.render_each(sql.finite_or_null("{c}") + " AS {c}", loan.MEASURES)} FROM loan_train)
"""


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six row-wise statistics across the study habit columns, ignoring missing values."""
    return _select_added_columns(
        load(spark, data_dir, "exam_train"),
        RowStatistics([HABIT_COLS], ["mean", "std", "max", "min", "median", "sum"]),
    )


ROW_STATISTICS_SQL = f"""
    SELECT id, list_avg(habits) AS study_hours_class_attendance_mean,
           list_stddev_samp(habits) AS study_hours_class_attendance_std,
           list_max(habits) AS study_hours_class_attendance_max, list_min(habits) AS study_hours_class_attendance_min,
           list_median(habits) AS study_hours_class_attendance_median,
           coalesce(list_sum(habits), 0) AS study_hours_class_attendance_sum
    FROM (SELECT id, [{sql.render_each("{c}", HABIT_COLS)}] AS habits FROM {_FINITE_EXAMS_SQL})
"""


def category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four categorical feature crosses for train and test loans."""
    return transform_train_and_test(
        spark, data_dir, "loan", loan.build_crosses()
    ).select("split", "id", *loan.FEATURE_CROSSES)


CATEGORY_CROSSES_SQL = f"""
    SELECT split, id, {", ".join(f"{sql.feature_cross(*pair)} AS {name}" for name, pair in loan.FEATURE_CROSSES.items())}
    FROM {sql.union_train_test("loan")}
"""


def category_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract coarser loan categories: the grade letter, and the employment status up to its first underscore."""
    prefix_stages = [
        CategoryPrefix("grade_subgrade", "head_grade"),
        CategoryPrefix("employment_status", "head_employment", "_"),
    ]
    return _select_added_columns(load(spark, data_dir, "loan_train"), *prefix_stages)


CATEGORY_PREFIX_SQL = """
    SELECT id, left(grade_subgrade, 1) AS head_grade, string_split(employment_status, '_')[1] AS head_employment
    FROM loan_train
"""


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric exam columns with all their squares and pairwise products."""
    expansion = Polynomials(exam.NUMERIC_COLS)
    return expansion.transform(load(spark, data_dir, "exam_train")).select(
        "id", *expansion.outputs
    )


_PRODUCTS_SQL = ", ".join(
    f"{sql.finite_or_null(f'{a} * {b}')} AS {a}_{'squared' if a == b else f'x_{b}'}"
    for a, b in combinations_with_replacement(exam.NUMERIC_COLS, 2)
)

POLYNOMIAL_FEATURES_SQL = f"SELECT id, {sql.render_each('{c}', exam.NUMERIC_COLS)}, {_PRODUCTS_SQL} FROM {_FINITE_EXAMS_SQL}"


def bin_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each numeric loan column into five bins of approximately equal frequency."""
    return _select_added_columns(
        load(spark, data_dir, "loan_train"), Binner(loan.MEASURES)
    )


def _binned_sql(edges: str) -> str:
    return f"if(isfinite({{c}}), len(list_filter({edges}, lambda edge: edge <= {{c}}))::INT, NULL) AS {{c}}_binned"


def _quintile_edges_sql(table: str) -> str:
    return f"""(
        SELECT list_filter(list_distinct(edges), lambda edge: edge > edges[1] AND edge < edges[6])
        FROM (SELECT {sql.quantile("{c}", "[0, 0.2, 0.4, 0.6, 0.8, 1]", table)} AS edges)) AS {{c}}_edges"""


BIN_QUANTILE_SQL = f"""
    SELECT id, {sql.render_each(_binned_sql("{c}_edges"), loan.MEASURES)}
    FROM (SELECT *, {sql.render_each(_quintile_edges_sql("loan_train"), loan.MEASURES)} FROM loan_train)
"""


def bin_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each numeric exam column into five equal-width bins."""
    return _select_added_columns(
        load(spark, data_dir, "exam_train"),
        Binner(exam.NUMERIC_COLS, strategy="uniform"),
    )


_UNIFORM_EDGES_SQL = (
    "[{c}_lo + i * (({c}_hi - {c}_lo) / 5) FOR i IN range(1, 5) IF {c}_lo < {c}_hi]"
)

BIN_UNIFORM_SQL = f"""
    SELECT id, {sql.render_each(_binned_sql(_UNIFORM_EDGES_SQL), exam.NUMERIC_COLS)}
    FROM (SELECT *, {sql.render_each("min({c}) OVER () AS {c}_lo, max({c}) OVER () AS {c}_hi", exam.NUMERIC_COLS)}
          FROM {_FINITE_EXAMS_SQL})
"""


def bin_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discretise three loan columns into five k-means bins each, write the assignments and return a cluster summary."""
    loans_df = load(spark, data_dir, "loan_train")
    model = Binner(KMEANS_COLS, strategy="kmeans").fit(loans_df)
    binned_df = model.transform(loans_df).select(
        "id", *[f"{name}_binned" for name in KMEANS_COLS]
    )
    return model.summary(
        ReportWriter(spark, resolve_output_dir(spark, output_dir, "bins")).write_table(
            "bins", binned_df
        )
    )


def configured_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from study hours, attendance and course with all eight configurable feature steps enabled."""
    exams_df = load(spark, data_dir, "exam_train").select(
        "id", *EFFORT_COLS, "gender", "course"
    )
    return fit_stages(
        feature_stages(EFFORT_COLS, ["course"], ALL_STEPS_CONFIG), exams_df
    )[1].drop("gender", "course")


_TWO_SIDED_CLIP_SQL = sql.clip(
    "{c}",
    sql.quantile("{c}", 0.005, "exam_train"),
    sql.quantile("{c}", 0.995, "exam_train"),
)

CONFIGURED_FEATURES_SQL = f"""
    WITH tamed AS (SELECT id, gender, course, {sql.render_each(_TWO_SIDED_CLIP_SQL + " AS {c}", EFFORT_COLS)} FROM exam_train)
    SELECT id, study_hours, class_attendance, {sql.render_each(_LOG_AND_SQRT_SQL, EFFORT_COLS)},
           study_hours * class_attendance AS study_hours_x_class_attendance_fe,
           {sql.finite_or_null("study_hours / (class_attendance + 1e-6)")} AS study_hours_class_attendance_ratio,
           list_avg([study_hours, class_attendance]) AS study_hours_class_attendance_mean,
           list_stddev_samp([study_hours, class_attendance]) AS study_hours_class_attendance_std,
           {sql.feature_cross("gender", "course")} AS gender_course,
           if(course IS NULL, NULL, count(*) OVER (PARTITION BY course)) AS course_freq,
           {sql.render_each(_binned_sql("{c}_edges"), EFFORT_COLS)}
    FROM (SELECT *, {sql.render_each(_quintile_edges_sql("tamed"), EFFORT_COLS)} FROM tamed)
"""
