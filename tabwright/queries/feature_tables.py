"""Queries that build the full feature tables and model matrices for the exam and loan tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, substr, transform

from tabwright.features.encoding import OneHotModel
from tabwright.functions.columns import feature_name, union_with_key
from tabwright.plans import exam, loan
from tabwright.plans.feature_tables import FeatureTables
from tabwright.plans.inputs import union_splits
from tabwright.queries import sql_parts as sql
from tabwright.queries.cleaning import clipped_numeric_sql, standard_scale_expr_sql
from tabwright.queries.data import load, resolve_output_dir
from tabwright.queries.derived import (
    AFFORDABILITY_COLUMNS_SQL,
    HABIT_COLS,
    LOG_COLUMNS_SQL,
)
from tabwright.queries.encodings import (
    EXAM_ORDINAL_CODES_SQL,
    group_means_sql,
    target_encoding_expr_sql,
)


def _build_exam_tables(spark: SparkSession, data_dir: str) -> FeatureTables:
    return FeatureTables.build(
        exam.feature_stages(),
        load(spark, data_dir, "exam_train"),
        load(spark, data_dir, "exam_test"),
    )


def _build_loan_tables(spark: SparkSession, data_dir: str) -> FeatureTables:
    return FeatureTables.build(
        loan.feature_stages(),
        load(spark, data_dir, "loan_train"),
        load(spark, data_dir, "loan_test"),
    )


def _concat_indicators(feature_names: Column) -> Column:
    return array_join(feature_names, "|").alias("indicators")


def exam_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exam train and test features, and return them with active one-hot indicators joined into one column."""
    tables = _build_exam_tables(spark, data_dir).write(
        resolve_output_dir(spark, output_dir, "exam-features")
    )
    one_hot = tables.fitted.find(OneHotModel)
    indicator_features = {
        feature
        for name in exam.NOMINAL_COLS
        for feature in one_hot.features(name).values()
    }
    combined_df = union_splits(
        train=tables.train.drop(exam.PROBLEM.label), test=tables.test
    )
    indicator_cols = [
        field.name
        for field in tables.test.schema
        if feature_name(field) in indicator_features
    ]
    return combined_df.select("*", _concat_indicators(one_hot.active_features())).drop(
        *exam.CATEGORICAL_COLS, *indicator_cols
    )


_GROUP_FEATURES = [
    name
    for group_col in ("course", "study_method")
    for value_col in HABIT_COLS
    for name in (
        f"{group_col}_{value_col}_mean",
        f"{value_col}_subtract_{group_col}_{value_col}_mean",
    )
]
_PRE_ENCODING_FEATURES = [
    *exam.NUMERIC_COLS,
    "class_attendance_x_study_hours_fe",
    "study_hours_add_sleep_hours_fe",
    *_GROUP_FEATURES,
]
_POST_ENCODING_FEATURES = [
    "class_attendance_x_sleep_quality_encoded_fe",
    *[f"study_hours_x_{name}_encoded_fe" for name in exam.ORDINAL_LEVELS],
    "class_attendance_study_hours_ratio",
]
_PERCENTILE_CLIP_SQL = sql.clip(
    "{c}",
    sql.quantile("{c}", 0.01, "exam_train"),
    sql.quantile("{c}", 0.99, "exam_train"),
)
_MEAN_IMPUTED_SQL = "coalesce({c}, avg({c}) FILTER (split = 'train') OVER ()) AS {c}"
_INDICATOR_SQL = """
    if(bool_or(split = 'train') OVER (PARTITION BY coalesce({c}, 'nan')),
       '{c}_' || coalesce({c}, 'nan') || '_encoded', NULL)"""

EXAM_FEATURE_TABLE_SQL = f"""
    WITH tamed AS (
        SELECT * REPLACE ({sql.render_each(_PERCENTILE_CLIP_SQL + " AS {c}", exam.NUMERIC_COLS)}), {EXAM_ORDINAL_CODES_SQL}
        FROM {sql.union_train_test("exam")}),
    derived AS (
        SELECT *, class_attendance * study_hours AS class_attendance_x_study_hours_fe,
               study_hours + sleep_hours AS study_hours_add_sleep_hours_fe,
               {group_means_sql(["course", "study_method"], HABIT_COLS)},
               class_attendance * sleep_quality_encoded AS class_attendance_x_sleep_quality_encoded_fe,
               {sql.render_each("study_hours * {c}_encoded AS study_hours_x_{c}_encoded_fe", exam.ORDINAL_LEVELS)},
               {sql.finite_or_null("class_attendance / (study_hours + 1e-6)")} AS class_attendance_study_hours_ratio
        FROM tamed)
    SELECT split, id, {sql.render_each(_MEAN_IMPUTED_SQL, _PRE_ENCODING_FEATURES)}, {sql.render_each("{c}_encoded", exam.ORDINAL_LEVELS)},
           {sql.render_each(_MEAN_IMPUTED_SQL, _POST_ENCODING_FEATURES)}, concat_ws('|', {sql.render_each(_INDICATOR_SQL, exam.NOMINAL_COLS)}) AS indicators
    FROM derived
"""

# All numeric exam features, including one-hot indicators, unpivoted to (split, id, feature, value).
EXAM_FEATURE_VALUES_SQL = f"""(
    WITH prepared AS ({EXAM_FEATURE_TABLE_SQL}),
    vocabulary AS (
        SELECT list(DISTINCT name) FROM (SELECT unnest(string_split(indicators, '|')) AS name FROM prepared)
        WHERE name <> '')
    SELECT split, id, feature, value
    FROM (SELECT split, id, COLUMNS(* EXCLUDE (split, id, indicators))::DOUBLE FROM prepared)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, id))))
    UNION ALL
    SELECT split, id, feature, list_contains(string_split(indicators, '|'), feature)::DOUBLE
    FROM (SELECT split, id, indicators, unnest((FROM vocabulary)) AS feature FROM prepared))"""


def exam_model_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the native and numeric views of the exam features, and return each view's feature inventory."""
    output_path = resolve_output_dir(spark, output_dir, "exam-views")
    views = _build_exam_tables(spark, data_dir).write_views(
        exam.VIEWS, exam.PROBLEM, output_path
    )
    inventories = {name: view.inventory(exam.PROBLEM) for name, view in views.items()}
    return union_with_key(inventories, "view_name")


EXAM_MODEL_VIEWS_SQL = f"""
    WITH exams AS {sql.union_train_test("exam")},
    presence AS (
        SELECT split, feature, 'numeric' AS role, value IS NOT NULL AS present FROM {EXAM_FEATURE_VALUES_SQL}
        UNION ALL
        {sql.union("SELECT split, '{c}', 'categorical', {c} IS NOT NULL FROM exams", exam.CATEGORICAL_COLS)}),
    features AS (
        SELECT feature, role, count(*) FILTER (present AND split = 'train') AS n_train,
               count(*) FILTER (present AND split = 'test') AS n_test
        FROM presence GROUP BY ALL)
    SELECT 'native' AS view_name, * FROM features WHERE NOT ends_with(feature, '_encoded')
    UNION ALL
    SELECT 'numeric', * FROM features WHERE role = 'numeric'
"""


def loan_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the loan train and test features, and return them without the raw categorical columns."""
    tables = _build_loan_tables(spark, data_dir).write(
        resolve_output_dir(spark, output_dir, "loan-features")
    )
    output_cols = [
        "id",
        *loan.NUMERIC_FEATURES,
        "employment_loan_purpose",
        "head_grade",
    ]
    return union_splits(
        train=tables.train.select(*output_cols), test=tables.test.select(*output_cols)
    )


_CLIPPED_RATIO_SQL = (
    sql.clip("{c}", "0", sql.quantile("{c}", 0.995, "derived WHERE split = 'train'"))
    + " AS {c}"
)
_LOAN_FEATURES_SQL = f"""(
    WITH logged AS (SELECT * REPLACE ({LOG_COLUMNS_SQL}) FROM {sql.union_train_test("loan")}),
    bounded AS (SELECT * REPLACE ({clipped_numeric_sql("logged WHERE split = 'train'")}) FROM logged),
    derived AS (SELECT *, {AFFORDABILITY_COLUMNS_SQL} FROM bounded)
    SELECT * REPLACE ({sql.render_each(_CLIPPED_RATIO_SQL, loan.RATIO_CLIP_RULES)}),
           {sql.feature_cross("employment_status", "loan_purpose")} AS employment_loan_purpose,
           left(grade_subgrade, 1) AS head_grade
    FROM derived)"""

LOAN_FEATURE_TABLE_SQL = f"""
    SELECT split, id, {sql.render_each("{c}", loan.NUMERIC_FEATURES)}, employment_loan_purpose, head_grade
    FROM {_LOAN_FEATURES_SQL}
"""


def loan_model_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three loan model matrices for train and test, and return all encoded features of the test rows.

    In the result, the active one-hot indicators are joined into one pipe-delimited column.
    """
    feature_tables = _build_loan_tables(spark, data_dir)
    labelled_df = loan.PROBLEM.labelled(feature_tables.train)
    encoded_tables = FeatureTables.build(
        [loan.matrix_encoder()], labelled_df, feature_tables.test
    ).materialized()
    encoded_tables.write_views(
        loan.VIEWS, loan.PROBLEM, resolve_output_dir(spark, output_dir, "loan-matrices")
    )
    active_features = encoded_tables.fitted.find(OneHotModel).active_features()
    output_cols = [
        name
        for name in encoded_tables.test.columns
        if name.startswith(("num__", "cat__", "ordinal__", "target__"))
    ]
    return encoded_tables.test.select(
        "id",
        *output_cols,
        _concat_indicators(
            transform(
                active_features, lambda name: substr(name, lit(len("onehot__") + 1))
            )
        ),
    )


_LABEL_ENCODED_SQL = (
    sql.position(sql.sorted_distinct_values("{c}", "fitted"), "{c}") + " AS cat__{c}"
)
_ORDINAL_ENCODED_SQL = ", ".join(
    f"{sql.position(sql.string_list_literal(levels), name)} AS ordinal__{name}"
    for name, levels in loan.ORDERS.items()
)
_KNOWN_CATEGORY_SQL = "if(coalesce({c}, 'nan') IN (SELECT coalesce({c}, 'nan') FROM fitted), '{c}_' || coalesce({c}, 'nan'), NULL)"

LOAN_MODEL_MATRICES_SQL = f"""
    WITH features AS {_LOAN_FEATURES_SQL},
    fitted AS (SELECT *, loan_paid_back AS label FROM features WHERE loan_paid_back IN (0, 1))
    SELECT id, {sql.render_each(f"coalesce({standard_scale_expr_sql('fitted')}, 0) AS num__{{c}}", loan.NUMERIC_FEATURES)},
           {sql.render_each(_LABEL_ENCODED_SQL, [*loan.CATEGORIES, *loan.DERIVED_CATEGORICAL_COLS])}, {_ORDINAL_ENCODED_SQL},
           {target_encoding_expr_sql("fitted", "arriving").format(c="employment_status")} AS target__employment_status,
           {target_encoding_expr_sql("fitted", "arriving").format(c="employment_loan_purpose")}
               AS target__employment_loan_purpose,
           concat_ws('|', {sql.render_each(_KNOWN_CATEGORY_SQL, [*loan.UNORDERED, "employment_loan_purpose"])}) AS indicators
    FROM features arriving WHERE split = 'test'
"""
