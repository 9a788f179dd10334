"""Queries that encode categorical columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.features.config import encoding_stages
from tabwright.features.encoding import OneHotModel, OrdinalEncoder, one_hot_encode_long
from tabwright.features.group_statistics import FrequencyEncoder, GroupMeanEncoder
from tabwright.features.routing import ENCODED_SUFFIX, Router
from tabwright.features.target import TargetEncoder
from tabwright.plans import exam, loan
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import load, resolve_output_dir, transform_train_and_test
from tabwright.sources.reports import ReportWriter

TARGET_ENCODED_COLS = ("employment_status", "grade_subgrade", "employment_loan_purpose")


def one_hot_encode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """One-hot encode the test loans using training vocabularies, returning one row per loan and indicator."""
    train_df = load(spark, data_dir, "loan_train")
    test_df = load(spark, data_dir, "loan_test")
    return one_hot_encode_long(train_df, test_df, loan.UNORDERED, ["id"], strict)


ONE_HOT_ENCODE_SQL = sql.union(
    """SELECT id, '{c}_' || value AS feature, (coalesce({c}, 'nan') = value)::INT AS indicator
       FROM (SELECT *, unnest((SELECT list(DISTINCT coalesce({c}, 'nan')) FROM loan_train)) AS value FROM loan_test)""",
    loan.UNORDERED,
)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode education and grade by their declared orders, and employment by its sorted training values."""
    input_cols = ["education_level", "grade_subgrade", "employment_status"]
    encoded_df = transform_train_and_test(
        spark, data_dir, "loan", OrdinalEncoder(input_cols, loan.ORDERS)
    )
    return encoded_df.select("split", "id", *[f"{name}_encoded" for name in input_cols])


ORDINAL_ENCODE_SQL = f"""
    SELECT split, id,
           {sql.position(sql.string_list_literal(loan.ORDERS["education_level"]), "education_level")} AS education_level_encoded,
           {sql.position(sql.string_list_literal(loan.ORDERS["grade_subgrade"]), "grade_subgrade")} AS grade_subgrade_encoded,
           {sql.position(sql.sorted_distinct_values("employment_status", "loan_train"), "employment_status")}
               AS employment_status_encoded
    FROM {sql.union_train_test("loan")}
"""


def encoder_save_and_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the exam encoders, then write the encoded test table.

    Returns each row's one-hot indices and ordinal codes, along with the one-hot vector size.
    """
    writer = ReportWriter(spark, resolve_output_dir(spark, output_dir, "encoders"))
    router = Router(encoding_stages(exam.ENCODING_CONFIG, ENCODED_SUFFIX))
    writer.save_model("encoders", router.fit(load(spark, data_dir, "exam_train")))

    encoders = writer.load_model("encoders")
    encoded_df = writer.write_table(
        "encoded", encoders.transform(load(spark, data_dir, "exam_test"))
    )
    one_hot_model = encoders.find(OneHotModel)
    return encoded_df.select(
        "id",
        *[one_hot_model.slot(name).alias(f"{name}_slot") for name in exam.NOMINAL_COLS],
        lit(sum(map(len, one_hot_model.vocabularies.values()))).alias("width"),
        *[f"{name}_encoded" for name in exam.ORDINAL_LEVELS],
    )


EXAM_ORDINAL_CODES_SQL = ", ".join(
    f"{sql.position(sql.string_list_literal(levels), name)} AS {name}_encoded"
    for name, levels in exam.ORDINAL_LEVELS.items()
)
_VOCABULARY_SQL = "(SELECT list(v ORDER BY v = 'nan', v) FROM (SELECT DISTINCT coalesce({c}, 'nan') AS v FROM exam_train))"

ENCODED_SLOTS_SQL = f"""
    SELECT id, {sql.render_each(f"list_position({_VOCABULARY_SQL}, coalesce({{c}}, 'nan')) - 1 AS {{c}}_slot", exam.NOMINAL_COLS)},
           ({sql.render_each(f"coalesce(len({_VOCABULARY_SQL}), 0)", exam.NOMINAL_COLS, " + ")})::INT AS width, {EXAM_ORDINAL_CODES_SQL}
    FROM exam_test
"""


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the categorical columns of train and test loans using training counts."""
    encoded_df = transform_train_and_test(
        spark, data_dir, "loan", FrequencyEncoder(loan.CATEGORIES)
    )
    return encoded_df.select(
        "split", "id", *[f"{name}_freq" for name in loan.CATEGORIES]
    )


_FREQUENCY_SQL = "if({c} IS NULL, NULL, count(*) FILTER (split = 'train') OVER (PARTITION BY {c})) AS {c}_freq"

FREQUENCY_ENCODE_SQL = f"SELECT split, id, {sql.render_each(_FREQUENCY_SQL, loan.CATEGORIES)} FROM {sql.union_train_test('loan')}"


def group_mean_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training means of rate and amount by grade and by employment status, and each loan's deviations."""
    encoder = GroupMeanEncoder(
        ["grade_subgrade", "employment_status"], ["interest_rate", "loan_amount"]
    )
    return transform_train_and_test(spark, data_dir, "loan", encoder).drop(
        *loan.MEASURES, *loan.CATEGORIES
    )


def group_means_sql(group_cols: list[str], value_cols: list[str]) -> str:
    """Build SQL expressions for group means and deviations. The input must have a ``split`` column."""
    return ", ".join(
        f"""if({group_col} IS NULL, NULL, avg({sql.finite_or_null(value_col)}) FILTER (split = 'train') OVER (PARTITION BY {group_col}))
                AS {group_col}_{value_col}_mean,
            {sql.finite_or_null(value_col)} - {group_col}_{value_col}_mean AS {value_col}_subtract_{group_col}_{value_col}_mean"""
        for group_col in group_cols
        for value_col in value_cols
    )


GROUP_MEAN_DEVIATION_SQL = f"""
    SELECT split, id, {group_means_sql(["grade_subgrade", "employment_status"], ["interest_rate", "loan_amount"])}
    FROM {sql.union_train_test("loan")}
"""


def _load_loans_with_cross(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return loan.build_crosses(["employment_loan_purpose"]).transform(
        load(spark, data_dir, table)
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode three categorical columns of the test loans using smoothed training repayment rates."""
    model = TargetEncoder(TARGET_ENCODED_COLS, loan.PROBLEM.label).fit(
        loan.PROBLEM.labelled(_load_loans_with_cross(spark, data_dir, "loan_train"))
    )
    return model.transform(_load_loans_with_cross(spark, data_dir, "loan_test")).select(
        "id", *[f"{name}_target" for name in TARGET_ENCODED_COLS]
    )


def target_encoding_expr_sql(train_table: str, row_alias: str) -> str:
    """Build a SQL template that target-encodes a column of a new row, using labels from ``train_table``."""
    prior = f"(SELECT avg(label) FROM {train_table})"
    return f"""(SELECT if(count(*) > 1, (sum(label) + {prior}) / (count(*) + 1), {prior})
                FROM {train_table} known WHERE coalesce(known.{{c}}, 'nan') = coalesce({row_alias}.{{c}}, 'nan'))"""


_PURPOSE_CROSS_SQL = f"{sql.feature_cross('employment_status', 'loan_purpose')} AS employment_loan_purpose"

TARGET_ENCODE_SQL = f"""
    WITH fitted AS (SELECT *, {_PURPOSE_CROSS_SQL} FROM {sql.LABELLED_LOANS})
    SELECT id, {sql.render_each(target_encoding_expr_sql("fitted", "arriving") + " AS {c}_target", TARGET_ENCODED_COLS)}
    FROM (SELECT *, {_PURPOSE_CROSS_SQL} FROM loan_test) arriving
"""


def ordered_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode three columns of each labelled loan using the smoothed repayment rate of loans with smaller IDs."""
    labelled_df = loan.PROBLEM.labelled(
        _load_loans_with_cross(spark, data_dir, "loan_train")
    )
    encoded_df = TargetEncoder(TARGET_ENCODED_COLS, loan.PROBLEM.label).fit_transform(
        labelled_df
    )
    return encoded_df.select("id", *[f"{name}_target" for name in TARGET_ENCODED_COLS])


_PRECEDING_TARGET_MEAN_SQL = """
    (sum(label) OVER (PARTITION BY coalesce({c}, 'nan') ORDER BY id) - label + avg(label) OVER ())
    / count(*) OVER (PARTITION BY coalesce({c}, 'nan') ORDER BY id) AS {c}_target"""

ORDERED_TARGET_ENCODE_SQL = f"""
    SELECT id, {sql.render_each(_PRECEDING_TARGET_MEAN_SQL, TARGET_ENCODED_COLS)} FROM (SELECT *, {_PURPOSE_CROSS_SQL} FROM {sql.LABELLED_LOANS})
"""
