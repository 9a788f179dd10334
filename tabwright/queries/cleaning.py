"""Queries that filter, clip, impute and scale numeric columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.features.cleaning import (
    Clipper,
    MeanImputer,
    Standardizer,
    replace_non_finite_with_null,
)
from tabwright.functions.numeric import sum_columns, finite
from tabwright.operators.outliers import drop_outliers
from tabwright.plans import exam, loan
from tabwright.plans.inputs import union_splits
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import load, transform_train_and_test

CLIP_LEVELS = {"debt_to_income_ratio": 0.99, "credit_score": 0.99}
CLIP_RANK_ERROR = 0.0002


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop loans with IQR outliers one numeric column at a time, computing quartiles on the remaining rows."""
    return replace_non_finite_with_null(
        drop_outliers(load(spark, data_dir, "loan_train"), loan.MEASURES)
    )


IQR_FILTER_SQL = (
    "WITH kept_0 AS (FROM loan_train), "
    + ", ".join(
        f"""kept_{step + 1} AS (
            SELECT * EXCLUDE (q1, q3) FROM (
                SELECT *, quantile_cont({name}::DOUBLE, 0.25) OVER () AS q1,
                       quantile_cont({name}::DOUBLE, 0.75) OVER () AS q3
                FROM kept_{step} WHERE isfinite({name}))
            WHERE {name} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))"""
        for step, name in enumerate(loan.MEASURES)
    )
    + f" SELECT * REPLACE ({sql.finite_or_null('loan_paid_back')} AS loan_paid_back) FROM kept_{len(loan.MEASURES)}"
)


def quantile_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the numeric columns of train and test loans to exact training quantiles."""
    clipper = Clipper.both_tails(loan.MEASURES, CLIP_LEVELS)
    return transform_train_and_test(spark, data_dir, "loan", clipper).select(
        "split", "id", *loan.MEASURES
    )


def _quantile_clip_sql(lower: float, upper: float) -> str:
    return (
        sql.clip(
            "{c}",
            sql.quantile("{c}", lower, "loan_train"),
            sql.quantile("{c}", upper, "loan_train"),
        )
        + " AS {c}"
    )


QUANTILE_CLIP_SQL = f"""
    SELECT split, id, {sql.render_each("{c}", loan.MEASURES)} FROM (
        SELECT split, id, {sql.render_each(_quantile_clip_sql(0.01, 0.99), ["debt_to_income_ratio", "credit_score"])},
               {sql.render_each(_quantile_clip_sql(0.005, 0.995), ["annual_income", "loan_amount", "interest_rate"])}
        FROM {sql.union_train_test("loan")})
"""


def floor_cap_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the raw numeric columns of train and test loans between a plausible minimum and a training quantile."""
    return transform_train_and_test(
        spark, data_dir, "loan", Clipper(loan.NUMERIC_CLIP_RULES)
    ).select("split", "id", *loan.MEASURES)


def clipped_numeric_sql(train_table: str) -> str:
    """Build SQL expressions that clip the five numeric loan columns, using quantiles from ``train_table``."""
    clip_template = (
        sql.clip("{c}", "1e-6", sql.quantile("{c}", 0.995, train_table)) + " AS {c}"
    )
    min_credit_score = (
        f"greatest(300, {sql.quantile('credit_score', 0.01, train_table)})"
    )
    return f"""
        {clip_template.format(c="annual_income")},
        {sql.clip("debt_to_income_ratio", upper=sql.quantile("debt_to_income_ratio", 0.99, train_table))}
            AS debt_to_income_ratio,
        {sql.clip("credit_score", min_credit_score, sql.quantile("credit_score", 0.99, train_table))} AS credit_score,
        {sql.render_each(clip_template, ["loan_amount", "interest_rate"])}"""


FLOOR_CAP_CLIP_SQL = f"SELECT split, id, {clipped_numeric_sql('loan_train')} FROM {sql.union_train_test('loan')}"


def approx_quantile_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip income and loan amount to approximate quantiles computed in one scan, and add the bounds as columns."""
    loans_df = load(spark, data_dir, "loan_train")
    model = Clipper.both_tails(loan.SKEWED_COLS, relative_error=CLIP_RANK_ERROR).fit(
        loans_df
    )
    output_cols = []
    for name, (lower, upper) in model.bounds.items():
        output_cols += [
            name,
            lit(lower).cast("double").alias(f"{name}_lower"),
            lit(upper).cast("double").alias(f"{name}_upper"),
        ]
    return model.transform(loans_df).select("id", *output_cols)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in train and test exams with training means, and count the imputations per row."""
    train_df = load(spark, data_dir, "exam_train").drop(exam.PROBLEM.label)
    model = MeanImputer(exam.NUMERIC_COLS).fit(train_df)
    imputed_flags = [
        finite(name).isNull().cast("int")
        for name, mean in model.fills.items()
        if mean is not None
    ]
    combined_df = union_splits(
        train=train_df, test=load(spark, data_dir, "exam_test")
    ).withColumn("n_filled", sum_columns([lit(0), *imputed_flags]))
    return model.transform(combined_df).select(
        "split", "id", *exam.NUMERIC_COLS, "n_filled"
    )


MEAN_IMPUTE_SQL = f"""
    SELECT split, id, {sql.render_each("coalesce({c}_raw, {c}_mean) AS {c}", exam.NUMERIC_COLS)},
           {sql.render_each("({c}_raw IS NULL AND {c}_mean IS NOT NULL)::INT", exam.NUMERIC_COLS, " + ")} AS n_filled
    FROM (
        SELECT split, id, {sql.render_each(sql.finite_or_null("{c}") + " AS {c}_raw", exam.NUMERIC_COLS)},
               {sql.render_each("(SELECT avg({c}) FROM exam_train WHERE isfinite({c})) AS {c}_mean", exam.NUMERIC_COLS)}
        FROM {sql.union_train_test("exam")})
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric columns of train and test loans by the training mean and population standard deviation."""
    return transform_train_and_test(
        spark, data_dir, "loan", Standardizer(loan.MEASURES)
    ).select("split", "id", *loan.MEASURES)


def standard_scale_expr_sql(train_table: str) -> str:
    """Build a SQL template that standardises a column, using statistics from ``train_table``."""
    from_clause = f"FROM {train_table} WHERE isfinite({{c}})"
    scale = f"(SELECT if(min({{c}}) < max({{c}}), stddev_pop({{c}}), 1) {from_clause})"
    return (
        f"({sql.finite_or_null('{c}')} - (SELECT avg({{c}}) {from_clause})) / {scale}"
    )


STANDARD_SCALE_SQL = f"""
    SELECT split, id, {sql.render_each(standard_scale_expr_sql("loan_train") + " AS {c}", loan.MEASURES)} FROM {sql.union_train_test("loan")}
"""
