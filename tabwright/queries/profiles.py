"""Data profiling and distribution queries for the exam and loan tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import numeric_columns, union_with_key
from tabwright.operators import distributions, outliers, profile
from tabwright.plans import exam, loan
from tabwright.plans.exploration import explore_classification, explore_regression
from tabwright.queries import sql_parts as sql
from tabwright.queries.data import SCHEMAS, load, resolve_output_dir
from tabwright.runtime import map_concurrently

TRAINING_TABLES = ("exam_train", "loan_train")
INPUT_TABLES = (
    "exam_train",
    "exam_test",
    "exam_template",
    "loan_train",
    "loan_test",
    "loan_template",
)


def _summarise_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    summaries = map_concurrently(
        spark, lambda name: summarise(load(spark, data_dir, name)), table_names
    )
    return union_with_key(dict(zip(table_names, summaries, strict=True)), "table_name")


def _schema_columns(table_names: Sequence[str]) -> list[tuple[str, ...]]:
    """Return a (table name, column name, data type) tuple for each column of the given tables."""
    return [
        (table, *field.split())
        for table in table_names
        for field in SCHEMAS[table].split(",")
    ]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the row, non-missing and exact distinct counts per column of the six input tables."""
    return _summarise_tables(spark, data_dir, INPUT_TABLES, profile.profile)


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
               count(*) AS n_rows, count(value) AS n_present, count(DISTINCT value) AS n_distinct
        FROM (SELECT {sql.finite_or_null(name) if data_type == "double" else name} AS value FROM {table})"""
    for table, name, data_type in _schema_columns(INPUT_TABLES)
)


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each training table in a single scan, using approximate distinct counts and quartiles."""
    return _summarise_tables(
        spark, data_dir, TRAINING_TABLES, profile.approximate_profile
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, with exact quartiles, for each numeric feature and label in the training tables."""
    return _summarise_tables(
        spark,
        data_dir,
        TRAINING_TABLES,
        lambda df: profile.describe(df, numeric_columns(df, ["id"])),
    )


NUMERIC_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(x) AS n, avg(x) AS mean,
               stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
               quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT {sql.finite_or_null(name)} AS x FROM {table})"""
    for table, name, data_type in _schema_columns(TRAINING_TABLES)
    if data_type != "string" and name != "id"
)


def role_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exam column's modelling role and its cardinality, which determines how to encode it."""
    exams_df = load(spark, data_dir, "exam_train")
    return profile.column_roles(exams_df, exam.PROBLEM).join(
        profile.profile(exams_df).select("column_name", "n_distinct"), "column_name"
    )


ROLE_PROJECTION_SQL = f"""
    SELECT column_name,
           CASE WHEN column_name = 'id' THEN 'id' WHEN column_name = 'exam_score' THEN 'target'
                WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS role,
           n_distinct
    FROM ({TABLE_PROFILE_SQL}) WHERE table_name = 'exam_train'
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each categorical exam column and rank them by frequency."""
    return distributions.value_counts(
        load(spark, data_dir, "exam_train"), exam.CATEGORICAL_COLS
    )


VALUE_COUNTS_SQL = f"""
    SELECT column_name, category, n, 100 * n / sum(n) OVER (PARTITION BY column_name) AS percent,
           (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category))::INT AS place
    FROM (SELECT *, count(*) AS n FROM ({sql.unpivot_categorical("exam_train", exam.CATEGORICAL_COLS)}) GROUP BY ALL)
"""


def target_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaid and unpaid loans, with one row per category and class."""
    return distributions.class_counts(
        load(spark, data_dir, "loan_train"), loan.CATEGORIES, loan.PROBLEM.label
    )


TARGET_CROSSTAB_SQL = f"""
    SELECT column_name, category, label, count(*) AS n
    FROM ({sql.unpivot_categorical(sql.LABELLED_LOANS, loan.CATEGORIES, "label,")}) GROUP BY ALL
"""


def _iqr_fences_sql(values_sql: str, group_keys: str) -> str:
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM ({values_sql}) JOIN (
            SELECT {group_keys}, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
            FROM ({values_sql}) GROUP BY ALL) USING ({group_keys}))"""


def iqr_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, IQR fences and outlier percentage for each numeric exam column."""
    stats_df = outliers.box_stats(
        load(spark, data_dir, "exam_train"), [*exam.NUMERIC_COLS, exam.PROBLEM.label]
    )
    quartile_cols = ["q1", "median", "q3", "iqr"]
    bound_cols = ["lower_fence", "upper_fence", "min_value", "max_value"]
    return stats_df.select(
        "column_name", "n", *quartile_cols, *bound_cols, "n_outliers", "outlier_percent"
    )


IQR_PROFILE_SQL = f"""
    SELECT column_name, count(*) AS n, q1, median, q3, q3 - q1 AS iqr, lower_fence, upper_fence,
           min(value) AS min_value, max(value) AS max_value,
           count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS n_outliers,
           100 * n_outliers / count(*) AS outlier_percent
    FROM {_iqr_fences_sql(sql.unpivot_numeric("exam_train", [*exam.NUMERIC_COLS, "exam_score"]), "column_name")}
    GROUP BY column_name, q1, median, q3, lower_fence, upper_fence
"""


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each numeric loan column, separately for repaid and unpaid loans."""
    loans_df = loan.PROBLEM.labelled(
        load(spark, data_dir, "loan_train")
    ).withColumnRenamed(loan.PROBLEM.label, "label")
    stats_df = outliers.box_stats(loans_df, loan.MEASURES, ["label"])
    return stats_df.select(
        "column_name",
        "label",
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_below",
        "n_above",
    )


BOX_STATS_BY_CLASS_SQL = f"""
    SELECT column_name, label, count(*) AS n, q1, median, q3,
           min(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS whisker_low,
           max(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS whisker_high,
           count(*) FILTER (value < lower_fence) AS n_below, count(*) FILTER (value > upper_fence) AS n_above
    FROM {_iqr_fences_sql(sql.unpivot_numeric(sql.LABELLED_LOANS, loan.MEASURES, "label,"), "column_name, label")}
    GROUP BY ALL
"""


def extreme_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest and ten highest outliers of each numeric loan column, with their ids."""
    return outliers.most_extreme(load(spark, data_dir, "loan_train"), loan.MEASURES)


EXTREME_OUTLIERS_SQL = f"""
    WITH fenced AS {_iqr_fences_sql(sql.unpivot_numeric("loan_train", loan.MEASURES, "id,"), "column_name")}
    SELECT column_name, 'low' AS side, (row_number() OVER (PARTITION BY column_name ORDER BY value, id))::INT AS place,
           id, value AS outlier_value, lower_fence AS fence
    FROM fenced WHERE value < lower_fence QUALIFY place <= 10
    UNION ALL
    SELECT column_name, 'high', (row_number() OVER (PARTITION BY column_name ORDER BY value DESC, id))::INT AS place,
           id, value, upper_fence
    FROM fenced WHERE value > upper_fence QUALIFY place <= 10
"""


def histogram_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin exam score histogram per ``internet_access`` group, binned over that group's own range."""
    exams_df = load(spark, data_dir, "exam_train")
    return distributions.histogram(
        exams_df, [exam.PROBLEM.label], ["internet_access"]
    ).drop("column_name")


HISTOGRAM_BY_GROUP_SQL = """
    WITH scores AS (
        SELECT internet_access, exam_score AS x FROM exam_train
        WHERE isfinite(exam_score) AND internet_access IS NOT NULL),
    spans AS (
        SELECT internet_access, count(*) AS size,
               min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM scores GROUP BY ALL),
    bins AS (
        SELECT *, lo + bin * ((hi - lo) / 30) AS lower_edge,
               if(bin = 29, hi, lo + (bin + 1) * ((hi - lo) / 30)) AS upper_edge
        FROM (SELECT *, unnest(range(30))::INT AS bin FROM spans))
    SELECT b.internet_access, bin, lower_edge, upper_edge, count(x) AS n, count(x) / (size * (hi - lo) / 30) AS density
    FROM bins b LEFT JOIN scores s
      ON s.internet_access = b.internet_access AND x >= lower_edge AND (x < upper_edge OR bin = 29)
    GROUP BY b.internet_access, bin, lower_edge, upper_edge, size, lo, hi
"""


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exam score statistics, with exact medians, grouped by each categorical column."""
    return distributions.group_stats(
        load(spark, data_dir, "exam_train"), exam.CATEGORICAL_COLS, exam.PROBLEM.label
    )


GROUP_STATS_SQL = f"""
    SELECT column_name, category, count(*) AS n, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std,
           min(x) AS min_value, max(x) AS max_value
    FROM ({sql.unpivot_categorical("exam_train", exam.CATEGORICAL_COLS, "exam_score AS x,")}) WHERE isfinite(x) GROUP BY ALL
"""


def exam_distribution_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory analysis report for the exam table, and return the bin counts of its numeric columns."""
    exams_df = load(spark, data_dir, "exam_train")
    output_path = resolve_output_dir(spark, output_dir, "exam-exploration")
    return explore_regression(exams_df, exam.PROBLEM, "internet_access", output_path)[
        "range_counts"
    ]


RANGE_COUNTS_SQL = f"""
    WITH measured AS ({sql.unpivot_numeric("exam_train", [*exam.NUMERIC_COLS, "exam_score"])}),
    spans AS (SELECT column_name, min(value) AS lo, max(value) AS hi, count(*) AS size FROM measured GROUP BY ALL),
    starts AS (
        SELECT DISTINCT column_name, hi, size,
               if(step = 0, lo, round_even((lo + step * ((hi - lo) / 10)) * 100, 0) / 100) AS lower_edge
        FROM (SELECT *, unnest(range(10)) AS step FROM spans) WHERE step = 0 OR (lower_edge > lo AND lower_edge < hi)),
    bins AS (
        SELECT *, (row_number() OVER upward - 1)::INT AS bin, coalesce(lead(lower_edge) OVER upward, hi) AS upper_edge
        FROM starts WINDOW upward AS (PARTITION BY column_name ORDER BY lower_edge))
    SELECT b.column_name, bin, lower_edge, upper_edge, count(value) AS n, 100 * count(value) / size AS percent
    FROM bins b LEFT JOIN measured m
      ON m.column_name = b.column_name AND (value > lower_edge OR bin = 0) AND value <= upper_edge
    GROUP BY b.column_name, bin, lower_edge, upper_edge, size
"""


def loan_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory analysis report for the loan table, and return repayment statistics per category."""
    loans_df = load(spark, data_dir, "loan_train")
    output_path = resolve_output_dir(spark, output_dir, "loan-exploration")
    category_stats_df = explore_classification(loans_df, loan.PROBLEM, output_path)[
        "categories"
    ]
    return category_stats_df.withColumnsRenamed(
        {
            "n_positive": "n_paid",
            "n_negative": "n_unpaid",
            "negative_percent": "unpaid_percent",
        }
    )


REPAYMENT_BY_CATEGORY_SQL = f"""
    SELECT column_name, category, count(*) FILTER (label = 1) AS n_paid, count(*) FILTER (label = 0) AS n_unpaid,
           100 * n_unpaid / count(*) AS unpaid_percent,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_percent
    FROM ({sql.unpivot_categorical(sql.LABELLED_LOANS, loan.CATEGORIES, "label,")}) GROUP BY column_name, category
"""
