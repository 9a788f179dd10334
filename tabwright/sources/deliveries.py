"""Ingest untrusted CSV deliveries: parse valid lines into typed columns and quarantine invalid ones.

Input lines are in the ``raw_line`` column. They are parsed independently, so one very large file does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    array_sort,
    col,
    expr,
    get,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from tabwright.functions.columns import column, columns, collection_literal
from tabwright.functions.csv_fields import (
    BYTE_ORDER_MARK,
    try_parse_field,
    nullify_missing,
    split_line,
)
from tabwright.operators.joins import LookupTable
from tabwright.problem import Problem
from tabwright.runtime import checkpoint
from tabwright.sources.reports import ReportWriter
from tabwright.sources.tables import infer_types

LINES_SCHEMA = "file_id bigint, line_no int, exported_at timestamp_ntz, raw_line string"
# Optional column that gives, for each schema column, the index of its field in the line.
FIELD_ORDER = "field_order"
IS_OK = "status = 'ok'"


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header and empty lines from files stored as one row per line."""
    return lines_df.filter("line_no <> 1 AND raw_line <> ''")


def read_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the data lines of a CSV directory, with their source ``file`` and the ``field_order`` from its header.

    A valid header has exactly the schema's column names, in any order. If a file's first line is not a valid
    header, its field order is null and all its lines, including the first, are returned to be quarantined.
    """
    line = ltrim(col("value"), lit(BYTE_ORDER_MARK))
    # Generated IDs increase within a file split, and checkpointing keeps them stable.
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    lines_df = spark.read.text(path).filter(line != "")
    lines_df = checkpoint(
        lines_df.select(
            col("_metadata.file_path").alias("file"), position, line.alias("raw_line")
        )
    )

    column_names = StructType.fromDDL(schema).names
    header = col("header")
    is_valid_header = array_sort(header) == array_sort(
        collection_literal(column_names, "array<string>")
    )
    field_order = array(
        *[array_position(header, name).cast("int") - 1 for name in column_names]
    )
    first_lines_df = lines_df.groupBy("file").agg(
        F.min("place").alias("place"), min_by("raw_line", "place").alias("first")
    )
    headers = first_lines_df.withColumn("header", split_line(col("first"))).filter(
        is_valid_header
    )
    headers = LookupTable.of(
        headers.select(
            "file", col("place").alias("header_place"), field_order.alias(FIELD_ORDER)
        )
    )
    is_header = col("place").eqNullSafe(col("header_place"))
    return (
        headers.attach(lines_df, ["file"])
        .filter(~is_header)
        .select("file", "raw_line", FIELD_ORDER)
    )


def parse_lines(lines_df: DataFrame, schema: str, id_col: str = "id") -> DataFrame:
    """Add a validation ``status`` and the schema's typed columns, which are null unless the status is ok.

    The status is the first match among bad_header, bad_shape, bad_number, missing_id and ok.
    """
    fields = StructType.fromDDL(schema).fields
    text_cols = {field.name: f"__text_{index}" for index, field in enumerate(fields)}
    field_order = (
        col(FIELD_ORDER)
        if FIELD_ORDER in lines_df.columns
        else collection_literal(list(range(len(fields))), "array<int>")
    )
    is_bad_number = lit(False)
    for field in fields:
        if not isinstance(field.dataType, StringType):
            is_bad_number |= (
                col(text_cols[field.name]).isNotNull() & column(field.name).isNull()
            )
    status = (
        when(field_order.isNull(), "bad_header")
        .when(~array_size("__fields").eqNullSafe(len(fields)), "bad_shape")
        .when(is_bad_number, "bad_number")
        .when(column(id_col).isNull(), "missing_id")
        .otherwise("ok")
    )
    is_ok = expr(IS_OK)
    return (
        lines_df.withColumn("__fields", split_line(col("raw_line")))
        .withColumns(
            {
                name: nullify_missing(get("__fields", field_order[index]))
                for index, name in enumerate(text_cols.values())
            }
        )
        .withColumns(
            {
                field.name: try_parse_field(col(text_cols[field.name]), field.dataType)
                for field in fields
            }
        )
        .withColumn("status", status)
        .select(
            *columns(lines_df.columns),
            "status",
            *[when(is_ok, column(name)).alias(name) for name in text_cols],
        )
        .drop(FIELD_ORDER)
    )


def get_rejected_lines(parsed_df: DataFrame, schema: str) -> DataFrame:
    """Return the invalid lines with their source metadata, raw text and rejection ``reason``."""
    return (
        parsed_df.filter(f"NOT {IS_OK}")
        .drop(*StructType.fromDDL(schema).names)
        .withColumnRenamed("status", "reason")
    )


def load_lines(
    lines_df: DataFrame, schema: str, output_dir: str, id_col: str = "id"
) -> DataFrame:
    """Write valid lines to the typed table ``rows`` and invalid ones to ``quarantine``. Returns all parsed lines."""
    parsed_df = checkpoint(parse_lines(lines_df, schema, id_col))
    valid_df = parsed_df.filter(IS_OK).select(
        *columns(StructType.fromDDL(schema).names)
    )
    ReportWriter(lines_df.sparkSession, output_dir).write_tables(
        {"rows": valid_df, "quarantine": get_rejected_lines(parsed_df, schema)}
    )
    return parsed_df


def infer_column_types(
    lines_df: DataFrame,
    column_names: Sequence[str],
    problem: Problem,
    group_cols: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Infer each file's column types and modelling roles from all lines with the expected field count.

    A single non-conforming value is enough to change a column's inferred type.
    """
    values_df = lines_df.withColumn("fields", split_line(col("raw_line"))).select(
        *columns(group_cols),
        posexplode(
            when(array_size("fields") == len(column_names), col("fields"))
        ).alias("slot", "value"),
    )
    column_name = col("column_name")
    role = (
        when(column_name == problem.id_col, "id")
        .when(column_name == problem.label, "target")
        .when(col("inferred_type") == "string", "categorical")
        .otherwise("numeric")
    )
    return (
        infer_types(values_df, [*group_cols, "slot"])
        .withColumn(
            "column_name",
            collection_literal(list(column_names), "array<string>")[col("slot")],
        )
        .select(
            *columns(group_cols),
            column_name,
            "inferred_type",
            role.alias("role"),
            "n_present",
            "n_missing",
        )
    )
