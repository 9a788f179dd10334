"""Read input tables from Parquet or from CSV files with headers, and validate their schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from tabwright.functions.columns import (
    column,
    columns,
    unpivot_columns,
    require_columns,
)
from tabwright.functions.csv_fields import (
    parse_field_strict,
    try_parse_field,
    nullify_missing,
    unquoted,
)
from tabwright.runtime import new_scratch_path
from tabwright.sources.files import is_directory, list_directory
from tabwright.sources.quoted_csv import CsvRecordReader

type Source = DataFrame | str

CSV_SUFFIXES = (".csv", ".csv.gz")


def read_table(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Read a table from a DataFrame, or from a Parquet or CSV file or directory.

    If ``schema`` is given, its columns are selected, validated and cast. Jobs scan their input many times, so CSV is
    parsed once and staged as Parquet in the shared scratch directory.
    """
    if isinstance(source, str) and _contains_csv_files(spark, source):
        staging_path = new_scratch_path(spark, "csv")
        read_csv(spark, source, schema).write.parquet(staging_path)
        source = staging_path
    df = spark.read.parquet(source) if isinstance(source, str) else source
    return df if schema is None else conform_to_schema(df, schema)


def _contains_csv_files(spark: SparkSession, path: str) -> bool:
    if path.endswith((".parquet", *CSV_SUFFIXES)):
        return path.endswith(CSV_SUFFIXES)
    return is_directory(spark, path) and any(
        name.endswith(CSV_SUFFIXES) for name in list_directory(spark, path)
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema's columns in schema order. Raise if a column is missing or has an incompatible type."""
    expected = StructType.fromDDL(schema)
    require_columns(df, expected.names)
    actual_types = {field.name: field.dataType for field in df.schema}
    if list(actual_types.items()) == [
        (field.name, field.dataType) for field in expected
    ]:
        return df
    type_errors = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected
        if not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if type_errors:
        raise TypeError("; ".join(type_errors))
    return df.select(
        *[
            column(field.name).cast(field.dataType).alias(field.name)
            for field in expected
        ]
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, NumericType):
        return isinstance(
            actual,
            NumericType if isinstance(expected, FractionalType) else IntegralType,
        )
    return actual == expected


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with headers. Missing-value tokens become null; a malformed line or number fails the job.

    Without a ``schema``, types are inferred from all values.
    """
    raw_df = _read_raw_fields(spark, path)
    if schema is None:
        values = unpivot_columns(
            raw_df, {name: column(name) for name in raw_df.columns}
        )
        types = dict(
            infer_types(values, ["column_name"])
            .select("column_name", "inferred_type")
            .collect()
        )
        fields = [
            StructField(name, DataType.fromDDL(types.get(name, "string")))
            for name in raw_df.columns
        ]
    else:
        fields = StructType.fromDDL(schema).fields
        require_columns(raw_df, [field.name for field in fields])
    return raw_df.select(
        *[
            parse_field_strict(nullify_missing(column(field.name)), field)
            for field in fields
        ]
    )


def _read_raw_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV columns as strings.

    Spark's parser cannot split files with multiline fields, so fall back to ``CsvRecordReader`` if any line has an
    odd number of quotes.
    """
    if spark.read.text(path).filter("""regexp_count(value, '"') % 2 = 1""").isEmpty():
        return spark.read.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    reader = CsvRecordReader(spark, path)
    names = reader.first_header()
    fields = [
        unquoted(col("fields")[index]).alias(name) for index, name in enumerate(names)
    ]
    return reader.with_fields(names).select(*fields)


def infer_types(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits each group's raw ``value`` strings, and count present and missing values.

    The inferred type is bigint, double or string. A group with only missing values is inferred as double.
    """
    value = nullify_missing(col("value"))
    n_present = count(value)
    all_parse_as = {
        name: count(try_parse_field(value, DataType.fromDDL(name))) == n_present
        for name in ("bigint", "double")
    }
    inferred_type = (
        when(all_parse_as["bigint"] & (n_present > 0), "bigint")
        .when(all_parse_as["double"], "double")
        .otherwise("string")
    )
    return values.groupBy(*columns(group_cols)).agg(
        inferred_type.alias("inferred_type"),
        n_present.alias("n_present"),
        (count("*") - n_present).alias("n_missing"),
    )
