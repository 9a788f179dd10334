"""Strict parsing of CSV lines and numeric fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructField

from tabwright.functions.numeric import finite

# Tokens treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|[^",]*+)'
# In lenient mode, only a leading quote opens a quoted field. Any other quote, such as an inch mark, is literal text.
_LENIENT_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|(?!")[^,]*+)'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|(?!"))[^,]*+'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_line(line: Column) -> Column:
    """The unquoted fields of a line, or null if it has a stray or unclosed quote."""
    return when(~line.contains('"'), split(line, ",")).otherwise(
        transform(split_raw_fields(line), unquoted)
    )


def split_raw_fields(line: Column, lenient: bool = False) -> Column:
    """Split a line into fields, preserving quotes. Returns null if it has a stray or unclosed quote.

    If ``lenient``, a quote inside an unquoted field is treated as literal text.
    """
    field_pattern = _LENIENT_FIELD_PATTERN if lenient else _FIELD_PATTERN
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({field_pattern}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z"), fields
    )


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Check whether the line ends inside a quoted field, using lenient parsing."""
    first_field = (
        f"{_QUOTED_TAIL_PATTERN}[^,]*+" if begins_in_quotes else _CLOSED_FIELD_PATTERN
    )
    return when(
        line.contains('"'),
        ~line.rlike(rf"\A{first_field}(?:,{_CLOSED_FIELD_PATTERN})*+\z"),
    ).otherwise(begins_in_quotes)


def unquoted(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def nullify_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def try_parse_field(field: Column, data_type: DataType) -> Column:
    """Parse the field as ``data_type``, returning null if it is invalid. Numbers must not contain whitespace."""
    value = field.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(field.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(field.rlike(_DECIMAL_PATTERN), finite(value).cast(data_type))
    return value


def parse_field_strict(value: Column, field: StructField) -> Column:
    """Parse a string as the data type of ``field``. Nulls are preserved, and invalid values fail the job."""
    error_message = concat(
        lit(f"{field.name} is no {field.dataType.simpleString()}: "), value
    )
    parsed = coalesce(
        try_parse_field(value, field.dataType), raise_error(error_message)
    )
    return when(value.isNotNull(), parsed).alias(field.name)
