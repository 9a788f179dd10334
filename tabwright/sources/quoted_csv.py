"""Parallel reader for CSV files whose quoted fields may contain line breaks.

Whether a line starts a record depends on all preceding input, so each file split is parsed speculatively from both
start states: outside quotes and inside quotes. A line or split either resets the quote state (it ends in the same state
regardless of how it starts), preserves it, or toggles it. A running count of toggles since the last reset therefore
gives the actual start state of each split. Only the lines of multiline records are shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    format_string,
    left,
    length,
    lit,
    ltrim,
    max_by,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabwright.functions.columns import collection_literal
from tabwright.functions.csv_fields import (
    BYTE_ORDER_MARK,
    parse_field_strict,
    ends_in_quotes,
    nullify_missing,
    unquoted,
    split_raw_fields,
)
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import preceding_rows_window
from tabwright.runtime import checkpoint

# An unclosed quote could merge much of a file into one record, so multiline records over this size raise an error.
MAX_RECORD_BYTES = 64 * 1024 * 1024

_SPLIT_KEYS = ["file", "split"]
# For each start state of a split, track whether a line starts and ends in quotes and how many records began before it.
_QUOTE_START_STATES = ("if_outside", "if_inside")
_PARSE_STATE_FIELDS = {
    "is_inside": "boolean",
    "ends_inside": "boolean",
    "records": "long",
}


def load_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load CSV files with headers as ``file``, 1-based ``record_no`` and ``first_line``, and the schema's columns.

    Columns are matched by name against each file's header, which may start with a byte order mark. Quoted strings are
    preserved, even if empty or NA; unquoted missing-value tokens become null. A quote inside an unquoted field is
    treated as a literal, and blank lines are skipped. The job fails on a missing column, an unclosed quote, text after
    a closing quote, a wrong field count or a malformed number.
    """
    fields = StructType.fromDDL(schema).fields

    def parse_column(index: int, field: StructField) -> Column:
        raw_value = col("fields")[index]
        if isinstance(field.dataType, StringType):
            return unquoted(nullify_missing(raw_value)).alias(field.name)
        return parse_field_strict(nullify_missing(unquoted(raw_value)), field)

    records = CsvRecordReader(spark, path).with_fields([field.name for field in fields])
    return records.select(
        "file",
        "record_no",
        "first_line",
        *[parse_column(index, field) for index, field in enumerate(fields)],
    )


class CsvRecordReader:
    """Reads the CSV records under a path, regardless of how the files are split across tasks."""

    def __init__(self, spark: SparkSession, path: str):
        lines = _read_numbered_lines(spark, path)
        position_cols = ["file", "record_no", "first_line"]
        is_single_line_record = expr(
            "NOT is_inside AND NOT ends_inside AND record_no > 0"
        )
        assembled = _assemble_records(
            checkpoint(
                lines.filter(~is_single_line_record).select(*position_cols, "text")
            )
        )
        records = (
            lines.filter(is_single_line_record)
            .select(*position_cols, "text")
            .union(assembled.filter("record_no > 0"))
        )
        self._records = records.withColumn("text", _strip_carriage_return(col("text")))
        header = _strip_carriage_return(ltrim(col("text"), lit(BYTE_ORDER_MARK)))
        header = transform(split_raw_fields(header, lenient=True), unquoted)
        self._headers = checkpoint(
            assembled.filter("record_no = 0").select("file", header.alias("header"))
        )

    def first_header(self) -> list[str]:
        first_row = self._headers.orderBy("file").first()
        return (first_row and first_row.header) or []

    def with_fields(self, names: Sequence[str]) -> DataFrame:
        """Return each record's position and a ``fields`` array of the named columns' raw values, including quotes."""
        required = collection_literal(list(names), "array<string>")
        header = col("header")
        header_checks = self._headers.withColumn(
            "missing", coalesce(array_except(required, header), required)
        )
        if invalid := header_checks.filter(
            "header IS NULL OR size(missing) > 0"
        ).first():
            raise ValueError(
                f"missing columns in {invalid.file}: {', '.join(invalid.missing)}"
            )
        field_indices = transform(
            required, lambda name: array_position(header, name).cast("int") - 1
        )
        layouts = LookupTable.in_place(
            self._headers.select(
                "file", size(header).alias("width"), field_indices.alias("order")
            )
        )
        fields = array(
            *[col("fields")[col("order")[index]] for index in range(len(names))]
        )
        error_message = format_string(
            "the record at line %d of %s is malformed", "first_line", "file"
        )
        fields = when(array_size("fields") == col("width"), fields).otherwise(
            raise_error(error_message)
        )
        records = layouts.attach(self._records, ["file"], "inner")
        records = records.withColumn(
            "fields", split_raw_fields(col("text"), lenient=True)
        )
        # The explode blocks predicate pushdown, which would make downstream filters parse the text again.
        return records.select(
            "file", "record_no", "first_line", explode(array(fields)).alias("fields")
        )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line that belongs to a record, with its line number as ``first_line``. Headers have ``record_no`` 0."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split_key",
        "value AS text",
        r"value NOT IN ('', '\r') AS is_filled",
    )
    end_states = {
        name: ends_in_quotes(col("text"), name == "stays_open")
        for name in ("opens", "stays_open")
    }
    # A second scan might split the files differently, so checkpoint the parse states together with the lines.
    lines = checkpoint(_with_parse_states(lines.withColumns(end_states)))
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("n_lines"),
        *[
            max_by(f"ends_inside_{state}", "lines").alias(name)
            for name, state in zip(end_states, _QUOTE_START_STATES, strict=True)
        ],
        array(
            *[
                expr(f"count_if(is_filled AND NOT is_inside_{state})")
                for state in _QUOTE_START_STATES
            ]
        ).alias("n_records"),
    )
    preceding_splits = preceding_rows_window(["file"], ["split"])

    def sum_preceding(expression: str) -> Column:
        return zeroifnull(F.sum(expr(expression)).over(preceding_splits))

    toggles_at_reset = zeroifnull(
        F.max(expr("IF(opens = stays_open, flips, NULL)")).over(preceding_splits)
    )
    split_stats = split_stats.withColumn("flips", sum_preceding("int(opens)"))
    split_starts = split_stats.withColumn(
        "way", ((col("flips") - toggles_at_reset) % 2).cast("int")
    ).select(
        *_SPLIT_KEYS,
        "way",
        sum_preceding("n_lines").alias("lines_before"),
        sum_preceding("n_records[way]").alias("records_before"),
    )
    return (
        LookupTable.of(split_starts)
        .attach(lines, _SPLIT_KEYS, "inner")
        .withColumns(
            {
                name: expr(f"IF(way = 0, {name}_if_outside, {name}_if_inside)")
                for name in _PARSE_STATE_FIELDS
            }
        )
        .filter("is_inside OR is_filled")
        .withColumn("record_no", expr("records_before + records - int(is_inside)"))
        .withColumn("first_line", expr("lines_before + lines + 1"))
    )


def _with_parse_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's offset within its split as ``lines``, and the ``_PARSE_STATE_FIELDS`` for both start states.

    Tasks read each split sequentially, so no sort is needed.
    """

    def compute_quote_states(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
        """Return whether a quoted field is open before each line and after the last one."""
        opens, stays_open = (
            lines[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "stays_open")
        )
        toggles = starts_inside + opens.cumsum()
        toggles_at_reset = np.maximum.accumulate(
            np.where(opens == stays_open, toggles - opens, 0)
        )
        return np.append(starts_inside, (toggles - toggles_at_reset) % 2 == 1)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        n_lines = 0
        parser_states = []
        for batch in filter(len, batches):
            split_keys = batch["split_key"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(split_keys[1:] != split_keys[:-1]) + 1, len(batch)]
            ):
                if split_keys[start] != current_split:
                    current_split = split_keys[start]
                    n_lines = 0
                    parser_states = [(False, 0), (True, 0)]
                lines = batch[start:end]
                new_columns = [n_lines + np.arange(end - start)]
                for state_index, (starts_inside, n_records) in enumerate(parser_states):
                    is_inside = compute_quote_states(lines, starts_inside)
                    starts_record = (
                        lines["is_filled"].to_numpy(zero_copy_only=False)
                        & ~is_inside[:-1]
                    )
                    new_columns += [
                        is_inside[:-1],
                        is_inside[1:],
                        n_records + starts_record.cumsum() - starts_record,
                    ]
                    parser_states[state_index] = (
                        is_inside[-1],
                        n_records + starts_record.sum(),
                    )
                n_lines += len(lines)
                yield pa.record_batch(
                    [*lines.columns, *new_columns],
                    [*lines.column_names, *new_column_types],
                )

    new_column_types = {"lines": "long"} | {
        f"{name}_{state}": dtype
        for state in _QUOTE_START_STATES
        for name, dtype in _PARSE_STATE_FIELDS.items()
    }
    return lines_df.mapInArrow(
        process_batches,
        ", ".join([lines_df.schema.toDDL(), *map(" ".join, new_column_types.items())]),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("file", "record_no")
    record_sizes = grouped.agg(
        F.min("first_line").alias("line"),
        F.sum(octet_length("text") + 1).alias("bytes"),
    )
    if oversized := record_sizes.filter(col("bytes") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"the quotes from line {oversized.line} of {oversized.file} on enclose over {MAX_RECORD_BYTES} bytes"
        )
    text = array_join(
        sort_array(collect_list(struct("first_line", "text")))["text"], "\n"
    )
    return grouped.agg(F.min("first_line").alias("first_line"), text.alias("text"))


def _strip_carriage_return(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
