"""Tests for data sources. The malformed CSV and JSON in this file is synthetic test data."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tabwright import Problem, Task
from tabwright.sources.deliveries import load_lines, read_lines
from tabwright.sources.parameters import (
    PARAMETER_SAVES_SCHEMA,
    ParameterStore,
    read_parameter_saves,
)
from tabwright.sources.reports import ReportWriter, read_report
from tabwright.sources.stored import MergeOnReadTable
from tabwright.sources.tables import read_table
from tabwright.sources.versions import VersionedFolder
from tests.support import table_with_ids, report, table, values

PROBLEM = Problem("score", Task.REGRESSION)


def write_csv_file(directory, filename, text, encoding="utf-8"):
    (directory / filename).write_bytes(text.encode(encoding))
    return str(directory / filename)


def test_csv_schema_is_inferred_after_parsing_null_tokens(spark, tmp_path):
    write_csv_file(
        tmp_path, "a.csv", 'id,size,note\r\n1,NA,"say ""hi"", ok"\r\n', "utf-8-sig"
    )
    write_csv_file(tmp_path, "b.csv", "id,size,note\n2,1.5, None\n3,,null\n")
    df = read_table(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("size", "double"), ("note", "string")]
    assert sorted(map(tuple, df.collect())) == [
        (1, None, 'say "hi", ok'),
        (2, 1.5, " None"),
        (3, None, None),
    ]


def test_reads_multiline_quoted_fields(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "a.csv", 'id,note\n1,"two\nlines"\n2,one\n', "utf-8-sig"
    )
    assert values(read_table(spark, path), "note") == ["two\nlines", "one"]
    write_csv_file(tmp_path, "b.csv", "id,note\n3,plain\n")
    assert values(read_table(spark, str(tmp_path)), "note") == [
        "two\nlines",
        "one",
        "plain",
    ]


def test_enforces_explicit_schema(spark, tmp_path):
    path = write_csv_file(tmp_path, "a.csv", "size,id\nbig,1\n")
    assert values(read_table(spark, path, "id bigint"), "id") == [1]
    with pytest.raises(ValueError, match="missing columns: age"):
        read_table(spark, path, "id bigint, age bigint")
    with pytest.raises(PySparkException, match="size is no double: big"):
        read_table(spark, path, "size double")
    with pytest.raises(TypeError, match="size is string, not double"):
        read_table(spark, table(spark, "size string", ["1"]), "size double")
    assert read_table(spark, table(spark, "size int", [1]), "size double").dtypes == [
        ("size", "double")
    ]


def test_ingestion_loads_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    input_dir = tmp_path / "in"
    schema = "id bigint, size double"
    input_dir.mkdir()
    write_csv_file(input_dir, "a.csv", "id,size\r\n1,2.5\r\n\r\n2,two\r\n", "utf-8-sig")
    write_csv_file(input_dir, "b.csv", '"id","size"\n"3","NA"\n4\n,1\n')
    load_lines(read_lines(spark, str(input_dir), schema), schema, str(tmp_path))
    writer = ReportWriter(spark, str(tmp_path))
    assert sorted(map(tuple, writer.read_table("rows").collect())) == [
        (1, 2.5),
        (3, None),
    ]
    assert {
        (Path(row.file).name, row.raw_line, row.reason)
        for row in writer.read_table("quarantine").collect()
    } == {
        ("a.csv", "2,two", "bad_number"),
        ("b.csv", "4", "bad_shape"),
        ("b.csv", ",1", "missing_id"),
    }


@pytest.mark.parametrize(
    ("text", "rows", "reasons"),
    [
        ("b,id,a\n3,1,2\nb,id,a\n", [(1, 2.0, 3.0)], ["bad_number"]),
        ("id,a,c\n1,2,3\n", [], ["bad_header"] * 2),
        ("id,a,a\n1,2,3\n", [], ["bad_header"] * 2),
        ("1,2,3\nid,a,b\n4,5,6\n", [], ["bad_header"] * 3),
    ],
    ids=["reordered and repeated", "renamed", "doubled", "missing"],
)
def test_ingestion_resolves_columns_from_each_file_header(
    spark, tmp_path, text, rows, reasons
):
    input_dir = tmp_path / "in"
    schema = "id bigint, a double, b double"
    input_dir.mkdir()
    write_csv_file(input_dir, "odd.csv", text)
    write_csv_file(input_dir, "plain.csv", "id,a,b\n7,8,9\n")
    load_lines(read_lines(spark, str(input_dir), schema), schema, str(tmp_path))
    writer = ReportWriter(spark, str(tmp_path))
    assert sorted(map(tuple, writer.read_table("rows").collect())) == [
        *rows,
        (7, 8.0, 9.0),
    ]
    assert [row.reason for row in writer.read_table("quarantine").collect()] == reasons


def test_reads_external_report_with_byte_order_mark(spark, tmp_path):
    write_csv_file(tmp_path, "a.csv", '"feature",importance\r\nNA,0.5\r\n', "utf-8-sig")
    (row,) = read_report(
        spark, str(tmp_path), "feature string, importance double"
    ).collect()
    assert tuple(row) == ("NA", 0.5)


def test_readers_see_only_latest_report_version(spark, tmp_path):
    writer = ReportWriter(spark, str(tmp_path))
    schema = "id bigint, model string"
    for models in (["a", "b"], ["c"], []):
        writer.write_csv(
            "lists", table_with_ids(spark, "model string", models), folder_per="model"
        )
        assert values(writer.read_csv("lists", schema), "model") == models
        assert (
            values(read_report(spark, f"{tmp_path}/lists", schema), "model") == models
        )
    assert writer.latest_paths() == {"lists": f"{tmp_path}/lists/v00000003"}


def test_report_is_sorted_within_each_partition_directory(spark, tmp_path):
    df = table_with_ids(spark, "model string", ["a", "b"] * 20).repartition(4)
    ReportWriter(spark, str(tmp_path)).write_csv(
        "lists", df, folder_per="model", order=["id"]
    )
    assert report(tmp_path, "lists")["id"].tolist() == [
        *range(0, 40, 2),
        *range(1, 40, 2),
    ]


def test_failed_write_leaves_latest_version_unchanged(spark, tmp_path):
    def fail_mid_write(path):
        Path(path).mkdir()
        raise OSError("disk full")

    folder = VersionedFolder(spark, str(tmp_path))
    first_version = folder.publish(lambda path: Path(path).mkdir())
    with pytest.raises(OSError, match="disk full"):
        folder.publish(fail_mid_write)
    assert folder.latest() == first_version
    assert (
        folder.publish(lambda path: Path(path).mkdir())
        == folder.latest()
        != first_version
    )


def test_merge_on_read_table_keeps_latest_record_across_upserts_and_compaction(
    spark, tmp_path
):
    schema = "id bigint, age int, text string"
    target_table = MergeOnReadTable(
        spark, str(tmp_path), ["id"], ["age"], compact_after=2
    )
    target_table.seed(table(spark, schema, [1, 2], [None, None], ["seed", "seed"]))
    for batch in (
        [[2, 3], [5, 5], ["new", "new"]],
        [[3], [6], ["newer"]],
        [[2, 3], [4, 5], ["late", "new"]],
    ):
        target_table.merge(table(spark, schema, *batch))
    assert [version.tag for version in target_table.folder.versions()] == [
        "snapshot",
        None,
        None,
        "snapshot",
        None,
    ]
    assert values(target_table.read(), "text") == ["seed", "new", "newer"]


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    target_table = MergeOnReadTable(
        spark, str(tmp_path), ["id"], ["age"], compact_after=3
    )
    target_table.seed(spark.range(50_000).selectExpr("id", "0 AS age"))
    for age in range(1, 7):
        target_table.merge(table(spark, "id bigint, age int", [0, age], [age, age]))
    parts = target_table.parts()
    assert (parts[0].number, len(parts)) == (1, 3)
    assert values(target_table.read(), "age") == [6, 1, 2, 3, 4, 5, 6] + [0] * 49_993


def saves(spark, payloads, first_id=0):
    return table(
        spark,
        PARAMETER_SAVES_SCHEMA,
        range(first_id, first_id + len(payloads)),
        ["trial"] * len(payloads),
        payloads,
    )


def make_parameter_json(day, **params_by_model):
    return json.dumps(
        {"timestamp": f"2024-01-{day:02d} 00:00:00", "hyperparameters": params_by_model}
    )


def test_older_parameters_do_not_overwrite_newer_ones(spark, tmp_path):
    store = ParameterStore(spark, str(tmp_path))
    newer_df = saves(spark, [make_parameter_json(9, oak={"depth": 9}), "{"])
    for batch_df in (
        newer_df,
        saves(
            spark,
            [make_parameter_json(1, oak={"depth": 1, "rate": 1}, pine={"kind": "2"})],
            first_id=5,
        ),
        newer_df,
    ):
        store.merge(batch_df)
    assert store.load("trial", ["oak", "pine"]) == {
        "oak": {"depth": 9},
        "pine": {"kind": "2"},
    }
    assert store.rejected.read().count() == 1


def test_reads_parameter_files_from_directory(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"{day}.json").write_text(
            make_parameter_json(day, oak={"depth": day}).replace(", ", ",\n")
        )
    store = ParameterStore(spark, str(tmp_path / "store"))
    store.merge(read_parameter_saves(spark, str(tmp_path), "trial"))
    assert store.load("trial", ["oak"]) == {"oak": {"depth": 2}}


def test_invalid_parameter_payloads_are_rejected_with_reason(spark, tmp_path):
    valid_json = make_parameter_json(1, oak={"depth": 1})
    reason_by_payload = {
        valid_json + valid_json: "malformed_json",
        valid_json.replace(": 1", ": NaN"): "malformed_json",
        valid_json.replace('"', "'"): "malformed_json",
        "[" * 100_000: "malformed_json",
        "7": "malformed_json",
        valid_json.replace("01-01 00", "01-01T00"): "bad_timestamp",
        valid_json.replace("00:00:00", "24:00:00"): "bad_timestamp",
        valid_json.replace("hyper", "Hyper"): "bad_hyperparameters",
        make_parameter_json(1, oak={}, pine=[]): "bad_hyperparameters",
    }
    store = ParameterStore(spark, str(tmp_path))
    store.merge(saves(spark, list(reason_by_payload)))
    assert values(store.rejected.read(), "reason", "save_id") == list(
        reason_by_payload.values()
    )
    assert store.parameters().isEmpty()


def test_duplicate_json_key_keeps_last_value(spark, tmp_path):
    payload = """{"timestamp": "never", "timestamp": "2024-01-01 00:00:00", "hyperparameters": {
        "oak": {"lost": 1}, "oak": {"depth": 1, "depth": 123456789012345678901234567890, "half": "\\ud800"}}}"""
    store = ParameterStore(spark, str(tmp_path))
    store.merge(saves(spark, [payload]))
    assert store.load("trial", ["oak"]) == {
        "oak": {"depth": 1.2345678901234568e29, "half": "?"}
    }
