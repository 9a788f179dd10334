"""Test that multiline CSV parsing matches Python's csv module regardless of input split boundaries."""

import csv
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException

from tabwright.sources import quoted_csv
from tabwright.sources.quoted_csv import load_records
from tabwright.sources.tables import read_csv

SCHEMA = "id bigint, note string"
# Synthetic text fragments that exercise parser edge cases; some resemble CSV records.
CSV_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    '\n7,"fake"\n',
    "\\",
    "é",
    "😀",
    "NA",
]


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.mark.parametrize(
    ("split_bytes", "ending", "mark"),
    [(61, "\n", ""), (97, "\r\n", "﻿"), (10**6, "\n", "")],
)
def test_records_and_line_numbers_match_csv_module(
    spark, tmp_path, split_bytes, ending, mark
):
    rng = random.Random(split_bytes)
    buffer = io.StringIO(newline="")
    notes = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(80)
    ] + ["long\n" * 60, "", "NA"]
    writer = csv.writer(buffer, quoting=csv.QUOTE_NONNUMERIC, lineterminator=ending)
    writer.writerows(
        [
            ("not\nused", "note", "id"),
            *((0, note, row_id) for row_id, note in enumerate(notes)),
        ]
    )
    (tmp_path / "notes.csv").write_bytes((mark + buffer.getvalue()).encode())

    reader = csv.reader(line + "\n" for line in buffer.getvalue().split("\n")[:-1])
    rows = [(row, reader.line_num) for row in reader]
    expected = [
        (record_no, rows[record_no - 1][1] + 1, int(row[2]), row[1])
        for record_no, (row, _) in enumerate(rows)
        if record_no
    ]
    session = session_with_split_size(spark, split_bytes)
    assert (
        session.read.text(str(tmp_path)).rdd.getNumPartitions()
        >= len(buffer.getvalue()) // split_bytes
    )
    assert (
        sorted(
            row[1:] for row in load_records(session, str(tmp_path), SCHEMA).collect()
        )
        == expected
    )


@pytest.mark.parametrize("split_bytes", [23, 150, 10**6])
def test_quotes_in_unquoted_fields_are_literal_as_in_csv_module(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)

    def make_random_field():
        if rng.random() < 0.5:
            return "5" + "".join(rng.choices(['"', '""', " disk"], k=rng.randint(0, 3)))
        return (
            '"'
            + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 4))).replace(
                '"', '""'
            )
            + '"'
        )

    text = 'size",id,note\n' + "".join(
        f"{make_random_field()},{row_id},{make_random_field()}\n"
        for row_id in range(70)
    )
    (tmp_path / "parts.csv").write_bytes(text.encode())
    _, *rows = csv.reader((line + "\n" for line in text.split("\n")[:-1]), strict=True)
    records_df = load_records(
        session_with_split_size(spark, split_bytes),
        str(tmp_path),
        f'`size"` string, {SCHEMA}',
    )
    expected = [
        (record_no, size, int(row_id), note)
        for record_no, (size, row_id, note) in enumerate(rows, 1)
    ]
    assert sorted(records_df.drop("file", "first_line").collect()) == expected


def test_headers_are_per_file_and_only_unquoted_null_tokens_become_null(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('id,note\n1,NA\n\n"2","a\nb"\n,')
    (tmp_path / "b.csv").write_text('\nnote,id\n"",NA\n')
    (tmp_path / "c.csv").write_text("id,note\n")
    (tmp_path / "d.csv").write_text("")
    records = sorted(
        (row.file[-5], *row[1:])
        for row in load_records(spark, str(tmp_path), SCHEMA).collect()
    )
    assert records == [
        ("a", 1, 2, 1, None),
        ("a", 2, 4, 2, "a\nb"),
        ("a", 3, 6, None, None),
        ("b", 1, 3, None, ""),
    ]
    assert read_csv(spark, str(tmp_path)).dropna().collect() == [(2, "a\nb")]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,other\n1,a\n", "missing columns in .*: note"),
        ('id,note\n1,a\n2,"5" disk\n3,b\n', "record at line 3 of .* is malformed"),
        ("id,note\n1,a,b\n", "record at line 2 of .* is malformed"),
        ("id,note\none,a\n", "id is no bigint: one"),
        ('id,note\n1,"never closed\n' + "2,b\n" * 50, "quotes from line 2"),
    ],
    ids=["column", "text after quotes", "fields", "number", "unclosed quote"],
)
def test_malformed_file_fails_job(spark, tmp_path, monkeypatch, content, complaint):
    monkeypatch.setattr(quoted_csv, "MAX_RECORD_BYTES", 100)
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises((ValueError, SparkRuntimeException), match=complaint):
        load_records(spark, str(tmp_path), SCHEMA).collect()
