"""Tests for parsing CSV bytes into records and fields. All inputs are synthetic, and some are malformed."""

import csv
import io
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.sources import delimited
from tallyhouse.sources.delimited import (
    Dialect,
    has_open_quote,
    infer_schema,
    read_by_header,
    read_fields,
)
from tests.support.comparing import assert_rows
from tests.support.files import make_inbox_df


def parse_fields(spark, content, dialect=Dialect()):
    return [
        row.fields
        for row in read_fields(make_inbox_df(spark, ("a", "f", content)), dialect)
        .orderBy("record_no")
        .collect()
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 3, 100])
def test_parsing_matches_stdlib_csv_for_all_short_inputs(
    spark, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(delimited, "BYTES_PER_CHUNK", chunk_bytes)
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n\r', repeat=length)
    ]
    expected = [
        (text, record_no, fields)
        for text in texts
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]
    files_df = make_inbox_df(spark, *(("folder", text, text) for text in texts))
    assert_rows(
        read_fields(files_df, Dialect()).select("file_name", "record_no", "fields"),
        expected,
    )


def test_long_quoted_field_is_not_truncated(spark):
    note = 'line, with "quotes"\n' * 100_000
    escaped = note.replace('"', '""')
    assert parse_fields(spark, f'1,"{escaped}",2\n3') == [["1", note, "2"], ["3"]]


@pytest.mark.usefixtures("many_partitions")
def test_large_file_is_split_across_partitions_and_preserves_order(spark, monkeypatch):
    monkeypatch.setattr(delimited, "BYTES_PER_CHUNK", 5000)
    records_df = read_by_header(
        make_inbox_df(spark, ("a", "f", "\n".join(["x", *map(str, range(1, 20_000))]))),
        ["x"],
    )
    assert (
        records_df.where("int(x) = record_no").count() == records_df.count() == 19_999
    )
    assert records_df.select(spark_partition_id()).distinct().count() > 1


def test_byte_order_mark_is_ignored_and_backslashes_are_literal(spark):
    assert parse_fields(spark, '"a\\";b\\\n'.encode("utf-8-sig"), Dialect(";")) == [
        ["a\\", "b\\"]
    ]


def test_decodes_single_byte_encodings(spark):
    text = bytes(range(128, 256)).decode("cp1251", errors="ignore")
    assert parse_fields(
        spark, f"{text};x".encode("cp1251"), Dialect(";", "windows-1251")
    ) == [[text, "x"]]


def test_undecodable_bytes_do_not_fail_the_job(spark):
    assert parse_fields(spark, b"a\xff,b") == [["a\N{REPLACEMENT CHARACTER}", "b"]]


def test_quotes_are_literal_when_quoting_is_disabled(spark):
    assert parse_fields(spark, '"a;b"\n"c', Dialect(";", quoting=False)) == [
        ['"a', 'b"'],
        ['"c'],
    ]


def test_has_open_quote_matches_only_unterminated_quoted_fields(spark):
    records_df = spark.createDataFrame(
        [('a,"b',), ('a,"b"""',), ('a,b"',), ('"a,""',), ('"a,"',)], "record string"
    )
    assert_rows(
        records_df.where(has_open_quote(col("record"), Dialect())),
        [('a,"b',), ('"a,""',)],
    )


def test_resolves_columns_by_header_per_file(spark):
    files_df = make_inbox_df(
        spark,
        ("a", "1", "x,y z\n1,2\n\n3\n"),
        ("a", "2", "y z,other,x\n4,5,\n"),
        ("a", "3", "x\n6"),
    )
    records_df = read_by_header(files_df, ["x", "y z"]).select(
        "file_name", "record_no", "x", "y z"
    )
    assert_rows(
        records_df,
        [
            ("1", 1, "1", "2"),
            ("1", 2, "3", None),
            ("2", 1, None, "4"),
            ("3", 1, "6", None),
        ],
    )


def test_single_incompatible_value_widens_inferred_type(spark):
    files_df = make_inbox_df(
        spark,
        (
            "a",
            "1",
            'whole,huge,late,blank\n-1,9223372036854775807,1,""\n+2,9223372036854775808,2.5\n',
        ),
        ("a", "2", "late\nn/a\n"),
        ("a", "3", "unused\n"),
    )
    expected = [
        ("whole", "integer", 2, 0),
        ("huge", "float", 2, 0),
        ("late", "text", 3, 0),
        ("blank", "text", 0, 2),
    ]
    assert_rows(infer_schema(files_df), [*expected, ("unused", "text", 0, 0)])
