"""Tests for parsing numbers, dates and timestamps, and for formatting byte sizes."""

from datetime import date, datetime

from tallyhouse.functions.numbers import (
    parse_decimal,
    parse_formatted_number,
    parse_integer,
    pretty_size,
)
from tallyhouse.functions.times import SLASHED_TIMESTAMP, parse_date, parse_timestamp
from tallyhouse.runtime import create_literal_df
from tests.support.comparing import assert_rows


def assert_parses(
    spark, expression, valid_cases, invalid_inputs=(), input_type="string"
):
    expected = {**valid_cases, **dict.fromkeys([None, *invalid_inputs])}
    input_df = create_literal_df(
        spark, f"x {input_type}", [(value,) for value in expected]
    )
    assert_rows(input_df.select("x", expression), expected.items())


def test_parse_integer(spark):
    assert_parses(
        spark,
        parse_integer("x"),
        {"+007": 7, str(-(2**63)): -(2**63)},
        [str(2**63), "1.0", " 1", "1\n", "", "١"],
    )


def test_parse_decimal(spark):
    assert_parses(
        spark,
        parse_decimal("x"),
        {"-.5": -0.5, "2.": 2.0, "1e3": 1000.0},
        ["NaN", "inf", "1e999", "1.5d", "0x10", "."],
    )


def test_parse_formatted_number(spark):
    valid_cases = {"$1,200 price drop": 1200.0, " 3.50 ": 3.5}
    assert_parses(
        spark,
        parse_formatted_number("x", ["price drop", "$"]),
        valid_cases,
        ["$1 Price Drop", "Not Priced", "-4", "5."],
    )
    decimal_comma_expr = parse_formatted_number(
        "x", placeholders={"Not Priced": 0}, comma="decimal"
    )
    assert_parses(
        spark, decimal_comma_expr, {"12,5": 12.5, "Not Priced": 0.0}, ["1,2,3"]
    )


def test_parse_date(spark):
    valid_cases = {
        "1.2.2025": date(2025, 2, 1),
        "29.02.2024": date(2024, 2, 29),
        "10.10.1582": date(1582, 10, 10),
    }
    assert_parses(
        spark,
        parse_date("x"),
        valid_cases,
        ["29.02.2025", "1.2.25", "2025-02-01", "1.2.2025 ", "1.2.0000", "1.13.2025"],
    )


def test_parse_timestamp_accepts_times_in_dst_gap(spark):
    invalid_inputs = [
        "9/3/2025",
        "9/3/2025 24:00:00",
        "9/3/2025 23:59:60",
        "31/4/2025 0:0:0",
    ]
    assert_parses(
        spark,
        parse_timestamp("x", SLASHED_TIMESTAMP),
        {"9/3/2025 2:30:7": datetime(2025, 3, 9, 2, 30, 7)},
        invalid_inputs,
    )


def test_pretty_size(spark):
    sizes = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        -10752: "-11 kB",
        10240 * 1024 - 513: "10239 kB",
        10240 * 1024 - 512: "10 MB",
        2**63 - 1: "8388608 TB",
    }
    assert_parses(spark, pretty_size("x"), sizes, input_type="bigint")
