"""Number parsing and byte size formatting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, replace, trim, when

from tallyhouse.functions.columns import as_column, quoted

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
UNSIGNED_PATTERN = r"\A\d+(?:\.\d+)?\z"

# Sizes are formatted in the first unit that keeps the rounded magnitude below the limit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_LIMIT = 10240


def is_finite(col_name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return expr(f"abs(double({quoted(col_name)})) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(col_name)})"
    return expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer with an optional sign, returning null for invalid input."""
    return _cast_if_matches(as_column(text), INTEGER_PATTERN, "bigint")


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite double in decimal or scientific notation, returning null for invalid input."""
    value = _cast_if_matches(as_column(text), DECIMAL_PATTERN, "double")
    return when(F.abs(value) < float("inf"), value)


def parse_formatted_number(
    text: Column | str,
    strip_tokens: Sequence[str] = (),
    placeholders: Mapping[str, float] | None = None,
    comma: Literal["thousands", "decimal"] | None = "thousands",
) -> Column:
    """A number that was written for people, such as ``$1,200 price drop``.

    ``tokens`` are removed in order, and ``comma`` says what a comma means, if one is allowed.
    What remains must be digits with an optional decimal part. Any other text is null, unless
    ``placeholders`` gives a value for it.
    """
    original = cleaned = as_column(text)
    for token in strip_tokens:
        cleaned = replace(cleaned, lit(token))
    if comma is not None:
        cleaned = replace(cleaned, lit(","), lit("." if comma == "decimal" else ""))
    number = _cast_if_matches(trim(cleaned), UNSIGNED_PATTERN, "double")
    for placeholder, value in (placeholders or {}).items():
        number = when(original == placeholder, float(value)).otherwise(number)
    return number


def pretty_size(size: str) -> Column:
    """Format a byte count, given as a SQL expression, as a string such as ``10239 bytes`` or ``10 kB``.

    Rounds half away from zero, using integer arithmetic so that large sizes stay exact.
    """
    branches = []
    for power, unit in enumerate(SIZE_UNITS):
        amount = (
            f"(shiftright(abs({size}), {10 * power - 1}) + 1) div 2"
            if power
            else f"abs({size})"
        )
        condition = (
            "ELSE"
            if unit == SIZE_UNITS[-1]
            else f"WHEN {amount} < {SIZE_UNIT_LIMIT} THEN"
        )
        branches.append(f"{condition} concat({amount}, ' {unit}')")
    return expr(f"concat(if(({size}) < 0, '-', ''), CASE {' '.join(branches)} END)")
