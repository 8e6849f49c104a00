"""Helpers for comparing results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(data_dir, table_name):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _exact_sort_key(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_exact_sort_key, value))
    return "" if isinstance(value, float) else value


def _float_sort_key(value):
    if isinstance(value, (list, tuple)):
        return [number for item in value for number in _float_sort_key(item)]
    return (
        [math.inf if math.isnan(value) else value] if isinstance(value, float) else []
    )


def _sort_rows(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: (repr(_exact_sort_key(row)), _float_sort_key(row)),
    )


def _values_match(actual, expected, tolerance):
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same rows, ignoring order. Floats may differ by the relative ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
