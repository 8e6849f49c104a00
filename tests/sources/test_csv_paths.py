"""Tests for reading CSV files by path."""

import pytest

from tallyhouse.sources.csv_paths import read_csv
from tallyhouse.sources.delimited import Dialect
from tests.support.comparing import assert_rows


@pytest.mark.parametrize("encoding", ["utf-8", "windows-1251"])
def test_infers_schema_unless_provided(spark, tmp_path, encoding):
    (tmp_path / "codes.csv").write_text(
        'код;имя\n007;"Ёж; ""колючий"""\n8;""\n', encoding=encoding
    )
    dialect = Dialect(";", encoding)

    inferred_df = read_csv(spark, str(tmp_path), dialect=dialect)
    assert inferred_df.dtypes == [("код", "int"), ("имя", "string")]
    explicit_schema_df = read_csv(
        spark, str(tmp_path), "code string, name string", dialect
    )
    assert_rows(explicit_schema_df, [("007", 'Ёж; "колючий"'), ("8", None)])
