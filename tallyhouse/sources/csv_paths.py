"""Read CSV by path with Spark's native reader, which splits files of any size across tasks.

Use this for bulk exports that are too large to store as inbox rows and need no per-file validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate

from tallyhouse.functions.columns import as_column
from tallyhouse.sources.delimited import Dialect

_NON_ASCII_BYTES = bytes(range(128, 256))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    dialect: Dialect = Dialect(),
    header: bool = True,
) -> DataFrame:
    """Read a CSV file or directory with one record per line. Empty fields become null, even if quoted.

    If given, ``schema`` is applied by position and overrides any header. Otherwise, types are
    inferred in an extra pass. The encoding may be UTF-8 or any single-byte character set.
    """
    df = spark.read.csv(
        path,
        schema,
        sep=dialect.separator,
        encoding="UTF-8" if dialect.is_utf8 else "ISO-8859-1",
        quote='"' if dialect.quoting else "",
        escape='"',
        header=header,
        inferSchema=schema is None,
    )
    if dialect.is_utf8:
        return df
    # Spark supports few encodings, but Latin-1 preserves every byte, so the text can be transcoded afterwards.
    char_map = _NON_ASCII_BYTES.decode("latin-1"), _NON_ASCII_BYTES.decode(
        dialect.encoding, "replace"
    )
    decoded_columns = {
        name: translate(as_column(name), *char_map)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    names = (
        df.columns
        if schema
        else [name.encode("latin-1").decode(dialect.encoding) for name in df.columns]
    )
    return df.withColumns(decoded_columns).toDF(*names)
