"""Parse landed CSV files into records and fields using built-in expressions.

Spark's CSV reader takes paths and exposes neither a record's position in its file nor its field
count. The loads need both. The readers here preserve the other input columns, so every record can
be traced to its source file.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    get,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.numbers import DECIMAL_PATTERN, parse_integer
from tallyhouse.sources.inbox import (
    FILE_KEY,
    content_column,
    open_content,
    estimate_read_tasks,
)

BYTES_PER_CHUNK = 256 * 1024
CHUNKS_PER_BATCH = 64

# Matches a quoted field without its closing quote. Possessive quantifiers prevent backtracking on long fields.
_OPEN_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'


@dataclass(frozen=True)
class Dialect:
    """CSV format options for a feed. The encoding may be UTF-8 or any single-byte character set."""

    separator: str = ","
    encoding: str = "utf-8"
    quoting: bool = True

    @property
    def is_utf8(self) -> bool:
        return self.encoding.lower() == "utf-8"

    @property
    def field_pattern(self) -> str:
        """Regex matching one field. A quote starts quoting only at the beginning of the field."""
        unquoted = rf"[^{re.escape(self.separator)}\r\n]*+"
        return (
            f'(?:{_OPEN_QUOTED_FIELD_PATTERN}"?+)?+{unquoted}'
            if self.quoting
            else unquoted
        )

    @property
    def record_pattern(self) -> str:
        """Regex matching one non-empty record, including line breaks inside quoted fields."""
        unquoted_record = r'[^"\r\n]++(?!")'
        delimited_fields = (
            f"{self.field_pattern}(?:{re.escape(self.separator)}{self.field_pattern})*+"
        )
        return rf"{unquoted_record}|(?=[^\r\n]){delimited_fields}"


def _iter_chunks(
    content: pa.Scalar, dialect: Dialect
) -> Iterator[tuple[bytes, int, bytes]]:
    """Stream a file in chunks split at record boundaries, yielding ``(header, record_offset, chunk)``."""
    pattern = re.compile(dialect.record_pattern.encode())
    header, record_offset = b"", 0
    with open_content(content) as stream:
        buffer = stream.read(BYTES_PER_CHUNK).removeprefix(
            BOM_UTF8 if dialect.is_utf8 else b""
        )
        while next_block := stream.read(max(BYTES_PER_CHUNK, len(buffer) // 2)):
            # Keep the last record in the buffer because it may continue in the next block.
            records = list(pattern.finditer(buffer))
            split_at = records.pop().start() if records else len(buffer)
            if records:
                header = header or records[0][0]
                yield header, record_offset, buffer[:split_at]
            buffer, record_offset = buffer[split_at:] + next_block, record_offset + len(
                records
            )
    if first_record := pattern.search(buffer):
        yield header or first_record[0], record_offset, buffer


def _chunk_files(
    dialect: Dialect, column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk, in UTF-8. Spark needs session-wide legacy flags to decode other character sets."""

    def to_utf8(values: Sequence[bytes]) -> pa.Array:
        transcoded = (
            value.decode(dialect.encoding, "replace").encode() for value in values
        )
        return pa.array(values if dialect.is_utf8 else transcoded, pa.binary())

    for batch in batches:
        chunks = (
            (i, *chunk)
            for i, content in enumerate(batch[column])
            for chunk in _iter_chunks(content, dialect)
        )
        for chunk_batch in batched(chunks, CHUNKS_PER_BATCH):
            row_indices, headers, record_offsets, payloads = zip(*chunk_batch)
            files = batch.drop_columns(column).take(list(row_indices))
            new_columns = [
                to_utf8(headers),
                pa.array(record_offsets, pa.int64()),
                to_utf8(payloads),
            ]
            yield pa.record_batch(
                [*files.columns, *new_columns],
                [*files.column_names, "_header", "_first", "_chunk"],
            )


def _split_raw_fields(record: Column, dialect: Dialect) -> Column:
    pattern = f"{re.escape(dialect.separator)}({dialect.field_pattern})"
    return regexp_extract_all(concat(lit(dialect.separator), record), lit(pattern))


def _unquote(field: Column) -> Column:
    quoted = substring(
        regexp_extract(field, rf"\A{_OPEN_QUOTED_FIELD_PATTERN}", 0), 2, 2**31 - 1
    )
    suffix = regexp_replace(field, rf'\A{_OPEN_QUOTED_FIELD_PATTERN}"?', "")
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def split_fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into an array of unquoted string fields."""
    simple_split = split(record, re.escape(dialect.separator))
    if not dialect.quoting:
        return simple_split
    return when(
        record.contains('"'), transform(_split_raw_fields(record, dialect), _unquote)
    ).otherwise(simple_split)


def has_open_quote(record: Column, dialect: Dialect) -> Column:
    """Whether the record ends inside a quoted field, as the last one of a cut-off file may."""
    return record.rlike(
        rf"\A(?:{dialect.field_pattern}{re.escape(dialect.separator)})*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def read_records(
    files: DataFrame, dialect: Dialect, check_encoding: bool = False
) -> DataFrame:
    """Return one row per non-empty ``record``, with a zero-based ``record_no`` and the file's ``header`` fields.

    Files are streamed in chunks and distributed across tasks, so file size is not limited by memory. Invalid bytes
    become U+FFFD; with ``check_encoding``, ``decodable`` is false for all records in a chunk with invalid UTF-8.
    """

    def decode_utf8(name: str) -> Column:
        return make_valid_utf8(col(name).cast("string"))

    column = content_column(files)
    n_tasks = estimate_read_tasks(files)
    inputs = files.repartition(n_tasks, *FILE_KEY) if column == "file_uri" else files
    schema = f"{files.drop(column).schema.toDDL()}, _header binary, _first bigint, _chunk binary"
    chunks = inputs.mapInArrow(
        partial(_chunk_files, dialect, column), schema
    ).repartition(n_tasks, *FILE_KEY, "_first")
    if check_encoding:
        chunks = chunks.withColumn("decodable", expr("is_valid_utf8(string(_chunk))"))
    records = regexp_extract_all(decode_utf8("_chunk"), lit(dialect.record_pattern), 0)
    return (
        chunks.withColumn("header", split_fields(decode_utf8("_header"), dialect))
        .select("*", posexplode(records).alias("record_no", "record"))
        .withColumn("record_no", expr("_first + record_no"))
        .drop("_header", "_first", "_chunk")
    )


def read_fields(
    files: DataFrame, dialect: Dialect, check_encoding: bool = False
) -> DataFrame:
    """Read records as in :func:`read_records` and add a parsed ``fields`` array."""
    return read_records(files, dialect, check_encoding).withColumn(
        "fields", split_fields(col("record"), dialect)
    )


def positional_columns(columns: Sequence[str]) -> list[Column]:
    """Map the elements of ``fields`` to ``columns`` by position. Empty or missing fields become null."""
    return named_exprs(
        **{
            name: f"nullif(get(fields, {position}), '')"
            for position, name in enumerate(columns)
        }
    )


def read_by_position(
    files: DataFrame,
    columns: Sequence[str],
    dialect: Dialect,
    skip_header: bool = False,
) -> DataFrame:
    """Read records, mapping fields to ``columns`` by position. Extra fields are ignored."""
    records = read_fields(files, dialect)
    if skip_header:
        records = records.where("record_no > 0")
    return records.select("*", *positional_columns(columns)).drop(
        "header", "record", "fields"
    )


def read_by_header(
    files: DataFrame, columns: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Read records, numbered from 1, resolving ``columns`` by name against each file's header.

    A value is null if the field is empty, the record is too short, or the file lacks the column.
    """

    def get_field(name: str) -> Column:
        position = array_position("header", name).cast("int") - 1
        return nullif(get("fields", position), lit("")).alias(name)

    records = read_fields(files, dialect).where("record_no > 0")
    return records.select("*", *map(get_field, columns)).drop(
        "header", "record", "fields"
    )


def read_cells(files: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Read files with varying schemas in long format: one row per record and column, including the header record.

    Adds a zero-based ``column_no``, ``column_name``, the ``cell`` value and the record's ``first_cell``.
    """
    exploded = read_fields(files, dialect).select(
        "*", posexplode_outer("header").alias("column_no", "column_name")
    )
    cells = named_exprs(
        cell="nullif(get(fields, column_no), '')",
        first_cell="nullif(get(fields, 0), '')",
    )
    return exploded.select("*", *cells).drop("header", "record", "fields")


def infer_schema(
    files: DataFrame, by: Sequence[str] = (), dialect: Dialect = Dialect()
) -> DataFrame:
    """Infer each column's narrowest type (integer, float or text) and count its present and missing values.

    Every value is inspected, so a single nonconforming value widens the type.
    """
    cell = when(col("record_no") > 0, col("cell"))
    type_rank = (
        when(parse_integer(cell).isNotNull(), 0)
        .when(cell.rlike(DECIMAL_PATTERN), 1)
        .when(cell.isNotNull(), 2)
    )
    return (
        read_cells(files, dialect)
        .select(*by, "column_name", "record_no", type_rank.alias("width"))
        .groupBy(*by, "column_name")
        .agg(
            *named_exprs(
                inferred_type="CASE max(width) WHEN 0 THEN 'integer' WHEN 1 THEN 'float' ELSE 'text' END",
                n_present="count(width)",
                n_missing="count_if(record_no > 0) - count(width)",
            )
        )
    )
