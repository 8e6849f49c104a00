"""Read XLSX workbooks as rows of strings. Files are distributed across tasks and unzipped on the executors.

Only decoding happens in Python. Type casting and validation are left to column expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice
from typing import Literal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.columns import quoted
from tallyhouse.sources.inbox import (
    FILE_KEY,
    content_column,
    read_content,
    estimate_read_tasks,
)

Sheet = Literal["first", "active"]

ROWS_PER_BATCH = 10_000

# IDs of the built-in date number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DECODING_ERRORS = (
    ArithmeticError,
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)


class _Workbook:
    """Minimal XLSX parser that loads only the parts needed to read cell values."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        self._book = self._part("workbook.xml")
        self._namespace = self._book.tag.removesuffix("workbook")
        relationships = [rel.attrib for rel in self._part("_rels/workbook.xml.rels")]
        self._targets = {rel["Id"]: rel["Target"] for rel in relationships}
        parts = {
            posixpath.basename(rel["Type"]): rel["Target"] for rel in relationships
        }
        shared_strings = (
            self._part(parts["sharedStrings"]) if "sharedStrings" in parts else ()
        )
        self._strings = [self._rich_text(item) for item in shared_strings]
        self._date_styles = (
            self._find_date_styles(self._part(parts["styles"]))
            if "styles" in parts
            else set()
        )
        self._epoch = (
            date(1904, 1, 1)
            if self._setting("workbookPr", "date1904") in ("1", "true")
            else date(1899, 12, 30)
        )

    def rows(self, sheet: Sheet) -> Iterator[tuple[int, dict[int, str | None]]]:
        """Yield ``(row number, {column number: cell text})`` for each stored row. Both numbers are 1-based."""
        sheet_index = (
            int(self._setting("workbookView", "activeTab") or 0)
            if sheet == "active"
            else 0
        )
        attributes = self._book.findall("{*}sheets/{*}sheet")[sheet_index].attrib
        rel_id = {name.rpartition("}")[2]: value for name, value in attributes.items()}[
            "id"
        ]
        row_tag = f"{self._namespace}row"
        cell_tag = f"{self._namespace}c"
        row_no = 0
        with self._archive.open(self._path(self._targets[rel_id])) as stream:
            for _, row in ElementTree.iterparse(stream):
                if row.tag != row_tag:
                    continue
                row_no = int(row.get("r", row_no + 1))
                cells = {}
                column_no = 0
                for cell in row.findall(cell_tag):
                    column_no = _column_number(cell.get("r", "")) or column_no + 1
                    cells[column_no] = self._cell_text(cell) or None
                yield row_no, cells
                row.clear()

    @staticmethod
    def _path(target: str) -> str:
        return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")

    def _part(self, target: str) -> Element:
        return ElementTree.fromstring(self._archive.read(self._path(target)))

    def _setting(self, tag: str, attribute: str) -> str | None:
        element = self._book.find(f".//{{*}}{tag}")
        return None if element is None else element.get(attribute)

    @staticmethod
    def _find_date_styles(styles: Element) -> set[str]:
        is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
            is_date_format[custom_format.get("numFmtId", "")] = (
                "d" in code or "y" in code
            )
        cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if is_date_format.get(style.get("numFmtId", "0"))
        }

    def _rich_text(self, item: Element) -> str:
        runs = [item, *item.findall(f"{self._namespace}r")]
        return "".join(run.findtext(f"{self._namespace}t", "") for run in runs)

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(f"{self._namespace}is")))
        value = cell.findtext(f"{self._namespace}v")
        if not value:
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "d":
            return _format_date(date.fromisoformat(value.partition("T")[0]))
        return (
            self._number_text(value, cell.get("s", "0")) if cell_type == "n" else value
        )

    def _number_text(self, value: str, style: str) -> str:
        number = float(value)
        if (
            style in self._date_styles
            and (date.min - self._epoch).days <= number <= (date.max - self._epoch).days
        ):
            return _format_date(self._epoch + timedelta(days=number))
        return str(int(Decimal(value))) if number.is_integer() else repr(number)


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_date(value: date) -> str:
    return f"{value.day:02}.{value.month:02}.{value.year:04}"


def _iter_sheet_rows(
    content: bytes, columns: Sequence[str], sheet: Sheet, ignore_case: bool
) -> Iterator[tuple[str | None, ...]]:
    """Yield ``(*values, None)`` for each data row, and a final ``(*nulls, error)`` row if the file is invalid."""
    null_values = (None,) * len(columns)
    try:
        rows = _Workbook(content).rows(sheet)
        row_no, header_row = next(rows, (1, {}))
        headers = [
            (name, column_no)
            for column_no, name in header_row.items()
            if name and row_no == 1
        ]
        column_positions = {
            name.lower() if ignore_case else name: column_no
            for name, column_no in reversed(headers)
        }
        missing_columns = [name for name in columns if name not in column_positions]
        if missing_columns:
            # Consume the remaining rows first: a decoding error takes precedence over missing columns.
            deque(rows, maxlen=0)
            yield (*null_values, f"missing columns: {', '.join(missing_columns)}")
            return
        selected_positions = [column_positions[name] for name in columns]
        for _, cells in rows:
            yield (*map(cells.get, selected_positions), None)
    except _DECODING_ERRORS as error:
        yield (*null_values, f"unreadable workbook: {error}")


def read_workbooks(
    files: DataFrame,
    columns: Sequence[str],
    sheet: Sheet = "first",
    ignore_case: bool = False,
) -> DataFrame:
    """Read one sheet from each file into rows of ``folder``, ``file_name``, the given ``columns`` and ``problem``.

    The first row is the header, with columns in any order. Values are strings: whole numbers are plain
    digits, dates are formatted as ``31.01.2025``, and empty cells are null. A corrupt file or a missing
    column produces a row with the error message in ``problem`` instead of failing the job.
    """
    output_columns = [*FILE_KEY, *columns, "problem"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (folder, file_name, *row)
            for batch in batches
            for folder, file_name, content in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
            )
            for row in _iter_sheet_rows(
                read_content(content), columns, sheet, ignore_case
            )
        )
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column, pa.string()) for column in zip(*chunk)],
                names=output_columns,
            )

    repartitioned = files.select(*FILE_KEY, content_column(files)).repartition(
        estimate_read_tasks(files), *FILE_KEY
    )
    return repartitioned.mapInArrow(
        decode_batches, ", ".join(f"{quoted(name)} string" for name in output_columns)
    )
