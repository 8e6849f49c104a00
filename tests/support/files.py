"""Helpers for building landed files. All content is synthetic test data."""

import io
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape
from zipfile import ZipFile

from tallyhouse.runtime import create_literal_df

NOW = datetime(2025, 10, 15, 7, 5)
FILES_SCHEMA = "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, file_bytes binary"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_inbox_df(spark, *files, first_id=1):
    """Build an inbox DataFrame from (folder, name, content[, age in hours]) tuples. Text is encoded as UTF-8."""
    rows = []
    for file_id, (folder, name, content, *age_hours) in enumerate(
        files, start=first_id
    ):
        content = content.encode() if isinstance(content, str) else content
        rows.append(
            (file_id, folder, name, NOW - timedelta(hours=sum(age_hours)), content)
        )
    return create_literal_df(spark, FILES_SCHEMA, rows)


class RawCell(str):
    """A cell's attributes and content as XML, such as ``t="b"><v>1</v>``."""


def make_workbook(*sheets, active=0, inline=False, date1904=False):
    """Build XLSX bytes from sheets given as lists of rows. Empty cells and rows are omitted, as in real workbooks."""
    shared_strings = []

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, date):
            return f's="1"><v>{(value - (date(1904, 1, 1) if date1904 else date(1899, 12, 30))).days}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        if inline:
            return f't="inlineStr"><is><t>{escape(value)}</t></is>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_no, values):
        cells = (
            f'<c r="{chr(65 + i)}{row_no}" {render_cell(value)}</c>'
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>' if values else ""

    parts = {}
    rels = [
        ("strings", "sharedStrings", "sharedStrings.xml"),
        ("styles", "styles", "/xl/styles.xml"),
    ]
    for sheet_index, rows in enumerate(sheets):
        # Number the parts in reverse so that the first sheet is not always sheet1.xml.
        target = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        content = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, start=1)
        )
        parts[target] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'
        )
        rels.append((f"sheet{sheet_index}", "worksheet", target))
    sheets_xml = "".join(
        f'<sheet name="s{i}" sheetId="{i + 1}" r:id="sheet{i}"/>'
        for i in range(len(sheets))
    )
    parts["workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(date1904)}"/>'
        f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{sheets_xml}</sheets></workbook>'
    )
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, rel_type, path in rels
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["styles.xml"] = (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
    )
    content = io.BytesIO()
    with ZipFile(content, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return content.getvalue()
