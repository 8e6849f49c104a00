"""Tests for parsing XLSX files."""

from datetime import date

import pytest

from tallyhouse.sources.workbooks import read_workbooks
from tests.support.comparing import assert_rows
from tests.support.files import RawCell, make_inbox_df, make_workbook


def read(spark, content, columns=("a", "b"), **options):
    return read_workbooks(
        make_inbox_df(spark, ("folder", "book.xlsx", content)), columns, **options
    ).drop("folder", "file_name")


@pytest.mark.parametrize("options", [{}, {"inline": True}, {"date1904": True}])
def test_reads_cells_as_strings_by_header(spark, options):
    rows = [
        ["b", "unused", "a"],
        [" <Ёж> ", 1, 7.0e10],
        [],
        [date(2024, 2, 29)],
        [None, None, "007"],
        ["", 2, 0.25],
    ]
    expected = [
        ("70000000000", " <Ёж> "),
        (None, "29.02.2024"),
        ("007", None),
        ("0.25", None),
    ]
    assert_rows(
        read(spark, make_workbook(rows, **options)), [(*row, None) for row in expected]
    )


def test_less_common_cell_types(spark):
    cells = {
        't="b"><v>1</v>': "TRUE",
        't="str"><f>A1</f><v>computed</v>': "computed",
        't="d"><v>2025-01-31T10:00:00</v>': "31.01.2025",
        't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>': "rich",
        's="2"><v>45688.75</v>': "31.01.2025",
        's="3"><v>45688</v>': "45688",
        's="1"><v>99999999</v>': "99999999",
        "><v>12345678901234567891</v>": "12345678901234567891",
        's="1">': None,
    }
    content = make_workbook([["a"], *([RawCell(cell)] for cell in cells)])
    assert_rows(read(spark, content, ["a"]), [(text, None) for text in cells.values()])


def test_reads_first_or_active_sheet(spark):
    content = make_workbook([["a", "b"], [1, 2]], [["B", "A"], [3, 4]], active=1)
    assert_rows(read(spark, content), [("1", "2", None)])
    assert_rows(
        read(spark, content, sheet="active", ignore_case=True), [("4", "3", None)]
    )


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("content", "problem"),
    [
        pytest.param(b"", "unreadable workbook", id="empty"),
        pytest.param(
            make_workbook([["a", "b"], [1, 2]])[:400],
            "unreadable workbook",
            id="cut off",
        ),
        pytest.param(
            make_workbook([["a", "b"], [RawCell('t="s"><v>99</v>')]]),
            "unreadable workbook",
            id="lost string",
        ),
        pytest.param(
            make_workbook([["a", "B"], [1, 2]]), "missing columns: b", id="wrong case"
        ),
        pytest.param(
            make_workbook([[], ["a", "b"]]),
            "missing columns: a, b",
            id="header in row two",
        ),
        pytest.param(make_workbook([]), "missing columns: a, b", id="no rows"),
    ],
)
def test_reports_malformed_file_without_failing_the_job(spark, content, problem):
    (row,) = read(spark, content).collect()
    assert row.problem.startswith(problem)
