"""Tests for the full refresh of the refusal list, using synthetic valid and malformed export pages."""

from tallyhouse.ingestion import refusals
from tallyhouse.ingestion.screening import REJECTED_TABLE
from tests.support.comparing import assert_rows
from tests.support.files import NOW, make_inbox_df

RECORD = "a;b;c;d;e;f;g;h;i;j;k\n"


def test_refresh_loads_only_valid_pages_from_latest_export(spark, warehouse):
    files_df = make_inbox_df(
        spark,
        ("2025-10-14", "older.csv", RECORD),
        (
            "2025-10-15",
            "sound.csv",
            '"";;NULL; ;"two\r\n\r\nlines; \\""";f;g;h;i;j;k\n\n',
        ),
        ("2025-10-15", "short.csv", RECORD + "a;b\n"),
        ("2025-10-15", "legacy.csv", RECORD.replace("a", "я").encode("cp1251")),
        ("2025-10-15", "cut.csv", RECORD.replace("k", '"k')),
        ("2025-10-15", "empty.csv", ""),
    )
    for _ in range(2):
        refusals.refresh_from_latest(files_df, warehouse, NOW)

    assert_rows(
        refusals.read_refusals(warehouse),
        [(None, None, "NULL", " ", 'two\r\n\r\nlines; \\"', *"fghijk", NOW, NOW)],
    )
    assert_rows(
        refusals.read_ledger(warehouse).select("entry_no", "rows_num", "delta"),
        [(1, 1, None), (2, 1, 0)],
    )
    assert_rows(
        warehouse.read(REJECTED_TABLE).select("file_name", "reason").distinct(),
        [
            ("short.csv", "record 2 has 2 fields"),
            ("legacy.csv", "not UTF-8"),
            ("cut.csv", "ends inside a quoted field"),
        ],
    )


def test_resumed_run_does_not_duplicate_ledger_entries(spark, warehouse):
    files_df = make_inbox_df(
        spark,
        ("day 1", "p", RECORD * 3),
        ("day 2", "p", ""),
        ("day 3", "p", RECORD),
        ("day 3", "q", RECORD),
    )
    refusals.refresh_pending_exports(files_df.where("folder < 'day 3'"), warehouse, NOW)
    refusals.refresh_pending_exports(files_df, warehouse, NOW)
    ledger_df = refusals.read_ledger(warehouse).select("folder", "rows_num", "delta")
    assert_rows(ledger_df, [("day 1", 3, None), ("day 2", 0, -3), ("day 3", 2, 2)])
    assert refusals.read_refusals(warehouse).count() == 2
