"""Tests for loading all feeds from one directory into warehouse tables and a database, using synthetic files."""

import os

import pytest
from tallyhouse.ingestion import all_feeds, cards, offers, opt_outs, refusals
from tallyhouse.plans.ingestion import loads
from tallyhouse.sources.run_log import LOG_TABLE
from tests.support.comparing import assert_rows
from tests.support.files import NOW, RawCell, make_inbox_df, make_workbook

BLANK_RECORD = ";" * 10 + "\n"
# Maps each file path to its content and its expected load job, outcome and row count.
FILES = {
    "offers/a/2025/x.xlsx": (
        make_workbook([offers.SHEET_COLUMNS, [1], [2]]),
        "load_offers",
        "loaded",
        2,
    ),
    "offers/b/2025/x.xlsx": (b"damaged", "load_offers", "rejected", 0),
    "opt_outs/a/refusers_do_tel.xlsx": (
        make_workbook([opt_outs.SHEET_COLUMNS, [5]]),
        "load_opt_outs",
        "loaded",
        1,
    ),
    "opt_outs/b/refusers_do_tel.xlsx": (
        make_workbook([["phone"]]),
        "load_opt_outs",
        "rejected",
        0,
    ),
    "opt_outs/b/~$lock.xlsx": (b"", None, "ignored", 0),
    "cards/a/accounts_1.csv": (b"7;A\n7;B", "stage_accounts", "superseded", 0),
    "cards/a/accounts_2.csv": (b"", "stage_accounts", "loaded", 0),
    "cards/b/accounts.csv": (b"7;C", "stage_accounts", "loaded", 1),
    "cards/b/iss_arg.csv": (
        "01;7;Дом\n".encode("cp1251") + b";" * 12,
        "stage_companies",
        "loaded",
        1,
    ),
    "cards/b/dic_card_sta.csv": (
        b"header\n01;Open",
        "load_status_dictionary",
        "loaded",
        1,
    ),
    "refusals/2025-10-14/1.csv": (b"short", "refresh_refusal_list", "superseded", 0),
    "refusals/2025-10-15/1.csv": (
        3 * BLANK_RECORD.encode(),
        "refresh_refusal_list",
        "loaded",
        3,
    ),
    "refusals/2025-10-15/2.csv": (b"short", "refresh_refusal_list", "rejected", 0),
}
EXPECTED_ROW_COUNTS = {
    offers.OFFERS_TABLE: 2,
    offers.ARCHIVE_TABLE: 1,
    opt_outs.OPT_OUTS_TABLE: 1,
    cards.STAGED_ACCOUNTS_TABLE: 1,
    cards.STAGED_COMPANIES_TABLE: 1,
    cards.CARD_STATUSES_TABLE: 1,
    refusals.REFUSALS_TABLE: 3,
    refusals.LEDGER_TABLE: 1,
    refusals.REJECTED_TABLE: 3,
    LOG_TABLE: 5,
}


@pytest.fixture
def directory(tmp_path):
    for name, (content, *_) in FILES.items():
        path = tmp_path / "inboxes" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (1_700_000_000, 1_700_000_000))
    return tmp_path / "inboxes"


def test_rejection_reason_is_most_severe_error(spark):
    invalid_date_row = [1, "X", "30.02.2025"]
    workbooks = {
        "date": make_workbook([offers.SHEET_COLUMNS, invalid_date_row]),
        "column": make_workbook([offers.SHEET_COLUMNS[:3], invalid_date_row]),
        "date, then damage": make_workbook(
            [offers.SHEET_COLUMNS, invalid_date_row, [RawCell('t="s"><v>99</v>')]]
        ),
        "column, then damage": make_workbook([["x"], [RawCell('t="s"><v>99</v>')]]),
        "only a header": make_workbook([offers.SHEET_COLUMNS]),
    }
    pages = {
        "short": "a;b",
        "short, then open": 'a\n"b',
        "bytes": b"a\xff",
        "empty": "",
        "sound": BLANK_RECORD,
    }
    inboxes = {
        inbox: make_inbox_df(
            spark, *(("f", name, content) for name, content in files.items())
        )
        for inbox, files in {
            "offers": workbooks,
            "opt_outs": {"other.xlsx": ""},
            "refusals": pages,
        }.items()
    }
    corrupt_files = (
        "date, then damage",
        "column, then damage",
        "short, then open",
        "bytes",
    )
    expected_unreadable = [(name, "unreadable") for name in corrupt_files]
    assert_rows(
        all_feeds.find_rejected_files(inboxes, NOW).select("file_name", "reason"),
        [
            *expected_unreadable,
            ("date", "bad date"),
            ("column", "missing column"),
            ("short", "wrong field count"),
        ],
    )


def test_run_log_audit_detects_failed_branch_load(spark, directory, warehouse):
    loads.load_opt_outs(
        spark, "unused", warehouse.root, inbox_dir=str(directory / "opt_outs")
    )
    audit_df = loads.run_log_audit(
        spark, "unused", warehouse.root, log_dir=warehouse.root
    )
    assert_rows(
        audit_df.selectExpr(
            "process", "folder", "finished", "slow", "ended_at >= started_at"
        ),
        [
            (opt_outs.FEED, "a", True, False, True),
            (opt_outs.FEED, "b", False, False, None),
        ],
    )
    assert_rows(warehouse.read("troubled_steps").select("folder"), [("b",)])
