"""Tests for the offer and opt-out load steps, using synthetic clients and phone numbers."""

from datetime import date

from tallyhouse.ingestion import offers, opt_outs
from tallyhouse.ingestion.screening import REJECTED_TABLE
from tallyhouse.sources.run_log import LOG_TABLE
from tests.support.comparing import assert_rows
from tests.support.files import NOW, make_inbox_df, make_workbook

OFFER_HEADER = ["client_id", "offer_code", "begin_date", "end_date"]
VALID_OFFERS_WORKBOOK = make_workbook(
    [
        OFFER_HEADER,
        [1, "future", "16.10.2025", date(2025, 10, 15)],
        ["002", "live", date(2025, 10, 15), "1.1.2026"],
        [3, "open", None, None],
        [None, "a footer is not validated", "total", None],
    ]
)


def test_load_offers_clamps_dates_and_rejects_invalid_files(spark, warehouse):
    files_df = make_inbox_df(
        spark,
        ("a", "sound.v2.XLSX", VALID_OFFERS_WORKBOOK),
        ("a", "header only", make_workbook([OFFER_HEADER])),
        (
            "b",
            "impossible.xlsx",
            make_workbook(
                [OFFER_HEADER, [4, "fine", None, None], [5, "x", "31.02.2025", None]]
            ),
        ),
        ("b", "number.xlsx", make_workbook([OFFER_HEADER, [6, "x", None, 45000]])),
    )
    offers.load_offers(files_df, warehouse, NOW)

    assert_rows(
        warehouse.read(offers.OFFERS_TABLE).drop("folder", "file_name"),
        [
            ("1", "future", date(2025, 10, 15), date(2025, 10, 16), 1),
            ("002", "live", date(2025, 10, 15), date(2026, 1, 1), 1),
            ("3", "open", None, None, 1),
        ],
    )
    assert_rows(
        warehouse.read(REJECTED_TABLE).select("file_name", "reason"),
        [
            ("impossible.xlsx", "bad begin_date: 31.02.2025"),
            ("number.xlsx", "bad end_date: 45000"),
        ],
    )
    archive = {
        row.archive_name: row.file_bytes
        for row in warehouse.read(offers.ARCHIVE_TABLE).collect()
    }
    assert sorted(archive) == [
        "po_20251015_070500_header only.xlsx",
        "po_20251015_070500_sound.v2.xlsx",
    ]
    assert archive["po_20251015_070500_sound.v2.xlsx"] == VALID_OFFERS_WORKBOOK


def test_file_is_loaded_once_unless_redelivered(spark, warehouse):
    for age, expected_count in ((5, 3), (5, 3), (1, 6)):
        offers.load_offers(
            make_inbox_df(spark, ("a", "offers.xlsx", VALID_OFFERS_WORKBOOK, age)),
            warehouse,
            NOW,
        )
        assert warehouse.read(offers.OFFERS_TABLE).count() == expected_count


def test_opt_out_branches_are_processed_independently(spark, warehouse):
    header = ["In_List_Date", "TEL_SMS"]
    valid_workbook = make_workbook(
        [["cover"]],
        [header, ["1.2.2025", 70001112233], ["", ""], [None, " 0 "]],
        active=1,
    )
    files_df = make_inbox_df(
        spark,
        ("empty", "refusers_do_tel.xlsx", make_workbook([header])),
        ("failing", "refusers_do_tel_old.xlsx", valid_workbook, 9),
        (
            "failing",
            "refusers_do_tel_new.xlsx",
            make_workbook([header, ["2025-02-01", "1"]]),
        ),
        ("skipped", "~$refusers_do_tel.xlsx", b"lock"),
        ("sound", "Refusers_Do_Tel.XLSX", valid_workbook),
    )
    opt_outs.load_opt_outs(files_df, warehouse, NOW)

    expected = [
        ("sound", "70001112233", date(2025, 2, 1), NOW, NOW),
        ("sound", " 0 ", None, NOW, NOW),
    ]
    assert_rows(warehouse.read(opt_outs.OPT_OUTS_TABLE), expected)
    assert_rows(
        warehouse.read(REJECTED_TABLE).select("folder", "reason"),
        [("failing", "bad in_list_date: 2025-02-01")],
    )
    log_entries = [
        (row.name_pr.removeprefix("refusers_do_tel_"), row.folder)
        for row in warehouse.read(LOG_TABLE).sort("id").collect()
    ]
    assert sorted(log_entries[:3]) == [
        ("start", "empty"),
        ("start", "failing"),
        ("start", "sound"),
    ]
    assert sorted(log_entries[3:]) == [("end", "empty"), ("end", "sound")]
