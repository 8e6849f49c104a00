"""Tests for the card feed load steps, using synthetic accounts and companies."""

from datetime import datetime

import pytest

from tallyhouse.ingestion import accounts, cards
from tallyhouse.sources.run_log import LOG_TABLE
from tests.support.comparing import assert_rows
from tests.support.files import NOW, make_inbox_df

COMPANIES_CSV = (
    ' 01;7;выпуск;ЗП;1/2/2020 3:04:05;31/02/2020 00:00:00;;"АО Ель;0042\N{NO-BREAK SPACE}\r\n'
    "02;7;;;;;;Сосна; филиал;0043\n"
    " \t\n"
    "03;7;;;;;;a;b;c;0044\n"
    "04"
).encode("cp1251")


def test_company_lines_are_repaired_or_quarantined(spark, warehouse):
    cards.stage_companies(
        make_inbox_df(spark, ("a", "iss_arg.csv", COMPANIES_CSV)), warehouse
    )
    assert_rows(
        warehouse.read(cards.STAGED_COMPANIES_TABLE).drop("folder"),
        [
            (
                "01",
                "7",
                "выпуск",
                "ЗП",
                datetime(2020, 2, 1, 3, 4, 5),
                None,
                None,
                '"АО Ель',
                "0042",
                False,
            ),
            ("02", "7", None, None, None, None, None, "Сосна", "0043", True),
            ("04", *[None] * 8, False),
        ],
    )
    assert_rows(
        warehouse.read(cards.QUARANTINED_LINES_TABLE),
        [("a", "iss_arg.csv", "03;7;;;;;;a;b;c;0044")],
    )


def test_staging_supports_append_and_replace_modes(spark, warehouse):
    for mode, expected_count in (("append", 1), ("append", 2), ("replace", 1)):
        cards.stage_accounts(
            make_inbox_df(spark, ("a", "accounts.csv", "7;A")), warehouse, mode
        )
        assert warehouse.read(cards.STAGED_ACCOUNTS_TABLE).count() == expected_count


def test_final_tables_are_built_after_both_feeds_load(spark, warehouse):
    accounts_csv = "7;A;01;1/1/2020 0:00:00;;old\n7;A;01;1/1/2021 0:00:00;;new\n7;B;01;;1/1/2022 0:00:00\n7;C;99\n7;;01\n"
    files_df = make_inbox_df(
        spark,
        ("a", "iss_arg.csv", COMPANIES_CSV),
        ("a", "accounts.csv", accounts_csv),
        ("b", "notes.txt", ""),
    )
    report_df = cards.load_accounts_and_companies(
        files_df, warehouse, warehouse, lambda: accounts.build_account_tables(warehouse)
    )

    missing_feed_rows = [
        ("b", feed, None, 0, 0, 0) for feed in ("accounts", "companies")
    ]
    assert_rows(
        report_df,
        [
            ("a", "accounts", "accounts.csv", 5, 0, 0),
            ("a", "companies", "iss_arg.csv", 3, 1, 1),
            *missing_feed_rows,
        ],
    )
    assert_rows(
        warehouse.read(accounts.ACCOUNTS_TABLE).select(
            "account_number", "stts", "inn", "has_company"
        ),
        [
            ("A", "new", "0042", True),
            ("B", None, "0042", True),
            ("C", None, None, False),
        ],
    )
    assert_rows(
        warehouse.read(accounts.COMPANIES_TABLE).select(
            "emission_docnum", "n_accounts", "n_open_accounts"
        ),
        [("01", 2, 1), ("02", 0, 0), ("04", 0, 0)],
    )


def test_report_counts_only_rows_from_current_run(spark, warehouse):
    files_df = make_inbox_df(
        spark, ("a", "iss_arg.csv", COMPANIES_CSV), ("a", "accounts.csv", "7;A")
    )
    for _ in range(2):
        report_df = cards.load_accounts_and_companies(files_df, warehouse, warehouse)
        assert_rows(
            report_df,
            [
                ("a", "accounts", "accounts.csv", 1, 0, 0),
                ("a", "companies", "iss_arg.csv", 3, 1, 1),
            ],
        )
    assert warehouse.read(cards.STAGED_COMPANIES_TABLE).count() == 6


def test_feed_failure_skips_downstream_step_but_loads_other_feed(
    spark, warehouse, monkeypatch
):
    def raise_error(*_):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(cards, "stage_accounts", raise_error)
    with pytest.raises(RuntimeError, match="made to fail"):
        cards.load_accounts_and_companies(
            make_inbox_df(spark, ("a", "iss_arg.csv", COMPANIES_CSV)),
            warehouse,
            warehouse,
            pytest.fail,
        )
    assert warehouse.read(cards.STAGED_COMPANIES_TABLE).count() == 3


def test_account_upsert_is_idempotent_and_order_independent(spark, warehouse):
    old_df = make_inbox_df(
        spark, ("a", "accounts_old.csv", "1;A;;;;old\n1;B;;;;old\n1;\n", 9)
    )
    new_df = make_inbox_df(
        spark, ("a", "accounts_new.csv", "2;A;;;;first\n;A\n2;C;;;;new\n"), first_id=2
    )
    for files_df in (new_df, old_df, new_df, old_df):
        accounts.upsert_account_files(files_df, warehouse)
    assert_rows(
        warehouse.read(accounts.CURRENT_ACCOUNTS_TABLE).select(
            "account_number", "office", "stts", "file_name"
        ),
        [
            ("A", None, None, "accounts_new.csv"),
            ("B", "1", "old", "accounts_old.csv"),
            ("C", "2", "new", "accounts_new.csv"),
        ],
    )
    assert warehouse.read(accounts.QUARANTINED_ACCOUNTS_TABLE).count() == 1


def test_status_dictionary_load_is_logged_even_without_input_file(spark, warehouse):
    cards.load_status_dictionary(make_inbox_df(spark), warehouse, NOW)
    statuses_csv = '\nany;header\n01;"Lost; ""gone""";Утеряна;extra\n'.encode("cp1251")
    cards.load_status_dictionary(
        make_inbox_df(spark, ("a", "dic_card_statuses.csv", statuses_csv)),
        warehouse,
        NOW,
    )

    assert_rows(
        warehouse.read(cards.CARD_STATUSES_TABLE),
        [("a", "01", 'Lost; "gone"', "Утеряна")],
    )
    expected_events = ["dic_card_statuses_start", "dic_card_statuses_end"] * 2
    assert_rows(
        warehouse.read(LOG_TABLE).select("id", "name_pr"),
        enumerate(expected_events, start=1),
    )
