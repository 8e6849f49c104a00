"""Check the file ingestion jobs against single-machine Python reference implementations on the sample inboxes."""

import csv
import io
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

import numpy as np
import pytest

from tallyhouse.plans.ingestion import drops, loads
from tallyhouse.plans.monitoring.daily import stale_sessions
from tallyhouse.plans.streams.catch_up import load_offers_stream
from tests.support.comparing import assert_rows, read_table_rows
from tests.support.files import NOW

TODAY = NOW.date()


@pytest.fixture(scope="module")
def inbox(data_dir):
    """Return a function that lists an inbox's files, oldest first, optionally filtered by name prefix and suffix."""
    files = sorted(
        read_table_rows(data_dir, "landed_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    )

    def list_files(inbox_name, prefix="", suffix=""):
        pattern = re.compile(f"{prefix}.*{re.escape(suffix)}", re.IGNORECASE)
        return [
            file
            for file in files
            if file["inbox"] == inbox_name and pattern.fullmatch(file["file_name"])
        ]

    return list_files


def get_latest_files(files):
    return list({file["folder"]: file for file in files}.values())


def parse_csv_records(file, delimiter=",", encoding="utf-8-sig"):
    csv.field_size_limit(1 << 30)
    return [
        row
        for row in csv.reader(
            io.StringIO(file["file_bytes"].decode(encoding), newline=""),
            delimiter=delimiter,
        )
        if row
    ]


def pad_fields(fields, field_count):
    return [field or None for field in (fields + [""] * field_count)[:field_count]]


def parse_csv_by_header(file):
    header, *rows = parse_csv_records(file) or [[]]
    return [dict(zip(header, pad_fields(row, len(header)))) for row in rows]


def moment_or_none(text, layout="%d/%m/%Y %H:%M:%S"):
    try:
        return datetime.strptime(text or "", layout)
    except ValueError:
        return None


def read_sheet_rows(file, active):
    """Return a worksheet's header and its rows as dictionaries keyed by column name."""
    archive = ZipFile(io.BytesIO(file["file_bytes"]))

    def find_elements(part, tag):
        return (
            parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    sheet_index = (
        int(
            find_elements("xl/workbook.xml", "workbookView")[0].getAttribute(
                "activeTab"
            )
            or 0
        )
        if active
        else 0
    )
    relationship_id = find_elements("xl/workbook.xml", "sheet")[
        sheet_index
    ].getAttribute("r:id")
    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    cells_by_row = defaultdict(dict)
    for cell in find_elements(f"xl/{targets[relationship_id]}", "c"):
        column, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        value = extract_text(cell, "v")
        if cell.getAttribute("t") == "s":
            value = shared_strings[int(value)]
        elif not value:
            value = extract_text(cell, "t")
        elif cell.getAttribute("s") not in ("", "0"):
            value = date(1899, 12, 30) + timedelta(days=float(value))
        else:
            value = f"{float(value):.0f}"
        cells_by_row[int(row)][column] = value or None
    header = cells_by_row.pop(1, {})
    return list(header.values()), [
        {column_name: row.get(column) for column, column_name in header.items()}
        for row in cells_by_row.values()
    ]


def strict_date(value):
    return (
        datetime.strptime(value, "%d.%m.%Y").date() if isinstance(value, str) else value
    )


def parse_offers(file):
    """Return the offers in a workbook, or None if the file is rejected."""
    try:
        header, rows = read_sheet_rows(file, active=False)
        if not {"client_id", "offer_code", "begin_date", "end_date"} <= set(header):
            return None
        valid_rows = [
            (row, strict_date(row["begin_date"]), strict_date(row["end_date"]))
            for row in rows
            if row["client_id"]
        ]
    except (BadZipFile, ValueError):
        return None
    return [
        (
            row["client_id"],
            row["offer_code"],
            begin and min(begin, TODAY),
            end and max(end, TODAY + timedelta(1)),
            1,
        )
        for row, begin, end in valid_rows
    ]


def parse_accounts(file):
    rows = (pad_fields(row, 6) for row in parse_csv_records(file, ";"))
    return [
        (*row[:3], moment_or_none(row[3]), moment_or_none(row[4]), row[5])
        for row in rows
    ]


def parse_company_lines(file):
    return [
        line.strip().split(";")
        for line in file["file_bytes"].decode("cp1251").split("\n")
        if line.strip()
    ]


def parse_refusals(file):
    try:
        rows = parse_csv_records(file, ";")
    except UnicodeDecodeError:
        return []
    return (
        [pad_fields(row, 11) for row in rows]
        if all(len(row) == 11 for row in rows)
        else []
    )


def parse_number(text, *tokens):
    for token in tokens:
        text = (text or "").replace(token, "")
    return float(text) if re.fullmatch(r" *\d+(\.\d+)? *", text or "") else None


def test_load_offers(spark, data_dir, inbox):
    expected = [
        (file["folder"], file["file_name"], *row)
        for file in inbox("offers")
        for row in parse_offers(file) or []
    ]
    assert_rows(loads.load_offers(spark, data_dir), expected)


def test_load_offers_stream(spark, data_dir, inbox):
    expected = []
    for file in inbox("offers"):
        rows = parse_offers(file)
        archive_name = f"po_20251015_070500_{file['file_name'].rsplit('.', 1)[0]}.xlsx"
        outcome = (
            ("rejected", 0, None)
            if rows is None
            else ("loaded", len(rows), archive_name)
        )
        expected.append((file["folder"], file["file_name"], *outcome))
    assert_rows(load_offers_stream(spark, data_dir), expected)


def test_load_opt_outs(spark, data_dir, inbox):
    expected = []
    for file in get_latest_files(inbox("opt_outs", "refusers_do_tel", ".xlsx")):
        try:
            rows = [
                {column_name.lower(): value for column_name, value in row.items()}
                for row in read_sheet_rows(file, active=True)[1]
            ]
            pairs = [(row["tel_sms"], strict_date(row["in_list_date"])) for row in rows]
        except (BadZipFile, KeyError, ValueError):
            continue
        expected += [(file["folder"], *pair, NOW, NOW) for pair in pairs if any(pair)]
    assert_rows(loads.load_opt_outs(spark, data_dir), expected)


def test_stage_accounts(spark, data_dir, inbox):
    expected = [
        (file["folder"], *row)
        for file in get_latest_files(inbox("cards", "accounts", ".csv"))
        for row in parse_accounts(file)
    ]
    assert_rows(loads.stage_accounts(spark, data_dir), expected)


def test_stage_companies(spark, data_dir, inbox):
    expected = []
    for file in get_latest_files(inbox("cards", "iss_arg", ".csv")):
        for fields in parse_company_lines(file):
            if len(fields) <= 10:
                row = pad_fields(
                    fields[:8] + fields[9:] if len(fields) == 10 else fields, 9
                )
                expected.append(
                    (
                        file["folder"],
                        *row[:4],
                        *map(moment_or_none, row[4:7]),
                        *row[7:],
                        len(fields) == 10,
                    )
                )
    assert_rows(loads.stage_companies(spark, data_dir), expected)


def test_load_accounts_and_companies(spark, data_dir, inbox):
    report = {
        (file["folder"], feed): (None, 0, 0, 0)
        for file in inbox("cards")
        for feed in ("accounts", "companies")
    }
    for file in inbox("cards", "accounts", ".csv"):
        report[file["folder"], "accounts"] = (
            file["file_name"],
            len(parse_accounts(file)),
            0,
            0,
        )
    for file in inbox("cards", "iss_arg", ".csv"):
        field_counts = [len(fields) for fields in parse_company_lines(file)]
        quarantined_count = sum(field_count > 10 for field_count in field_counts)
        report[file["folder"], "companies"] = (
            file["file_name"],
            len(field_counts) - quarantined_count,
            field_counts.count(10),
            quarantined_count,
        )
    assert_rows(
        loads.load_accounts_and_companies(spark, data_dir),
        [(*key, *row) for key, row in report.items()],
    )


def test_build_account_tables_deduplicates_staged_accounts(spark, data_dir, inbox):
    files = get_latest_files(inbox("cards", "accounts", ".csv"))
    expected = {
        (file["folder"], row[1])
        for file in files
        for row in parse_accounts(file)
        if row[1]
    }
    assert_rows(
        loads.build_account_tables(spark, data_dir).select("folder", "account_number"),
        expected,
    )


def test_upsert_account_drops(spark, data_dir, inbox):
    current_accounts = {
        (file["folder"], account): (office, *rest, file["file_name"])
        for file in inbox("cards", "accounts", ".csv")
        for office, account, *rest in parse_accounts(file)
        if account
    }
    assert_rows(
        loads.upsert_account_drops(spark, data_dir),
        [(*key, *row) for key, row in current_accounts.items()],
    )


def test_load_status_dictionary(spark, data_dir, inbox):
    files = get_latest_files(inbox("cards", "dic_card_sta", ".csv"))
    expected = [
        (file["folder"], *pad_fields(row, 3))
        for file in files
        for row in parse_csv_records(file, ";", "cp1251")[1:]
    ]
    assert_rows(loads.load_status_dictionary(spark, data_dir), expected)


def test_refresh_refusal_list(spark, data_dir, inbox):
    latest_folder = max(file["folder"] for file in inbox("refusals"))
    expected = [
        (*row, NOW, NOW)
        for file in inbox("refusals")
        if file["folder"] == latest_folder
        for row in parse_refusals(file)
    ]
    assert_rows(loads.refresh_refusal_list(spark, data_dir), expected)


def test_refusal_refresh_ledger(spark, data_dir, inbox):
    expected = []
    for day in sorted({file["folder"] for file in inbox("refusals")}):
        pages = [file for file in inbox("refusals") if file["folder"] == day]
        row_count = sum(len(parse_refusals(page)) for page in pages)
        expected.append(
            (
                day,
                pages[-1]["modified_at"],
                row_count,
                row_count - expected[-1][2] if expected else None,
            )
        )
    assert_rows(loads.refusal_refresh_ledger(spark, data_dir), expected)


def test_stale_sessions(spark, data_dir, inbox):
    expected = []
    for file in inbox("sessions"):
        for row in parse_csv_by_header(file):
            started_at = moment_or_none(row["query_start"], "%Y-%m-%d %H:%M:%S")
            if started_at is None:
                continue
            session = (
                file["folder"],
                int(row["pid"]) if (row["pid"] or "").isdigit() else None,
                row["usename"],
                started_at,
            )
            is_stale_dbeaver_session = (
                row["application_name"] or ""
            ).lower().startswith("dbeaver") and started_at.date() <= date(2025, 10, 13)
            if (
                is_stale_dbeaver_session
                and row["usename"] in ("acrm", "acrm_s")
                and (
                    row["datname"],
                    row["state"],
                )
                == ("acrm", "idle")
            ):
                expected.append((*session, "idle"))
            is_overdue = NOW - started_at >= timedelta(hours=3) or started_at.hour <= 5
            if is_overdue and (row["query"] or "").lower().startswith(
                "insert into dataset"
            ):
                expected.append((*session, "long insert"))
    assert_rows(stale_sessions(spark, data_dir), expected)


def test_clean_car_listings(spark, data_dir, inbox):
    expected = [
        (
            file["folder"],
            file["file_name"],
            row["Car Names"],
            row["Used/Certified"],
            (
                None
                if parse_number(row["Ratings"]) is None
                else int(parse_number(row["Ratings"]))
            ),
            parse_number(row["Mileages"], "mi.", ","),
            parse_number(row["Reviews"], "(", ")", "reviews", "review", ","),
            parse_number(row["price drop"], "price drop", "$", ","),
            parse_number(row["Price"], "$", ","),
        )
        for file in inbox("car_listings")
        for row in parse_csv_by_header(file)
    ]
    assert_rows(drops.clean_car_listings(spark, data_dir), expected)


def test_car_price_shares(spark, data_dir, inbox):
    prices_by_car = defaultdict(list)
    for file in inbox("car_listings"):
        for row in parse_csv_by_header(file):
            if (price := parse_number(row["Price"], "$", ",")) is not None:
                prices_by_car[row["Car Names"]].append(price)
    total = sum(map(sum, prices_by_car.values()))
    expected = [
        (name, len(prices), sum(prices), 100 * sum(prices) / total)
        for name, prices in prices_by_car.items()
    ]
    assert_rows(drops.car_price_shares(spark, data_dir), expected)


def test_visitor_running_totals(spark, data_dir, inbox):
    series = defaultdict(lambda: defaultdict(list))
    for file in inbox("visitors"):
        for row in parse_csv_by_header(file):
            if month := row.pop("yearmon"):
                for region, cell in row.items():
                    counts = series[file["folder"], file["file_name"], region][month]
                    counts += (
                        [int(cell)] if re.fullmatch(r"[+-]?\d+", cell or "") else []
                    )
    expected = [
        (*key, month, sum(months[month]) if months[month] else None, running_total)
        for key, months in series.items()
        for month, running_total in zip(
            sorted(months), accumulate(sum(months[month]) for month in sorted(months))
        )
    ]
    assert_rows(drops.visitor_running_totals(spark, data_dir), expected)


def test_infer_csv_schema(spark, data_dir, inbox):
    def can_cast_all(target_type, values):
        try:
            return bool(list(map(target_type, values)))
        except ValueError:
            return False

    values_by_column = defaultdict(list)
    for inbox_name in drops.PROFILED_INBOXES:
        for row in (
            row for file in inbox(inbox_name) for row in parse_csv_by_header(file)
        ):
            for column, value in row.items():
                values_by_column[inbox_name, column].append(value)
    expected = []
    for key, values in values_by_column.items():
        non_null_values = [value for value in values if value]
        inferred_type = (
            "integer"
            if can_cast_all(int, non_null_values)
            else "float" if can_cast_all(float, non_null_values) else "text"
        )
        expected.append(
            (
                *key,
                inferred_type,
                len(non_null_values),
                len(values) - len(non_null_values),
            )
        )
    assert_rows(drops.infer_csv_schema(spark, data_dir), expected)


def test_coin_price_forecast(spark, data_dir, inbox):
    expected = []
    for file in inbox("coin_prices"):
        prices = [
            row["open"] and float(row["open"]) for row in parse_csv_by_header(file)
        ]
        training_pairs = [pair for pair in zip(prices, prices[14:]) if None not in pair]
        slope, intercept = (
            np.polyfit(*zip(*training_pairs), 1).tolist()
            if len({x for x, _ in training_pairs}) > 1
            else (None, None)
        )
        for row_no, price in list(enumerate(prices, start=1))[-14:]:
            predicted = None if None in (price, slope) else intercept + slope * price
            expected.append(
                (
                    file["folder"],
                    file["file_name"],
                    row_no,
                    price,
                    predicted,
                    slope,
                    intercept,
                    len(training_pairs),
                )
            )
    assert_rows(drops.coin_price_forecast(spark, data_dir), expected, tolerance=1e-7)


def test_coin_forecast_backtest(spark, data_dir, inbox):
    expected = []
    for file in inbox("coin_prices"):
        prices, errors = [
            row["open"] and float(row["open"]) for row in parse_csv_by_header(file)
        ], []
        for cutoff, (price, future_price) in enumerate(
            zip(prices, prices[14:]), start=1
        ):
            training_pairs = [
                pair for pair in zip(prices, prices[14:cutoff]) if None not in pair
            ]
            if (
                None not in (price, future_price)
                and len({x for x, _ in training_pairs}) >= 14
            ):
                errors.append(
                    (
                        np.polyval(np.polyfit(*zip(*training_pairs), 1), price)
                        - future_price,
                        price - future_price,
                    )
                )
        metrics = [
            float(np.mean(np.abs(model_errors) ** p) ** (1 / p))
            for model_errors in zip(*errors)
            for p in (1, 2)
        ] or [None] * 4
        expected.append((file["folder"], file["file_name"], len(errors), *metrics))
    assert_rows(drops.coin_forecast_backtest(spark, data_dir), expected, tolerance=1e-7)


def find_workbook_error(file, active, required_columns):
    """Return the most severe error, if any, in an offer workbook (or an opt-out workbook if ``active`` is set)."""
    try:
        header, rows = read_sheet_rows(file, active)
        if not set(required_columns) <= {
            column_name.lower() if active else column_name for column_name in header
        }:
            return "missing column"
        for row in rows:
            if active or row["client_id"]:
                list(
                    map(
                        strict_date,
                        (
                            value
                            for column_name, value in row.items()
                            if column_name.lower().endswith("_date")
                        ),
                    )
                )
    except BadZipFile:
        return "unreadable"
    except ValueError:
        return "bad date"
    return None


def test_rejected_files_and_run_log_audit(spark, data_dir, inbox):
    offer_columns = ("client_id", "offer_code", "begin_date", "end_date")
    opt_out_files = get_latest_files(inbox("opt_outs", "refusers_do_tel", ".xlsx"))
    opt_out_errors = [
        (file, find_workbook_error(file, True, ("tel_sms", "in_list_date")))
        for file in opt_out_files
    ]
    file_errors = [
        *opt_out_errors,
        *(
            (file, find_workbook_error(file, False, offer_columns))
            for file in inbox("offers")
        ),
    ]
    file_errors += [
        (file, "wrong field count")
        for file in inbox("refusals")
        if parse_csv_records(file) and not parse_refusals(file)
    ]
    expected = [
        (file["file_id"], file["inbox"], file["folder"], file["file_name"], error)
        for file, error in file_errors
        if error
    ]
    assert_rows(loads.rejected_files(spark, data_dir).drop("detail"), expected)

    expected_steps = [
        ("refusers_do_tel", file["folder"], error is None, False)
        for file, error in opt_out_errors
    ]
    audit_df = loads.run_log_audit(spark, data_dir).drop("started_at", "ended_at")
    assert_rows(audit_df, [("dic_card_statuses", None, True, False), *expected_steps])
