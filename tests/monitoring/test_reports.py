"""Boundary tests for the monitoring report rules. All logs, sessions and catalogs are synthetic."""

from datetime import datetime, timedelta

import pytest

from tallyhouse.monitoring import campaigns, indexes
from tallyhouse.monitoring.freshness import MonitoredTable, table_freshness
from tallyhouse.monitoring.processes import audit_run_log, process_anomalies
from tallyhouse.monitoring.sessions import stale_sessions
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.run_log import LOG_SCHEMA
from tallyhouse.sources.tables import read_table
from tests.support.comparing import assert_rows
from tests.support.files import NOW

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def rows_like(spark, data_dir):
    """Return a factory that builds a DataFrame from dicts using a sample table's schema. Missing keys become null."""

    def make_df(table_name, *records):
        schema = read_table(spark, data_dir, table_name).schema
        return create_literal_df(
            spark,
            schema.toDDL(),
            [[record.get(name) for name in schema.names] for record in records],
        )

    return make_df


def test_flags_slow_unfinished_and_running_processes(spark):
    start_time = NOW - 5 * HOUR
    events = [
        ("exact_start", start_time),
        ("exact_end", start_time + HOUR),
        ("slow_start", start_time),
        ("slow_end", start_time + HOUR + MICROSECOND),
        ("twice_start", start_time),
        ("twice_start", None),
        ("twice_end", start_time),
        ("old_start", datetime(2025, 9, 16) - MICROSECOND),
        ("edge_start", datetime(2025, 9, 16)),
        ("newest_start", NOW - 2 * HOUR),
        ("newest_end", None),
        ("other_restart", start_time),
        (None, start_time),
    ]
    log_df = create_literal_df(
        spark,
        "id int, name_pr string, created_at timestamp_ntz",
        [(i, *event) for i, event in enumerate(events)],
    )
    common_anomalies = [(2, "slow"), (4, "unfinished"), (9, "still running")]
    for assume_running, expected_problem in (
        (False, "unfinished"),
        (True, "still running"),
    ):
        anomalies_df = process_anomalies(
            log_df, NOW, open_starts_are_running=assume_running
        ).select("id", "problem")
        assert_rows(
            anomalies_df,
            [*common_anomalies, (8, expected_problem), (11, expected_problem)],
        )


def test_lag_labels_truncate_toward_zero(spark):
    day = 24 * HOUR
    timestamps_by_table = {
        "almost a day": [NOW - day + MICROSECOND],
        "a day": [NOW - day],
        "ahead": [NOW + 1.5 * day],
        "empty": [],
    }
    monitored_tables = [
        MonitoredTable(
            name,
            create_literal_df(spark, "at timestamp_ntz", list(zip(timestamps))),
            "at",
            "at",
            "at",
        )
        for name, timestamps in timestamps_by_table.items()
    ]
    assert_rows(
        table_freshness(monitored_tables, NOW).select("name_of_table", "lag_label"),
        zip(timestamps_by_table, ["t-0", "t-1", "t--1", None]),
    )


def test_stale_sessions_returns_one_row_per_rule_violation(spark):
    start_times = [
        datetime(2025, 10, 14) - MICROSECOND,
        datetime(2025, 10, 14),
        NOW.replace(hour=5),
        NOW.replace(hour=6),
        None,
    ]
    sessions_df = create_literal_df(
        spark, "pid int, query_start timestamp_ntz", list(enumerate(start_times))
    ).selectExpr(
        "*",
        "'server' AS server_name",
        "'acrm' AS usename",
        "'acrm' AS datname",
        "'idle' AS state",
        "'DBeaver 1' AS application_name",
        "'Insert Into Dataset.t' AS query",
    )
    expected = [(0, "idle"), (0, "long insert"), (1, "long insert"), (2, "long insert")]
    assert_rows(stale_sessions(sessions_df, NOW).select("pid", "reason"), expected)


def test_index_audits_treat_null_arrays_as_empty_and_null_flags_as_false(rows_like):
    common_fields = {
        "snapshot_date": NOW.date(),
        "schema_name": "cdm",
        "table_name": "t",
    }
    table_metadata = {
        "table_columns": [
            {"col_no": 5, "col_name": "five"},
            {"col_no": 2, "col_name": "two", "not_null": True},
        ],
        "table_constraints": [
            {"kind": "f"},
            {"kind": "f", "cols": []},
            {"kind": "f", "cols": [2, 5]},
        ],
        "table_indexes": [
            {
                "index_id": 4,
                "index_name": "d",
                "index_bytes": 8,
                "scans": 49,
                "cols": [5, 0],
                "op_classes": [],
            },
            {"index_id": 3, "scans": 0, "cols": [5, 0]},
            {"index_id": 2, "scans": 0, "cols": [2, 0, 5]},
            {"index_id": 9, "scans": 50},
        ],
    }
    snapshots_df = rows_like(
        "catalog_snapshots",
        {"table_id": 1, **common_fields, **table_metadata},
        {"table_id": 2, **common_fields},
    )
    tables_df = indexes.audited_tables(snapshots_df, NOW.date())

    assert_rows(
        indexes.rarely_used_indexes(tables_df).select("index_id", "deletable"),
        [(3, True), (4, True)],
    )
    assert_rows(
        indexes.nullable_indexes(tables_df).select("index_id", "nullable_field"),
        [(3, "five"), (4, "five")],
    )
    assert_rows(
        indexes.duplicate_indexes(tables_df), [(1, 3, "t", 2, 8, "idx=d, size=8")]
    )
    assert_rows(
        indexes.overlapping_indexes(tables_df),
        [(1, 3, 4, "t", "five, expression", None)],
    )
    bidirectional_df = indexes.overlapping_indexes(
        tables_df, both_directions=True
    ).select("index_id", "covering_index_id")
    assert_rows(bidirectional_df, [(3, 4), (3, 2), (4, 2), (9, 2), (9, 3), (9, 4)])


@pytest.fixture
def loads(rows_like):
    """Return a load history: A failed after a success, B is running, M and N succeeded, and OLD failed 8 days ago."""
    runs = [
        ("A", 3, "SUCCESSFUL"),
        ("A", 2, "FAILED"),
        ("B", 1, "RUNNING"),
        ("M", 2, "SUCCESSFUL"),
    ]
    runs += [("N", 1, "SUCCESSFUL"), ("OLD", 24 * 8, "FAILED")]
    return rows_like(
        "table_loads",
        *(
            {
                "id": load_id,
                "name_table": name,
                "start_dttm": NOW - hours_ago * HOUR,
                "end_dttm": NOW,
                "status": status,
            }
            for load_id, (name, hours_ago, status) in enumerate(runs)
        ),
    )


def mart_sources(spark, *dependencies):
    return create_literal_df(
        spark, "datamart_name string, source_table string", dependencies
    )


def test_reports_responses_without_matching_task(rows_like):
    contacts_df = rows_like("contact_history", {"task_id": 1}, {"task_id": None})
    responses = [
        {"task_id": task_id, "channel": "sms", "create_dttm": NOW}
        for task_id in (1, 2, 2, 3, None)
    ]
    unmatched_df = campaigns.unmatched_responses(
        contacts_df, rows_like("contact_responses", *responses)
    )
    assert_rows(unmatched_df, [(NOW.date(), "sms", 1, 3, 2)])


def test_foreign_key_requires_single_index_covering_all_columns(rows_like):
    table_metadata = {
        "table_id": 1,
        "snapshot_date": NOW.date(),
        "schema_name": "cdm",
        "table_columns": [
            {"col_no": col_no, "col_name": name}
            for col_no, name in enumerate("abc", start=1)
        ],
        "table_constraints": [
            {"kind": "f", "cols": [2, 1]},
            {"kind": "f", "cols": [2, 3]},
            {"kind": "c", "cols": [9]},
        ],
        "table_indexes": [
            {"index_id": 1, "cols": [1, 2]},
            {"index_id": 2, "cols": [3]},
        ],
    }
    tables_df = indexes.audited_tables(
        rows_like("catalog_snapshots", table_metadata), NOW.date()
    )
    assert_rows(
        indexes.unindexed_foreign_keys(tables_df).select("key_cols", "key_fields"),
        [([2, 3], "b, c")],
    )


def test_run_log_pairs_start_and_end_events_per_folder(spark):
    events = [
        ("x_start", "a", 0),
        ("x_start", None, 0),
        ("x_end", "a", 1),
        ("x_start", None, 1),
        ("x_end", None, 3),
    ]
    rows = [
        (i, name, folder, "done", NOW + hours * HOUR)
        for i, (name, folder, hours) in enumerate(events)
    ]
    assert_rows(
        audit_run_log(create_literal_df(spark, LOG_SCHEMA, rows)).drop(
            "process", "started_at"
        ),
        [
            ("a", True, False, NOW + HOUR),
            (None, False, False, None),
            (None, True, True, NOW + 3 * HOUR),
        ],
    )
